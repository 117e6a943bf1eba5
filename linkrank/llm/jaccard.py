"""Exact similarity join of documents on their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least 75 %.  No link is missed, and no list of pairs is ever built:

1. Documents with equal sets are one *node*, whose copies are not compared.
2. Every shingle is counted over all nodes.  A node can only have a link if
   three quarters of its shingles occur elsewhere; few nodes do.
3. Of a node's shingles, the rarest ones form its *prefix*: so many that
   linked nodes must share one.  Nodes joined by prefixes form blocks, and every
   link lies inside a block.
4. Within a block a T-occurrence search finds the nodes that share enough
   shingles with a given one (DivideSkip): the short inverted lists are merged,
   and the long ones are only probed for the nodes that can still qualify.

Blocks are searched in chunks of bounded size.  To link the chunks of a large
block, each also gets a few *hubs* of the block.  Most nodes of a large group
of near copies then meet in one component, and only the nodes outside it are
searched for in all chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.bpe import in_steps
from linkrank.llm.components import components
from linkrank.llm.shingles import fingerprints, shingle_sets
from linkrank.llm.storage import keep, small_side
from linkrank.session import shuffle_partitions

PERCENT = 75
#: Shingles counted together by one task.
SHINGLES_PER_PART = 1_000_000
#: Characters whose shingles one task hashes at once.
CHARS_AT_ONCE = 1_000_000
#: Nodes of a block that are searched together.
CHUNK = 256
#: Cost of probing a long list relative to merging it.
PROBE_COST = 0.0085


def least_overlap(size: int) -> int:
    """Shingles that a set must share with any set it is similar to."""
    return -(-PERCENT * size // 100)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` (null for an empty set) of every document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_steps(batch["text"].tolist(), CHARS_AT_ONCE):
                shingles, sizes = shingle_sets(batch["text"].iloc[part].tolist())
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "n_shingles": sizes,
                                    "node": fingerprints(shingles, sizes)})

    found = docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, n_shingles long, node long")
    return found.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))


#: Bytes of a shingle's hash that tell it from others between tasks.
KEPT_BYTES = 6

PACKED = "part int, nodes binary, sizes binary, counts binary, shingles binary, rarity binary"


def _packed(part: np.ndarray, parts: int, node: np.ndarray, nodes: np.ndarray, sizes: np.ndarray,
            shingles: np.ndarray, rarity: np.ndarray | None = None) -> pd.DataFrame:
    """Shingles dealt to parts, one row per part; ``node`` ascends and points into ``nodes``."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[p]:bounds[p + 1]]
        at, counts = np.unique(node[own], return_counts=True)
        rows.append((p, nodes[at].tobytes(), sizes[at].astype(np.uint32).tobytes(), counts.astype(np.uint32).tobytes(),
                     _cut(shingles[own]), np.minimum(rarity[own], 65535).astype(np.uint16).tobytes() if rarity is not None else b""))
    return pd.DataFrame(rows, columns=["part", "nodes", "sizes", "counts", "shingles", "rarity"])


def _cut(shingles: np.ndarray) -> bytes:
    return np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()


def _restored(cut: bytes) -> np.ndarray:
    out = np.zeros((len(cut) // KEPT_BYTES, 8), dtype=np.uint8)
    out[:, :KEPT_BYTES] = np.frombuffer(cut, dtype=np.uint8).reshape(-1, KEPT_BYTES)
    return out.reshape(-1).view(np.uint64)


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name]), dtype=kind)

    counts = column("counts", np.uint32)
    return (np.repeat(column("nodes", np.int64), counts), np.repeat(column("sizes", np.uint32).astype(np.int64), counts),
            _restored(b"".join(rows["shingles"])), column("rarity", np.uint16))


def _dealt_shingles(docs: DataFrame, parts: int) -> DataFrame:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for step in in_steps(batch["text"].tolist(), CHARS_AT_ONCE):
                shingles, sizes = shingle_sets(batch["text"].iloc[step].tolist())
                nodes = fingerprints(shingles, sizes)
                new = np.zeros(len(nodes), dtype=bool)
                new[np.unique(nodes, return_index=True)[1]] = True
                new &= np.array([n not in seen for n in nodes.tolist()], dtype=bool) & (sizes > 0)
                seen.update(nodes[new].tolist())
                node = np.repeat(np.arange(len(nodes)), sizes)
                own = new[node]
                shingles >>= np.uint64(64 - 8 * KEPT_BYTES)
                yield _packed((shingles[own] % np.uint64(parts)).astype(np.int64), parts, node[own], nodes, sizes,
                              shingles[own])

    return docs.select("text").mapInPandas(deal, PACKED)


def _shared_shingles(parts: int):
    def share(rows: pd.DataFrame) -> pd.DataFrame:
        """Keep the shingles that different nodes hold, with their counts, and deal them by node."""
        nodes, sizes, shingles, _ = _unpacked(rows)
        order = np.argsort(shingles, kind="stable")
        nodes, sizes, shingles = nodes[order], sizes[order], shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        lengths = np.diff(np.append(starts, len(shingles)))
        shared = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts)
        own = np.repeat(shared, lengths)
        nodes, sizes, shingles, rarity = nodes[own], sizes[own], shingles[own], np.repeat(lengths, lengths)[own]
        order = np.argsort(nodes, kind="stable")
        names, first, node = np.unique(nodes[order], return_index=True, return_inverse=True)
        return _packed(names[node] % parts, parts, node, names, sizes[order][first], shingles[order], rarity[order])

    return share


def _active_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes that share enough shingles with others to have a link, with their prefixes."""
    nodes, sizes, shingles, rarity = _unpacked(rows)
    order = np.lexsort((shingles, rarity, nodes))
    nodes, sizes, shingles = nodes[order], sizes[order], shingles[order]
    new = np.ones(len(nodes), dtype=bool)  # copies may have come from several tasks
    new[1:] = (nodes[1:] != nodes[:-1]) | (shingles[1:] != shingles[:-1])
    nodes, sizes, shingles = nodes[new], sizes[new], shingles[new]
    starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(nodes) else []
    out = []
    for start, stop in zip(starts, [*starts[1:], len(nodes)], strict=True):
        size, held = int(sizes[start]), stop - start
        spare = held - least_overlap(size)
        if spare >= 0:
            own = shingles[start:stop]
            out.append((nodes[start], size, _cut(own), own[:spare + 1].view(np.int64).tolist()))
    return pd.DataFrame(out, columns=["node", "size", "shingles", "prefix"])


def t_occurrence(lists: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The members that occur in at least ``least`` of the sorted ``lists``, and in how many."""
    lists = sorted(lists, key=len)
    longest = len(lists[-1]) if lists else 0
    n_long = min(least - 1, int(least / (PROBE_COST * log2(max(2, longest)) + 1)), len(lists))
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    if not short:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    found, counts = np.unique(np.concatenate(short), return_counts=True)
    for i, members in enumerate(long):
        possible = counts >= least - (n_long - i)
        found, counts = found[possible], counts[possible]
        if not len(found):
            break
        at = np.minimum(np.searchsorted(members, found), len(members) - 1)
        counts = counts + (members[at] == found)
    enough = counts >= least
    return found[enough], counts[enough]


def search_chunk(sizes: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, listed: np.ndarray) -> list[tuple[int, int]]:
    """A spanning set of the links between the nodes that ask and those that are listed."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens, names = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    held = listed[owner]
    order = np.argsort(names[held], kind="stable")
    members = owner[held][order]
    bounds = np.searchsorted(names[held][order], np.arange(len(tokens) + 1))
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for q in np.flatnonzero(asks).tolist():
        own = names[ends[q] - len(sets[q]):ends[q]]
        low, high = bounds[own], bounds[own + 1]
        useful = high - low > int(listed[q])
        least = least_overlap(int(sizes[q]))
        if useful.sum() < least:
            continue
        lists = [members[a:b] for a, b in zip(low[useful].tolist(), high[useful].tolist(), strict=True)]
        found, overlap = t_occurrence(lists, least)
        similar = 100 * overlap >= PERCENT * (sizes[q] + sizes[found] - overlap)
        for other in found[similar].tolist():
            a, b = find(q), find(other)
            if a != b:
                root[b] = a
                links.append((q, other))
    return links


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for _, chunk in rows.groupby(["block", "chunk"]):
        if len(chunk) > 1:
            roles = chunk.groupby("node")[["asks", "listed"]].any()
            chunk = chunk.drop_duplicates("node")
            node = chunk["node"].to_numpy()
            links = search_chunk(chunk["size"].to_numpy(), [*map(_restored, chunk["shingles"])],
                                 roles["asks"].loc[node].to_numpy(), roles["listed"].loc[node].to_numpy())
            found += [(node[a], node[b]) for a, b in links]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links(active: DataFrame, roles: DataFrame) -> DataFrame:
    """Search the chunks that ``roles`` puts the nodes in; many small ones share a task."""
    tasks = shuffle_partitions(active.sparkSession) * 4
    roles = small_side(keep(roles, "roles"))
    return (active.drop("prefix").join(roles, "node")
            .withColumn("task", F.pmod(F.xxhash64("block", "chunk"), F.lit(tasks)))
            .groupBy("task").applyInPandas(_search, "a long, b long"))


def similar_nodes(docs: DataFrame, n_shingles: int) -> DataFrame:
    """``node`` and ``root`` of all linked nodes but the roots; ``n_shingles`` is the total over all documents."""
    parts = max(shuffle_partitions(docs.sparkSession), -(-n_shingles // SHINGLES_PER_PART))
    shared = _dealt_shingles(docs, parts).groupBy("part").applyInPandas(_shared_shingles(parts), PACKED)
    active = keep(shared.groupBy("part").applyInPandas(
        _active_nodes, "node long, size long, shingles binary, prefix array<long>"), "active-nodes")

    postings = active.select("node", F.explode("prefix").alias("shingle"))
    leaders = (postings.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader != last").drop("last"))
    near = components(postings.join(leaders, "shingle").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    blocks = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("root", "block")
    by_hash = F.struct(F.xxhash64("node").alias("hash"), "node")
    shape = blocks.groupBy("block").agg(
        F.ceil(F.count("*") / CHUNK).alias("chunks"),
        F.array(F.min("node"), F.max("node"), F.min(by_hash)["node"], F.max(by_hash)["node"]).alias("hubs"))
    placed = keep(blocks.join(shape, "block").select(
        "node", "block", "chunks", F.pmod(F.xxhash64("node"), "chunks").alias("own"),
        F.array_contains("hubs", F.col("node")).alias("hub")), "blocks")

    every = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    roles = placed.select("node", "block", F.explode(F.when(F.col("hub"), every).otherwise(F.array("own"))).alias("chunk"),
                          "own").select("node", "block", "chunk", (F.col("chunk") == F.col("own")).alias("asks"),
                                        F.lit(True).alias("listed"))
    links = keep(_links(active, roles), "links")
    groups = components(links)
    large = placed.where("chunks > 1")
    if large.isEmpty():
        return groups

    labelled = keep(large.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "large-blocks")
    main = (labelled.groupBy("block", "root").count().groupBy("block")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main")))
    outside = keep(labelled.join(main, "block").where("root != main").select("node", "block", "chunks"), "outside")
    if outside.isEmpty():
        return groups
    asking = outside.select("node", "block", F.explode(every).alias("chunk"), F.lit(True).alias("asks"),
                            F.lit(False).alias("listed"))
    listed = large.join(outside.select("block").distinct(), "block", "left_semi").select(
        "node", "block", F.col("own").alias("chunk"), F.lit(False).alias("asks"), F.lit(True).alias("listed"))
    return components(links.unionByName(_links(active, asking.unionByName(listed))))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  A null or empty text has no shingles and no
    links.  Repeated rows are copies of each other; other columns are ignored.
    """
    signed = keep(signatures(docs), "shingle-signatures")
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    roots = keep(similar_nodes(docs, total), "node-roots")
    grouped = signed.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("group"))
    least = keep(grouped.where(F.col("group").isNotNull()).groupBy("group")
                 .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "groups")
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
