"""Groups near-duplicate embeddings through a refined neighbour graph (NN-descent).

Only vectors with the same label are compared.  The graph starts from a few
sweeps: vectors are sorted by the signs of random projections, and each is
compared with those around it.  It is then refined: everything next to a vector
is compared with each other, as neighbours of neighbours are likely neighbours.
What is found goes back into the graph until few lists change.
The pairs at or above the threshold join vectors into groups.

A vector whose neighbour list is full of links may have more of them.  Its list is
therefore enlarged by links that hold together all that was found linked around it,
and then to the whole group, where all links are counted exactly.  An
audit compares a sample with all vectors; while too many of its links are
missing, further sweeps are added.  If these do not suffice, all vectors are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.storage import keep
from linkrank.session import shuffle_partitions

THRESHOLD = 0.93
#: Length of a neighbour list while the graph is refined, without the links that hold groups together.
NEIGHBOURS = 10
#: Vectors compared with each other in a sweep.
WINDOW = 256
SWEEPS, MORE_SWEEPS = 6, 6
#: Refining ends when at most this share of the links in the lists is new.
FEW_NEW = 0.01
#: Vectors in the audit, and in a second one if fewer than ``LEAST_LINKED`` of them have links.
AUDITED, LEAST_LINKED = (2048, 16_384), 100
#: The recall that the audit asks for, and how often sweeps are added before all vectors are compared.
RECALL, AUDITS = 0.98, 4
#: Vectors of a group that one task compares with as many others.
CHUNK = 1024

PAIR = "a long, b long, cosine double"
#: ``joins`` marks the links that hold a group together.
NEAR_PAIR = f"{PAIR}, joins boolean"


def _stack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float64).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``space`` (label and dimension) and ``unit`` of all vectors that can have links."""

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, label, values in zip(batch["vec_id"], batch["label"], batch["embedding"], strict=True):
                v = np.array(values, dtype=np.float64) if values is not None else np.zeros(0)
                size = np.abs(v).max(initial=0.0)
                if np.isfinite(size) and size > 0 and not np.isnan(v).any():
                    v = v / size
                    rows.append((vec_id, f"{label}/{len(v)}", (v / np.sqrt(v @ v)).tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "space", "unit"])

    usable = vectors.where("vec_id is not null and label is not null").select(
        "vec_id", F.col("label").cast("string").alias("label"), "embedding")
    return usable.mapInPandas(scale, "vec_id long, space string, unit binary")


def spanning_links(link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of links that connect all that the symmetric matrix ``link`` connects: a tree for each group."""
    each = np.arange(len(link))
    root, parent = each.copy(), each.copy()
    while True:
        around = np.where(link, root, len(link))
        at = around.argmin(axis=1)
        lower = around[each, at] < root
        if not lower.any():
            break
        parent[lower], root[lower] = at[lower], around[each, at][lower]
    child = np.flatnonzero(parent != each)
    return child, parent[child]


def _near_pairs(ids: np.ndarray, units: np.ndarray) -> pd.DataFrame:
    """Each vector's nearest others among those given, and links that join all groups among them."""
    k = min(NEIGHBOURS, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"a": [], "b": [], "cosine": [], "joins": []}).astype(
            {"a": "int64", "b": "int64", "joins": "bool"})
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    child, parent = spanning_links(cosine >= THRESHOLD)
    a, b = np.append(np.repeat(np.arange(len(ids)), k), child), np.append(near.reshape(-1), parent)
    return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": cosine[a, b], "joins": np.arange(len(a)) >= near.size})


def sweep(nodes: DataFrame, number: int, bits: int) -> DataFrame:
    """Compare neighbours in an order given by random projections.

    Sorting cuts vectors that are all alike into as many windows as they need.
    """

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["unit"].map(len)):
                planes = np.random.default_rng([number, size]).normal(size=(size // 8, bits + 1))
                side = _stack(group["unit"]) @ planes
                yield group.assign(cell=(side[:, :bits] > 0) @ (1 << np.arange(bits)), place=side[:, bits])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) >= 2 * WINDOW:
                yield from windows(held.iloc[:WINDOW])
                held = held.iloc[WINDOW // 2:]
        if held is not None:
            for start in range(0, len(held), WINDOW // 2):
                yield from windows(held.iloc[start:start + WINDOW])

    def windows(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, group in rows.groupby("space"):
            yield _near_pairs(group["node"].to_numpy(), _stack(group["unit"]))

    ordered = (nodes.select("node", "space", "unit")
               .mapInPandas(project, "node long, space string, unit binary, cell long, place double")
               .repartitionByRange(shuffle_partitions(nodes.sparkSession), "space", "cell", "place")
               .sortWithinPartitions("space", "cell", "place"))
    return ordered.mapInPandas(compare, NEAR_PAIR)


def nearest(pairs: DataFrame) -> DataFrame:
    """The best ``NEIGHBOURS`` pairs of every vector, and all that join groups."""
    once = pairs.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
    ranked = F.sort_array(F.collect_list(F.struct("cosine", "b", "joins")), False)
    return (once.groupBy("a").agg(ranked.alias("all"))
            .select("a", F.explode(F.array_union(F.slice("all", 1, NEIGHBOURS), F.filter("all", lambda e: e["joins"]))).alias("e"))
            .select("a", "e.b", "e.cosine", "e.joins"))


def refine(graph: DataFrame, nodes: DataFrame, changed: DataFrame | None = None) -> DataFrame:
    """One round of NN-descent: compare all that lies next to the same vector, or next to those in ``changed``."""
    around = nearest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", F.lit(False).alias("joins"))).unionByName(graph)
    if changed is not None:
        around = around.join(changed, "a", "left_semi")
    beside = around.select(F.col("a").alias("pivot"), F.col("b").alias("node")).distinct().join(
        nodes.select("node", "unit"), "node")
    tasks = shuffle_partitions(nodes.sparkSession) * 4

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pivot", ignore_index=True)
        ids, pivots = rows["node"].to_numpy(), rows["pivot"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], pivots[1:] != pivots[:-1]]))
        found = []
        for start, stop in zip(starts, [*starts[1:], len(ids)], strict=True):
            units = _stack(rows["unit"].iloc[start:stop])
            a, b = np.nonzero(np.triu(units @ units.T, 1) >= THRESHOLD)
            found.append((ids[start + a], ids[start + b], (units[a] * units[b]).sum(axis=1)))
        a, b, cosine = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": a, "b": b, "cosine": cosine}).drop_duplicates(["a", "b"])

    return (beside.withColumn("task", F.pmod(F.xxhash64("pivot"), F.lit(tasks)))
            .groupBy("task").applyInPandas(compare, PAIR))


def descend(graph: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refine the graph until few of its links are new; returns it with all links found."""
    links, changed = graph.where(F.col("cosine") >= THRESHOLD).drop("joins"), None
    while True:
        found = keep(refine(graph, nodes, changed), "refined")
        links = links.unionByName(found)
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
        better = keep(nearest(graph.unionByName(both.withColumn("joins", F.lit(False)))), "neighbours")
        new = keep(better.join(graph.select("a", "b"), ["a", "b"], "left_anti").select("a", "b"), "new-neighbours")
        graph = better
        if new.count() <= FEW_NEW * graph.where(F.col("cosine") >= THRESHOLD).count():
            return graph, links
        changed = new.select("a").union(new.select("b")).distinct()


def audit(nodes: DataFrame, roots: DataFrame) -> float:
    """Mean share of a vector's links that lie within its group, over the vectors of a sample that have links.

    The links are found by comparing the sample with all vectors.
    """
    grouped = keep(nodes.join(roots, "node", "left").select(
        "node", "space", "unit", F.coalesce("root", "node").alias("root")), "audited")
    for size in AUDITED:
        sample = grouped.orderBy(F.xxhash64("node")).limit(size).toPandas()
        asked = {space: (_stack(g["unit"]), g["root"].to_numpy(), g["node"].to_numpy())
                 for space, g in sample.groupby("space")}

        def compare(batches: Iterator[pd.DataFrame], asked: dict = asked) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for space, group in batch.groupby("space"):
                    units, root, node = asked.get(space, (np.zeros((0, 0)),) * 3)
                    others = _stack(group["unit"]).T
                    for start in range(0, len(units), WINDOW):
                        part = slice(start, start + WINDOW)
                        link = units[part] @ others >= THRESHOLD
                        link &= node[part, None] != group["node"].to_numpy()
                        within = link & (root[part, None] == group["root"].to_numpy())
                        some = link.any(axis=1)
                        yield pd.DataFrame({"node": node[part][some], "links": link.sum(axis=1)[some],
                                            "within": within.sum(axis=1)[some]})

        recall, linked = (grouped.mapInPandas(compare, "node long, links long, within long")
                          .groupBy("node").agg((F.sum("within") / F.sum("links")).alias("recall"))
                          .agg(F.avg("recall"), F.count("*")).first())
        if linked >= LEAST_LINKED or len(sample) < size:
            break
    return recall if linked else 1.0


def compare_all(nodes: DataFrame) -> DataFrame:
    """Links that join all groups, from comparing all vectors of a space with each other, block by block."""
    sizes = nodes.groupBy("space").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = nodes.join(sizes, "space").withColumn("own", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    blocks = placed.select("space", "node", "unit", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, units = rows["node"].to_numpy(), _stack(rows["unit"])
        a, b = spanning_links(units @ units.T >= THRESHOLD)
        return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": (units[a] * units[b]).sum(axis=1)})

    return (blocks.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .groupBy("space", "i", "j").applyInPandas(compare, PAIR))


def count_links(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``node`` and ``n``: exact number of vectors linked with each, itself included, within its group.

    Large groups are compared chunk by chunk; only counts leave a task.
    """
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    grouped = keep(nodes.join(members, "node"), "group-members")
    sizes = grouped.groupBy("root").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = grouped.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    others = F.sequence(F.lit(0), F.col("chunks") - 1)
    asks = placed.select("root", "node", "unit", "copies", F.col("own").alias("i"), F.explode(others).alias("j"),
                         F.lit(True).alias("asks"))
    listed = placed.select("root", "node", "unit", "copies", F.explode(others).alias("i"), F.col("own").alias("j"),
                           F.lit(False).alias("asks"))
    tasks = shuffle_partitions(nodes.sparkSession) * 4

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby(["root", "i", "j"]):
            asking, members = block[block["asks"]], block[~block["asks"]]
            if len(asking) and len(members):
                link = _stack(asking["unit"]) @ _stack(members["unit"]).T >= THRESHOLD
                found.append(pd.DataFrame({"node": asking["node"], "n": link @ members["copies"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"node": [], "n": []}).astype("int64")

    return (asks.unionByName(listed).withColumn("task", F.pmod(F.xxhash64("root", "i", "j"), F.lit(tasks)))
            .groupBy("task").applyInPandas(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks that vector.  Vectors without a label, and vectors that are
    null, zero or not finite in every component, have no links.  Equal vectors
    are compared once and counted as often as they occur.
    """
    units = keep(unit_vectors(vectors), "unit-vectors")
    nodes = keep(units.groupBy("space", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    spaces = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, int(spaces / WINDOW).bit_length())

    pairs, done, goal = None, 0, SWEEPS
    for _ in range(AUDITS + 1):
        for number in range(done, goal):
            found = sweep(nodes, number, bits)
            pairs = found if pairs is None else pairs.unionByName(found)
        graph, links = descend(keep(nearest(pairs), "neighbours"), nodes)
        roots = components(links.select("a", "b"))
        if audit(nodes, roots) >= RECALL:
            break
        pairs, done, goal = graph, goal, goal + MORE_SWEEPS
    else:
        roots = components(compare_all(nodes).select("a", "b"))

    counts = count_links(nodes, roots)
    described = keep(nodes.join(roots, "node", "left").join(counts, "node", "left").select(
        "space", "unit", F.coalesce("n", "copies").alias("n"), F.coalesce("root", "node").alias("component_id")), "described")
    known = units.join(described, ["space", "unit"]).select("vec_id", "n", "component_id").dropDuplicates(["vec_id"])
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
