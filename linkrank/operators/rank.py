"""Damped PageRank over any edge table, with string or integer page keys.

The update, applied to all pages together, is the unnormalised form of Brin
and Page (1998)::

    rank'(v) = (1 - d) + d * sum(rank(u) / out(u) for each link u -> v)

``out(u)`` counts every entry of ``u``'s link list: repeats, self-links and
links to names that are not pages ("red links").  Rank sent along a red link,
or held by a page without links, is lost rather than redistributed.

Single-step operators (:func:`rank_shares`, :func:`sum_inbound_shares`,
:func:`pagerank_step`) work on the public *state* shape
``(page, rank, links)``.  Iterative work goes through :class:`RankGraph`,
which splits the state once into

* ``ranks``: narrow ``(page, rank, out_degree)`` rows, one per live page, and
* ``edges``: distinct ``(src, dst, n, pseudo)`` rows, red links already
  removed, hash-partitioned and sorted on ``src`` and cached once.

A step joins the ranks to the cached edges on the source without moving the
edges, then sums the shares per target: the shuffles of a step carry only
ranks and partially aggregated sums, whose map-side phase also collapses hub
targets.  Every page also carries one *pseudo* self-edge of weight zero; it
brings the page's own row through the same join, so a page without in-links
keeps its row and removed pages vanish.  The plan grows linearly with the step
count and is cut by reliable checkpoints every few steps.

Skew: a source page may own a large share of all edges.  Sources whose
out-degree exceeds ``|E| / P`` (``P`` = shuffle partitions) are *hot*; their
edges are kept apart, spread evenly over all partitions by ``(src, dst)``, and
joined with a broadcast of the hot sources' ranks.  There are at most ``P`` hot
sources, so that broadcast has a proven size bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.ranking import DAMPING, damped
from linkrank.session import cut_lineage, shuffle_partitions

# Lower bound on edges per salt bucket: below this a hot source is not worth splitting.
MIN_CHUNK = 10_000
# Cutting lineage every two steps keeps adaptive re-planning cheap (the plan
# stays shallow) and bounds the work redone after an executor loss.
DEFAULT_CHECKPOINT_EVERY = 2
# Steps between two leaps of a ranking that runs until it is stable.
LEAP_EVERY = 6


# ---------------------------------------------------------------------------
# Single-step operators on the state shape (page, rank, links)
# ---------------------------------------------------------------------------

def rank_shares(state: DataFrame) -> DataFrame:
    """One ``(src, dst, out_degree, share)`` row per link entry; share = rank / out_degree.

    Pages with an empty list emit nothing; repeats and red links are kept.
    """
    exploded = state.select(
        F.col("page").alias("src"),
        F.col("rank"),
        F.size("links").cast("int").alias("out_degree"),
        F.explode("links").alias("dst"),
    )
    return exploded.select(
        "src", "dst", "out_degree", (F.col("rank") / F.col("out_degree")).alias("share")
    )


def drop_red_links(df: DataFrame, state: DataFrame, target: str = "dst") -> DataFrame:
    """Keep rows whose ``target`` column names a page of ``state`` (a left semi join)."""
    pages = state.select(F.col("page").alias("__page"))
    return df.join(pages, df[target] == pages["__page"], "left_semi")


def sum_inbound_shares(shares: DataFrame) -> DataFrame:
    """Total share reaching each target: ``(page, inbound)``."""
    return shares.groupBy(F.col("dst").alias("page")).agg(F.sum("share").alias("inbound"))


def pagerank_step(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One damped update of ``(page, rank, links)``; every page and its links are kept.

    Shares are summed per target first (map-side partial sums, so a target
    linked from everywhere never gathers its shares in one task); the left
    join from the pages then drops the sums of red links.
    """
    inbound = sum_inbound_shares(rank_shares(state))
    return (
        state.join(inbound, "page", "left")
        .select("page", damped(F.col("inbound"), damping).alias("rank"), "links")
    )


def order_by_rank(ranking: DataFrame, ascending: bool = True, key: str = "page") -> DataFrame:
    """Pages sorted by rank (ascending by default, so the best page is last), ties by key."""
    rank = F.col("rank").asc() if ascending else F.col("rank").desc()
    return ranking.select(key, "rank").orderBy(rank, F.col(key).asc())


# ---------------------------------------------------------------------------
# Iterative engine
# ---------------------------------------------------------------------------

@dataclass
class RankGraph:
    """A graph prepared for repeated rank steps (see the module docstring)."""

    ranks: DataFrame
    edges: DataFrame
    hot_edges: DataFrame | None
    hot_pages: DataFrame | None
    damping: float = DAMPING

    @classmethod
    def build(cls, ranks: DataFrame, links: DataFrame, damping: float = DAMPING) -> "RankGraph":
        """Prepare ``links`` for ranking: ``src, dst`` rows, one per link entry.

        Links that are already counted have one row per pair and its number of
        entries in ``n``.

        ``ranks`` holds one ``(page, rank, out_degree)`` row per page, where
        ``out_degree`` counts every entry of the page's list.  Edges whose
        target is not a page are dropped here, once.  The initial ranks and
        the partitioned edges are cached (recomputable from lineage if an
        executor is lost); call :meth:`close` when done.
        """
        spark = ranks.sparkSession
        partitions = shuffle_partitions(spark)
        ranks = ranks.persist()
        total, largest = ranks.agg(F.sum("out_degree"), F.max("out_degree")).first()
        total, largest = total or 0, largest or 0
        chunk = max(MIN_CHUNK, math.ceil(total / partitions))
        # At most total / chunk <= partitions pages can be hot, so their names
        # are collected and shipped to every task as a small local table.
        hot_names = (
            [r[0] for r in ranks.where(F.col("out_degree") > chunk).select("page").collect()]
            if largest > chunk else []
        )
        page_type = ranks.schema["page"].dataType
        hot = spark.createDataFrame([(p,) for p in hot_names],
                                    T.StructType([T.StructField("src", page_type)]))

        pages = ranks.select(F.col("page").alias("dst"))
        entries = F.sum("n") if "n" in links.columns else F.count(F.lit(1))
        # An inner join with the unique pages: unlike a semi join, it is not
        # pushed below the count, so only distinct pairs are joined.
        pairs = links.groupBy("src", "dst").agg(entries.cast("double").alias("n")).join(pages, "dst")
        own = ranks.select(
            F.col("page").alias("src"), F.col("page").alias("dst"), F.lit(0.0).alias("n"),
            F.lit(True).alias("pseudo"),
        )
        cold = pairs.join(F.broadcast(hot), "src", "left_anti") if hot_names else pairs
        edges = (
            cold.select("src", "dst", "n", F.lit(False).alias("pseudo")).unionByName(own)
            .repartition(partitions, "src").sortWithinPartitions("src").persist()
        )
        hot_edges = hot_pages = None
        if hot_names:
            hot_edges = (
                pairs.join(F.broadcast(hot), "src", "left_semi")
                .withColumn("pseudo", F.lit(False))
                .repartition(partitions, "src", "dst").persist()
            )
            hot_pages = hot
        return cls(ranks=ranks, edges=edges, hot_edges=hot_edges, hot_pages=hot_pages,
                   damping=damping)

    def close(self) -> None:
        """Release the cached initial ranks and edges."""
        self.edges.unpersist()
        if self.hot_edges is not None:
            self.hot_edges.unpersist()
        self.ranks.unpersist()

    def _reach(self, ranks: DataFrame) -> DataFrame:
        """Every live edge (and pseudo edge) with its source's rank and out-degree.

        Cold edges meet the ranks in a co-partitioned join on the source; edges
        of hot sources meet a broadcast of the hot sources' ranks, which has at
        most ``P`` rows.
        """
        src_ranks = ranks.select(F.col("page").alias("src"), "rank", "out_degree")
        # A merge join keeps the cached edges where they are: the ranks arrive
        # hash-partitioned on the page from the previous step's aggregation.
        reached = self.edges.hint("merge").join(src_ranks, "src")
        if self.hot_edges is not None:
            hot_ranks = src_ranks.join(F.broadcast(self.hot_pages), "src", "left_semi")
            reached = reached.unionByName(self.hot_edges.join(F.broadcast(hot_ranks), "src"))
        return reached

    def step(self, ranks: DataFrame, keep_previous: bool = False) -> DataFrame:
        """One damped update of the live pages in ``ranks``.

        With ``keep_previous`` the result also carries each page's rank before
        the step (``previous``), brought along by the page's pseudo edge.
        """
        pseudo = F.col("pseudo")
        sent = self._reach(ranks).select(
            F.col("dst").alias("page"),
            F.when(pseudo, F.lit(0.0))
            .otherwise(F.col("n") * F.try_divide(F.col("rank"), F.col("out_degree")))
            .alias("amount"),
            F.when(pseudo, F.col("out_degree")).alias("own_degree"),
            F.when(pseudo, F.col("rank")).alias("own_rank"),
        )
        aggs = [F.sum("amount").alias("inbound"), F.max("own_degree").alias("out_degree")]
        if keep_previous:
            aggs.append(F.max("own_rank").alias("previous"))
        totals = sent.groupBy("page").agg(*aggs)
        return totals.where(F.col("out_degree").isNotNull()).select(
            "page", damped(F.col("inbound"), self.damping).alias("rank"), "out_degree",
            *(["previous"] if keep_previous else []),
        )

    def run(self, ranks: DataFrame, steps: int,
            checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY) -> DataFrame:
        """``steps`` updates from ``ranks``, cutting lineage every ``checkpoint_every`` steps and at the end."""
        for i in range(1, steps + 1):
            ranks = self.step(ranks)
            if i % checkpoint_every == 0 or i == steps:
                ranks = cut_lineage(ranks)
        return ranks

    def in_neighbour_contenders(self, ranks: DataFrame) -> DataFrame:
        """``(page, neighbour, neighbour_rank)`` for each distinct link u -> v from a live u, u != v.

        Targets that are no longer live still appear; callers join the result
        to the live pages.
        """
        return (
            self._reach(ranks)
            .where(~F.col("pseudo") & (F.col("src") != F.col("dst")))
            .select(F.col("dst").alias("page"), F.col("src").alias("neighbour"),
                    F.col("rank").alias("neighbour_rank"))
        )


def pagerank(ranks: DataFrame, links: DataFrame, steps: int = 10, damping: float = DAMPING,
             checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY) -> DataFrame:
    """Run ``steps`` damped updates from ``ranks`` (``page, rank, out_degree``) over ``links``.

    Returns ``(page, rank, out_degree)``, one row per page of ``ranks``.
    """
    graph = RankGraph.build(ranks, links, damping)
    try:
        return graph.run(graph.ranks, steps, checkpoint_every)
    finally:
        graph.close()


def pagerank_of_names(ranks: DataFrame, links: DataFrame, steps: int = 10, damping: float = DAMPING,
                      checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY) -> DataFrame:
    """:func:`pagerank` for large graphs whose pages are names, each in one row of ``ranks``; returns ``(page, rank)``.

    The pages are numbered first, so that the names are joined and shuffled once
    before the steps and once after them, and every step handles numbers only.
    """
    numbered = cut_lineage(ranks.withColumn("number", F.monotonically_increasing_id()))
    for end in ("src", "dst"):
        # Links to names that are not pages drop out here; out_degree still counts them.
        links = links.join(numbered.select(F.col("page").alias(end), F.col("number").alias(f"{end}_number")), end)
    links = links.drop("src", "dst").withColumnsRenamed({"src_number": "src", "dst_number": "dst"})
    ranked = pagerank(numbered.select(F.col("number").alias("page"), "rank", "out_degree"), links, steps, damping, checkpoint_every)
    return numbered.select("page", "number").join(ranked.select(F.col("page").alias("number"), "rank"), "number").select("page", "rank")


def state_ranks(state: DataFrame) -> DataFrame:
    """Narrow ``(page, rank, out_degree)`` rows of a state frame."""
    return state.select("page", "rank", F.size("links").cast("long").alias("out_degree"))


def state_links(state: DataFrame) -> DataFrame:
    """``(src, dst)`` rows, one per entry of every page's list."""
    return state.select(F.col("page").alias("src"), F.explode("links").alias("dst"))


def pagerank_state(state: DataFrame, steps: int = 10, damping: float = DAMPING,
                   checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY) -> DataFrame:
    """Rank a ``(page, rank, links)`` state for ``steps`` steps; returns ``(page, rank)``."""
    ranks = state_ranks(state)
    if steps <= 0:
        return ranks.select("page", "rank")
    return pagerank(ranks, state_links(state), steps, damping, checkpoint_every).select("page", "rank")


def pagerank_until_stable(ranks: DataFrame, links: DataFrame, tolerance: float = 1e-10,
                          max_steps: int = 500, damping: float = DAMPING,
                          checkpoint_every: int = 1) -> tuple[DataFrame, int]:
    """Step until no page's rank moves by more than ``tolerance``; returns (ranks, steps).

    Each step's result carries the previous rank, so the change test is one
    distributed ``max(abs(rank - previous))`` over the cached step; only that
    number and the total change reach the driver.  Lineage is cut every
    ``checkpoint_every`` steps.

    After a few steps all changes shrink by nearly the same factor ``f`` per step,
    so what is left of them adds up to ``f / (1 - f)`` times the last one.  Every
    ``LEAP_EVERY`` steps the ranks leap ahead by that much.  The steps after it
    correct them, so a leap changes how many steps are needed, not where they end.
    If changes have not shrunk from one leap to the next, there are no more leaps.
    """
    graph = RankGraph.build(ranks, links, damping)
    current = graph.ranks
    cached = []
    steps = 0
    total = at_leap = math.inf
    try:
        while steps < max_steps:
            nxt = graph.step(current, keep_previous=True)
            steps += 1
            nxt = cut_lineage(nxt) if steps % checkpoint_every == 0 else nxt.persist()
            change = F.col("rank") - F.col("previous")
            delta, moved = nxt.agg(F.max(F.abs(change)), F.sum(F.abs(change))).first()
            for old in cached:
                old.unpersist()
            cached = [nxt]
            current = nxt.drop("previous")
            if delta is None or delta <= tolerance:
                break
            factor, total = moved / total, moved
            if steps % LEAP_EVERY == 0 and steps < max_steps and delta < at_leap:
                at_leap = delta
                if factor < damping:
                    current = nxt.select("page", (F.col("rank") + factor / (1 - factor) * change).alias("rank"), "out_degree")
            elif steps % LEAP_EVERY == 0:
                at_leap = 0.0
        result = cut_lineage(current)
    finally:
        for old in cached:
            old.unpersist()
        graph.close()
    return result, steps
