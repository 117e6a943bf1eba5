"""Topic peeling: repeatedly re-rank, pick the locally top pages, and remove them.

A page ``u`` *beats* ``v`` when its tie key (rank + 1e-11, rounded half up to
nine decimals) is larger, or the keys are equal and ``u`` sorts first.  A page
is *top* when no other live page that links to it beats it; a page without
live in-links is trivially top.  Each round runs a few rank steps on the live
pages, emits the top pages under the round number and removes them; links to
removed pages become lost rank, and out-degrees never change.

The best in-neighbour is an arg-max per target, computed as the minimum of a
``(-key, name)`` struct; its partial aggregation runs map-side, so a hub target
never gathers its in-links in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ranking import DAMPING, beats, contender
from linkrank.operators.rank import RankGraph, state_links, state_ranks
from linkrank.session import cut_lineage

DEFAULT_ROUNDS = 10
DEFAULT_STEPS_PER_ROUND = 2


def in_neighbour_ranks(state: DataFrame) -> DataFrame:
    """``(page, neighbour, neighbour_rank)``: each distinct page linking to a page, and its rank.

    Names that are not pages never appear; a self-link gives ``neighbour = page``.
    """
    pairs = state.select(
        F.col("page").alias("neighbour"), F.col("rank").alias("neighbour_rank"),
        F.explode(F.array_distinct("links")).alias("page"),
    )
    pages = state.select(F.col("page").alias("__page"))
    return (
        pairs.join(pages, pairs["page"] == pages["__page"], "left_semi")
        .select("page", "neighbour", "neighbour_rank")
    )


def best_in_neighbour(neighbours: DataFrame) -> DataFrame:
    """Per page, the in-neighbour that beats all its other in-neighbours."""
    best = neighbours.groupBy("page").agg(
        F.min(F.struct(
            contender(F.col("neighbour_rank"), F.col("neighbour")).alias("c"),
            F.col("neighbour_rank").alias("rank"),
        )).alias("best")
    )
    return best.select(
        "page", F.col("best.c.name").alias("neighbour"), F.col("best.rank").alias("neighbour_rank")
    )


def _flag_top(ranks: DataFrame, contenders: DataFrame) -> DataFrame:
    """Add ``top`` to ``ranks`` from ``(page, neighbour, neighbour_rank)`` contenders (u != v)."""
    best = best_in_neighbour(contenders)
    joined = ranks.join(best, "page", "left")
    beaten = beats(F.col("neighbour_rank"), F.col("neighbour"), F.col("rank"), F.col("page"))
    return joined.select(
        *[c for c in ranks.columns],
        (F.col("neighbour").isNull() | ~beaten).alias("top"),
    )


def select_top_pages(state: DataFrame) -> DataFrame:
    """``(page, rank)`` of the pages that no other in-neighbour beats, ranks unchanged."""
    contenders = in_neighbour_ranks(state).where(F.col("page") != F.col("neighbour"))
    flagged = _flag_top(state.select("page", "rank"), contenders)
    return flagged.where("top").select("page", "rank")


def remove_top_pages(state: DataFrame, top: DataFrame) -> DataFrame:
    """Pages of ``state`` that are not in ``top``, unchanged (an anti join)."""
    return state.join(top.select("page"), "page", "left_anti")


def peel_topics(ranks: DataFrame, links: DataFrame, rounds: int = DEFAULT_ROUNDS,
                steps: int = DEFAULT_STEPS_PER_ROUND, damping: float = DAMPING,
                first_round: int = 0, last_round: int | None = None,
                on_round=None) -> DataFrame:
    """Peel leaders for rounds ``first_round`` … ``last_round`` (default: ``rounds`` rounds).

    ``ranks`` is ``(page, rank, out_degree)`` of the live pages and ``links``
    the ``(src, dst)`` entries of their lists.  Returns ``(round, page, rank)``
    leader rows.  ``on_round(round, survivors)`` is called after each round
    with the surviving ``(page, rank, out_degree)`` rows, for saving state.

    Each round checkpoints its ranks, which the search for top pages reads
    several times, and then the top flags, from which leaders and survivors are
    both read.  The only value the driver sees per round is whether any page
    survives.
    """
    if last_round is None:
        last_round = first_round + rounds - 1
    if last_round < first_round:
        raise ValueError("no round to run")
    graph = RankGraph.build(ranks, links, damping)
    live = graph.ranks
    leaders = []
    try:
        for rnd in range(first_round, last_round + 1):
            live = graph.run(live, steps, checkpoint_every=steps + 1)
            flagged = cut_lineage(_flag_top(live, graph.in_neighbour_contenders(live)))
            leaders.append(flagged.where("top").select(F.lit(rnd).alias("round"), "page", "rank"))
            live = flagged.where(~F.col("top")).select("page", "rank", "out_degree")
            if on_round is not None:
                on_round(rnd, live)
            if live.isEmpty():
                break
    finally:
        graph.close()
    result = leaders[0]
    for part in leaders[1:]:
        result = result.unionByName(part)
    return result


def peel_state(state: DataFrame, **kwargs) -> DataFrame:
    """:func:`peel_topics` on a ``(page, rank, links)`` state."""
    return peel_topics(state_ranks(state), state_links(state), **kwargs)
