"""Ranks seen from single pages: how much each page matters to a reader who always starts from the same one.

For a start ``s``, ``rank(v) = (1 - d) * [v is s] + d * sum(rank(u) * weight(u, v))``.

All starts are worked on at once, from the side of the ranked page.  Each page
``v`` begins with a *residual* of 1, and a residual at ``u`` is pushed back along
the links into ``u``: a share ``1 - d`` stays as the rank that ``v`` has from
``u``, and the rest moves on, by weight.  What the pages reachable from ``s``
still hold for ``v`` adds to its rank no more than the largest of these
residuals, since the ranks from one start never sum to more than 1.  So
residuals below the tolerance stay where they are, and the work grows with the
number of pages, not of pairs.

A pass stores only what it moves.  It looks only at pairs that the pass before
has sent something to, since no other pair can have come above the tolerance.
The ranked pages do not depend on each other: a large graph's are worked on in
a few groups, and what a group has stored is deleted before the next begins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ranking import DAMPING
from linkrank.session import delete_dir, fresh_dir, make_dir

#: Ranked pages are split into groups of this size, but into ``MOST_GROUPS`` at most.
GROUP_PAGES, MOST_GROUPS = 10_000, 8
#: Rows of two or three numbers that every task can hold.
BROADCAST_ROWS = 500_000


def personal_ranks(nodes: DataFrame, links: DataFrame, tolerance: float, damping: float = DAMPING, least: float = 0.0) -> DataFrame:
    """``(start, node, rank)`` of all pairs that hold rank; each exceeds the exact value, or falls short of it, by ``tolerance / 2`` at most.

    ``nodes`` has one row ``node`` per page.  ``links`` has one row ``(src, dst,
    weight)`` per linked pair, where the weights of one ``src`` sum to 1 at most.
    Pairs whose rank is below ``least`` are left out.
    """
    found = make_dir(nodes.sparkSession, fresh_dir(nodes.sparkSession, "personal-ranks"))
    groups = min(MOST_GROUPS, max(1, math.ceil(nodes.count() / GROUP_PAGES)))
    for group in range(groups):
        _rank_group(nodes.where(F.pmod(F.xxhash64("node"), F.lit(groups)) == group), links, tolerance, damping, least, found)
    return nodes.sparkSession.read.schema("start LONG, node LONG, rank DOUBLE").parquet(found)


def _rank_group(nodes: DataFrame, links: DataFrame, tolerance: float, damping: float, least: float, found: str) -> None:
    """Add the ranks of ``nodes`` from all starts to the table ``found``."""
    spark, scratch = nodes.sparkSession, fresh_dir(nodes.sparkSession, "residuals")
    pair = ["node", "start"]

    def read(*folders: str) -> DataFrame:
        return spark.read.schema("node LONG, start LONG, residual DOUBLE").parquet(*folders)

    def store(rows: DataFrame, folders: list[str], name: str) -> tuple[DataFrame, int]:
        folders.append(f"{scratch}/{name}-{len(folders)}")
        rows.write.parquet(folders[-1])
        stored = read(folders[-1])
        size = stored.count()
        return (F.broadcast(stored) if size <= BROADCAST_ROWS else stored), size

    moved, pushed = [], []
    residuals, _ = store(nodes.select("node", F.col("node").alias("start"), F.lit(1.0).alias("residual")), moved, "moved")
    while True:
        pushes, size = store(residuals.where(F.col("residual") >= tolerance), pushed, "pushed")
        if not size:
            break
        sent = links.join(pushes.withColumnRenamed("start", "dst"), "dst").select(
            "node", F.col("src").alias("start"), (damping * F.col("residual") * F.col("weight")).alias("residual"))
        taken = pushes.select(*pair, (-F.col("residual")).alias("residual"))
        latest, _ = store(_sums(sent.unionByName(taken)), moved, "moved")
        residuals = _sums(latest.unionByName(read(*moved[:-1]).join(latest.select(*pair), pair, "left_semi")))
    # A page holds rank from whatever it was pushed to.
    ranks = _sums(read(*pushed)).select("start", "node", ((1 - damping) * F.col("residual") + tolerance / 2).alias("rank"))
    ranks.where(F.col("rank") >= least).write.mode("append").parquet(found)
    delete_dir(spark, scratch)


def _sums(residuals: DataFrame) -> DataFrame:
    return residuals.groupBy("node", "start").agg(F.sum("residual").alias("residual"))
