"""Positions in a total order, and the ends of chains of pointers, without any per-key gathering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import cut_lineage

#: ``monotonically_increasing_id`` holds the row's place in its partition in this many low bits.
_ROW_BITS = 33


def with_positions(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``, each row's gapless 0-based place in ``order``.

    A range-partitioned sort deals even a key with very many rows to several
    tasks, as long as the whole order tells its rows apart.  Only one count per
    partition is summed up and broadcast.
    """
    row = cut_lineage(df.orderBy(*order).withColumn("__row", F.monotonically_increasing_id()))
    row = row.withColumn("__part", F.shiftright("__row", _ROW_BITS))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = row.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    place = F.col("__row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return row.join(F.broadcast(offsets), "__part").select(*df.columns, (F.col("__offset") + place).alias("position"))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """``(node, end, hops)``: where each node's chain of pointers ends, and after how many.

    ``pointers`` has one row ``(node, next)`` per node.  A chain ends at the
    first name that is no node.  If it never ends, ``end`` and ``hops`` are null.
    Each pass doubles the pointers followed, so passes grow with the logarithm
    of the longest chain; once more were followed than there are nodes, only
    loops still move.
    """
    chains = cut_lineage(pointers.select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")))
    total, followed = chains.count(), 1
    while True:
        ahead = chains.select(F.col("node").alias("end"), F.col("end").alias("beyond"), F.col("hops").alias("more"))
        moves = F.col("beyond").isNotNull()
        jumped = cut_lineage(chains.join(ahead, "end", "left").select(
            "node", F.coalesce("beyond", "end").alias("end"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), moves.alias("moving"),
        ))
        if followed >= total or jumped.where("moving").isEmpty():
            ended = ~F.col("moving")
            return jumped.select("node", F.when(ended, F.col("end")).alias("end"), F.when(ended, F.col("hops")).alias("hops"))
        chains, followed = jumped.drop("moving"), 2 * followed
