"""Approximate aggregates with bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register array per partition, merged in the final aggregation;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), returning
  actual input values within a rank error of ``1 / accuracy``;
* heavy hitters: a Misra-Gries frequent-items pass (``freqItems``) with at most
  ``1 / support`` counters per partition yields a bounded candidate list;
  a second pass counts only those candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import cut_lineage


def approx_distinct(df: DataFrame, cols: list[str], name: str, rsd: float = 0.01) -> DataFrame:
    """One-row estimate of the number of distinct values of ``cols``."""
    value = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
    return df.agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def quantiles(df: DataFrame, col: str, qs, accuracy: int = 10_000) -> DataFrame:
    """``(q, <col>)`` rows, one per requested quantile; each value is the input value of the nearest rank.

    A percentile is rounded up to the next rank, so half a rank is taken off first.
    """
    qs = [float(q) for q in qs]
    half = 0.5 / max(df.agg(F.count(col)).first()[0], 1)
    values = df.agg(F.percentile_approx(col, [max(q - half, 0.0) for q in qs], accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", col)).select(
        F.array(*[F.lit(q) for q in qs])[F.col("i")].alias("q"), F.col(col)
    )


def heavy_hitters(df: DataFrame, col: str, support: float, k: int | None = None,
                  include_equal: bool = False) -> DataFrame:
    """Values of ``col`` whose share of the rows exceeds ``support``, with exact counts.

    Returns ``(item, count, share)`` sorted by count descending (at most ``k``
    rows when ``k`` is given).  The candidate list holds at most
    ``2 / support`` values, so it is small enough to ship to every task.
    """
    data = df.select(F.col(col).alias("item")).where(F.col("item").isNotNull()).persist()
    try:
        found = data.stat.freqItems(["item"], support / 2).first()[0]
        candidates = [c for c in found if c is not None]
        total = data.count()
        counted = (
            data.where(F.col("item").isin(candidates))
            .groupBy("item").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("share", F.col("count") / F.lit(float(max(total, 1))))
        )
        threshold = F.col("share") >= support if include_equal else F.col("share") > support
        result = counted.where(threshold).orderBy(F.col("count").desc(), F.col("item").asc())
        if k is not None:
            result = result.limit(k)
        return cut_lineage(result)
    finally:
        data.unpersist()
