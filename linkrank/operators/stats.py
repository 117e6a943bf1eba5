"""Scaled share of a table's rows that meet a predicate.

``estimate = scale * hits / total``: with the quarter-circle predicate
``x*x + y*y <= 1`` and ``scale = 4`` over uniform points this estimates pi.  A
null predicate counts as a miss; an empty input gives a null estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inside_unit_circle(x: Column, y: Column) -> Column:
    """Hit test of the pi estimate; a null coordinate is a miss."""
    return F.coalesce(x * x + y * y <= F.lit(1.0), F.lit(False))


def hit_ratio(df: DataFrame, predicate: Column, scale: float = 1.0, *group_by) -> DataFrame:
    """``hits, total, estimate`` over ``df`` (per group when ``group_by`` is given).

    One aggregation with map-side partial counts: only per-partition counters
    cross the network.
    """
    hit = F.coalesce(predicate, F.lit(False))
    aggs = [
        F.count_if(hit).cast("long").alias("hits"),
        F.count(F.lit(1)).cast("long").alias("total"),
    ]
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    estimate = F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("total").cast("double"))
    return grouped.withColumn("estimate", estimate.cast("double"))
