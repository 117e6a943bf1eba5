"""Connected components of an edge table, by alternating star operations.

One round links every node's larger neighbours, and then its smaller ones, to
the smallest node next to it.  Components shrink to stars around their smallest
node in a number of rounds that grows with the logarithm of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import keep


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has the long columns ``a`` and ``b``, in either order; loops and
    repeats are allowed.
    """
    stars = keep(edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .distinct(), "edges")
    while True:
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("at"), F.least("hi", "m").alias("m"))
        large = stars.join(least, stars["lo"] == least["at"]).select("hi", F.col("m").alias("lo")).distinct()
        large = keep(large, "large-stars")
        least = large.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "at")
        small = large.join(least, large["hi"] == least["at"]).select(F.explode(F.array(
            F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
            F.struct("hi", F.col("m").alias("lo")))).alias("e")).select("e.hi", "e.lo")
        stars = keep(small.where("hi != lo").distinct(), "small-stars")
        if _all_stars(stars):
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none of these has one itself."""
    ends = edges.select("hi", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("hi"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    sums = ends.groupBy("hi").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 or (up > 0 and down > 0)").isEmpty()
