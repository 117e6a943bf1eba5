"""How densely the neighbours of a node are linked: triangles and core layers.

``pairs`` are rows ``(a, b)``, one for each two nodes that are neighbours, in either order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import cut_lineage


def neighbour_pairs(links: DataFrame) -> DataFrame:
    """One row ``(a, b)`` with ``a < b`` for each two different nodes with a link in any direction."""
    return links.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    """``(node, neighbour)`` in both orders, from one scan of the pairs."""
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
                                         F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")))))


def triangles(pairs: DataFrame) -> DataFrame:
    """``(node, neighbours, triangles)`` of every node with a neighbour.

    Each pair is directed from the node with fewer neighbours to the one with
    more.  No node then has more than ``sqrt(2 * pairs)`` outgoing pairs, hubs
    included, and only two outgoing pairs of one node are checked for a third
    that closes the triangle.
    """
    degrees = cut_lineage(both_ways(pairs).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")))
    size = [degrees.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"size_{end}")) for end in "ab"]
    upwards = F.col("size_a") < F.col("size_b")
    directed = cut_lineage(pairs.join(size[0], "a").join(size[1], "b").select(
        F.when(upwards, F.struct("a", "b", "size_b")).otherwise(
            F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("size_a").alias("size_b"))).alias("pair")).select("pair.*"))
    first = directed.select("a", "b", "size_b")
    second = directed.select("a", F.col("b").alias("c"), F.col("size_b").alias("size_c"))
    closing = directed.select(F.col("a").alias("b"), F.col("b").alias("c"))
    closed = first.join(second, "a").where("size_b < size_c").select("a", "b", "c").join(closing, ["b", "c"])
    counts = closed.select(F.explode(F.array("a", "b", "c")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "node", "left").select("node", "neighbours", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def core_layers(pairs: DataFrame) -> DataFrame:
    """``(node, layer)``: the largest ``k`` so that a node is in a group where each has ``k`` neighbours in the group.

    Every node starts with its number of neighbours.  Then it takes, again and
    again, the largest ``k`` for which ``k`` neighbours have a value of at least
    ``k``, until nothing changes; the values are then the layers.  Neighbours are
    counted by value before they meet, so a hub's neighbours never stand in one
    row or one task.
    """
    around = cut_lineage(both_ways(pairs).repartition("neighbour"))
    layers = cut_lineage(around.groupBy("node").agg(F.count(F.lit(1)).alias("layer")).withColumn("changed", F.lit(True)))
    downwards = Window.partitionBy("node").orderBy(F.col("value").desc())
    while not layers.where("changed").isEmpty():
        values = around.join(layers.select(F.col("node").alias("neighbour"), F.col("layer").alias("value")), "neighbour")
        counts = values.groupBy("node", "value").agg(F.count(F.lit(1)).alias("n"))
        reaching = F.least("value", F.sum("n").over(downwards))
        largest = counts.select("node", reaching.alias("k")).groupBy("node").agg(F.max("k").alias("k"))
        layers = cut_lineage(layers.join(largest, "node").select(
            "node", F.least("layer", "k").alias("layer"), (F.col("k") < F.col("layer")).alias("changed")))
    return layers.select("node", F.col("layer").cast("int").alias("layer"))
