"""Jobs that turn the topic leaders of a wiki dump into topics: their members and their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ranking import contender, tie_key
from linkrank.operators.chains import follow_pointers
from linkrank.operators.topics import peel_topics
from linkrank.plans.wiki import DumpGraph
from linkrank.session import cut_lineage


def _leaders_and_links(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Leader rows ``(round, page, rank)``, and the distinct links ``(src, dst)`` between pages."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        leaders = cut_lineage(peel_topics(graph.ranks0, graph.edges))
        pages = graph.vertices().withColumnRenamed("page", "dst")
        links = cut_lineage(graph.edges.where("src != dst").distinct().join(pages, "dst", "left_semi").select("src", "dst"))
    finally:
        graph.close()
    return leaders, links


def nearest_leaders(leaders: DataFrame, links: DataFrame) -> DataFrame:
    """``(page, leader, distance)`` of every page that links lead to from a leader.

    ``leaders`` is ``(page, rank)``.  Labels spread one link further per pass, and
    a page takes the best label that reaches it first: the leader with the
    larger tie key, then the one whose name sorts first.
    """
    reached = cut_lineage(leaders.select("page", contender(F.col("rank"), F.col("page")).alias("leader"),
                                         F.lit(0).alias("distance")))
    parts, newest = [reached], reached
    while not newest.isEmpty():
        offered = newest.join(links, newest["page"] == links["src"]).groupBy(F.col("dst").alias("page")).agg(
            F.min("leader").alias("leader"))
        newest = cut_lineage(offered.join(reached.select("page"), "page", "left_anti")
                             .withColumn("distance", F.lit(len(parts))))
        parts.append(newest)
        reached = reached.unionByName(newest)
    return reached.select("page", F.col("leader.name").alias("leader"), "distance")


def topic_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page that is never a leader, with the leader nearest to it along links."""
    leaders, links = _leaders_and_links(spark, base_dir)
    return nearest_leaders(leaders, links).where("distance > 0")


def dump_to_topic_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic leaders as a tree: each below the leader of the latest earlier round that links to it.

    Ties between leaders of one round go to the larger tie key, then to the
    name that sorts first.
    """
    leaders, links = _leaders_and_links(spark, base_dir)
    above = leaders.select(F.col("page").alias("src"), F.col("round").alias("src_round"),
                           (-tie_key(F.col("rank"))).alias("neg_key"))
    below = leaders.select(F.col("page").alias("dst"), F.col("round").alias("dst_round"))
    latest = F.min(F.struct((-F.col("src_round")).alias("neg_round"), "neg_key", "src"))["src"]
    parents = cut_lineage(links.join(above, "src").join(below, "dst").where("src_round < dst_round")
                          .groupBy(F.col("dst").alias("page")).agg(latest.alias("parent")))
    roots = follow_pointers(parents.select(F.col("page").alias("node"), F.col("parent").alias("next")))
    return (leaders.join(parents, "page", "left").join(roots.withColumnRenamed("node", "page"), "page", "left")
            .select("page", "round", "parent", F.coalesce("end", "page").alias("root"),
                    F.coalesce("hops", F.lit(0)).cast("int").alias("depth")))
