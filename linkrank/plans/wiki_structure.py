"""Jobs that describe the shape of a wiki dump's link graph: reach, regions, clusters and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import density as D
from linkrank.operators import reach as RE
from linkrank.operators.chains import with_positions
from linkrank.operators.personal import personal_ranks
from linkrank.operators.topics import peel_topics
from linkrank.plans.wiki import DumpGraph
from linkrank.session import cut_lineage

#: Pages below this rank do not matter to a reader, and ranks are this exact.
LEAST_RANK = 0.01
RANK_TOLERANCE = 0.0008


def _numbered(spark: SparkSession, base_dir: str) -> RE.NumberedGraph:
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        return RE.NumberedGraph.build(graph.vertices(), graph.edges)
    finally:
        graph.close()


def link_graph_bow_tie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region of every page: the core of pages that reach each other, pages leading in, pages led to, the rest."""
    return RE.bow_tie(_numbered(spark, base_dir))


def links_within_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate of how many pages a reader can reach from each page within one to five clicks."""
    return RE.pages_within_clicks(_numbered(spark, base_dir))


def page_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours of every page, and how many pairs of them are neighbours themselves."""
    graph = _numbered(spark, base_dir)
    none = F.lit(0).cast("long")
    n = F.col("neighbours").cast("double")
    return graph.named(D.triangles(D.neighbour_pairs(graph.links))).select(
        "page", F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("triangles", none).alias("triangles"),
        F.when(n >= 2, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"))


def link_core_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layer of every page, from 0 for pages without neighbours up to the most densely interlinked heart."""
    graph = _numbered(spark, base_dir)
    return graph.named(D.core_layers(D.neighbour_pairs(graph.links))).select("page", F.coalesce("layer", F.lit(0)).alias("layer"))


def personal_page_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages that matter to a reader who always starts from a topic's leader, for every leader."""
    graph = DumpGraph(spark, base_dir, cache=True)
    try:
        leaders = cut_lineage(peel_topics(graph.ranks0, graph.edges).select("page"))
        nodes = cut_lineage(with_positions(graph.vertices(), "page").withColumnRenamed("position", "node"))
        src = nodes.join(graph.ranks0, "page").select(F.col("page").alias("src"), F.col("node").alias("a"), "out_degree")
        dst = nodes.select(F.col("page").alias("dst"), F.col("node").alias("b"))
        counted = graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        links = cut_lineage(counted.join(src, "src").join(dst, "dst").select(
            F.col("a").alias("src"), F.col("b").alias("dst"), (F.col("n") / F.col("out_degree")).alias("weight")))
    finally:
        graph.close()
    ranks = personal_ranks(nodes, links, RANK_TOLERANCE, least=LEAST_RANK)
    starts = nodes.join(leaders, "page", "left_semi").select(F.col("node").alias("start"), F.col("page").alias("leader"))
    return ranks.join(starts, "start").join(nodes, "node").select("leader", "page", "rank")
