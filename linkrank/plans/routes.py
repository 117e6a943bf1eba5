"""Jobs over the flown route graph: legs between airports, ranked like linked pages.

Legs repeating a ``leg_id`` are identical copies and count once.  Each
remaining leg with a known destination is one edge ``origin -> destination``;
repeated legs between the same airports are separate edges.  Vertices are the
airports that originate a leg.

The airport list is bounded in size (a few thousand rows at most), so it is
the one table joined by broadcast; the legs are never broadcast.  The hub
airport that originates a large share of legs is handled by partial
aggregation and by the rank engine's hot-source path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import rank as R
from linkrank.operators import sketches as S
from linkrank.operators.stats import hit_ratio
from linkrank.operators.timetable import earliest_arrivals
from linkrank.operators.topics import peel_topics
from linkrank.session import cut_lineage
from linkrank.sources.tables import read_table

RANK_STEPS = 10
HUB_AIRPORT = 100003
#: Legs are reported without arrival times.
FLIGHT_TIME = "3 hours"


def legs(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Distinct legs (copies of a ``leg_id`` removed), narrowed to ``cols`` plus ``leg_id``."""
    table = read_table(spark, base_dir, "route_legs")
    wanted = ["leg_id", *[c for c in cols if c != "leg_id"]] if cols else table.columns
    return table.select(*wanted).distinct()


def airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airports")


def _route_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    flown = legs(spark, base_dir, "origin_id", "dest_id").where(F.col("dest_id").isNotNull())
    return flown.select(F.col("origin_id").alias("src"), F.col("dest_id").alias("dst"))


def _route_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ranks and counted edges; what is cached are airport pairs, not legs."""
    edges = _route_edges(spark, base_dir).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).persist()
    ranks0 = edges.groupBy(F.col("src").alias("page")).agg(
        F.lit(1.0).alias("rank"), F.sum("n").alias("out_degree")
    )
    return ranks0, edges


def _ranked(spark: SparkSession, base_dir: str, steps: int = RANK_STEPS) -> DataFrame:
    ranks0, edges = _route_graph(spark, base_dir)
    try:
        return R.pagerank(ranks0, edges, steps).select(F.col("page").alias("airport_id"), "rank")
    finally:
        edges.unpersist()


def route_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of every originating airport after ten damped rank steps."""
    return _ranked(spark, base_dir)


def route_rank_to_tolerance(spark: SparkSession, base_dir: str, tolerance: float = 1e-10,
                            max_steps: int = 500) -> DataFrame:
    """Route ranks run until no airport's rank moves more than ``tolerance`` in a step."""
    ranks0, edges = _route_graph(spark, base_dir)
    try:
        ranks, steps = R.pagerank_until_stable(ranks0, edges, tolerance, max_steps)
    finally:
        edges.unpersist()
    return ranks.select(F.col("page").alias("airport_id"), "rank", F.lit(steps).cast("int").alias("steps"))


def route_rank_top_named(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important airports with their codes and names, best first."""
    best = _ranked(spark, base_dir).orderBy(F.col("rank").desc(), F.col("airport_id").asc()).limit(k)
    named = best.join(F.broadcast(airports(spark, base_dir).select("airport_id", "code", "name")),
                      "airport_id", "left")
    order = Window.orderBy(F.col("rank").desc(), F.col("airport_id").asc())
    return named.select(
        F.row_number().over(order).cast("int").alias("position"), "airport_id", "code", "name", "rank"
    )


def route_rank_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total route rank per country (null country: unlisted airport or missing value)."""
    ranked = _ranked(spark, base_dir)
    countries = F.broadcast(airports(spark, base_dir).select("airport_id", "country"))
    return ranked.join(countries, "airport_id", "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("airports"), F.sum("rank").alias("rank_sum")
    )


def route_topic_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of peeling regional hubs: re-rank, pick airports no in-neighbour beats, remove."""
    ranks0, edges = _route_graph(spark, base_dir)
    try:
        leaders = cut_lineage(peel_topics(ranks0, edges))
    finally:
        edges.unpersist()
    return leaders.select("round", F.col("page").alias("airport_id"), "rank")


def route_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, arrivals and distinct destinations of every known or flown airport.

    Each leg gives a departure and an arrival row, so the legs are read once.  The
    hub's many rows are summed map-side before the shuffle.
    """
    none, one, zero = F.lit(None).cast("long"), F.lit(1), F.lit(0)
    ends = legs(spark, base_dir, "origin_id", "dest_id").select(F.inline(F.array(
        F.struct(F.col("origin_id").alias("airport_id"), one.alias("dep"), zero.alias("arr"), F.col("dest_id").alias("dest")),
        F.struct(F.col("dest_id").alias("airport_id"), zero.alias("dep"), one.alias("arr"), none.alias("dest")),
    ))).where(F.col("airport_id").isNotNull())
    listed = airports(spark, base_dir).select("airport_id", zero.alias("dep"), zero.alias("arr"), none.alias("dest"))
    rows = ends.unionByName(listed)
    return rows.groupBy("airport_id").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.countDistinct("dest").cast("long").alias("destinations"),
    )


def route_unknown_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs arriving at an unknown airport (null or unlisted destination), per destination."""
    flown = legs(spark, base_dir, "origin_id", "dest_id")
    listed = F.broadcast(airports(spark, base_dir).select(F.col("airport_id").alias("dest_id")))
    unknown = flown.join(listed, "dest_id", "left_anti")
    return unknown.groupBy("dest_id").agg(
        F.count(F.lit(1)).alias("legs"), F.countDistinct("origin_id").alias("origins")
    )


def route_earliest_arrival(spark: SparkSession, base_dir: str, start: int = HUB_AIRPORT) -> DataFrame:
    """How soon a traveller from ``start`` can be at every other airport, and the leg that brings them there."""
    flown = legs(spark, base_dir, "origin_id", "dest_id", "departed_at").where(F.col("dest_id").isNotNull())
    timed = cut_lineage(flown.withColumn("arrived_at", F.col("departed_at") + F.expr(f"INTERVAL {FLIGHT_TIME}")))
    return earliest_arrivals(timed, start)


def route_hub_share(spark: SparkSession, base_dir: str, airport_id: int = HUB_AIRPORT) -> DataFrame:
    """Share of all legs departing from ``airport_id``."""
    flown = legs(spark, base_dir, "origin_id")
    return hit_ratio(flown, F.col("origin_id") == F.lit(airport_id), 1.0)


def approx_distinct_route_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct origin-destination pairs (copies need no removal)."""
    flown = read_table(spark, base_dir, "route_legs").where(F.col("dest_id").isNotNull())
    return S.approx_distinct(flown, ["origin_id", "dest_id"], "pairs_estimate", 0.01)


def approx_hub_airports(spark: SparkSession, base_dir: str, support: float = 0.05) -> DataFrame:
    """Airports originating at least ``support`` of all legs, found with bounded-memory counting."""
    found = S.heavy_hitters(legs(spark, base_dir, "origin_id"), "origin_id", support, include_equal=True)
    return found.select(F.col("item").alias("airport_id"), F.col("share").alias("share_estimate"))
