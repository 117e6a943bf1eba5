"""Streaming jobs over reported flight legs landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.tables import ROUTE_LEGS
from linkrank.streaming import FILES_PER_BATCH
from linkrank.streaming.parts import run, sum_batches

SILENCE_HOURS = 12
DEPARTURES_SCHEMA = "airport_id BIGINT, span BIGINT, first TIMESTAMP, last TIMESTAMP"
HOURLY_SCHEMA = "window_start TIMESTAMP, origin_id BIGINT, legs BIGINT"


def read_leg_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(ROUTE_LEGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def stream_leg_dedup(spark: SparkSession, source_dir: str, table_dir: str,
                     checkpoint_dir: str,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append every leg once to a Parquet table, however far apart its deliveries arrive.

    The de-duplication state holds one key per leg ever seen (no watermark,
    since a repeat may come at any time).
    """
    unique = read_leg_stream(spark, source_dir, files_per_batch).dropDuplicates(["leg_id"])
    run(unique.writeStream.format("parquet").outputMode("append").option("path", table_dir), checkpoint_dir)
    return spark.read.schema(ROUTE_LEGS).parquet(table_dir)


def stream_hourly_departures(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Legs per origin airport and UTC departure hour, however late they are reported.

    Each batch adds its own counts, late legs included, and readers sum them up.
    The only state is one key per leg.
    """
    def hourly(legs: DataFrame) -> DataFrame:
        return legs.groupBy(F.date_trunc("hour", "departed_at").alias("window_start"), "origin_id").agg(F.count(F.lit(1)).alias("legs"))

    legs = read_leg_stream(spark, source_dir, files_per_batch).dropDuplicates(["leg_id"])
    counts = sum_batches(legs, hourly, table_dir, checkpoint_dir, HOURLY_SCHEMA)
    return counts.groupBy("window_start", "origin_id").agg(F.sum("legs").alias("legs"))


def stream_silent_airports(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, hours: int = SILENCE_HOURS,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``(airport_id, silent_from, silent_until)``: every stretch of more than ``hours`` without a departure, once.

    A silence that still lasts when the latest leg of all departs has no end yet.
    Each batch adds, per airport and span of ``hours``, the first and the last
    departure.  No silence fits into a span, so these are all that matters, and a
    hub is a few rows a day.  Repeated legs change nothing, and a leg that is
    reported late splits or ends a silence as one in time would.
    """
    seconds = 3600 * hours
    span = F.floor(F.unix_seconds("departed_at") / seconds)

    def ends(departures: DataFrame) -> DataFrame:
        return departures.groupBy("airport_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    legs = read_leg_stream(spark, source_dir, files_per_batch).select(
        F.col("origin_id").alias("airport_id"), span.alias("span"), F.col("departed_at").alias("first"), F.col("departed_at").alias("last"))
    spans = ends(sum_batches(legs, ends, table_dir, checkpoint_dir, DEPARTURES_SCHEMA))
    latest = spans.agg(F.max("last").alias("latest"))
    until = F.lead("first").over(Window.partitionBy("airport_id").orderBy("span"))
    gaps = spans.select("airport_id", F.col("last").alias("silent_from"), until.alias("silent_until")).crossJoin(F.broadcast(latest))
    return gaps.where(F.coalesce("silent_until", "latest") > F.col("silent_from") + F.make_dt_interval(hours=F.lit(hours))).select(
        "airport_id", "silent_from", "silent_until")
