"""Streaming pi estimates over drawn points landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.stats import inside_unit_circle
from linkrank.sources.tables import SAMPLE_POINTS
from linkrank.streaming import FILES_PER_BATCH
from linkrank.streaming.parts import sum_batches

SCALE = 4.0
SECONDS_PER_DAY = 86400


def read_point_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(SAMPLE_POINTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _totals(df: DataFrame, *keys) -> DataFrame:
    hit = inside_unit_circle(F.col("x"), F.col("y"))
    return df.groupBy(*keys).agg(
        F.count_if(hit).cast("long").alias("hits"), F.count(F.lit(1)).cast("long").alias("total")
    )


def _estimate() -> F.Column:
    return F.try_divide(F.lit(SCALE) * F.col("hits"), F.col("total").cast("double")).cast("double")


def _summed(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(column)


def stream_point_hit_ratio(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running pi estimate over distinct points: every batch adds its hits and total to the sums read here.

    Without any point, both are 0 and the estimate is null.
    """
    points = read_point_stream(spark, source_dir, files_per_batch).dropDuplicates(["point_id"])
    parts = sum_batches(points, _totals, table_dir, checkpoint_dir, "hits BIGINT, total BIGINT")
    return parts.agg(_summed("hits"), _summed("total")).withColumn("estimate", _estimate())


def stream_daily_hit_ratio(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Pi estimates per UTC day over distinct points, however late they arrive."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("drawn_at") / SECONDS_PER_DAY).cast("int")).alias("day")
    points = read_point_stream(spark, source_dir, files_per_batch).dropDuplicates(["point_id"])
    parts = sum_batches(points, lambda batch: _totals(batch, day), table_dir, checkpoint_dir, "day DATE, hits BIGINT, total BIGINT")
    return parts.groupBy("day").agg(_summed("hits"), _summed("total")).withColumn("estimate", _estimate())
