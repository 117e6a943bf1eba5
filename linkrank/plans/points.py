"""Pi estimates from drawn points: four times the share inside the unit quarter circle.

Points repeating a ``point_id`` are copies and count once; a point with a
null coordinate is a miss but still counts in the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.stats import hit_ratio, inside_unit_circle
from linkrank.sources.tables import read_table

SCALE = 4.0
SAMPLE_SEED = 20240301


def points(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    """Distinct points: ``point_id, x, y`` plus ``extra`` columns."""
    return read_table(spark, base_dir, "sample_points").select("point_id", "x", "y", *extra).distinct()


def _hit() -> F.Column:
    return inside_unit_circle(F.col("x"), F.col("y"))


def point_hit_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, total and pi estimate over all distinct points."""
    return hit_ratio(points(spark, base_dir), _hit(), SCALE)


def hit_ratio_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, total and pi estimate per drawing batch."""
    return hit_ratio(points(spark, base_dir, "batch_id"), _hit(), SCALE, "batch_id")


def bernoulli_by_key(key: F.Column, fraction: float, seed: int = SAMPLE_SEED) -> F.Column:
    """Keep-flag of an independent per-key coin flip with probability ``fraction``.

    The flip hashes the key with a seed, so every copy of a row gets the same
    decision and the sample can be drawn before copies are removed (and is the
    same if a task is re-run after a failure).
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets))
    return draw < F.lit(int(fraction * buckets))


def sampled_point_hit_ratio(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """Pi estimate from an independent 1% sample of the distinct points."""
    table = read_table(spark, base_dir, "sample_points")
    sample = table.where(bernoulli_by_key(F.col("point_id"), fraction, seed))
    return hit_ratio(sample.select("point_id", "x", "y").distinct(), _hit(), SCALE)
