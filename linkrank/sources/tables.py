"""Fixed schemas of the input tables and a reader that applies them.

Jobs never infer schemas: a table whose columns drift fails at read time
instead of producing silently different results.  Each table is a Parquet
dataset ``<base>/<name>.parquet``; only the columns a job selects are read
(Parquet column pruning) and filters on them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WIKI_DUMP = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("dump_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("record", T.StringType()),
])

LINK_STATE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ROUTE_LEGS = T.StructType([
    T.StructField("leg_id", T.LongType()),
    T.StructField("origin_id", T.LongType()),
    T.StructField("dest_id", T.LongType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("departed_at", T.TimestampType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("seats", T.IntegerType()),
])

AIRPORTS = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SAMPLE_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("drawn_at", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

SCHEMAS = {
    "wiki_dump": WIKI_DUMP,
    "link_state": LINK_STATE,
    "route_legs": ROUTE_LEGS,
    "airports": AIRPORTS,
    "sample_points": SAMPLE_POINTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
