"""Tables that a stream adds to batch by batch, and that readers sum up.

Every micro-batch adds its own totals as plain Parquet rows, in the partition
``batch=<number>``.  A batch that is replayed after a failure brings the same
rows again, and readers count equal rows of one batch once.  So nothing is
overwritten or deleted, and a batch costs what it brings, however large the
table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run(writer, checkpoint_dir: str) -> None:
    """Process what is available now, from where ``checkpoint_dir`` says the last run stopped."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def add_part(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add the rows of one micro-batch; no two of them may be equal."""
    rows.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(table_dir)


def read_parts(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all batches so far, each once, with their ``batch``; none before the first."""
    _create(spark, table_dir, schema)
    return spark.read.schema(f"{schema}, batch BIGINT").parquet(table_dir).distinct()


def _create(spark: SparkSession, table_dir: str, schema: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def sum_batches(stream: DataFrame, totals: Callable[[DataFrame], DataFrame], table_dir: str, checkpoint_dir: str,
                schema: str) -> DataFrame:
    """Add ``totals`` of every new micro-batch of ``stream`` to a table, and return all its rows."""
    run(stream.writeStream.foreachBatch(lambda batch, batch_id: add_part(totals(batch), table_dir, batch_id)), checkpoint_dir)
    return read_parts(stream.sparkSession, table_dir, schema)
