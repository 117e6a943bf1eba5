"""How the corpus operators read tables and hold intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import fresh_dir


#: Narrow rows (a few numbers each) that fit into every task's memory without harm.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    The result has no lineage to repeat when an executor is lost, and the
    planner knows its true size, so it broadcasts the table only when that is
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(stored: DataFrame) -> DataFrame:
    """Broadcast a stored table of narrow rows while it has few enough; Spark shuffles it otherwise."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose ``key`` is in the one column of ``rejected``.

    Rows with a null key always stay.  The list of rejected keys is stored
    first: when it is small no text is shuffled.
    """
    ids = keep(rejected.select(F.col(key).alias("_rejected")).distinct(), "rejected")
    return docs.join(ids, docs[key] == ids["_rejected"], "left_anti")
