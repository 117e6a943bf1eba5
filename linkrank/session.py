"""Session-level helpers: where intermediate results live, and how lineage is cut.

Iterative jobs (ranking, topic peeling) must not keep an
ever-growing plan, and must survive the loss of an executor.  They therefore
materialise intermediate frames with a *reliable* ``DataFrame.checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system such as HDFS or an object store).  Sinks that a job writes for its
readers (ranking lines, quarantine tables) go below the same shared
folder unless the caller passes explicit paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, configuring the context if needed.

    The folder comes from the context (``setCheckpointDir``) or, failing that,
    from ``spark.checkpoint.dir``.  When neither is set, a local session gets a
    folder below the SQL warehouse, and a cluster an error: its executors share
    no folder that could be guessed.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_linkrank_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, folder: str) -> tuple:
    """The Hadoop file system that holds ``folder``, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def make_dir(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, so that it can be read before anything is written to it."""
    files, path = _file_system(spark, folder)
    files.mkdirs(path)
    return folder


def delete_dir(spark: SparkSession, made: str) -> None:
    """Delete a folder that the calling job got from :func:`fresh_dir` and no longer reads."""
    files, path = _file_system(spark, made)
    files.delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the truncated frame.

    The result keeps the physical partitioning of ``df`` (for example a hash
    partitioning on a join key), so later joins on that key need no new
    exchange.  The data is written to the shared checkpoint folder and so
    survives executor loss, unlike a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
