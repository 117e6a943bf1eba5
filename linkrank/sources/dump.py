"""Parallel scan of large XML dump files into one row per tagged block.

Dumps are huge single files, and Spark's XML reader does not split a file.
The text source does: with the *start* tag as its record separator, the
underlying line reader cuts a file at arbitrary byte offsets and still hands
every separator-delimited chunk to exactly one task.  Each chunk is the text
between two start tags; it holds a complete block when it contains the end
tag, and the block is the chunk up to the first end tag.  A final block cut off
before its end tag contains none and is dropped.  So is each file's first chunk,
the text before its first start tag: it is a header, or the rest of a block that
began in an earlier file.

Separating on the start tag (not the end tag) matters: a block that never
closes then swallows nothing of its neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_START = "<page>"
PAGE_END = "</page>"
#: ``monotonically_increasing_id`` holds the row's place in its partition in this many low bits.
ROW_BITS = 33


def _reader(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose file scans give every split a task of its own.

    Spark packs small splits into one task until their sizes and opening costs
    fill it, so an opening cost as large as a task keeps them apart.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return reader


def scan_tagged_records(spark: SparkSession, path: str, start: str = PAGE_START,
                        end: str = PAGE_END) -> DataFrame:
    """``(file, record)``: every complete ``start … end`` block of the text files at ``path``.

    ``record`` runs from the start tag through the first following end tag,
    bytes unchanged; ``file`` is the name of the file it came from.  The files are
    read once: as every split has its own task, a file's first chunk is the first
    row of the task whose split begins the file.
    """
    chunks = _reader(spark).read.option("lineSep", start).text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1).alias("row"), "value")
    complete = chunks.where(F.col("value").contains(end) & ~((F.col("block") == 0) & (F.col("row") == 0)))
    return complete.select(
        "file",
        F.concat(F.lit(start), F.substring_index(F.col("value"), end, 1), F.lit(end)).alias("record"),
    )
