"""Streaming jobs over dump blocks landing as Parquet files.

The source is a folder into which dump blocks arrive (``wiki_dump`` schema,
read with that fixed schema).  Every job drops re-delivered blocks with a
streaming ``dropDuplicates`` on ``record_id``, whose state store keeps only the
ids seen (no block text), so a repeat is ignored however late it arrives.
Progress and that state live in the checkpoint folder, so a stopped job
resumes where it left off, without loss or repeats.

Each job runs until the blocks available now are processed
(``availableNow``) and returns its final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as R
from linkrank.operators import wiki as WK
from linkrank.sources.tables import WIKI_DUMP
from linkrank.streaming import FILES_PER_BATCH
from linkrank.streaming.parts import add_part, read_parts, run, sum_batches

EDGE_SCHEMA = "record_id BIGINT, src STRING, dst STRING"
PAIR_SCHEMA = "src STRING, dst STRING, n BIGINT"


def read_block_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct usable blocks arriving in ``source_dir``: ``record_id, src, targets``.

    Blocks are parsed before repeats are removed, so that no page body is shuffled.
    """
    stream = (
        spark.readStream.schema(WIKI_DUMP)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return WK.parse_blocks(stream).dropDuplicates(["record_id"])


def stream_dump_to_edges(spark: SparkSession, source_dir: str, table_dir: str,
                         checkpoint_dir: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append ``(record_id, src, dst)`` edges of every new block to a Parquet table."""
    edges = WK.block_edges(read_block_stream(spark, source_dir, files_per_batch))
    run(edges.writeStream.format("parquet").outputMode("append").option("path", table_dir), checkpoint_dir)
    return spark.read.schema(EDGE_SCHEMA).parquet(table_dir)


def _pairs(blocks: DataFrame) -> DataFrame:
    """Links of one micro-batch, counted per pair of page and target."""
    return WK.block_edges(blocks).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _total(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("src", "dst").agg(F.sum("n").alias("n"))


def stream_link_state_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the link-graph state ``(page, rank, links)`` current while blocks arrive.

    Each batch adds its link counts, and a page's links are those of all batches
    together.  The state can be read at any time, also between runs.
    """
    blocks = read_block_stream(spark, source_dir, files_per_batch)
    return WK.adjacency_of_pairs(_total(sum_batches(blocks, _pairs, table_dir, checkpoint_dir, PAIR_SCHEMA)))


def stream_red_link_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Wanted pages (targets that are not pages) with link and source counts, kept current.

    The pages are the sources of the same link counts, so a target stops being
    wanted with the batch that brings its page.
    """
    blocks = read_block_stream(spark, source_dir, files_per_batch)
    pairs = _total(sum_batches(blocks, _pairs, table_dir, checkpoint_dir, PAIR_SCHEMA))
    counts = pairs.groupBy(F.col("dst").alias("target")).agg(F.sum("n").alias("edges"), F.count(F.lit(1)).alias("sources"))
    return counts.join(pairs.select(F.col("src").alias("target")).distinct(), "target", "left_anti")


def incremental_rank_refresh(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, steps: int = 10,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Re-rank all blocks so far after every batch; readers see the last complete ranking.

    A ranking counts as published once its number is added to a table of its own,
    after all its rows are written.
    """
    links_dir, ranking_dir, published_dir = (f"{table_dir}/{name}" for name in ("links", "ranking", "published"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        add_part(_pairs(batch), links_dir, batch_id)
        so_far = _total(read_parts(spark, links_dir, PAIR_SCHEMA).where(F.col("batch") <= batch_id)).persist()
        try:
            pages = so_far.groupBy(F.col("src").alias("page")).agg(F.lit(1.0).alias("rank"), F.sum("n").alias("out_degree"))
            add_part(R.pagerank_of_names(pages, so_far, steps), ranking_dir, batch_id)
        finally:
            so_far.unpersist()
        add_part(spark.range(1).select(F.lit(steps).alias("steps")), published_dir, batch_id)

    run(read_block_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(refresh), checkpoint_dir)
    last = read_parts(spark, published_dir, "steps INT").agg(F.max("batch")).first()[0]
    ranking = read_parts(spark, ranking_dir, "page STRING, rank DOUBLE").where(F.col("batch") == F.lit(last))
    # Ranks of a replayed batch can differ in their last bits, as sums run in another order.
    return ranking.groupBy("page").agg(F.min("rank").alias("rank"))
