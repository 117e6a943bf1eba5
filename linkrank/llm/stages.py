"""Filtering and packing stages that corpus pipelines are put together from.

Each takes ``(spark, docs, base_dir)``, where ``base_dir`` holds the other
tables, and returns whole documents, but for ``pack_sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import tokenizer_json
from linkrank.llm.jaccard import near_duplicate_groups
from linkrank.llm.langid import document_languages
from linkrank.llm.lines import dedup_lines
from linkrank.llm.packing import pack_documents
from linkrank.llm.quality import quality_verdicts
from linkrank.llm.storage import read, without


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdicts = quality_verdicts(docs, read(spark, base_dir, "labels"))
    return without(docs, verdicts.where(~F.col("kept")))


def keep_identified_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told."""
    return without(docs, document_languages(docs).where(~F.col("kept")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop long lines that many documents share, and count the characters anew."""
    texts = dedup_lines(docs).select("document.*")
    if "n_chars" not in docs.columns:
        return texts
    return texts.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return without(docs, groups.where("doc_id != component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_json())
