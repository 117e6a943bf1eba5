"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job takes the session and the folder that holds the tables, applies one
operator to a whole table, and returns a compact row per document, page or
vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.attention_lm import score_documents
from linkrank.llm.bpe import encoding_digests, tokenizer_json
from linkrank.llm.html import extract_main_text
from linkrank.llm.jaccard import near_duplicate_groups
from linkrank.llm.langid import document_languages, fit, page_languages
from linkrank.llm.lines import dedup_lines
from linkrank.llm.neardup import near_duplicate_vectors
from linkrank.llm.packing import pack_documents
from linkrank.llm.passages import remove_repeated_passages
from linkrank.llm.quality import quality_verdicts
from linkrank.llm.storage import read
from linkrank.llm.warc import archive_summary
from linkrank.llm.whitening import whitened_vectors


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with certified cutoffs."""
    verdicts = quality_verdicts(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its lines, how many were dropped as common, and a digest of the rest."""
    return dedup_lines(read(spark, base_dir, "documents").select("doc_id", "text")).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256).alias("kept_sha256"))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, with its probability."""
    return document_languages(read(spark, base_dir, "documents"))


def web_page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page, from text, markup and address, by a model fitted on the documents."""
    return page_languages(read(spark, base_dir, "pages"), fit(read(spark, base_dir, "documents")))


def bpe_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of their decoding."""
    return encoding_digests(read(spark, base_dir, "documents"), tokenizer_json())


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(read(spark, base_dir, "documents"), tokenizer_json())


def warc_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The WARC record of every page, as read back from the archives written."""
    return archive_summary(read(spark, base_dir, "pages"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read(spark, base_dir, "pages"))


def shingle_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under the attention model and under a unigram model."""
    return score_documents(read(spark, base_dir, "documents"), tokenizer_json())


def embedding_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words stand in passages of earlier documents, and a digest of the rest."""
    return remove_repeated_passages(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whitened_vectors(read(spark, base_dir, "embeddings"))
