"""Removes lines that recur across many documents, with built-in expressions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import keep
from linkrank.llm.words import WHITE_SPACE


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _hash(key: Column) -> Column:
    """128 bits in two halves, so that different lines do not meet by chance."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b"))


def dedup_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop each long line found in many documents, except from one of them.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the largest ``doc_id`` that
    holds it.  Returns all columns of ``docs``, with ``text`` reduced to the
    remaining lines in their order, in ``document``, beside the line counts
    ``n_lines`` (before) and ``n_dropped``.

    Rows with equal ``doc_id`` count as one document.  Lines of a row without
    ``doc_id`` always stay.  Only line hashes are grouped; each text is
    shuffled at most once, by its ``doc_id``.
    """
    keys = F.filter(F.transform(text_lines(F.col("text")), line_key), lambda k: F.char_length(k) >= min_chars)
    held = (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.explode(F.array_distinct(F.transform(keys, _hash))).alias("line"))
            .select("doc_id", "line.a", "line.b"))
    common = keep(held.groupBy("a", "b")
                  .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
                  .where(F.col("n_docs") >= min_docs)
                  .select("a", "b", "keeper"), "common-lines")
    drops = (held.join(common, ["a", "b"]).where(F.col("doc_id") != F.col("keeper"))
             .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("a", "b")).alias("drops")))

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = whole.join(drops, F.col("row.doc_id") == F.col("id"), "left")
    lines = text_lines(F.col("row.text"))
    kept = F.when(F.col("drops").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains(F.col("drops"), _hash(line_key(line)))))
    parts = joined.select("row", lines.alias("lines"), kept.alias("kept"))
    return parts.select(
        F.col("row").withField("text", F.array_join("kept", "\n")).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
