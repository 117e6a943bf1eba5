"""Small tables of made-up documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, rows: list[tuple[int, str | None, str | None]]) -> DataFrame:
    full = [(i, text, lang, f"host{(i or 0) % 3}.example.org", len(text or "")) for i, text, lang in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
