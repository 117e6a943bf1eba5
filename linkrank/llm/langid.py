"""Language identification that weighs the text against what its page declares.

Four sources of evidence are combined by Bayes' rule:

* the text: a naive Bayes model over hashed byte trigrams of the whole text;
* the declared language (a ``lang`` attribute or column), through a table of
  how often each declaration goes with each language;
* the host and the suffix of its address (``.de``, ``.org``), as a prior.
  The prior of a host is its own language counts smoothed towards those of its
  suffix, which are smoothed towards those of the whole table.

The counts behind the declaration table and the priors come from grouped
aggregations over every row, using the language that the text alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.storage import keep

BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so each counts as this part of independent evidence.
TRIGRAM_WEIGHT = 1 / 3
#: Pseudo-counts that a host gets from its suffix, and a suffix from the whole table.
SMOOTHING = 10.0
#: The model is fitted on at most this many labelled texts of each language.
TEXTS_PER_LANGUAGE = 500
#: Labels with fewer texts are taken for mistakes, not languages.
LEAST_TEXTS = 5
#: Share of each language's probability that is spread evenly over all trigrams.
UNSEEN = 0.1
#: A text is in none of the languages if its mean log likelihood lies this far on the way
#: from that of the language's own texts to that of unseen trigrams.
FOREIGN = 0.6
LEAST_POSTERIOR = 0.5

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[~_LETTERS] = 32


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of the byte trigrams that hold a letter; A-Z folded, other signs as spaces."""
    raw = np.frombuffer(f" {text} ".encode() if text else b"", dtype=np.uint8)
    if len(raw) < 3:
        return np.empty(0, dtype=np.uint32)
    codes = _FOLD[raw]
    grams = ((codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:])
    grams = grams[_LETTERS[raw[1:-1]]]
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # BUCKETS x languages
    least_fit: np.ndarray  # mean log likelihood per trigram that a text of each language reaches


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit the trigram model on a bounded, repeatable sample of labelled texts.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  The sample holds the
    ``TEXTS_PER_LANGUAGE`` rows of each language with the smallest hash of their id.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    sample = keep(known.select("doc_id", "lang").withColumn("place", place)
                  .where(F.col("place") <= TEXTS_PER_LANGUAGE), "language-sample")
    languages = sorted(r["lang"] for r in sample.groupBy("lang").count().where(F.col("count") >= LEAST_TEXTS).collect())
    chosen = sample.where(F.col("lang").isin(languages)).select("doc_id", "lang").distinct()
    texts = known.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                gram, n = np.unique(np.concatenate([trigrams(t) for t in group["text"]]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype("int32"), "n": n})

    rows = (texts.mapInPandas(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    share = np.full((BUCKETS, len(languages)), UNSEEN / BUCKETS)
    typical = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        part = own["n"].to_numpy() / max(1, own["n"].sum())
        share[own["gram"], i] += (1 - UNSEEN) * part
        typical[i] = part @ np.log(share[own["gram"], i])
    return LanguageModel(languages, np.log(share), typical + FOREIGN * (np.log(UNSEEN / BUCKETS) - typical))


def _text_evidence(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``evidence``, the log likelihood of the text in each language, and ``fits``, whether it can be in it.

    Both are null without letters.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [trigrams(t) for t in batch["text"]]
            out = batch.drop(columns="text")
            sums = [model.log_likelihood[g].sum(axis=0) if len(g) else None for g in grams]
            out["evidence"] = [x if x is None else (x * TRIGRAM_WEIGHT).tolist() for x in sums]
            out["fits"] = [x if x is None else (x >= model.least_fit * len(g)).tolist()
                           for x, g in zip(sums, grams, strict=True)]
            yield out

    return texts.mapInPandas(score, "id long, declared string, host string, suffix string, evidence array<double>, "
                               "fits array<boolean>")


def identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text, from all evidence together.

    ``texts`` has ``id``, ``text``, ``declared`` and ``host``; other columns are
    ignored and any value may be null.  Returns ``id``, ``declared``,
    ``language``, ``posterior`` and ``kept``.  A text without letters has no
    language and is not kept, nor is one whose best language is less likely
    than ``LEAST_POSTERIOR`` or explains its trigrams far worse than its own texts.  Equal posteriors go to the first language in
    alphabetical order.
    """
    languages = model.languages
    n = len(languages)
    host = F.lower(F.coalesce("host", F.lit("")))
    base = F.lower(F.substring_index(F.regexp_replace(F.trim("declared"), "_", "-"), "-", 1))
    declared_language = F.when(base.isin(*languages), base).when(base.isNull() | (base == ""), "").otherwise("other")
    scored = keep(_text_evidence(
        texts.select("id", "text", declared_language.alias("declared"), host.alias("host"),
                     F.substring_index(host, ".", -1).alias("suffix")), model), "language-evidence")
    if not n:
        return scored.select("id", "declared", F.lit(None).cast("string").alias("language"),
                             F.lit(0.0).alias("posterior"), F.lit(False).alias("kept"))

    best = F.array_position("evidence", F.array_max("evidence"))
    seen = scored.where(F.col("evidence").isNotNull()).select("host", "suffix", "declared", best.alias("best"))
    sums = [F.sum((F.col("best") == i + 1).cast("double")).alias(f"n{i}") for i in range(n)]
    per_host = keep(seen.groupBy("host", "suffix").agg(*sums), "host-languages")
    again = [F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]
    whole = np.array(per_host.agg(*again).first(), dtype=object)
    whole = np.array([float(v or 0) + 1 for v in whole])
    whole /= whole.sum()

    def prior(counts: list, parent: list) -> list:
        total = sum(counts)
        return [(c + SMOOTHING * p) / (total + SMOOTHING) for c, p in zip(counts, parent, strict=True)]

    columns = [F.col(f"n{i}") for i in range(n)]
    by_suffix = per_host.groupBy("suffix").agg(*again).select(
        "suffix", F.array(*prior(columns, [F.lit(float(w)) for w in whole])).alias("above"))
    host_prior = keep(per_host.join(by_suffix, "suffix").select(
        "host", F.array(*(F.log(p) for p in prior(columns, [F.col("above")[i] for i in range(n)]))).alias("prior")),
        "host-priors")

    values = ["", "other", *languages]
    pairs = {(r["declared"], r["best"]): r["count"] for r in seen.groupBy("declared", "best").count().collect()}
    table = np.array([[pairs.get((v, i + 1), 0) + 0.5 for i in range(n)] for v in values])
    table = np.log(table / table.sum(axis=0))
    declared = F.create_map(*(x for v, row in zip(values, table, strict=True)
                              for x in (F.lit(v), F.array(*(F.lit(float(p)) for p in row)))))

    fused = F.zip_with(F.zip_with("evidence", "prior", lambda a, b: a + b), declared[F.col("declared")],
                       lambda a, b: a + b)
    result = scored.join(host_prior, "host", "left").select("id", "declared", "fits", fused.alias("fused"))
    top = F.array_max("fused")
    share = 1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    fits = F.col("fits")[F.array_position("fused", top).cast("int") - 1]
    language = F.when(top.isNotNull(), F.array(*map(F.lit, languages))[F.array_position("fused", top).cast("int") - 1])
    return result.select("id", "declared", language.alias("language"),
                         F.coalesce(share, F.lit(0.0)).alias("posterior"),
                         F.coalesce((share >= LEAST_POSTERIOR) & fits, F.lit(False)).alias("kept"))


def document_languages(docs: DataFrame) -> DataFrame:
    """Identify documents, whose ``lang`` is a declaration and whose ``source`` is the host."""
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                        F.col("source").alias("host"))
    return identify(texts, fit(docs.select("doc_id", "text", "lang"))).withColumnRenamed("id", "doc_id")


def page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Identify web pages by their visible text, ``<html lang>`` attribute and address."""
    html = F.coalesce("html", F.lit(""))
    hidden = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^>]*>"
    texts = pages.select(
        F.col("page_id").alias("id"), F.regexp_replace(html, hidden, " ").alias("text"),
        F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"))
    return identify(texts, model).withColumnRenamed("id", "page_id")
