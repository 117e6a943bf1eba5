"""Quality rules whose cutoffs carry a statistical guarantee.

Each text is measured, and a few rules compare a measure with a cutoff.  The
cutoffs are not set by hand: labelled documents decide them, separately for
each language stratum.  A cutoff is *certified* when an exact binomial test
shows that it rejects at most a given share of good documents.  Cutoffs are
tested from the mildest to the strictest and testing stops at the first that
fails, which keeps the error of a whole sequence at the level of one test;
the level is split evenly over all strata and rules (Bonferroni).  With
probability ``1 - error`` every stratum loses at most ``max_false_rejections``
of its good documents.  A stratum with too few labels certifies nothing and
so rejects nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import keep
from linkrank.llm.words import WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_shouts"]

#: Measure, divided by the number of words, that each rule limits.
RULES = {"symbols": "n_symbols", "stutters": "n_stutters", "shouts": "n_shouts", "repeated lines": "n_dup_lines"}
#: Candidate cutoffs of every rule, mildest first.  A text at or above the cutoff is rejected.
CUTOFFS = (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02)
#: Strata by language; every other or missing language forms one more.
STRATA = ("de", "en", "es", "fr")


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; all zero for null."""
    found = words(text)
    n = len(found)
    if not n:
        return (0, 0, sum(map(text.count, SYMBOLS)) if text else 0, 0, 0, 0, 0)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        n,
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(found),
        sum(map(eq, found, found[1:])),
        text.count("!"),
    )


def repeated_words(found: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more."""
    windows = list(zip(*(found[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = pd.DataFrame([measure(t) for t in batch["text"]], columns=MEASURES, dtype="int64")
        out.insert(0, "stratum", batch["stratum"].to_numpy())
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` and the measures of every document's whole text."""
    stratum = F.when(F.col("lang").isin(*STRATA), F.col("lang")).otherwise(F.lit("other"))
    narrow = docs.select("doc_id", stratum.alias("stratum"), "text")
    schema = "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES)
    return narrow.mapInPandas(_measure_batches, schema)


def base_failed() -> Column:
    """True for texts too short or too repetitive for any rule to save."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Cutoff:
    stratum: str
    rule: str
    value: float


def binomial_tail(hits: int, n: int, p: float) -> float:
    """P(X <= hits) for X ~ Binomial(n, p), summed in logarithms."""
    log_p, log_q = math.log(p), math.log1p(-p)
    return min(1.0, math.fsum(
        math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * log_p + (n - k) * log_q)
        for k in range(hits + 1)))


def certified_cutoff(good: list[int], bad: list[int], max_share: float, level: float) -> float | None:
    """The best certified cutoff of one rule in one stratum, or None.

    ``good[i]`` and ``bad[i]`` count the labelled texts that reach exactly ``i``
    cutoffs, which are then the ``i`` strictest.  Among the certified cutoffs, the one that rejects the
    most bad texts wins, a good text lost counting as four bad ones missed.
    """
    n, best, gain = sum(good), None, 0
    for i, cutoff in enumerate(CUTOFFS):
        least = len(CUTOFFS) - i
        lost, caught = sum(good[least:]), sum(bad[least:])
        if n == 0 or binomial_tail(lost, n, max_share) > level:
            break
        if caught - 4 * lost > gain:
            best, gain = cutoff, caught - 4 * lost
    return best


def calibrate(measures: DataFrame, labels: DataFrame, max_false_rejections: float = 0.05,
              error: float = 0.05) -> list[Cutoff]:
    """Choose the cutoffs from every labelled document that passes the base test.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; others are
    ignored).  Only counts reach the driver: one row per stratum, rule, number
    of cutoffs reached and label.
    """
    labelled = (measures.where(~base_failed())
                .join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id"))
    reached = [
        F.struct(F.lit(rule).alias("rule"),
                 sum((F.col(m) >= c * F.col("n_words")).cast("int") for c in CUTOFFS).alias("level"))
        for rule, m in RULES.items()
    ]
    counts = (labelled.select("stratum", "quality", F.explode(F.array(*reached)).alias("r"))
              .groupBy("stratum", "quality", "r.rule", "r.level").count().collect())
    tally = {(r["stratum"], r["rule"], r["quality"], r["level"]): r["count"] for r in counts}
    strata = (*STRATA, "other")
    tests = len(strata) * len(RULES)
    chosen = []
    for stratum in strata:
        for rule in RULES:
            good, bad = ([tally.get((stratum, rule, q, i), 0) for i in range(len(CUTOFFS) + 1)] for q in (1, 0))
            value = certified_cutoff(good, bad, max_false_rejections / len(RULES), error / tests)
            if value is not None:
                chosen.append(Cutoff(stratum, rule, value))
    return chosen


def judge(measures: DataFrame, cutoffs: list[Cutoff]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the measures."""
    broken = F.lit(False)
    for c in cutoffs:
        broken |= (F.col("stratum") == c.stratum) & (F.col(RULES[c.rule]) >= c.value * F.col("n_words"))
    return measures.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~broken})


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document, calibrate the rules on the labelled ones, and judge all.

    A null or empty text has no words and fails the base test.  Rows that
    repeat a ``doc_id`` are each judged by their own text.  Other columns are
    ignored.  The measures are stored once, so texts are read only once.
    """
    measures = keep(measure_documents(docs), "quality-measures")
    return judge(measures, calibrate(measures, labels))
