"""Quality rules and line dedup against plain-Python statements of their rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.llm.lines import dedup_lines
from linkrank.llm.quality import binomial_tail, calibrate, certified_cutoff, judge, measure, measure_documents, quality_verdicts
from tests.llm.frames import DOCUMENTS, documents

ODD_TEXTS = [None, "", " \t\n", "one", "a b c d e a b c d e", "x " * 5000, "#$ | <b> & *\n#$ | <b> & *\n\n", "é ü ñ\x0bw"]


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_measures_follow_their_definitions(text):
    words = [w for w in (text or "").translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), repeated_words(words))
    assert measure(text)[:5] == expected


def test_binomial_tail_is_exact():
    expected = sum(math.comb(30, k) * 0.1 ** k * 0.9 ** (30 - k) for k in range(4))
    assert binomial_tail(3, 30, 0.1) == pytest.approx(expected, rel=1e-12)


def test_cutoffs_need_enough_good_labels():
    bad = [0, 0, 0, 0, 0, 0, 0, 0, 50]
    assert certified_cutoff([100, *[0] * 8], bad, 0.01, 0.001) is None
    assert certified_cutoff([1000, *[0] * 8], bad, 0.01, 0.001) == 2.0
    assert certified_cutoff([900, 0, 0, 0, 0, 0, 0, 0, 100], bad, 0.01, 0.001) is None


def test_rules_reject_bad_texts_and_keep_good_ones(spark):
    good = [(i, f"these are {i} plain words that make a quite normal text of number {i} here", "en") for i in range(900)]
    bad = [(i, " ".join(f"w{i}x{k}###" for k in range(15)), "en") for i in range(900, 1000)]
    docs = documents(spark, [*good, *bad, (1000, None, None), (1001, "short", "en")]).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i < 900), 0) for i in range(0, 1000)], "doc_id long, quality int, toxic int")
    rows = {r["doc_id"]: r for r in quality_verdicts(docs, labels).collect()}
    assert len(rows) == 1002
    assert all(rows[i]["kept"] for i in range(900))
    assert not any(rows[i]["kept"] for i in range(900, 1002))
    assert [i for i, r in rows.items() if r["base_failed"]] == [1000, 1001]


def test_quality_of_no_documents(spark):
    docs = documents(spark, [])
    measures = measure_documents(docs)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert calibrate(measures, labels) == []
    assert judge(measures, []).count() == 0


def dedup_by_hand(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    white = " \t\n\x0b\x0c\r"
    held = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            key = line.strip(white).encode().lower().decode()
            if len(key) >= 40:
                held[key].add(doc_id)
    keeper = {k: max(ids) for k, ids in held.items() if len(ids) >= 5}
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(x.strip(white).encode().lower().decode(), doc_id) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_common_lines_stay_in_the_last_document_only(spark):
    common = "This LINE is found in very many documents, é indeed"
    docs = [(i, f"own line {i}\n \t{common if i % 2 else common.replace('LINE', 'line')}\r\n\nshort\n{common}") for i in range(9)]
    docs += [(20, None), (21, ""), (22, "\n\n"), (23, common.replace("É", "é") + "x"), (24, "y" * 39 + "\n" + "z" * 100_000)]
    df = documents(spark, [(i, t, "en") for i, t in docs]).withColumn("drops", F.lit(1)).withColumn("lines", F.lit(2))
    result = dedup_lines(df)
    rows = result.select("document.doc_id", "n_lines", "n_dropped", F.sha2("document.text", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == dedup_by_hand(docs)
    assert result.select("document.*").columns == [*DOCUMENTS, "drops", "lines"]


def test_line_dedup_of_no_documents(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
