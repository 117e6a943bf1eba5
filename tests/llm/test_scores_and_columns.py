"""Language-model scores against their formulas, and results whose columns callers rely on.  All texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

from linkrank.llm import jobs
from linkrank.llm.attention_lm import score_documents
from linkrank.llm.bpe import tokenizer_json
from linkrank.llm.warc import archive_summary
from tests.conftest import table_dir
from tests.llm.frames import documents

END = None


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def test_base_scores_follow_the_training_counts(spark):
    rng = random.Random(8)
    vocabulary = "the River stone of winter and market letter to window garden morning in teacher village".split()
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))), "en") for i in range(60)]
    rows += [(60, None, "en"), (61, "", "en"), (62, "unknown words, nowhere else " * 3, "en"), (63, "THE river\nStone", "en")]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    counts = Counter(t for i, text, _ in rows if not held[i] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(documents(spark, rows), tokenizer_json()).collect()}
    assert found.keys() == held.keys()
    for i, text, _ in rows:
        own, row = tokens(text), found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(counts[t] > 0 for t in own), n)
        # The base gives a token (c + 1) / (N + 1 * (V + 1)).
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert row.score <= 0


def test_words_that_all_occur_twice_get_no_probability_above_one(spark):
    rows = [(i, f"word{i // 2} other{i // 2}", "en") for i in range(40) if zlib.crc32(str(i).encode()) % 7 != 2]
    rows += [(i, "never seen", "en") for i in range(100, 140) if zlib.crc32(str(i).encode()) % 7 == 2]
    assert all(r.score <= 0 for r in score_documents(documents(spark, rows), tokenizer_json()).collect())


def test_quality_columns_come_in_a_fixed_order(spark):
    assert jobs.quality_rules(spark, table_dir("sf0.001")).columns[:8] == [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def test_archives_ignore_columns_named_like_their_own(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (2, "u", "<p>a"), (3, None, None)], "page_id long, url string, html string")
    clashing = pages.selectExpr("*", "'x' AS first", "7 AS again", "8 AS digest")
    assert {(r.page_id, r.record_type, r.refers_to) for r in archive_summary(clashing).collect()} == {
        (1, "response", None), (2, "revisit", 1), (3, "response", None)}
