"""Spelling variants against a comparison of all words with each other.  All words are made up for the tests."""

from __future__ import annotations

import random

from linkrank.llm.spelling import spelling_variants, word_counts
from tests.llm.frames import documents


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 10 * words[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    letters = "abcdeéßñ×"
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randrange(6, 11)))
        counts[word] = rng.choice([1, 2, 30, 3000])
        for _ in range(6):
            at, new = rng.randrange(len(word)), rng.choice(letters)
            variant = rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:]])
            counts.setdefault(variant, rng.choice([1, 2, 3, 30, 300]))
            word = rng.choice([word, variant])
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "naïveté": 2, "naïvete": 20, "日本語日本語日": 4, "日本語日本語本": 40}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == plain_variants(counts)


def test_ties_go_to_the_word_that_sorts_first(spark):
    rows = [("letterz", 2), ("letters", 20), ("letterb", 20)]
    found = {r.word: r.form for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {"letterz": "letterb", "letters": None, "letterb": None}


def test_words_are_runs_of_latin_letters_in_any_text(spark):
    docs = documents(spark, [(1, "Élan ÉLAN élan, it's 2x2\nIT", "fr"), (2, None, "fr"), (3, "", None), (3, "it_IT", "it")])
    # Only A-Z are lower-cased, so "É" and "é" stay different letters.
    assert {tuple(r) for r in word_counts(docs).collect()} == {("Élan", 2), ("élan", 1), ("it", 4), ("s", 1), ("x", 1)}


def test_repeated_null_and_missing_rows(spark):
    rows = [("letters", 15), ("letters", 15), ("lettres", 3), ("leters", 3), ("lettersx", 3), (None, 9), ("letterss", None)]
    counts = spark.createDataFrame(rows, "word string, n long").selectExpr("*", "1 AS code", "2 AS near", "3 AS form")
    assert {(r.word, r.form, r.n) for r in spelling_variants(counts).collect()} == {
        ("letters", None, 30), ("lettres", None, 3), ("lettersx", "letters", 3)}
    assert spelling_variants(counts.limit(0)).collect() == []
