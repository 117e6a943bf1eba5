"""Repeated passages against a plain search over all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random

from linkrank.llm import passages
from linkrank.llm.passages import WINDOW, locate_windows, remove_repeated_passages
from tests.llm.frames import documents


def plain_search(rows):
    """Removes the words of every window that a document with a smaller id holds, by comparing all windows."""
    found = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    first: dict = {}
    for doc_id, own in found:
        for at in range(len(own) - WINDOW + 1) if doc_id is not None else ():
            window = tuple(own[at:at + WINDOW])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, own in found:
        gone = {at + k for at in range(len(own) - WINDOW + 1) if doc_id is not None and first[tuple(own[at:at + WINDOW])] < doc_id
                for k in range(WINDOW)}
        left = [w for i, w in enumerate(own) if i not in gone]
        out.append((doc_id, len(own), len(gone), b" ".join(left).decode()))
    return sorted(out, key=repr)


def found_rows(df):
    return sorted(map(tuple, df.select("doc_id", "n_words", "n_removed", "text").collect()), key=repr)


def story(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]


def corpus():
    """Copies, near copies, shared passages of 12, 13 and more words, and odd rows."""
    shared, rng = story(1, 60), random.Random(2)
    rows = []
    for i in range(40):
        own = story(100 + i, 80)
        length = rng.choice([12, 13, 14, 40, 60])
        at = rng.randrange(60 - length + 1)
        rows.append((i * 3, " ".join(own[:40] + shared[at:at + length]) + " \t\n" + " ".join(own[40:]), "en"))
    base = story(3, 120)
    for i in range(40, 60):
        copy = list(base)
        copy[rng.randrange(120)] = f"changed{i}"
        rows.append((i * 3, "  ".join(copy if i % 3 else base), "en"))
    periodic = ["la", "le", "li"] * 500
    rows += [(200, " ".join(periodic), "en"), (201, " ".join(periodic[1:50]), "en"), (202, " ".join(base[:WINDOW]), "en"),
             (203, " ".join(base[:WINDOW - 1]), "en"), (204, "", "en"), (205, None, "en"), (206, " \n\x0b ", None),
             (None, " ".join(base), "en"), (207, " ".join(base), "en"), (207, " ".join(base), "en"), (207, " ".join(base[::-1]), "en"),
             (208, " ".join(base[::-1]), "en"), (-5, " ".join(shared[10:40]), "en")]
    return rows


def test_words_of_earlier_passages_go_and_no_others(spark):
    rows = corpus()
    docs = documents(spark, rows)
    assert found_rows(remove_repeated_passages(docs.repartition(5))) == plain_search(rows)
    assert found_rows(remove_repeated_passages(docs.coalesce(1))) == plain_search(rows)


def test_common_anchors_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(passages, "COMMON_ANCHOR", 3)
    monkeypatch.setattr(passages, "COMMON_ANCHORS", 10 ** 9)
    rows = corpus()
    assert found_rows(remove_repeated_passages(documents(spark, rows))) == plain_search(rows)


def test_shards_of_any_size_find_the_same_windows(spark):
    rows = [(i // 9, j, " ".join(story(i // 9, 20)[j:j + 17]), i, i + j) for i in range(90) for j in range(4)]
    pieces = spark.createDataFrame(rows, "anchor long, code long, piece string, low long, high long")
    found = [sorted(map(str, locate_windows(pieces, size).collect())) for size in (1, 200, 10 ** 6)]
    assert found[0] == found[1] == found[2] and found[0]


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark, [(1, " ".join(story(1, 20)), "en"), (2, " ".join(story(1, 20)), "en")])
    assert remove_repeated_passages(docs.limit(0)).collect() == []
    clashing = docs.selectExpr("*", "1 AS version", "2 AS starts", "3 AS anchor", "4 AS n_words")
    assert [r.n_removed for r in remove_repeated_passages(clashing).orderBy("doc_id").collect()] == [0, 20]
