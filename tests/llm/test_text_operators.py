"""Shingle join, BPE, packing and language scores against direct statements of their results.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import struct
import zlib
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.attention_lm import CLASSES, CONTEXT, SCORED, Network, score_documents, windows
from linkrank.llm.bpe import encode_documents, tokenizer_json
from linkrank.llm.components import components
from linkrank.llm.jaccard import near_duplicate_groups, t_occurrence
from linkrank.llm.packing import CAPACITY, Plan, pack_documents
from tests.llm.frames import documents

ODD = [None, "", " \n\t", "one", "ONE", "don't I'm 3.14 <|endoftext|>x a<|startoftext|>", "É́é ΑΣ İx \x1cfoo\x85 <|end",
       "中文字 😀 ́abc a b", "word " * 30_000]


def near_copies(seed: int = 5) -> list[tuple[int, str | None, str]]:
    """Texts with exact copies, near copies in chains, and a passage that many share."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    shared = " ".join(f"s{i}" for i in range(30))
    for g in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 5, 30, 120]))]
        for _ in range(rng.choice([1, 2, 6, 12])):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
        texts.append(f"{shared} " + " ".join(f"own{g}w{i}" for i in range(g)))
    return [(i * 3, t, "en") for i, t in enumerate([*texts, *ODD, texts[0].upper()])]


def groups_by_hand(rows: list[tuple[int, str | None, str]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = near_copies()
    docs = documents(spark, rows).withColumn("node", F.lit("clash")).withColumn("root", F.lit(0))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert found == groups_by_hand(rows)


def test_large_groups_are_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("linkrank.llm.jaccard.CHUNK", 4)
    rows = near_copies(8)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert found == groups_by_hand(rows)


def test_near_duplicate_groups_of_no_documents(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_t_occurrence_counts_like_a_full_merge():
    rng = np.random.default_rng(3)
    lists = [np.unique(rng.integers(0, 60, rng.integers(1, 50))) for _ in range(40)]
    found, counts = np.unique(np.concatenate(lists), return_counts=True)
    for least in (1, 10, 25, 41):
        members, overlap = t_occurrence(lists, least)
        assert dict(zip(members, overlap, strict=True)) == {m: c for m, c in zip(found, counts, strict=True) if c >= least}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (205, 201), (201, 203), (7, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 203: 201, 205: 201}


def test_encoding_and_decoding_equal_the_tokenizer_library(spark):
    rows = [*near_copies(), (9999, "Über-größe naïve l'été 12,5 % (a.b)", "de")]
    library = Tokenizer.from_str(tokenizer_json())
    for r in encode_documents(documents(spark, rows), tokenizer_json()).collect():
        ids = library.encode(dict((i, t) for i, t, _ in rows)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert bytes(r["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(r["decoded"]).decode() == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_piece_once_and_without_gaps(spark):
    rows = near_copies()
    library = Tokenizer.from_str(tokenizer_json())
    expected = set()
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for i, at in enumerate(range(0, len(ids), CAPACITY)):
            part = ids[at:at + CAPACITY]
            expected.add((doc_id, i, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    found = pack_documents(documents(spark, rows), tokenizer_json()).collect()
    assert len(found) == len(expected) and {tuple(r[:5]) for r in found} == expected
    end: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= CAPACITY
    assert len(end) == -(-sum(r["length"] for r in found) // CAPACITY)


@pytest.mark.parametrize("sizes", [{}, {10: 3}, {6: 5, 5: 5, 4: 5}, {7: 4, 3: 2, 2: 3, 1: 2}, {9: 2, 4: 7, 3: 1}])
def test_plans_use_every_piece(sizes):
    plan = Plan(dict(sizes), 10)
    used = dict.fromkeys(sizes, 0)
    for size, rank, each, bins, _, offset in plan.runs:
        assert rank == used[size] and offset + each * size <= 10
        used[size] += each * bins
    assert used == sizes
    assert plan.sequences >= -(-sum(s * n for s, n in sizes.items()) // 10)


def test_windows_score_each_token_once_with_its_past_only():
    lengths = np.array([1, SCORED, 50])
    classes = np.arange(lengths.sum()) % (CLASSES - 3) + 3
    context, scored, real = windows(classes, lengths)
    assert sorted(scored[real]) == list(range(lengths.sum()))
    assert context.shape[1] == CONTEXT
    net = Network.fresh(np.full(CLASSES, 1 / CLASSES))
    before = net.log10(context, classes[scored])
    changed = context.copy()
    changed[:, -1] = 5
    assert np.allclose(before[:, :-1], net.log10(changed, classes[scored])[:, :-1])


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    net = Network.fresh(np.full(CLASSES, 1 / CLASSES))
    net = Network(net.flat.astype(np.float64))
    context, target = rng.integers(0, CLASSES, (3, CONTEXT)), rng.integers(0, CLASSES, (3, SCORED))
    gradient = net.gradient(context, target)
    for i in np.argsort(-np.abs(gradient))[:2000:100]:
        loss = []
        for step in (1e-4, -1e-4):
            moved = Network(net.flat.copy())
            moved.flat[i] += step
            loss.append(-moved.log10(context, target).mean() / log10(np.e))
        assert gradient[i] == pytest.approx((loss[0] - loss[1]) / 2e-4, rel=2e-2, abs=1e-5)


def test_scores_beat_the_unigram_model_on_texts_not_trained_on(spark):
    rng = random.Random(2)
    rows: list[tuple[int, str | None, str | None]] = []
    for i in range(600):
        kind = rng.choice(["ab", "xy"])
        rows.append((i, " ".join(rng.choice(kind) + str(rng.randrange(20)) for _ in range(40)), None))
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD)]
    found = score_documents(documents(spark, rows), tokenizer_json()).toPandas()
    assert len(found) == len(rows)
    assert np.isfinite(found[["score", "base_score"]]).all(axis=None)
    assert [found.set_index("doc_id")["n_tokens"][i] for i in (1000, 1001, 1003)] == [1, 1, 2]
    held = found[found["held_out"] & (found["doc_id"] < 600)]
    assert held["score"].sum() > held["base_score"].sum()
    train = [t for i, t, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    assert set(found["train_tokens"]) == {sum(len((t or "").encode().split()) + 1 for t in train)}
