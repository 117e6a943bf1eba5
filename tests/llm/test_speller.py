"""The network that spells words: every subword of the vocabulary has its own probability.  All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from linkrank.llm.attention_lm import score_documents
from linkrank.llm.bpe import tokenizer_json
from linkrank.llm.speller import Speller
from tests.llm.frames import documents


def spelling(*ids: int) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def small_speller() -> Speller:
    """Knows 80 of 100 ids; its weights are in double precision and all differ from zero."""
    seen = np.where(np.arange(100) % 5 == 0, 0.0, np.arange(100.0))
    fresh = Speller(seen, 50, 3)
    return fresh.copy(fresh.flat + np.random.default_rng(3).normal(0, 0.3, len(fresh.flat)))


def test_probabilities_of_all_next_subwords_sum_to_one():
    net = small_speller()
    for before in ((), (3,), (5, 99, 7), (1, 2, 3, 4, 5, 6)):
        words = [spelling(*before, i) for i in range(100)] + [spelling(*before)]
        context, target, word = net.positions(words, np.zeros(101, dtype=int), np.zeros(101, dtype=bool))
        next_one = np.array([np.flatnonzero(word == w)[len(before)] for w in range(101)])
        assert np.exp(-net.loss(context[next_one], target[next_one])).sum() == pytest.approx(1)


def test_speller_gradient_equals_finite_differences():
    net = small_speller()
    rng = np.random.default_rng(4)
    words = [spelling(*rng.integers(0, 100, n)) for n in (0, 1, 2, 5, 9, 9)]
    context, target, _ = net.positions(words, np.arange(6) % 3, np.arange(6) % 3 == 2)
    weight = rng.random(len(target))
    whole = {name: np.zeros_like(part) for name, part in net.parts.items()}
    for name, rows, gradient in net.gradient(context, target, weight):
        whole[name][rows] += gradient
    flat = np.concatenate([whole[name].reshape(-1) for name in net.parts])
    for i in np.argsort(-np.abs(flat))[:3000:100]:
        loss = []
        for step in (1e-5, -1e-5):
            moved = net.copy()
            moved.flat[i] += step
            loss.append((moved.loss(context, target) * weight).sum())
        assert flat[i] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-3, abs=1e-6)


def test_new_words_score_by_their_spelling(spark):
    rng = random.Random(5)
    held = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    syllables = "stone river winter market garden".split()
    rows = [(i, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30)), "en") for i in range(100) if i not in held]
    likely, unlikely = "stoneriverwintermarketgarden", "qzxvjkwqpzzvxkqj"
    assert not any(likely in text or unlikely in text for _, text, _ in rows)
    rows += [(held[0], likely, "en"), (held[1], unlikely, "en")]
    score = {r.doc_id: r.score for r in score_documents(documents(spark, rows), tokenizer_json()).collect()}
    assert score[held[0]] > score[held[1]] + 1
