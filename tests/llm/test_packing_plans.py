"""Packing plans against exact packing of small instances."""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache

from linkrank.llm.packing import Plan

CAPACITY = 20


@lru_cache(maxsize=None)
def fewest_sequences(sizes: tuple[int, ...]) -> int:
    """Fewest sequences for these sizes, in descending order: try every set that goes with the first one."""
    if not sizes:
        return 0

    def fill(room: int, rest: tuple[int, ...], start: int) -> int:
        best = 1 + fewest_sequences(rest)
        for i in range(start, len(rest)):
            if rest[i] <= room and (i == start or rest[i] != rest[i - 1]):
                best = min(best, fill(room - rest[i], rest[:i] + rest[i + 1:], i))
        return best

    return fill(CAPACITY - sizes[0], sizes[1:], 0)


def instances() -> list[tuple[int, ...]]:
    rng = random.Random(11)
    return [tuple(sorted((rng.randint(low, CAPACITY) for _ in range(rng.randint(1, 9))), reverse=True))
            for low in (1, 3, 5) for _ in range(100)]


def test_fixed_sequences_never_cost_one_more(monkeypatch):
    monkeypatch.setattr(Plan, "_best_fit", lambda self: None)
    for sizes in instances():
        plan = Plan(Counter(sizes), CAPACITY)
        left = tuple(sorted(Counter(plan.left).elements(), reverse=True))
        assert plan.sequences + fewest_sequences(left) == fewest_sequences(sizes), sizes


def test_whole_plans_are_at_or_near_the_optimum():
    extra = [Plan(Counter(sizes), CAPACITY).sequences - fewest_sequences(sizes) for sizes in instances()]
    assert min(extra) == 0 and max(extra) <= 1 and sum(extra) <= len(extra) // 50
