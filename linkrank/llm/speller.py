"""Spells words subword by subword with a small causal self-attention network.

The network predicts every subword of a word, and where the word stops, from
what the word starts as and from its subwords so far.  Any id of the vocabulary
can come next.  Ids are told apart in two steps, first a group and then the id
within it.  The groups follow from how common the ids are, the commonest in the
smallest, so that most predictions compare few ids.

Each distinct word is learned from as often as it occurs, by its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

WIDTH, KEY_WIDTH = 32, 8
#: Subwords that a prediction looks back on, the word's start included.
REACH = 4
#: Positions learned from at a time, at most; fewer where there are few words.
BATCH = 4096
FIRST_GROUP, GROWTH = 32, 1.12
#: Positions scored at a time.
SCORED_AT_ONCE = 8192


def _softmax(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log loss of the targets, and all probabilities, in place of the logits."""
    logits -= logits.max(axis=1, keepdims=True)
    chosen = logits[np.arange(len(target)), target]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1, keepdims=True)
    logits /= total
    return np.log(total[:, 0]) - chosen, logits


class Speller:
    """``seen`` holds how often each id of the vocabulary occurs in the words to learn from.

    Words start as one of ``starts`` kinds.  After the ids, ``rank`` has one entry for the stop.
    """

    def __init__(self, seen: np.ndarray, stops: float, starts: int, flat: np.ndarray | None = None) -> None:
        self.made_from = seen, stops, starts
        counts = np.append(seen, stops) + 0.01
        order = np.argsort(-counts, kind="stable")
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        # Ids that no word holds share one vector and the last group, evenly.
        self.known = max(1, int((np.append(seen, stops) > 0).sum()))
        self.unseen = len(order) - self.known
        self.size = len(order)
        self.pad = self.known + 1 + starts
        edges, width = [0], float(FIRST_GROUP)
        while edges[-1] < self.known:
            edges.append(min(self.known, edges[-1] + int(width)))
            width *= GROWTH
        self.edges = np.array(edges)
        groups = len(edges)
        self.group = np.searchsorted(self.edges, np.arange(self.known + 1), side="right") - 1
        shapes = {"embedding": (self.pad + 1, WIDTH), "slots": (self.known, WIDTH), "slot_bias": (self.known,),
                  "query": (WIDTH, KEY_WIDTH), "key": (WIDTH, KEY_WIDTH), "distance": (REACH,),
                  "last": (WIDTH, WIDTH), "mixed": (WIDTH, WIDTH), "bias": (WIDTH,),
                  "groups": (groups, WIDTH), "group_bias": (groups,)}
        fresh = flat is None
        self.flat = np.random.default_rng(5).normal(0, 0.1, sum(map(math.prod, shapes.values()))).astype(np.float32) if fresh else flat
        self.parts, at = {}, 0
        for name, shape in shapes.items():
            self.parts[name] = self.flat[at:at + math.prod(shape)].reshape(shape)
            at += math.prod(shape)
        if fresh:
            ranked = counts[order]
            by_group = np.append(np.add.reduceat(ranked[:self.known], self.edges[:-1]), ranked[self.known:].sum() + 0.01)
            for name in ("distance", "bias", "slots", "groups"):
                self.parts[name][:] = 0
            for name in ("last", "mixed"):
                self.parts[name][:] *= 10 / math.sqrt(WIDTH)
            self.parts["slot_bias"][:] = np.log(ranked[:self.known])
            self.parts["group_bias"][:] = np.log(by_group / by_group.sum())
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def copy(self, flat: np.ndarray | None = None) -> Speller:
        """The same network with its own weights, or with ``flat``."""
        return Speller(*self.made_from, self.flat.copy() if flat is None else flat)

    def __reduce__(self) -> tuple:
        """Pickle the weights once; their parts are views of them."""
        return Speller, (*self.made_from, self.flat)

    def positions(self, subwords: list[bytes], starts: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is known before each subword and each stop, what comes there, and whose word it is.

        Where ``given`` holds, the word's start tells its first subword, which is not predicted.
        """
        lengths = np.array([len(s) // 4 for s in subwords], dtype=np.int64) + 1
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(subwords)), lengths)
        place = np.arange(len(word)) - (ends - lengths)[word]
        target = np.full(len(word), self.rank[-1])
        inner = np.ones(len(word), dtype=bool)
        inner[ends - 1] = False
        target[inner] = self.rank[np.frombuffer(b"".join(subwords), dtype="<u4")]
        read = np.minimum(target, self.known)
        context = np.full((len(word), REACH), self.pad)
        for back in range(1, REACH + 1):
            after = np.flatnonzero(place >= back)
            context[after, -back] = read[after - back]
            first = np.flatnonzero(place == back - 1)
            context[first, -back] = self.known + 1 + starts[word[first]]
        predicted = (place > 0) | ~given[word]
        return context[predicted], target[predicted], word[predicted]

    def _hidden(self, context: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.parts
        held = p["embedding"].take(context, axis=0)
        now = held[:, -1]
        query, key = now @ p["query"], (held.reshape(-1, WIDTH) @ p["key"]).reshape(*context.shape, KEY_WIDTH)
        scores = np.einsum("nlk,nk->nl", key, query) + p["distance"]
        scores[context == self.pad] = -1e9
        attention = np.exp(scores - scores.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        mixed = np.einsum("nl,nlw->nw", attention, held)
        return held, now, query, key, attention, mixed, np.tanh(now @ p["last"] + mixed @ p["mixed"] + p["bias"])

    def _by_group(self, group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(rows) and group[rows[0]] < len(self.edges) - 1:
                yield int(group[rows[0]]), rows

    def loss(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log loss of each target."""
        p, hidden, group = self.parts, self._hidden(context)[-1], self.group[np.minimum(target, self.known)]
        loss = _softmax(hidden @ p["groups"].T + p["group_bias"], group)[0]
        loss[target >= self.known] += math.log(max(1, self.unseen))
        for g, rows in self._by_group(group):
            ids = slice(self.edges[g], self.edges[g + 1])
            loss[rows] += _softmax(hidden[rows] @ p["slots"][ids].T + p["slot_bias"][ids], target[rows] - ids.start)[0]
        return loss

    def gradient(self, context: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Iterator[tuple[str, slice | np.ndarray, np.ndarray]]:
        """Gradient of the weighted sum of log losses: weights' name, the rows concerned, their gradient."""
        p = self.parts
        held, now, query, key, attention, mixed, hidden = self._hidden(context)
        group, every = self.group[np.minimum(target, self.known)], slice(None)
        share = _softmax(hidden @ p["groups"].T + p["group_bias"], group)[1]
        share[np.arange(len(group)), group] -= 1
        share *= weight[:, None]
        d_hidden = share @ p["groups"]
        found = [("groups", every, share.T @ hidden), ("group_bias", every, share.sum(axis=0))]
        for g, rows in self._by_group(group):
            ids, own = slice(self.edges[g], self.edges[g + 1]), hidden[rows]
            share = _softmax(own @ p["slots"][ids].T + p["slot_bias"][ids], target[rows] - ids.start)[1]
            share[np.arange(len(rows)), target[rows] - ids.start] -= 1
            share *= weight[rows, None]
            d_hidden[rows] += share @ p["slots"][ids]
            found += [("slots", ids, share.T @ own), ("slot_bias", ids, share.sum(axis=0))]
        d_sum = d_hidden * (1 - hidden * hidden)
        d_mixed = d_sum @ p["mixed"].T
        d_attention = np.einsum("nlw,nw->nl", held, d_mixed)
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=1, keepdims=True))
        d_query, d_key = np.einsum("nl,nlk->nk", d_scores, key), (d_scores[:, :, None] * query[:, None, :]).reshape(-1, KEY_WIDTH)
        d_held = attention[:, :, None] * d_mixed[:, None, :]
        d_held += (d_key @ p["key"].T).reshape(held.shape)
        d_held[:, -1] += d_sum @ p["last"].T + d_query @ p["query"].T
        order = np.argsort(context, axis=None, kind="stable")
        ordered = context.reshape(-1)[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        yield from found
        yield "embedding", ordered[first], np.add.reduceat(d_held.reshape(-1, WIDTH).take(order, axis=0), first)
        yield "last", every, now.T @ d_sum
        yield "mixed", every, mixed.T @ d_sum
        yield "bias", every, d_sum.sum(axis=0)
        yield "distance", every, d_scores.sum(axis=0)
        yield "query", every, now.T @ d_query
        yield "key", every, held.reshape(-1, WIDTH).T @ d_key

    def train(self, context: np.ndarray, target: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """Adam over all positions, once, in mixed order; rows that a batch leaves out keep still."""
        mixed = np.random.default_rng(len(target)).permutation(len(target))
        size = min(BATCH, 256 + len(mixed) // 16)
        for at in range(0, len(mixed), size):
            rows = mixed[at:at + size]
            share = (weight[rows] / weight[rows].sum()).astype(np.float32)
            for name, own, g in [*self.gradient(context[rows], target[rows], share)]:
                if name not in self.moments:
                    self.moments[name] = np.zeros_like(self.parts[name]), np.zeros_like(self.parts[name])
                mean, square = self.moments[name]
                mean[own] = new_mean = 0.9 * mean[own] + 0.1 * g
                square[own] = new_square = 0.99 * square[own] + 0.01 * g * g
                self.parts[name][own] -= rate * new_mean / (np.sqrt(new_square) + 1e-8)

    def log10(self, subwords: list[bytes], starts: np.ndarray, given: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word's spelling."""
        total = np.zeros(len(subwords))
        if len(subwords):
            context, target, word = self.positions(subwords, starts, given)
            for at in range(0, len(target), SCORED_AT_ONCE):
                part = slice(at, at + SCORED_AT_ONCE)
                total += np.bincount(word[part], self.loss(context[part], target[part]), len(total))
        return -total / math.log(10)
