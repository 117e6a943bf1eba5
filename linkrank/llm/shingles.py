"""Hashed word shingles of many texts at once, in numpy.

Words are runs of bytes other than white space, with A-Z in lower case.  A word
has a polynomial hash of its bytes, and a shingle a hash of its words' hashes, all
in 64 bits.  Two different shingles share a hash with a chance of 2^-64.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = [np.uint64(pow(0xD1342543DE82EF95, k + 1, 1 << 64)) for k in range(WIDTH)]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their hashes, text after text, and how many each text has.

    A text with fewer than ``WIDTH`` words has its whole word sequence as its
    one shingle, and a text without words has none.
    """
    raw = [t.encode() if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), dtype=np.uint8)
    text_start = np.cumsum([0, *(len(r) + 1 for r in raw)])
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    sums = np.cumsum(np.where(space, np.uint64(0), _FOLD[data]) * _powers(_BASE, len(data)), dtype=np.uint64)
    word = mix((sums[stop - 1] - sums[start - 1]) * _powers(_INVERSE, len(data))[start] + (stop - start).astype(np.uint64))
    text = np.searchsorted(text_start, start, side="right") - 1

    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    padded = np.concatenate([word, np.zeros(WIDTH, dtype=np.uint64)])
    shingle = np.zeros(len(word), dtype=np.uint64)
    for k, place in enumerate(_PLACES):
        inside = np.arange(len(word)) - first[text] + k < n_words[text]
        shingle += np.where(inside, padded[k:k + len(word)], np.uint64(0)) * place
    position = np.arange(len(word)) - first[text]
    whole = (position + WIDTH <= n_words[text]) | (position == 0)
    shingle, text = mix(shingle[whole]), text[whole]

    order = np.argsort(shingle)
    order = order[np.argsort(text[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.bincount(text[new], minlength=len(texts))


def fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set, the same for equal sets; 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles ^ np.uint64(_BASE)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64) * (sizes > 0)
