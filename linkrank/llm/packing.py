"""Packs documents into fixed-length token sequences, as few as possible.

All that matters for packing is how many pieces there are of each length, and
lengths are at most the capacity.  So the packing is planned on a table of
counts whose size does not depend on the corpus, and the plan is then applied
to the pieces in parallel.

The plan first *reduces* the instance by dominance: a bin is fixed for good when
no other bin with the same largest piece could do better.  What remains is
placed by best fit, longest pieces first.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.bpe import in_steps, library_cache
from linkrank.llm.storage import keep
from linkrank.llm.words import as_bytes, split_texts
from linkrank.session import shuffle_partitions

CAPACITY = 4096
END_ID = 1
#: Characters of text that a task splits and encodes together.
CHARS_AT_ONCE = 16_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: its ids and an end id, cut only where longer than ``capacity``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = library_cache(tokenizer_json)
        for batch in batches:
            for part in in_steps(batch["text"].tolist(), CHARS_AT_ONCE):
                found, lengths = split_texts(batch["text"].iloc[part].tolist())
                found = found.dictionary_encode()
                # The ids of all texts, one after the other, and where those of each text end.
                ids = pa.array(cache.look_up(as_bytes(found.dictionary)), pa.large_binary()).take(found.indices)
                ends = np.append(0, np.cumsum(pc.binary_length(ids)))[np.append(0, np.cumsum(lengths))].tolist()
                raw = memoryview(ids.buffers()[2] or b"")
                rows = []
                for doc_id, (start, end) in zip(batch["doc_id"].iloc[part], pairwise(ends), strict=True):
                    own = b"".join([raw[start:end], struct.pack("<I", END_ID)])
                    for i, at in enumerate(range(0, len(own), 4 * capacity)):
                        piece = own[at:at + 4 * capacity]
                        rows.append((doc_id, i, at // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        cache.forget()

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


class Plan:
    """Where the pieces of each length go, in runs of equal bins.

    A run ``(size, rank, each, bins, first, offset)`` sends the pieces of one
    size with ranks from ``rank`` on to ``bins`` sequences from number
    ``first`` on, ``each`` side by side from ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = {s: n for s, n in counts.items() if n}
        self.used = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self._reduce()
        self._best_fit()

    def _place(self, size: int, each: int, bins: int, first: int, offset: int) -> None:
        self.runs.append((size, self.used[size], each, bins, first, offset))
        self.used[size] += each * bins
        self.left[size] -= each * bins
        if not self.left[size]:
            del self.left[size]

    def _fix(self, sizes: list[int]) -> None:
        """Fix bins that hold just ``sizes``, as many as there are pieces for."""
        bins = min(self.left[s] // sizes.count(s) for s in sizes)
        first, offset = self.sequences, 0
        self.sequences += bins
        for size in dict.fromkeys(sizes):
            self._place(size, sizes.count(size), bins, first, offset)
            offset += size * sizes.count(size)

    def _dominant(self, size: int, ordered: list[int]) -> list[int] | None:
        """A set with a piece of ``size`` that dominates every other such set, if one is certain.

        ``ordered`` holds the sizes that are left, ascending.  A full pair
        dominates, as its second piece outweighs any others that fit.  So does
        the largest single companion when no two pieces fit beside ``size``,
        and a pair of companions when no three do and both are as large as a
        first and a second companion can be.
        """
        room = self.capacity - size
        spare = dict(self.left)
        spare[size] -= 1

        def largest(limit: int) -> int | None:
            i = bisect_left(ordered, limit + 1) - 1
            while i >= 0 and not spare[ordered[i]]:
                i -= 1
            return ordered[i] if i >= 0 else None

        smallest = [s for s in ordered[:4] for _ in range(min(spare[s], 3))][:3]
        best = largest(room)
        if best is None:
            return [size]
        if best == room or sum(smallest[:2]) > room or len(smallest) < 2:
            return [size, best]
        if sum(smallest) > room or len(smallest) < 3:
            spare[best] -= 1
            second = largest(room // 2)
            if second is not None and best + second <= room:
                return [size, best, second]
        return None

    def _reduce(self) -> None:
        changed = True
        while changed:
            changed = False
            for size in sorted(self.left, reverse=True):
                while size in self.left and (found := self._dominant(size, sorted(self.left))):
                    self._fix(found)
                    changed = True

    def _best_fit(self) -> None:
        rooms: list[int] = []
        bins: dict[int, list[tuple[int, int]]] = {}

        def put_back(room: int, first: int, n: int) -> None:
            if n and room:
                if not bins.get(room):
                    insort(rooms, room)
                bins.setdefault(room, []).append((first, n))

        for size in sorted(self.left, reverse=True):
            while n := self.left.get(size, 0):
                i = bisect_left(rooms, size)
                if i < len(rooms):
                    room = rooms[i]
                    first, count = bins[room].pop()
                    if not bins[room]:
                        rooms.pop(i)
                else:
                    room, first, count = self.capacity, self.sequences, -(-n // (self.capacity // size))
                    self.sequences += count
                each = min(n, room // size)
                filled = min(count, n // each)
                self._place(size, each, filled, first, self.capacity - room)
                put_back(room - each * size, first, filled)
                put_back(room, first + filled, count - filled)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has at least the columns of ``PIECES``.

    Pieces of one length are numbered in groups dealt by a hash of their
    document, so that a very common length is numbered by many tasks.  Rows
    that are equal in every column are each placed.  No input gives no rows.
    """
    groups = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(pieces.sparkSession)))
    dealt = pieces.withColumn("deal", groups)
    sizes = keep(dealt.groupBy("length", "deal").count(), "piece-lengths")
    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(Plan(totals, capacity).runs) or np.empty((0, 6)), dtype=np.int64)

    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "deal"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rank, each, _, first, offset = runs.T
        bounds = np.searchsorted(size, np.arange(capacity + 2))
        for batch in batches:
            length, own = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.empty(len(batch), dtype=np.int64)
            for s in np.unique(length):
                at = length == s
                low, high = bounds[s], bounds[s + 1]
                run[at] = low + np.searchsorted(rank[low:high], own[at], side="right") - 1
            step = own - rank[run]
            yield batch.drop(columns="rank").assign(sequence_id=first[run] + step // each[run],
                                                    offset=offset[run] + step % each[run] * length)

    return ranked.mapInPandas(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize all documents and pack them; a null or empty text is just an end id."""
    return pack(keep(cut_documents(docs, tokenizer_json, capacity), "token-pieces"), capacity)
