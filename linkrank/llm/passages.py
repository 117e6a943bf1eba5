"""Removes passages that an earlier document already holds.

A *window* is a run of ``WINDOW`` words.  The words of every window that also
occurs in a document with a smaller id are removed.

1. *Where to look.*  The smallest hash among the five-word sequences of a window
   is its *anchor*.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so only a fifth as many anchors as words are compared
   between documents.  Texts whose anchors occur nowhere else are done.
2. *Confirm.*  Around each shared anchor the text is cut out, and equal pieces
   are merged.  Pieces with the same anchor are brought together, which tells for
   every window the first and the last document that holds it.
3. *Locate.*  The windows of several documents are compiled into Aho-Corasick
   automata, one for each small shard of anchors, and all pieces of the shard are
   streamed through it.  It reads one sign per word.

An anchor that very many documents share can stand in very many different
contexts.  Such an anchor is replaced by a hash of the whole window, so no group
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.bpe import in_steps
from linkrank.llm.shingles import mix
from linkrank.llm.storage import keep
from linkrank.llm.words import words

WINDOW = 13
ANCHOR = 5

#: An anchor in more documents than this, or than a share of all shared anchors, gives way to whole windows.
COMMON_ANCHOR = 1000
COMMON_ANCHORS = 100_000
#: Words that one automaton's pieces hold together: compiling takes time in the square of the distinct ones.
SHARD_WORDS = 12_000
#: Windows of one piece.
PIECE_WINDOWS = 1000

_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_PLACES = [pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(WINDOW)]


def _word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    """A 64-bit hash of every word, text after text."""
    joined = b" ".join([b" ".join(own) for own in texts if own]) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    # The hash of bytes b0 b1 ... is b0 * base^(n-1) + b1 * base^(n-2) + ..., cut out of one running sum.
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(data * powers[:-1][::-1], dtype=np.uint64)])
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    back = np.full(len(data) + 1, inverse, dtype=np.uint64)
    back[0] = 1
    back = np.multiply.accumulate(back)
    return mix((sums[ends] - sums[starts]) * back[len(data) - ends] + (ends - starts).astype(np.uint64))


def _sequence_hashes(word: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    n = len(word) - length + 1
    return mix(sum(word[k:k + n] * np.uint64(place) for k, place in zip(range(length), _PLACES, strict=False)))


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    covered = 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    return np.minimum(values[:len(values) - (width - covered)], values[width - covered:])


def windows_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, anchor and own hash of every window of the texts, in order."""
    sizes = np.array([*map(len, texts)])
    if sizes.sum() < WINDOW:
        return (*np.empty((2, 0), dtype=np.int64), *np.empty((2, 0), dtype=np.int64))
    word = _word_hashes(texts)
    anchor = _least_of(_sequence_hashes(word, ANCHOR), WINDOW - ANCHOR + 1).view(np.int64)
    own = _sequence_hashes(word, WINDOW).view(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(word)) - (np.cumsum(sizes) - sizes)[text]
    whole = np.flatnonzero(place + WINDOW <= sizes[text])
    return text[whole], place[whole], anchor[whole], own[whole]


def shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, anchor`` for the anchors that several documents have.

    An anchor that a task sees in several documents is known to be shared: only
    one of these rows goes on to be compared with other tasks' rows, so an anchor
    that is everywhere puts no load on a single task.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            parts = []
            for part in in_steps(texts, _CHARS):
                text, _, anchor, _ = windows_of([words(t) for t in texts[part]])
                parts.append(pd.DataFrame({"doc_id": ids[part][text], "anchor": anchor}).drop_duplicates())
            found = pd.concat(parts).drop_duplicates()
            repeat = found["anchor"].duplicated()
            found["known"] = repeat | found["anchor"].duplicated(keep="last")
            found["deal"] = found["anchor"].where(~repeat, mix(found["doc_id"].to_numpy().astype(np.uint64)).view(np.int64))
            yield found

    found = docs.mapInPandas(find, "doc_id long, anchor long, known boolean, deal long")
    same = Window.partitionBy("deal")
    return found.select("doc_id", "anchor", "known", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high")
                        ).where("known or low < high").select("doc_id", "anchor")


def cut_pieces(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor, piece, doc_id, version, start``: the text around each shared anchor.

    ``start`` is the piece's first word in its document.
    """
    limit = max(COMMON_ANCHOR, anchors.count() // COMMON_ANCHORS)
    common = np.array([r.anchor for r in anchors.groupBy("anchor").count().where(F.col("count") > limit).collect()], dtype=np.int64)
    wanted = anchors.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_steps(texts, _CHARS):
                found = [words(t) for t in texts[part]]
                text, place, anchor, own = windows_of(found)
                sizes = np.bincount(text, minlength=len(found))
                shared = np.concatenate([np.isin(anchor[end - size:end], mine) for end, size, mine in
                                         zip(np.cumsum(sizes), sizes, batch["anchors"].iloc[part], strict=True)])
                anchor = np.where(np.isin(anchor, common), own, anchor)
                changes = np.ones(len(text), dtype=bool)
                changes[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (place[1:] % PIECE_WINDOWS == 0)
                first = np.flatnonzero(changes)
                last = np.append(first[1:], len(text)) - 1
                first, last = first[shared[first]], last[shared[first]]
                rows = batch.iloc[part].iloc[text[first]]
                pieces = [b" ".join(found[t][a:b]).decode() for t, a, b in
                          zip(text[first].tolist(), place[first].tolist(), (place[last] + WINDOW).tolist(), strict=True)]
                yield pd.DataFrame({"anchor": anchor[first], "piece": pieces, "doc_id": rows["doc_id"].to_numpy(),
                                    "version": rows["version"].to_numpy(), "start": place[first].astype(np.int32)})

    return docs.join(wanted, "doc_id").mapInPandas(cut, "anchor long, piece string, doc_id long, version long, start int")


def _locate(shard: pd.DataFrame) -> pd.DataFrame:
    """For each piece, the places of windows that several documents hold, and the first of these documents."""
    signs: dict[str, str] = {}
    texts = []
    for piece in shard["piece"]:
        own = piece.split(" ")
        for word in own:
            if word not in signs:
                code = len(signs) + 1
                signs[word] = chr(code if code < 0xD800 else code + 0x800)  # no surrogates
        texts.append("".join(map(signs.__getitem__, own)))
    holders: dict[str, tuple[int, int]] = {}
    for text, low, high in zip(texts, shard["low"].tolist(), shard["high"].tolist(), strict=True):
        for at in range(len(text) - WINDOW + 1):
            window = text[at:at + WINDOW]
            known = holders.get(window)
            holders[window] = (min(low, known[0]), max(high, known[1])) if known else (low, high)
    automaton = ahocorasick.Automaton()
    for window, (low, high) in holders.items():
        if low < high:
            automaton.add_word(window, low)
    if not len(automaton):
        return pd.DataFrame()
    automaton.make_automaton()
    found = [[*automaton.iter(text)] for text in texts]
    result = shard[["anchor", "code"]].assign(places=[[end - WINDOW + 1 for end, _ in own] for own in found],
                                              owners=[[low for _, low in own] for own in found])
    return result[[*map(bool, found)]]


def locate_windows(pieces: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``anchor, code, places, owners``: see ``_locate``; ``pieces`` is ``anchor, code, piece, low, high``."""
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            size = waiting["piece"].str.count(" ") + 1
            shard = (size.cumsum() // shard_words).groupby(waiting["anchor"], sort=False).transform("first")
            complete = (shard < shard.iloc[-1]) & (waiting["anchor"] != waiting["anchor"].iloc[-1])
            for _, own in waiting[complete].groupby(shard[complete], sort=False):
                yield _locate(own)
            waiting = waiting[~complete]
        if len(waiting):
            yield _locate(waiting)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        locate, "anchor long, code long, places array<int>, owners array<long>")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without the passages that earlier ones hold.

    ``text`` has the words that are left, joined by one space.  A null or empty
    text has no words.  Documents of fewer than ``WINDOW`` words stay whole.
    Rows with a null id stay whole and make nobody else lose words.  Rows that
    share an id are versions of one document: none of them counts as earlier, and
    each loses what documents with smaller ids hold.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    known = docs.where("doc_id is not null and text is not null")
    anchors = keep(shared_anchors(known.select("doc_id", "text")), "shared-anchors")
    pieces = keep(cut_pieces(known, anchors).withColumn("code", F.xxhash64("piece")), "pieces")
    merged = pieces.groupBy("anchor", "code", "piece").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    located = keep(locate_windows(merged), "located-windows")

    earlier = F.filter(F.arrays_zip("places", "owners"), lambda w: w["owners"] < F.col("doc_id"))
    repeated = (pieces.select("anchor", "code", "doc_id", "version", "start").join(located, ["anchor", "code"])
                .select("doc_id", "version", F.transform(earlier, lambda w: w["places"] + F.col("start")).alias("starts"))
                .where(F.size("starts") > 0)
                .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                found = words(text)
                if starts is None:
                    rows.append((len(found), 0, b" ".join(found).decode()))
                    continue
                steps = np.zeros(len(found) + 1, dtype=np.int64)
                starts = np.unique(starts)
                steps[starts] += 1
                steps[starts + WINDOW] -= 1
                covered = np.cumsum(steps[:-1]) > 0
                left = [word for word, gone in zip(found, covered.tolist(), strict=True) if not gone]
                rows.append((len(found), len(found) - len(left), b" ".join(left).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_words", "n_removed", "text"]]

    return docs.join(keep(repeated, "repeated-windows"), ["doc_id", "version"], "left").select(
        "doc_id", "text", "starts").mapInPandas(remove, "doc_id long, n_words long, n_removed long, text string")
