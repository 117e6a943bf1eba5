"""BPE encoding and decoding of whole corpora, one distinct word at a time.

The tokenizer file is a BPE with an end-of-word mark that drops white space, so
a text's ids are those of its white-space separated pieces in order.  Each
task therefore encodes a distinct piece once and looks up its repeats.

New words are encoded together.  Sorted, they are a trie in depth-first order:
a word shares its leading signs with the one before it.  For every prefix the
traversal keeps one state, the last token of the prefix's encoding, so what
words have in common is encoded once.  The next state follows from earlier
ones: of the tokens that end the longer prefix, the right one is that which BPE
leaves beside the last token of what comes before it.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.words import words

#: Text whose normal form is just its lower case: printable ASCII and the letters of Latin-1.
PLAIN_TEXT = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: How the tokenizer splits such text once it is in lower case.
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
#: The same for many pieces at once, each ended by a line feed.
PLAIN_WORDS = re.compile(PLAIN_WORD.pattern + r"|\n")
#: Stands for the line feed among the ids of such pieces; no vocabulary is as large.
PIECE_END = 0xFFFFFFFF

LATIN_LETTERS = [c for c in map(chr, range(0xDF, 0x100)) if c.isalpha()]

#: Distinct pieces that a task remembers; beyond that it keeps those of the last batch only.
CACHE_SIZE = 600_000
#: Distinct words that the tokenizers library encodes in one call.
WORDS_AT_ONCE = 1000


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    The driver reads it and sends it along with the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def plain_words(piece: bytes) -> list[str] | None:
    """The words that the tokenizer splits a piece of plain text into; None for any other piece."""
    text = piece.decode()
    if piece.isalpha():  # A-Z and a-z only, as these are bytes
        return [text.lower()]
    if PLAIN_TEXT.fullmatch(text) and "<|" not in text:
        return PLAIN_WORD.findall(text.lower())
    return None


def latin_byte_signs(rules: Tokenizer) -> dict[int, str]:
    """How the vocabulary writes the bytes of each Latin-1 letter; it writes ASCII signs as they are."""
    return {ord(c): rules.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LATIN_LETTERS}


class TrieEncoder:
    """Encodes words by a depth-first walk over their prefix trie."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.vocab))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.rules = Tokenizer.from_str(tokenizer_json)
        self.byte_signs = latin_byte_signs(self.rules)
        self.packed = {t: struct.pack("<I", i) for t, i in (self.vocab | self.special).items()}
        self._beside: dict[tuple[str, str], bool] = {}

    def merge(self, signs: list[str]) -> list[str]:
        """BPE by its definition: join the pair of lowest rank until none is left."""
        while len(signs) > 1:
            rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(pairwise(signs)))
            if rank == len(self.ranks):
                break
            signs = [*signs[:i], signs[i] + signs[i + 1], *signs[i + 2:]]
        return signs

    def signs(self, token: str) -> list[str]:
        if not token.endswith(self.end):
            return list(token)
        body = token[:-len(self.end)]
        return [*body[:-1], body[-1] + self.end]

    def stays_beside(self, before: str, token: str) -> bool:
        """Whether BPE leaves ``token`` whole right after ``before`` ("": at the start)."""
        known = self._beside.get((before, token))
        if known is None:
            known = self.merge(self.signs(before) + self.signs(token)) == ([before, token] if before else [token])
            self._beside[before, token] = known
        return known

    def _last_token(self, word: str, stop: int, suffix: str, last: list[str]) -> str:
        vocab, beside = self.vocab, self._beside
        for start in range(max(0, stop - self.longest), stop):
            token = word[start:stop] + suffix
            if token in vocab:
                before = last[start]
                known = beside.get((before, token))
                if known or (known is None and self.stays_beside(before, token)):
                    return token
        raise ValueError(f"no token ends {word[:stop]!r}")

    def encode_words(self, new: list[str]) -> dict[str, list[str]]:
        """Tokens of each word, given in the vocabulary's byte signs."""
        out: dict[str, list[str]] = {}
        last, previous = [""], ""
        for word in sorted(new):
            shared = 0
            for a, b in zip(word, previous, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for stop in range(len(last), len(word)):
                last.append(self._last_token(word, stop, "", last))
            token = self._last_token(word, len(word), self.end, last)
            tokens, at = [token], len(word) - (len(token) - len(self.end))
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            out[word] = tokens[::-1]
            previous = word
        return out

    def split(self, piece: bytes) -> list[str]:
        """The words of one piece in byte signs, and the special tokens written out in it."""
        plain = plain_words(piece)
        if plain is not None:
            return plain if piece.isascii() else [word.translate(self.byte_signs) for word in plain]
        found = []
        for part in self.split_special.split(piece.decode()):
            if part in self.special:
                found.append(part)
            elif part:
                normal = self.rules.normalizer.normalize_str(part)
                found += [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]
        return found

    def pieces(self, pieces: list[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """Ids (little-endian unsigned 32-bit) and decoded form of white-space separated pieces.

        A decoded form ends with a space unless it is empty.
        """
        parts = [self.split(piece) for piece in pieces]
        encoded = self.encode_words(list(set().union(*parts) - self.special.keys()))
        results = {word: (b"".join(map(self.packed.__getitem__, tokens)), " ".join([*tokens, ""]).encode())
                   for word, tokens in encoded.items()}
        results |= {name: (self.packed[name], f"{name} ".encode()) for name in self.special}
        return {piece: results[found[0]] if len(found) == 1 else
                (b"".join([results[w][0] for w in found]), b"".join([results[w][1] for w in found]))
                for piece, found in zip(pieces, parts, strict=True)}


def library_pieces(tokenizer_json: str) -> Callable[[list[bytes]], dict[bytes, bytes]]:
    """The same ids from the tokenizers library itself, without decoded forms.

    Distinct plain words are encoded many at a time; a token with the
    end-of-word mark ends each.  They are in lower case and split already, so a
    tokenizer with the same merges but without these two steps encodes them.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    spec = json.loads(tokenizer_json)
    end = spec["model"]["end_of_word_suffix"]
    only_merges = Tokenizer.from_str(json.dumps(
        {**spec, "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": [],
         "post_processor": None, "truncation": None, "padding": None}))
    byte_signs = latin_byte_signs(tokenizer)
    letters = set(LATIN_LETTERS)
    ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(end)]] = True

    def ids(rules: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in rules.encode_batch_fast(texts, add_special_tokens=False)]

    def in_signs(text: str) -> str:
        for letter in set(text) & letters:  # no letter's signs are among these letters
            text = text.replace(letter, byte_signs[ord(letter)])
        return text

    def encode_words(found: list[str]) -> Iterator[bytes]:
        for start in range(0, len(found), WORDS_AT_ONCE):
            together = ids(only_merges, [in_signs(" ".join(found[start:start + WORDS_AT_ONCE]))])[0]
            stops = (4 * (np.flatnonzero(ends_word[together]) + 1)).tolist()
            raw = together.tobytes()
            yield from [raw[a:b] for a, b in pairwise([0, *stops])]

    def encode(pieces: list[bytes]) -> dict[bytes, bytes]:
        column = pa.array(pieces, pa.binary()).cast(pa.string())
        is_plain = pc.and_(pc.match_substring_regex(column, f"^{PLAIN_TEXT.pattern}$"),
                           pc.invert(pc.match_substring(column, "<|"))).to_pylist()
        plain, other = [*compress(pieces, is_plain)], [piece for piece, own in zip(pieces, is_plain, strict=True) if not own]
        found = PLAIN_WORDS.findall(b"\n".join([*plain, b""]).decode().lower())
        distinct = [*set(found) - {"\n"}]
        known = dict(zip(distinct, encode_words(distinct), strict=True))
        known["\n"] = struct.pack("<I", PIECE_END)
        raw = b"".join(map(known.__getitem__, found))
        stops = (4 * np.flatnonzero(np.frombuffer(raw, dtype="<u4") == PIECE_END)).tolist()
        out = dict(zip(plain, [raw[a + 4:b] for a, b in pairwise([-4, *stops])], strict=True))
        out.update(zip(other, [own.tobytes() for own in ids(tokenizer, [p.decode() for p in other])], strict=True))
        return out

    return encode


class PieceCache[Encoded]:
    """Encodes texts through a bounded table of the pieces seen lately."""

    def __init__(self, encode: Callable[[list[bytes]], dict[bytes, Encoded]]) -> None:
        self.encode = encode
        self.known: dict[bytes, Encoded] = {}

    def __call__(self, texts: list[list[bytes]]) -> Iterator[list[Encoded]]:
        """What each text's pieces are encoded as, in order."""
        pieces = list(set().union(*texts))
        found = dict(zip(pieces, self.look_up(pieces), strict=True))
        for own in texts:
            yield [*map(found.__getitem__, own)]

    def look_up(self, pieces: list[bytes]) -> list[Encoded]:
        """What each of these distinct pieces is encoded as."""
        gc.disable()  # nothing here is cyclic, and scans of the large tables would take half the time
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > CACHE_SIZE:
            self.known = {piece: self.known[piece] for piece in pieces if piece in self.known}
        self.known |= self.encode(new)
        found = [*map(self.known.__getitem__, pieces)]
        gc.enable()
        return found

    def forget(self) -> None:
        """Free the table, for the operators whose tasks the same worker runs next."""
        self.known = {}


@lru_cache(maxsize=1)
def trie_cache(tokenizer_json: str) -> PieceCache[tuple[bytes, bytes]]:
    """The cache that all tasks of one Python worker share."""
    return PieceCache(TrieEncoder(tokenizer_json).pieces)


@lru_cache(maxsize=1)
def library_cache(tokenizer_json: str) -> PieceCache[bytes]:
    """Like ``trie_cache``, but filled by the tokenizers library and without decoded forms."""
    return PieceCache(library_pieces(tokenizer_json))


def in_steps(texts: list, chars: int = 4_000_000) -> Iterator[slice]:
    """Slices of a batch with about ``chars`` characters each, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (both binary) of every document's whole text.

    ``ids`` are little-endian unsigned 32-bit integers, without special tokens
    added; special tokens written out in a text count as such.  ``decoded`` is
    the tokenizer's own decoding of these ids, in UTF-8.  A null or empty text
    has no ids.  Repeated rows give repeated results; other columns are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = trie_cache(tokenizer_json)
        for batch in batches:
            for part in in_steps(batch["text"].tolist()):
                found = list(cache([words(t) for t in batch["text"].iloc[part]]))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(),
                                    "ids": [b"".join([ids for ids, _ in own]) for own in found],
                                    "decoded": [b"".join([decoded for _, decoded in own])[:-1] for own in found]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document, its number of ids and digests of the ids and of the decoded text."""
    return encode_documents(docs, tokenizer_json).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

