"""Splitting whole columns gives the same words as splitting text by text.  All texts are made up."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from linkrank.llm.attention_lm import END, Lexicon
from linkrank.llm.bpe import library_pieces, tokenizer_json
from linkrank.llm.words import as_bytes, lower_words, split_texts, words

TEXTS = [None, "", " ", "\t\n\x0b\x0c\r ", "river", " river  stone\r\n", "a\x1cb\x1fc\x85d\xa0e f g\x00", "É é ß Ġ 水 \U0001f600"]


def test_columns_split_like_single_texts():
    found, lengths = split_texts(TEXTS)
    assert lengths.tolist() == [len(words(t)) for t in TEXTS]
    assert as_bytes(found) == [w for t in TEXTS for w in words(t)]


def test_pieces_encoded_together_equal_the_tokenizer():
    pieces = "river River, it's don't 12a3 É é,ÿß <|x|> a<|endoftext|>b ×÷ Ġ 水 -- a\x1cb x\x85y 's !".split(" ")
    own = Tokenizer.from_str(tokenizer_json())
    found = library_pieces(tokenizer_json())([p.encode() for p in pieces])
    for piece in pieces:
        ids = own.encode(piece, add_special_tokens=False).ids
        assert found[piece.encode()] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_reading_texts_looks_up_every_token():
    for known in ([END, b"a", b"river"], [b"a", b"river"]):  # the end of a text can be rare too
        lexicon = Lexicon(known, np.ones(len(known)), [w.ljust(4, b"\0")[:4] for w in known], 5, np.log10)
        texts = [*TEXTS, "A River b", None, "b a"]
        tokens = [[*lower_words(t), END] for t in texts]
        at, lengths, rare = lexicon.read(texts)
        assert at.tolist() == lexicon.look_up(tokens).tolist()
        assert lengths.tolist() == [*map(len, tokens)]
        assert rare == [w for own in tokens for w in own if w not in known]
