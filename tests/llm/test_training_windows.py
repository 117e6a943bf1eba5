"""Windows that the language model learns from are those it scores with."""

from __future__ import annotations

import numpy as np

from linkrank.llm.attention_lm import END, PAD, Lexicon, training_windows, windows
from linkrank.llm.words import lower_words


def test_each_text_gives_all_its_scoring_windows():
    words = [END, *(f"w{i}".encode() for i in range(50))]
    lexicon = Lexicon(words, np.arange(1.0, 52.0), [w.ljust(4, b"\0")[1:3] for w in words], 5, np.log10)
    texts = [None, "", "w1", *(" ".join(f"w{i % 61}" for i in range(n)) for n in (14, 15, 16, 17, 31, 32, 33, 48, 500))]
    tokens = [[*lower_words(t), END] for t in texts]
    lengths = np.array([*map(len, tokens)])
    classes = lexicon.classes[lexicon.look_up(tokens)]
    context, scored, real = windows(classes, lengths)
    target = np.where(real, classes[scored], PAD)

    found_context, found_target = training_windows(texts, lexicon)
    assert (found_context == context).all() and (found_target == target).all()
    assert (found_target != PAD).sum() == lengths.sum()
