"""Groups the spelling variants of a corpus's words.

Letters are hashed to a few symbols, which turns many similar words into one
reduced word.  Two words that differ by one letter have reduced words that are
equal or differ by one symbol.  So all one-edit neighbours of every reduced word
are generated and joined with the reduced words that occur, and only the words
behind such a pair are compared letter by letter.  A small alphabet keeps the
neighbourhoods small: ``2 * length * SYMBOLS`` instead of some 180 per letter.

An insertion into one word is a deletion from the other, and replacing a symbol
by a larger one is replacing the larger by the smaller.  Each neighbourhood
therefore holds the deletions and the replacements by larger symbols, and the
pairs that it finds count both ways.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import keep
from linkrank.operators.chains import follow_pointers

WORD = "[a-zÀ-ÿ]+"
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of another only where that one occurs this many times as often.
DOMINANCE = 10


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """``word, n`` over all texts: longest runs of Latin letters, with A-Z in lower case.

    A null or empty text has no words.  Each task counts its own words first.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = re.compile(WORD).findall
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch[column].dropna():
                found.update(find(text.encode().lower().decode()))
            if found:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.select(column).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: F.Column) -> F.Column:
    """``word`` in the small alphabet; characters that are no letters share the first symbol."""
    symbols = "".join(SYMBOLS[zlib.crc32(c.encode()) % len(SYMBOLS)] for c in LETTERS)
    return F.regexp_replace(F.translate(word, LETTERS, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


def neighbourhood(word: str) -> F.Column:
    """The column ``word`` itself, each deletion from it, and each replacement by a larger symbol."""
    text = F.col(word)
    places = F.sequence(F.lit(1), F.length(text))

    def changed(place: F.Column) -> F.Column:
        before, own, after = text.substr(F.lit(1), place - 1), text.substr(place, F.lit(1)), text.substr(place + 1, F.length(text))
        larger = F.filter(F.array(*map(F.lit, ["", *SYMBOLS])), lambda symbol: (symbol == "") | (symbol > own))
        return F.transform(larger, lambda symbol: F.concat(before, symbol, after))

    return F.array_distinct(F.concat(F.array(text), F.flatten(F.transform(places, changed))))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all pairs of distinct words one edit apart, in both orders.

    ``words`` has one row ``word, n`` per word.  An edit inserts, deletes or
    replaces one code point.
    """
    coded = keep(words.withColumn("code", reduced(F.col("word"))), "reduced-words")
    codes = coded.select("code").distinct()
    near = codes.select("code", F.explode(neighbourhood("code")).alias("near"))
    pairs = near.join(codes.withColumnRenamed("code", "near"), "near")
    others = coded.select(F.col("code").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Equal reduced words meet in both orders, all others in one.
    first_order = (F.col("code") != F.col("near")) | (F.col("word") < F.col("other"))
    found = pairs.join(coded, "code").join(others, "near").where(
        first_order & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    found = keep(found, "near-words")
    return found.unionByName(found.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Each word with the more common word that it is a spelling of.

    ``counts`` has the columns ``word`` and ``n``; rows that repeat a word are
    added up, null words and counts are ignored, and so are other columns.  Words
    with fewer code points or occurrences than the limits take no part.

    ``form`` is the most common word one edit away (of equally common ones the
    first by code point) if it occurs ``dominance`` times as often, and
    ``form_n`` its count; both are null otherwise.  ``root`` is where following
    the forms ends, the word itself where it has none.  ``n_near`` counts all
    words one edit away.  An empty table gives no rows.
    """
    words = counts.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n"))
    words = keep(words.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("neg_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    dominant = -F.col("best.neg_n") >= dominance * F.col("n")
    forms = keep(words.join(near, "word", "left").select(
        "word", F.when(dominant, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominant, -F.col("best.neg_n")).alias("form_n")), "forms")
    ends = follow_pointers(forms.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("next")))
    return forms.join(ends.select(F.col("node").alias("word"), "end"), "word", "left").select(
        "word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")
