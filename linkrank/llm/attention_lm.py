"""Scores texts with small causal self-attention language models.

The probability of a word has two factors.  One network predicts the class of the
next word from the words before it.  The commonest first subwords have a class
each; other first subwords share one, and so do all rare and unseen words.
A second network then predicts every subword that the class leaves open, and
where the word stops, out of the whole vocabulary (``linkrank.llm.speller``).

Words are counted over all training texts.  The networks are trained in numpy, in
parallel: tasks train copies on their own windows of text or their own words, and
the copies are averaged after each round.  They learn from every token of every
training text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.bpe import in_steps, library_pieces
from linkrank.llm.speller import Speller
from linkrank.llm.storage import keep
from linkrank.llm.words import as_bytes, split_texts

#: The token after a text's last word; no word holds a line feed.
END = b"\n"
#: The commonest words, at most this many, are known to every task; all others are joined.
HEAD_WORDS = 150_000
#: Words seen less often are always rare, so that the network learns where new words come up.
LEAST_COUNT = 3
#: Characters of text that a task splits and counts together.
CHARS_AT_ONCE = 16_000_000

CLASSES = 128
OTHER, RARE, END_CLASS, START, PAD = 0, 1, 2, CLASSES, CLASSES + 1
SCORED, CONTEXT = 16, 32
WIDTH, KEY_WIDTH = 32, 8
ROUNDS, BATCH, RATE = 3, 64, 0.01

#: What a word starts as where its first subword is known; otherwise this is its class, OTHER or RARE.
NAMED = 2
#: Step sizes of the rounds in which words are learned.
SPELLING_RATES = (0.01, 0.005, 0.002)
#: Words come up at least this many times in all, so that few words are learned from often enough.
LEAST_SPELLINGS = 200_000
#: Words that one copy of the network learns from in all rounds.
SPELLINGS_PER_COPY = 600_000
#: Weights averaged at a time.
WEIGHTS_AT_ONCE = 16_384

SHAPES = {"query": (CLASSES + 2, KEY_WIDTH), "key": (CLASSES + 2, KEY_WIDTH), "value": (CLASSES + 2, WIDTH),
          "embedding": (CLASSES + 2, WIDTH), "distance": (CONTEXT,), "output": (WIDTH, CLASSES), "bias": (CLASSES,)}

_BACK = np.arange(SCORED)[:, None] + CONTEXT - SCORED - np.arange(CONTEXT)[None, :]
_CAUSAL = np.where(_BACK >= 0, 0, -1e9).astype(np.float32)


def _sum_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class: the gradient of a table that was read at these classes."""
    order = np.argsort(classes, axis=None, kind="stable")
    ordered = classes.reshape(-1)[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sums = np.zeros((CLASSES + 2, rows.shape[-1]), dtype=np.float32)
    sums[ordered[first]] = np.add.reduceat(rows.reshape(-1, rows.shape[-1]).take(order, axis=0), first)
    return sums


class Network:
    """One layer of causal self-attention from subword classes to the next class."""

    def __init__(self, flat: np.ndarray) -> None:
        self.flat = flat
        self.parts, at = {}, 0
        for name, shape in SHAPES.items():
            size = math.prod(shape)
            self.parts[name] = flat[at:at + size].reshape(shape)
            at += size

    @classmethod
    def fresh(cls, class_share: np.ndarray) -> Network:
        """Small random weights, and output biases that give each class its share."""
        size = sum(map(math.prod, SHAPES.values()))
        net = cls(np.random.default_rng(7).normal(0, 0.1, size).astype(np.float32))
        net.parts["distance"][:] = 0
        net.parts["bias"][:] = np.log(class_share)
        return net

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, ...]:
        """Attention of the last ``SCORED`` of each row's ``CONTEXT`` ids, and logits, one column per position."""
        p, now = self.parts, context[:, CONTEXT - SCORED:]
        query, key, value = p["query"].take(now, axis=0), p["key"].take(context, axis=0), p["value"].take(context, axis=0)
        scores = query @ key.transpose(0, 2, 1)
        scores += _CAUSAL + p["distance"][np.maximum(_BACK, 0)]
        scores += np.where(context == PAD, np.float32(-1e9), np.float32(0))[:, None, :]
        scores -= scores.max(axis=2, keepdims=True)
        attention = np.exp(scores, out=scores)
        attention /= attention.sum(axis=2, keepdims=True)
        hidden = (p["embedding"].take(now, axis=0) + attention @ value).reshape(-1, WIDTH)
        logits = p["output"].T @ hidden.T
        logits += p["bias"][:, None]
        logits -= logits.max(axis=0)
        return now, query, key, value, attention, hidden, logits

    def log10(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 of the probability of each target class."""
        logits = self._forward(context)[-1]
        chosen = logits[target.reshape(-1), np.arange(target.size)]
        return ((chosen - np.log(np.exp(logits, out=logits).sum(axis=0))) / math.log(10)).reshape(target.shape)

    def gradient(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Gradient of the mean log loss; targets equal to PAD do not count."""
        p = self.parts
        now, query, key, value, attention, hidden, logits = self._forward(context)
        flat_target = target.reshape(-1).astype(np.int64)
        real = flat_target != PAD
        d_logits = np.exp(logits)
        d_logits /= d_logits.sum(axis=0)
        d_logits[np.where(real, flat_target, 0), np.arange(target.size)] -= 1
        d_logits *= (real / max(1, real.sum())).astype(np.float32)
        d_hidden = d_logits.T @ p["output"].T
        d_mixed = d_hidden.reshape(*now.shape, WIDTH)
        d_attention = d_mixed @ value.transpose(0, 2, 1)
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=2, keepdims=True))
        asked = _sum_by_class(now, np.concatenate([d_scores @ key, d_mixed], axis=2))
        held = _sum_by_class(context, np.concatenate(
            [d_scores.transpose(0, 2, 1) @ query, attention.transpose(0, 2, 1) @ d_mixed], axis=2))
        grads = {
            "query": asked[:, :KEY_WIDTH],
            "key": held[:, :KEY_WIDTH],
            "value": held[:, KEY_WIDTH:],
            "embedding": asked[:, KEY_WIDTH:],
            "distance": np.bincount(np.maximum(_BACK, 0).reshape(-1), d_scores.sum(axis=0).reshape(-1), CONTEXT),
            "output": (d_logits @ hidden).T,
            "bias": d_logits.sum(axis=1),
        }
        return np.concatenate([grads[name].reshape(-1) for name in SHAPES]).astype(np.float32)

    def train(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Adam over all windows, once, in mixed order."""
        mean, square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        mixed = np.random.default_rng(len(contexts)).permutation(len(contexts))
        for step, at in enumerate(range(0, len(mixed), BATCH), 1):
            rows = mixed[at:at + BATCH]
            g = self.gradient(contexts[rows], targets[rows])
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.flat -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def windows(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that score each token of each text once.

    ``classes`` holds the texts' classes one after the other.  Returns the
    ``CONTEXT`` ids before and in each window, the positions it scores, and
    which of these are real.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    before = np.empty_like(classes)
    before[1:] = classes[:-1]
    before[starts[lengths > 0]] = START
    per_text = -(-lengths // SCORED)
    text = np.repeat(np.arange(len(lengths)), per_text)
    first = starts[text] + SCORED * (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    seen = first[:, None] + np.arange(SCORED - CONTEXT, SCORED)
    scored = first[:, None] + np.arange(SCORED)
    inside = (seen >= starts[text][:, None]) & (seen < ends[text][:, None])
    context = np.where(inside, before[np.clip(seen, 0, len(classes) - 1)], PAD)
    return context, np.minimum(scored, len(classes) - 1), scored < ends[text][:, None]


def training_windows(texts: list[str | None], lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """All windows of each text: ``CONTEXT`` ids, and the ``SCORED`` ids to predict, PAD after the text's end."""
    at, lengths, _ = lexicon.read(texts)
    classes = lexicon.classes[at]
    context, scored, real = windows(classes, lengths)
    return context.astype(np.uint8), np.where(real, classes[scored], PAD).astype(np.uint8)


def is_held_out(doc_id: Column) -> Column:
    """The seventh of all documents that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``c``: how often each token of the whole texts occurs in those to learn from."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = 0
        for batch in batches:
            learned = ~batch["held_out"].to_numpy(dtype=bool)
            texts += int(learned.sum())
            for part in in_steps(batch["text"].tolist(), CHARS_AT_ONCE):
                found, lengths = split_texts(batch["text"].iloc[part].tolist(), lower=True)
                found = found.dictionary_encode()
                own = found.indices.to_numpy()[np.repeat(learned[part], lengths)]
                yield pd.DataFrame({"word": as_bytes(found.dictionary), "c": np.bincount(own, minlength=len(found.dictionary))})
        yield pd.DataFrame({"word": [END], "c": [texts]})

    return (docs.select(is_held_out(F.col("doc_id")).alias("held_out"), "text").mapInPandas(count, "word binary, c long")
            .groupBy("word").agg(F.sum("c").alias("c")))


class Lexicon:
    """What tasks know of the common words: class, spelling score within the class, and unigram score."""

    def __init__(self, words: list[bytes], counts: np.ndarray, subwords: list[bytes], rare_tokens: int,
                 unigram: Callable[[np.ndarray], np.ndarray]) -> None:
        first = np.array([int.from_bytes(s[:4], "little") for s in subwords], dtype=np.int64)
        spelt = np.array([len(s) > 0 for s in subwords], dtype=bool)
        by_first = np.bincount(first, counts * spelt, minlength=1)
        common = np.argsort(-by_first, kind="stable")[:CLASSES - 3]
        class_of = np.full(len(by_first), OTHER)
        class_of[common] = np.arange(len(common)) + 3
        classes = np.where(spelt, class_of[first], OTHER)
        classes[[w == END for w in words]] = END_CLASS
        in_class = np.bincount(classes, counts, minlength=CLASSES)
        self.share = in_class + 0.5
        self.share[RARE] += rare_tokens
        self.share /= self.share.sum()
        self.index = {w: i for i, w in enumerate(words)}
        self.column = pa.array(words, pa.binary()).cast(pa.string())
        self.classes = np.append(classes, RARE)
        self.within = np.zeros(len(words) + 1)
        self.base = np.append(unigram(counts), 0.0)

    def look_up(self, texts: list[list[bytes]]) -> np.ndarray:
        """Positions of all tokens among the common words; -1, the last entry, for rare ones."""
        flat = [w for text in texts for w in text]
        return np.fromiter(map(self.index.get, flat, repeat(-1)), dtype=np.int64, count=len(flat))

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Positions of all tokens of these texts as in ``look_up``, how many each text has, and the rare ones."""
        found, lengths = split_texts(texts, lower=True)
        at = pc.index_in(found, value_set=self.column)
        rare = as_bytes(found.filter(at.is_null()))
        ends, end = np.cumsum(lengths), self.index.get(END, -1)
        if end < 0:
            rare = np.insert(np.array(rare, dtype=object), np.append(0, np.cumsum(at.is_null()))[ends], END).tolist()
        return np.insert(at.fill_null(-1).to_numpy().astype(np.int64), ends, end), lengths + 1, rare

    def starts(self, words: list[bytes]) -> np.ndarray:
        """What the speller takes each word to start as."""
        return np.minimum(self.classes[self.look_up([words])], NAMED)


def _with_subwords(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``subwords``, the ids of each word."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = library_pieces(tokenizer_json)
        for batch in batches:
            found = encode([w for w in batch["word"] if w != END])
            yield batch.assign(subwords=[found[w] if w != END else b"" for w in batch["word"]])

    return words.mapInPandas(split, "word binary, c long, subwords binary")


@dataclass(frozen=True)
class Totals:
    """Training tokens and distinct training words, and the least count of a common word."""

    tokens: int
    words: int
    least: float

    def unigram(self, count: np.ndarray) -> np.ndarray:
        """log10 of the add-one probability of words with these counts."""
        return np.log10((count + 1) / (self.tokens + self.words + 1))


def learn_lexicon(words: DataFrame) -> tuple[Lexicon, list[bytes], Totals]:
    """Collect the commonest words: those above the smallest count that keeps them within ``HEAD_WORDS``.

    Also returns their subwords, in the lexicon's order.
    """
    tokens, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    sizes = (words.where(F.col("c") >= LEAST_COUNT).groupBy("c").count()
             .orderBy(F.desc("c")).limit(HEAD_WORDS).collect())
    least, held = math.inf, 0
    for row in sizes:
        held += row["count"]
        if held > HEAD_WORDS:
            break
        least = row["c"]
    head = words.where(F.col("c") >= F.lit(float(least))).toPandas().sort_values("word")
    common = head["c"].to_numpy(dtype=np.float64)
    totals = Totals(tokens, distinct, float(least))
    subwords = [bytes(s) for s in head["subwords"]]
    return Lexicon([bytes(w) for w in head["word"]], common, subwords, tokens - int(common.sum()), totals.unigram), subwords, totals


def average(copies: DataFrame, flat: np.ndarray) -> np.ndarray:
    """Mean of the networks that tasks have trained, by what each has ``seen``; ``flat`` if there is none.

    ``copies`` has the rows of ``in_parts``.
    """

    def mean(parts: pd.DataFrame) -> pd.DataFrame:
        weights = np.array([np.frombuffer(w, dtype=np.float32) for w in parts["weights"]])
        return pd.DataFrame({"part": parts["part"].iloc[:1], "weights": [
            np.average(weights, axis=0, weights=parts["seen"]).astype(np.float32).tobytes()]})

    found = copies.groupBy("part").applyInPandas(mean, "part int, weights binary").toPandas().sort_values("part")
    return np.frombuffer(b"".join(found["weights"]), dtype=np.float32).copy() if len(found) else flat


def in_parts(flat: np.ndarray, seen: float) -> pd.DataFrame:
    """One trained network, as rows of ``part``, ``seen`` and ``weights``."""
    parts = [flat[at:at + WEIGHTS_AT_ONCE].tobytes() for at in range(0, len(flat), WEIGHTS_AT_ONCE)]
    return pd.DataFrame({"part": range(len(parts)), "seen": float(seen), "weights": parts})


def count_subwords(words: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id of the vocabulary occurs in the training words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vocabulary)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["subwords"]), dtype="<u4"),
                                 np.repeat(batch["c"], batch["subwords"].map(len) // 4), vocabulary)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"id": held, "c": total[held]})

    found = (words.where("c > 0").select("subwords", "c").mapInPandas(count, "id int, c double")
             .groupBy("id").agg(F.sum("c").alias("c")).toPandas())
    return np.bincount(found["id"], found["c"], vocabulary)


def train_speller(words: DataFrame, lexicon, totals: Totals, vocabulary: int) -> Speller:
    """Train on every training word, by averaging the networks of all tasks after each round.

    A word comes up the more often the commoner it is, spread over tasks and
    rounds, and its weights add up to its count.  ``lexicon`` is the broadcast lexicon.
    """
    speller = Speller(count_subwords(words, vocabulary), totals.tokens, NAMED + 1)
    each = max(1, totals.tokens) / max(1, totals.words, LEAST_SPELLINGS)
    copies = max(1, round((totals.words + totals.tokens / each) / SPELLINGS_PER_COPY))
    rows = (words.where((F.col("c") > 0) & (F.col("word") != F.lit(END)))
            .withColumn("times", F.ceil(F.col("c") / F.lit(each)))
            .withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
            .select("word", "subwords", (F.col("c") / F.col("times")).alias("weight"), F.xxhash64("word", "time").alias("place")))
    for turn, rate in enumerate(SPELLING_RATES):
        def train(batches: Iterator[pd.DataFrame], start: Speller = speller, rate: float = rate) -> Iterator[pd.DataFrame]:
            net = start.copy()
            seen = 0.0
            for batch in batches:
                starts = lexicon.value.starts(batch["word"].tolist())
                context, target, word = net.positions(batch["subwords"].tolist(), starts, starts == NAMED)
                net.train(context, target, batch["weight"].to_numpy()[word], rate)
                seen += batch["weight"].sum()
            if seen:
                yield in_parts(net.flat, seen)

        own = rows.where(F.pmod("place", F.lit(len(SPELLING_RATES))) == turn)
        trained = own.repartition(copies).sortWithinPartitions("place").drop("place").mapInPandas(
            train, "part int, seen double, weights binary")
        speller = speller.copy(average(trained, speller.flat))
    return speller


def train_network(texts: DataFrame, lexicon, share: np.ndarray) -> Network:
    """Train on all windows of every text, by averaging the networks of all tasks after each round.

    Every window is learned from in one of the rounds.
    ``lexicon`` is the broadcast lexicon.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_steps(batch["text"].tolist()):
                context, target = training_windows(batch["text"].iloc[part].tolist(), lexicon.value)
                yield pd.DataFrame({"context": [c.tobytes() for c in context], "target": [t.tobytes() for t in target],
                                    "round": np.arange(len(context)) % ROUNDS})

    rows = keep(texts.select("text").mapInPandas(cut, "context binary, target binary, round int"), "training-windows")
    flat = Network.fresh(share).flat
    for turn in range(ROUNDS):
        def train(batches: Iterator[pd.DataFrame], start: np.ndarray = flat) -> Iterator[pd.DataFrame]:
            net = Network(start.copy())
            seen = 0
            for batch in batches:
                net.train(np.frombuffer(b"".join(batch["context"]), dtype=np.uint8).reshape(-1, CONTEXT),
                          np.frombuffer(b"".join(batch["target"]), dtype=np.uint8).reshape(-1, SCORED))
                seen += len(batch)
            if seen:
                yield in_parts(net.flat, seen)

        flat = average(rows.where(F.col("round") == turn).select("context", "target").mapInPandas(
            train, "part int, seen double, weights binary"), flat)
    return Network(flat)


def score_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Log10 probability of every whole text, beside that of an add-one unigram model.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.  A null or empty
    text is just an end token.  Repeated rows are scored separately; other
    columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    learned = docs.where(~is_held_out(F.col("doc_id")))
    words = keep(_with_subwords(count_words(docs), tokenizer_json), "words")
    common, subwords, totals = learn_lexicon(words)
    speller = train_speller(words, sc.broadcast(common), totals, Tokenizer.from_str(tokenizer_json).get_vocab_size())
    starts = np.minimum(common.classes[:-1], NAMED)
    common.within[:-1] = np.where(common.classes[:-1] == END_CLASS, 0.0, speller.log10(subwords, starts, starts == NAMED))
    lexicon = sc.broadcast(common)
    network = train_network(learned, lexicon, common.share)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lexicon.value
        for batch in batches:
            for part in in_steps(batch["text"].tolist()):
                at, lengths, rare = known.read(batch["text"].iloc[part].tolist())
                classes = known.classes[at]
                context, scored, real = windows(classes, lengths)
                values = np.empty(len(at))
                for i in range(0, len(context), 128):
                    rows = slice(i, i + 128)
                    found = network.log10(context[rows], classes[scored[rows]])
                    values[scored[rows][real[rows]]] = found[real[rows]]
                starts = np.cumsum(lengths) - lengths
                n_rare = np.add.reduceat(at < 0, starts, dtype=np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                    "n_tokens": lengths,
                    "n_common": lengths - n_rare,
                    "base": np.add.reduceat(known.base[at], starts),
                    "score": np.add.reduceat(values + known.within[at], starts),
                    "rare": [rare[a:b] for a, b in pairwise([0, *np.cumsum(n_rare).tolist()])]})

    parts = keep(docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_tokens long, n_common long, base double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "common-scores")

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rare = np.full(len(batch), RARE)
            yield batch[["word", "c"]].assign(rare_score=speller.log10(batch["subwords"].tolist(), rare, rare == NAMED))

    spelt = words.where(F.col("c") < F.lit(totals.least)).mapInPandas(spell, "word binary, c long, rare_score double")
    scored = parts.select("row", F.explode("rare").alias("word")).join(spelt, "word").select(
        "row", (F.col("c") > 0).cast("long").alias("seen"),
        F.log10((F.col("c") + 1) / F.lit(float(totals.tokens + totals.words + 1))).alias("rare_base"), "rare_score")
    sums = (scored.groupBy("row")
            .agg(*(F.sum(c).alias(c) for c in ("seen", "rare_base", "rare_score"))))
    zero = F.lit(0.0)
    return parts.join(sums, "row", "left").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_common") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"))
