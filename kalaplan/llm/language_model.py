"""A hidden Markov model of word sequences, trained on a corpus and applied to every text.

Frequent words are symbols of their own; the others fall into classes by their
last two bytes. Latent states emit symbols, and a word's probability within its
class comes from its count. Baum-Welch adds up expected counts over all
partitions in each round; the scaled forward recursion then gives the exact
probability of each whole text. Word counts stay in a table that grows with the
corpus; only the frequent words and the model's parameters, both of fixed size,
are sent to the executors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.llm.storage import map_texts, stored
from kalaplan.session import ship_package

FREQUENT = 32_767  # words that are symbols of their own
CLASSES = 64  # classes of the other words
STATES = 4
ROUNDS = 5
SEGMENT = 128  # words per sequence in training
SLICE = 2048  # sequences counted at once
END = b"\n"  # stands for the end of a text; no word contains white space
SMOOTHING = 0.01


def words(text: str) -> list[bytes]:
    """Runs of characters without ASCII white space, with A-Z lower-cased, and the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``texts (text)``; counted within tasks before the shuffle."""
    ship_package(texts.sparkSession)

    def count(batches):
        total: Counter = Counter()

        def rows():
            return pa.record_batch([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                   names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                total.update(words(text.as_py()))
                if len(total) > 400_000:
                    yield rows()
                    total.clear()
        yield rows()

    return texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word binary, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Start, transition and emission probabilities of the latent states."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbol x state

    @classmethod
    def initial(cls, weights: np.ndarray, states: int, seed: int) -> Model:
        """States that prefer different symbols at random and tend to last."""
        random = np.random.default_rng(seed)
        emit = (weights + SMOOTHING)[:, None] * random.exponential(size=(len(weights), states))
        move = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, symbols: int, states: int) -> Model:
        start, move, emit = np.split(counts + SMOOTHING, [states, states + states * states])
        move, emit = move.reshape(states, states), emit.reshape(symbols, states)
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def expected_counts(self, segments: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Expected uses of starts, moves and emissions over padded sequences of symbols (one per row).

        Arrays are state x time x sequence, longest sequences first, so that every
        step works on long contiguous rows and leaves out the sequences that have ended."""
        order = np.argsort(-sizes, kind="stable")
        symbols, sizes = segments[order].T[:sizes.max()], sizes[order]
        length = len(symbols)
        live = np.searchsorted(-sizes, -np.arange(length), side="left")  # sequences longer than t
        seen = np.take(np.ascontiguousarray(self.emit.T), symbols, axis=1)
        use, scale = np.zeros_like(seen), np.empty(symbols.shape)
        now = self.start[:, None]
        for t, n in enumerate(live):
            now = (self.move.T @ now[:, :n] if t else now) * seen[:, t, :n]
            scale[t, :n] = now.sum(axis=0)
            now /= scale[t, :n]
            use[:, t, :n] = now
        moves, back = np.zeros_like(self.move), np.ones((len(self.start), live[-1]))
        for t in range(length - 1, 0, -1):
            n = live[t]
            use[:, t, :n] *= back
            back *= seen[:, t, :n]
            back /= scale[t, :n]
            moves += use[:, t - 1, :n] @ back.T
            ahead, back = back, np.ones((len(self.start), live[t - 1]))
            back[:, :n] = self.move @ ahead
        use[:, 0] *= back
        emits = np.stack([np.bincount(symbols.ravel(), k.ravel(), len(self.emit)) for k in use], axis=1)
        return np.concatenate([use[:, 0].sum(axis=1), (self.move * moves).ravel(), emits.ravel()])

    def log10_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact probability of each whole sequence, by the scaled forward recursion."""
        sizes = np.array(list(map(len, texts)))
        order = np.argsort(-sizes, kind="stable")
        offsets = np.concatenate(([0], np.cumsum(sizes)))[order]
        symbols, lengths = np.concatenate(texts), sizes[order]
        live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sequences longer than t
        emit, total, now = np.ascontiguousarray(self.emit.T), np.zeros(len(texts)), self.start[:, None]
        for t, n in enumerate(live):
            now = (self.move.T @ now[:, :n] if t else now) * np.take(emit, symbols[offsets[:n] + t], axis=1)
            scale = now.sum(axis=0)
            now /= scale
            total[:n] += np.log10(scale)
        result = np.empty(len(texts))
        result[order] = total
        return result


def segments(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences cut into rows of at most ``SEGMENT`` symbols, padded with zeros, and their sizes."""
    counts = [-(-len(t) // SEGMENT) for t in texts]
    table, sizes, at = np.zeros((sum(counts), SEGMENT), np.int64), np.full(sum(counts), SEGMENT), 0
    for text, n in zip(texts, counts):
        table[at:at + n].reshape(-1)[:len(text)] = text
        sizes[at + n - 1] = len(text) - (n - 1) * SEGMENT
        at += n
    return table, sizes


def train(sequences: DataFrame, weights: np.ndarray, states: int, rounds: int, seed: int) -> Model:
    """Baum-Welch over ``sequences (symbols)``: each round adds up the partitions' expected counts."""
    model = Model.initial(weights, states, seed)
    for _ in range(rounds):
        def count(batches, model=model):
            total = 0.0
            for batch in batches:
                texts = [np.frombuffer(s.as_py(), np.uint16) for s in batch.column(0)]
                table, sizes = segments(texts)
                for k in range(0, len(table), SLICE):
                    total = total + model.expected_counts(table[k:k + SLICE], sizes[k:k + SLICE])
            if np.ndim(total):
                used = np.flatnonzero(total)
                yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["i", "n"])

        summed = sequences.mapInArrow(count, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(states + states * states + len(weights) * states)
        counts[summed["i"].to_numpy(np.int64)] = summed["n"].to_numpy(float)
        model = Model.from_counts(counts, len(weights), states)
    return model


def scored(docs: DataFrame, learn_from: Column, keep: list[str] | None = None, states: int = STATES,
           rounds: int = ROUNDS, seed: int = 5) -> DataFrame:
    """Every document's log10 probability under a model learnt from the rows where ``learn_from`` holds.

    Adds ``learnt`` (whether the row was learnt from), ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score``
    (single words with add-one counts) and ``score`` (the hidden Markov model). The
    kept columns (all by default) come back in ``row``. A null or empty text is
    just an end; words never seen share one unknown word per class; with nothing
    to learn from, all symbols are alike; an empty table gives an empty result."""
    columns = docs.columns if keep is None else keep
    marked = docs.select(F.struct(F.struct(*[docs[c] for c in columns]).alias("row"),
                                  F.coalesce(learn_from, F.lit(False)).alias("learnt"),
                                  F.monotonically_increasing_id().alias("place")).alias("own"), "text")
    counts = stored(word_counts(marked.where("own.learnt").select("text")), "word_counts")
    frequent = {bytes(r["word"]): r["n"] for r in counts.where(F.col("word") != F.lit(END)).orderBy(
        F.desc("n"), "word").limit(FREQUENT).collect()}
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n").alias("n")).first()["n"] or 0
    number = {END: 0} | {w: i for i, w in enumerate(frequent, 1)}
    first_class = FREQUENT + 1
    rare = counts.where(~F.col("word").isin(END)).withColumn(
        "class", F.pmod(F.crc32(F.expr("substring(word, -2)")), F.lit(CLASSES)).cast("int"))
    fewest = min(frequent.values(), default=0)
    least = fewest, max((w for w, n in frequent.items() if n == fewest), default=b"")
    rare = rare.where((F.col("n") < least[0]) | ((F.col("n") == least[0]) & (F.col("word") > F.lit(least[1]))))
    classes = {r["class"]: (r["n"], r["v"]) for r in rare.groupBy("class").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    weights = np.zeros(first_class + CLASSES)
    weights[:len(number)] = [ends, *frequent.values()]
    within = np.zeros(len(weights))  # the denominator of a word's probability in its class
    for k in range(CLASSES):
        n, v = classes.get(k, (0, 0))
        weights[first_class + k], within[first_class + k] = n, np.log10(n + v + 1)
    n_train = int(weights.sum())
    n_distinct = len(frequent) + (ends > 0) + sum(v for _, v in classes.values())
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def make():
        known = shared.value.get

        def encode(text):
            symbols, others = [], []
            for word in words(text):
                i = known(word)
                if i is None:
                    i = first_class + zlib.crc32(word[-2:]) % CLASSES
                    others.append(word)
                symbols.append(i)
            return np.array(symbols, np.uint16).tobytes(), others
        return lambda texts: list(zip(*map(encode, texts)))

    sequences = stored(map_texts(marked, make, [T.StructField("symbols", T.BinaryType()),
                                                T.StructField("others", T.ArrayType(T.BinaryType()))], ["own"]), "sequences")
    model = train(sequences.where("row.own.learnt").select("symbols"), weights, states, rounds, seed)
    own_log = np.where(np.arange(len(weights)) < first_class, np.log10(weights + 1), 0.0)

    def score(batches):
        for batch in batches:
            texts = [np.frombuffer(s.as_py(), np.uint16) for s in batch.column(1)]
            if not texts:
                continue
            starts = np.concatenate(([0], np.cumsum(list(map(len, texts)))))[:-1]
            symbols = np.concatenate(texts)
            seen = (weights[symbols] > 0) & (symbols < first_class)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(np.r_[starts, len(symbols)])),
                 pa.array(np.add.reduceat(seen.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(own_log[symbols], starts)),
                 pa.array(model.log10_probability(texts) - np.add.reduceat(within[symbols], starts))],
                names=["own", "n_tokens", "known", "own_sum", "hidden"])

    schema = T.StructType([sequences.schema["row"].dataType["own"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("known", T.LongType()), T.StructField("own_sum", T.DoubleType()),
                           T.StructField("hidden", T.DoubleType())])
    result = sequences.select("row.own", "symbols").mapInArrow(score, schema)
    # The counts of the other words come from the table, whatever its size.
    others = sequences.select(F.col("row.own.place").alias("place"), F.explode("others").alias("word")).join(
        rare.select("word", "n"), "word").groupBy("place").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("other_sum"), F.count(F.lit(1)).alias("other_known"))
    total = F.coalesce("other_sum", F.lit(0.0))
    return result.join(others, F.col("own.place") == F.col("place"), "left").select(
        F.col("own.row").alias("row"), F.col("own.learnt").alias("learnt"), "n_tokens",
        (F.col("known") + F.coalesce("other_known", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("own_sum") + total - F.col("n_tokens") * float(np.log10(n_train + n_distinct + 1))).alias("base_score"),
        (F.col("hidden") + total).alias("score"))
