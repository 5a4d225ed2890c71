"""Benchmark items that occur in training documents, verbatim, edited or paraphrased.

Every word sequence that a document shares with an item is a seed, so an edited
copy is found by whichever sequences its edits left whole. The words around a
seed are aligned with the item (Smith-Waterman), so copies with replaced, added
or dropped words score nearly as high as exact ones, while documents that share a
phrase by chance do not. Seeds that few documents hold are tried first: they
mostly lie in the copy, whose score then rules out the other places. The items are a reference set: they are handled in blocks of bounded size,
each of which is sent to the executors, and the documents are never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.llm.storage import map_texts, stored
from kalaplan.session import ship_package

SEED_WORDS = 3
LEAST_SCORE = 0.5
BLOCK_BYTES = 16_000_000  # text of the items that are sent to the executors at once
DIAGONALS = 64

PUNCTUATION = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))

MATCH = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
                      T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType())])


def words(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them."""
    return (text or "").lower().encode("utf-8", "replace").translate(PUNCTUATION).split()


class Items:
    """A block of benchmark items as word numbers, with an index of their sequences."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.texts = [], []
        self.short: list[tuple[int, list[int]]] = []  # items without a whole sequence are looked for as they are
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            if 0 < len(numbers) < SEED_WORDS:
                self.short.append((item, numbers))
            if len(numbers) >= SEED_WORDS:
                self.ids.append(item)
                self.texts.append(np.array(numbers, np.int64))
        codes = [self.codes(t) for t in self.texts]
        self.grams, which = np.unique(np.concatenate(codes or [np.zeros(0, np.int64)]), return_inverse=True)
        owner = np.repeat(np.arange(len(codes)), list(map(len, codes)))
        offset = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, np.int64)])
        places = np.stack([which, owner, offset], axis=1).astype(np.int64)
        self.places = places[np.argsort(which, kind="stable")]
        self.first = np.searchsorted(self.places[:, 0], np.arange(len(self.grams) + 1))
        self.documents = np.zeros(len(self.grams), np.int64)  # how many documents hold each sequence
        self.counts = [np.unique(t, return_counts=True) for t in self.texts]

    def shared_words(self, item: int, passage: np.ndarray) -> int:
        """How many of an item's words a passage holds, repeated ones as often as both have them.

        No alignment of the two scores more."""
        known, wanted = self.counts[item]
        spot = np.minimum(np.searchsorted(known, passage), len(known) - 1)
        return int(np.minimum(np.bincount(spot[known[spot] == passage], minlength=len(known)), wanted).sum())

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """One number per sequence of words, -1 where a word is not in any item."""
        n = len(numbers) - SEED_WORDS + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        size, code, known = len(self.vocabulary) + 1, np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(SEED_WORDS):
            code = code * size + numbers[k:k + n]
            known &= numbers[k:k + n] > 0
        return np.where(known, code, -1)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a text holds a sequence of some item, and which."""
        codes = self.codes(numbers)
        at = np.flatnonzero(codes >= 0)
        if not len(at) or not len(self.grams):
            return at[:0], at[:0]
        spot = np.minimum(np.searchsorted(self.grams, codes[at]), len(self.grams) - 1)
        same = self.grams[spot] == codes[at]
        return at[same], spot[same]


def short_matches(items: Items, numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """(item_id, first word, last word) of the items of one or two words that a text holds, at their first place."""
    found = []
    for item, wanted in items.short:
        starts = np.ones(max(len(numbers) - len(wanted) + 1, 0), bool)
        for k, word in enumerate(wanted):
            starts &= numbers[k:k + len(starts)] == word
        if starts.any():
            at = int(starts.argmax())
            found.append((item, at, at + len(wanted) - 1))
    return found


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment's score and where in the passage it starts and ends.

    A matching word scores 1; a replaced, added or dropped one costs 1."""
    n = len(passage)
    steps = np.arange(n + 1)
    row, begin = np.zeros(n + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1, -1)
        up = row[1:] - 1
        score = np.zeros(n + 1, np.int64)
        origin = steps.copy()
        score[1:] = np.maximum(0, np.maximum(diagonal, up))
        origin[1:] = np.where(score[1:] == 0, steps[1:], np.where(diagonal >= up, begin[:-1], begin[1:]))
        lifted = (score + steps) * (n + 2) + (n + 1 - steps)  # gaps along the passage: a running maximum
        source = n + 1 - np.maximum.accumulate(lifted) % (n + 2)
        score = score[source] - (steps - source)
        row, begin = score, origin[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), int(begin[at]), at)
    return best


def matches(items: Items, numbers: np.ndarray, at: np.ndarray, grams: np.ndarray, least: float) -> list[dict]:
    """The items whose alignment with the text around one of their seeds scores at least ``least``."""
    if not len(at):
        return []
    rarest = np.argsort(items.documents[grams], kind="stable")
    at, grams = at[rarest], grams[rarest]
    first, last = items.first[grams], items.first[grams + 1]
    count = last - first
    which = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner = items.places[which, 1]
    band = (np.repeat(at, count) - items.places[which, 2]) // DIAGONALS
    _, tries = np.unique(owner * (np.ptp(band) + 1) + band - band.min(), return_index=True)
    tries.sort()
    found: dict[int, tuple] = {}
    for item, b in zip(owner[tries].tolist(), band[tries].tolist()):
        text = items.texts[item]
        size = len(text)
        start = max(0, b * DIAGONALS - size // 2)
        passage = numbers[start:(b + 1) * DIAGONALS + size + size // 2]
        best = found.get(item, (0, 0))  # of equal scores, the first in the text counts
        most = items.shared_words(item, passage)
        if most < least * size or (most, -b) <= best[:2]:
            continue
        score, begin, end = align(text, passage)
        if score >= least * size and (score, -b) > best[:2]:
            found[item] = (score, -b, start + begin, start + end - 1)
    return [{"item_id": items.ids[i], "score": s / len(items.texts[i]), "first_word": a, "last_word": z}
            for i, (s, _, a, z) in sorted(found.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                 least: float = LEAST_SCORE) -> DataFrame:
    """Every document with the benchmark items it contains (``matches``, empty for clean ones).

    A match holds ``item_id``, the alignment score as a share of the item's words,
    and the first and last matched word of the document. The kept columns (all by
    default) come back in ``row``. Null and empty documents match nothing, and null and
    empty items match no document; items of one or two words match where they stand as they
    are; items repeated under one id are each looked for; an empty table on
    either side gives no matches."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text")).where(
        "item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    columns = docs.columns if keep is None else keep
    current, found = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), "text",
                                 F.array().cast(T.ArrayType(MATCH)).alias("matches")), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        found = _in_block(current, Items([(r["item_id"], r["text"]) for r in rows.collect()]), least,
                          last=block == blocks - 1)
        current = found
    ship_package(spark)
    return found.select("row", "matches")


def _in_block(docs: DataFrame, items: Items, least: float, last: bool) -> DataFrame:
    """Add the matches with one block of items."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(items)

    def make():
        index = shared.value
        number = index.vocabulary.get

        def scan(text):
            numbers = np.array([number(w, 0) for w in words(text)], np.int32)
            short = [{"item_id": i, "score": 1.0, "first_word": a, "last_word": z}
                     for i, a, z in short_matches(index, numbers)]
            at, grams = index.find(numbers)
            if not len(at):
                return b"", b"", b"", short
            return numbers.tobytes(), at.astype(np.int32).tobytes(), grams.astype(np.int32).tobytes(), short
        return lambda texts: list(zip(*map(scan, texts)))

    fields = [*[T.StructField(n, T.BinaryType()) for n in ("numbers", "at", "grams")],
              T.StructField("short", T.ArrayType(MATCH))]
    scanned = stored(map_texts(docs, make, fields, ["row", "matches"] + ["text"] * (not last)), "sequences")

    def held(frames):
        for frame in frames:
            total = np.zeros(len(items.grams), np.int64)
            for g in frame["grams"]:
                total[np.unique(np.frombuffer(g, np.int32))] += 1
            some = np.flatnonzero(total)
            yield type(frame)({"gram": some, "documents": total[some]})

    counts = scanned.where(F.length("grams") > 0).select("grams").mapInPandas(
        held, "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("documents")).toPandas()
    documents = np.zeros(len(items.grams), np.int64)
    documents[counts["gram"].to_numpy(np.int64)] = counts["documents"].to_numpy(np.int64)
    items.documents = documents
    seeded = context.broadcast(items)

    @F.pandas_udf(T.ArrayType(MATCH))
    def look(numbers, at, grams):
        from pandas import Series
        return Series([matches(seeded.value, *(np.frombuffer(x, np.int32) for x in row), least)
                       for row in zip(numbers, at, grams)], dtype=object)

    hits = F.when(F.length("grams") > 0, look("numbers", "at", "grams")).otherwise(F.array().cast(T.ArrayType(MATCH)))
    passed = F.col("row")
    return scanned.select(passed["row"].alias("row"), F.concat(passed["matches"], "short", hits).alias("matches"),
                          *([] if last else [passed["text"].alias("text")]))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with the columns they came with.

    One or two words, such as a bare answer, are no passage: finding them does not make a document leave."""
    passages = F.filter("matches", lambda m: m["last_word"] - m["first_word"] >= SEED_WORDS - 1)
    return contaminated(docs, benchmark).where(F.size(passages) == 0).select("row.*")
