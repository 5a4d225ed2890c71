"""Phrases whose words keep company: counts of word sequences, and how firmly each holds together.

Counting follows the vertical partitioning of a suffix tree. Each word of a text starts a suffix,
cut off after the longest phrase wanted, and also where it cannot be frequent any more: a phrase is
at most as frequent as its word pairs, so one pass counts pairs first. The suffixes are divided into
groups by their first words, so that each group fits a memory budget; prefixes too frequent for it
are made longer. Each group builds its own part of the tree, in which a phrase's count is the sum
over the leaves below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalaplan.llm.storage import stored
from kalaplan.session import ship_package

WORDS = 4            # longest phrase
LEAST = 30           # occurrences of a phrase worth a look
PART = 80            # percent of a phrase's occurrences that make it a mere part of a longer one
SCALE = 2_000_000    # score of a phrase whose two parts never occur without each other, times two
BUDGET = 64_000_000  # bytes of leaves in a group
PREFIXES = 4096      # classes of first words, the units that groups are made of
BITS = 27            # size of the filter of frequent pairs: 2 ** BITS bits, whatever the input
TEXT_BYTES = 3_000_000

BREAK = b"\xff"      # no byte of UTF-8 text
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def _parts(batches):
    """(lang, numbers of the words, the words) of texts of one language, a few megabytes at a time."""
    for batch in batches:
        step = max(1, int(len(batch) * TEXT_BYTES / max(batch.nbytes, 1)))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            texts = part.column("text").cast(pa.binary())
            langs = part.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                chosen = BREAK.join(texts.filter(pc.equal(langs.indices, k)).to_pylist())
                spaced = chosen.lower().translate(BREAKS).replace(BREAK, b" " + BREAK + b" ")
                coded = pa.array([BREAK, *spaced.split()], pa.binary()).dictionary_encode()
                yield lang, coded.indices.to_numpy()[1:], coded.dictionary  # the break is number 0


def _pair_names(lang: str, words: np.ndarray, known: pa.Array) -> np.ndarray:
    """A 64-bit name of each word and its successor, 0 where a break lies between."""
    seed = xxhash.xxh64_intdigest(lang) & 0x7FFFFFFF
    name = np.array([xxhash.xxh64_intdigest(w, seed) for w in known.to_pylist()], np.uint64)[words]
    pair = (name[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ name[1:]
    pair = (pair ^ (pair >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    pair[(words[:-1] == 0) | (words[1:] == 0)] = 0
    return pair


def frequent_pairs(texts: DataFrame) -> np.ndarray:
    """A filter that holds every word pair with LEAST occurrences, and few others, in a fixed number of bits."""
    def run(batches):
        for lang, words, known in _parts(batches):
            if len(words) > 1:
                pair, count = np.unique(_pair_names(lang, words, known), return_counts=True)
                yield pa.record_batch([pa.array(pair.view(np.int64)), pa.array(count)], names=["pair", "count"])
    counts = texts.mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    bit = F.col("pair").bitwiseAND(2 ** BITS - 1) + 1
    blocks = (counts.where((F.col("count") >= LEAST) & (F.col("pair") != 0)).select(bit.alias("bit"))
              .groupBy(F.bitmap_bucket_number("bit").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    found = np.zeros(2 ** BITS // 8, np.uint8)
    for block, bits in blocks.collect():  # at most 2 ** BITS bits in all
        found[(block - 1) * 4096:block * 4096] = np.frombuffer(bits, np.uint8)
    return found


def leaves(texts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """lang, phrase, count of the cut suffixes; each word occurrence starts exactly one."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches):
        for lang, words, known in _parts(batches):
            bit = np.append(_pair_names(lang, words, known), np.zeros(WORDS, np.uint64)) & np.uint64(2 ** BITS - 1)
            joined = (shared.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            joined[:len(words) - 1] &= (words[:-1] != 0) & (words[1:] != 0)
            joined[max(len(words) - 1, 0):] = False
            n, size = len(words), len(known) + 1
            padded = np.append(words, np.zeros(WORDS, words.dtype)).astype(np.int64)
            alone = np.bincount(words[~joined[:n]], minlength=len(known))
            alone[0] = 0
            single = np.flatnonzero(alone)
            known = pa.concat_arrays([pa.array([""]), known.slice(1).cast(pa.string())])
            if len(single):
                yield _leaf_rows(lang, known.take(pa.array(single)), alone[single])
            start = np.flatnonzero(joined[:n])
            if not len(start):
                continue
            # break number 0 marks the end of a suffix shorter than the longest phrase
            deeper = joined[start + 1]
            third = np.where(deeper, padded[start + 2], 0)
            fourth = np.where(deeper & joined[start + 2], padded[start + 3], 0)
            head, tail = padded[start] * size + padded[start + 1], third * size + fourth
            order = np.lexsort((tail, head))
            head, tail = head[order], tail[order]
            first = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
            count = np.diff(np.append(first, len(head)))
            columns = [known.take(pa.array(c, mask=c == 0)) for c in
                       (head[first] // size, head[first] % size, tail[first] // size, tail[first] % size)]
            yield _leaf_rows(lang, pc.binary_join_element_wise(*columns, " ", null_handling="skip"), count)
    return texts.mapInArrow(run, "lang string, phrase string, count long")


def _leaf_rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.repeat(pa.scalar(lang), len(phrases)), phrases, pa.array(counts.astype(np.int64))],
                           names=["lang", "phrase", "count"])


def grouped_by_prefix(found: DataFrame) -> DataFrame:
    """Leaves with the ``group`` of their prefix, and whether it holds ``whole`` subtrees.

    Classes of first words are packed into groups up to the budget. A class beyond it is divided
    by the first three words instead."""
    first = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 1)), F.lit(PREFIXES)).cast("int")
    classed = found.withColumn("class", first)
    sizes = classed.groupBy("class").agg(F.sum(F.octet_length("phrase") + 16).alias("size")).collect()
    plan, group, room = [], -1, 0
    for name, size in sorted(sizes):  # at most PREFIXES
        ways = -(-size // BUDGET)
        if ways > 1:
            plan.append((name, group + 1, ways))
            group, room = group + ways, 0
            continue
        if size > room:
            group, room = group + 1, BUDGET
        room -= size
        plan.append((name, group, 1))
    groups = found.sparkSession.createDataFrame(plan, "class int, base long, ways long")
    deeper = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 3)), F.col("ways"))
    return (classed.join(F.broadcast(groups), "class")
                   .select((F.col("base") + deeper).alias("group"), (F.col("ways") == 1).alias("whole"),
                           "lang", "phrase", "count").repartition(max(group + 1, 1), "group"))


def frequent_phrases(found: DataFrame) -> DataFrame:
    """lang, phrase, count of all phrases of up to WORDS words with LEAST occurrences."""
    above = F.slice(F.array(*[F.substring_index("phrase", " ", k + 1) for k in range(WORDS)]), 1,
                    F.size(F.split("phrase", " ", -1)))
    nodes = (grouped_by_prefix(found).select("group", "whole", "lang", F.explode(above).alias("phrase"), "count")
             .groupBy("group", "whole", "lang", "phrase").agg(F.sum("count").alias("count")))
    kept = nodes.where(~F.col("whole") | (F.col("count") >= LEAST))
    return kept.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST)


def collocations(docs: DataFrame, top: int | None = None) -> DataFrame:
    """Phrases of two to four words that hold together, ranked within each language.

    Phrases stay within what punctuation and line ends divide; A-Z count as lower case. A phrase with
    ``a`` occurrences is cut in two wherever that lowers its score 2,000,000 * a / (l + r) most, ``l`` and
    ``r`` being the occurrences of the parts; ties go to the earliest cut. Phrases that nearly always
    occur within one longer phrase are left out. Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score, the ``top`` ranks of each language or all. Rows without a language count as
    ``und``; null and empty texts have no words; repeated rows and ids count each time; a language
    without frequent phrases, or an empty table, gives no rows."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
                        docs["text"].alias("text")).where(F.length("text") > 0)
    found = stored(leaves(texts, frequent_pairs(texts)), "suffixes")
    totals = found.groupBy("lang").agg(F.sum("count").alias("n"))
    known = stored(frequent_phrases(found), "phrases")

    words = F.split("phrase", " ", -1)
    longer = known.withColumn("words", words).withColumn("size", F.size("words")).where("size > 1")

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")
    cuts = longer.select("lang", "phrase", F.col("count").alias("a"), "words", "size",
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase")
                  .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))

    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(
        F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: F.array_join(F.slice("words", i, s), " "))))
    around = (longer.where("size > 2").select("lang", F.explode(places).alias("phrase"), F.col("count").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * PART))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals) if top is not None else totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
