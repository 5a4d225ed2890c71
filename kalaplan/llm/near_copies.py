"""Near copies of documents: SimHash fingerprints within a few differing bits.

Fingerprints are mapped to the number of set bits in each two-bit segment. Two
fingerprints that differ in d bits have counts at Manhattan distance d or less,
so pairs far apart in counts need no look at their bits. Close pairs are found
on a grid: with at most 4 differing bits, one half of the counts is at distance
2 or less, and then some grid point is within one step of both. Every distinct
fingerprint is entered at each grid point within one step of either half, and
the fingerprints that meet at a point are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.llm.components import connected_components
from kalaplan.llm.storage import stored
from kalaplan.session import ship_package

SEGMENTS = 16  # two-bit segments in each half of a fingerprint
PLACE = 3 ** np.arange(SEGMENTS, dtype=np.int64)
MAX_DISTANCE = 4  # the grid finds every pair up to this many differing bits
SMALL_GROUP = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs without ASCII white space, A-Z lower-cased; shingles are that
    many words joined by one space, repeats included. A text with fewer words is
    one shingle, a text without words has fingerprint zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in zip(starts[:n].tolist(), last.tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Every document's kept columns in ``row`` and its ``fingerprint`` (bigint)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    columns = docs.columns if keep is None else keep
    return docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), simhash(docs["text"]).alias("fingerprint"))


def grid_points(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid points within one step of each half of each fingerprint, and whose they are."""
    bits = prints.view(np.uint64)
    points, owners = [], []
    for half in (0, 1):
        shifts = np.arange(half * 32, half * 32 + 32, 2, dtype=np.uint64)
        counts = np.bitwise_count((bits[:, None] >> shifts) & np.uint64(3)).astype(np.int64)
        centre = counts @ PLACE
        near = np.concatenate([centre[:, None], np.where(counts < 2, centre[:, None] + PLACE, -1),
                               np.where(counts > 0, centre[:, None] - PLACE, -1)], axis=1)
        who, which = np.nonzero(near >= 0)
        points.append(near[who, which] * 2 + half)
        owners.append(prints[who])
    return np.concatenate(points), np.concatenate(owners)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 20_000):
            points, owners = grid_points(prints[at:at + 20_000])
            yield pa.record_batch([pa.array(points), pa.array(owners)], names=["point", "fingerprint"])


def links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable in steps of at most ``distance`` bits.

    Grows one group at a time and sets aside what it has reached, so a dense
    group of m fingerprints yields m - 1 links, not all of its pairs."""
    links, left = [], prints
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            near = np.bitwise_count((left ^ x).view(np.uint64)) <= distance
            if near.any():
                found = left[near]
                links += [(int(x), int(y)) for y in found]
                frontier.extend(found)
                left = left[~near]
    return links


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each grid point; rows come sorted by point."""
    def found(points: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(points)) + 1
        starts, sizes = np.r_[0, cuts], np.diff(np.r_[0, cuts, len(points)])
        a, b = [], []
        few = np.repeat(sizes <= SMALL_GROUP, sizes)
        for step in range(1, min(SMALL_GROUP, len(points))):
            same = (points[step:] == points[:-step]) & few[step:]
            x, y = prints[step:][same], prints[:-step][same]
            near = np.bitwise_count((x ^ y).view(np.uint64)) <= distance
            a.append(x[near])
            b.append(y[near])
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            if links := links_within(prints[starts[k]:starts[k] + sizes[k]], distance):
                x, y = np.array(links, np.int64).T
                a.append(x)
                b.append(y)
        both = np.unique(np.stack([np.concatenate(a or [prints[:0]]), np.concatenate(b or [prints[:0]])]), axis=1)
        return pa.record_batch([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    held_points, held_prints = [], []
    for batch in batches:
        points, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(points):
            continue
        last = int(np.searchsorted(points, points[-1]))  # the last point may go on in the next batch
        if held_points and (last > 0 or held_points[-1][-1] != points[0]):
            yield found(np.concatenate([*held_points, points[:last]]), np.concatenate([*held_prints, prints[:last]]))
            held_points, held_prints = [], []
        elif last > 0:
            yield found(points[:last], prints[:last])
        held_points.append(points[last:])
        held_prints.append(prints[last:])
    if held_points:
        yield found(np.concatenate(held_points), np.concatenate(held_prints))


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the grid finds pairs up to {MAX_DISTANCE} differing bits")
    ship_package(prints.sparkSession)
    grid = prints.select("fingerprint").distinct().mapInArrow(_spread, "point long, fingerprint long")
    return grid.repartition("point").sortWithinPartitions("point").mapInArrow(
        lambda batches: _compare(batches, distance), "a long, b long")


def fingerprint_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``prints`` (one row per fingerprint) with the ``group`` each fingerprint belongs to, its smallest one."""
    roots = connected_components(close_pairs(prints, distance)).select(
        F.col("node").alias("fingerprint"), F.col("root").alias("group"))
    return prints.join(roots, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))


def near_copy_groups(docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE,
                     keep: list[str] | None = None) -> DataFrame:
    """Every document with its ``fingerprint``, ``group`` and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included; ``group`` tells groups apart where ids repeat. The kept columns
    (all by default) come back in ``row``. Repeated rows share a group; a group
    whose ids are all null has a null id; documents without words share fingerprint
    zero; an empty table gives an empty result."""
    columns = docs.columns if keep is None else keep
    rows = stored(fingerprints(docs, shingle, list(dict.fromkeys([*columns, "doc_id"]))), "fingerprints")
    prints = fingerprint_groups(rows.groupBy("fingerprint").agg(F.min("row.doc_id").alias("first")), distance)
    ids = prints.groupBy("group").agg(F.min("first").alias("component_id"))
    named = prints.join(ids, "group").select("fingerprint", "group", "component_id")
    return rows.join(named, "fingerprint").select(
        F.struct(*[F.col("row")[c].alias(c) for c in columns]).alias("row"), "fingerprint", "group", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``.

    Rows that repeat that ``doc_id`` within the group count as copies too. A group
    whose ids are all null keeps one of its rows. The texts are moved once, when
    the chosen rows are picked."""
    numbered = docs.select(F.struct("*").alias("doc"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text"),
                           F.monotonically_increasing_id().alias("place"))
    rows = stored(fingerprints(numbered, shingle, ["doc", "doc_id", "place"]), "fingerprints")
    first = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row.place")
    prints = fingerprint_groups(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), distance)
    best = prints.groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.place").alias("kept"))
    return rows.join(best, F.col("row.place") == F.col("kept"), "left_semi").select("row.doc.*")
