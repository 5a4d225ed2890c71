"""Byte strings that an earlier document already holds.

Finds every 50-byte string that also starts in a document with a smaller id, as a
suffix array cut off after 50 bytes would, without sorting all suffixes of all
texts. Every 50-byte string is represented by the smallest name among its 20-byte
strings, so equal strings always have the same representative:

1. The representatives of each text, one place in sixteen, are sorted and compared
   with those of other texts. Only strings whose representative another text also
   has can repeat. Names are short here: a false match only leaves more to compare.
2. The remaining strings travel as pieces of text, neighbours with the same
   representative in one piece. Per bucket of representatives the suffixes of the
   pieces are sorted by their first 50 bytes, and neighbours are compared byte by byte.

Both steps move packed arrays instead of a row for each place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.llm.storage import stored
from kalaplan.session import ship_package

LENGTH = 50
PART = 20
SLICE = 1_000_000
CHUNK_BYTES = 8_000_000
BUCKET_BYTES = 16_000_000
COMMON = 100_000
ZSTD = "zstd"


def names(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes from each position on; equal strings have equal names."""
    if len(text) < length:
        return np.zeros(0, np.int64)
    name, size = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1

    def joined(shift: int, count: int) -> np.ndarray:
        both = name[:count] * np.uint64(0xC2B2AE3D27D4EB4F) + name[shift:shift + count]
        both ^= both >> np.uint64(29)
        both *= np.uint64(0xBF58476D1CE4E5B9)
        return both ^ (both >> np.uint64(32))

    while 2 * size <= length:
        name, size = joined(size, len(text) - 2 * size + 1), 2 * size
    return joined(length - size, len(text) - length + 1).view(np.int64)


def pieces(text: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring 50-byte strings with one representative: the first's place, their number and the representative.

    A representative is its bucket in the upper half and 32 bits of its name in the lower."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        low, size = names(text[at:at + SLICE + LENGTH - 1], PART), 1
        span = LENGTH - PART + 1
        while 2 * size <= span:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        low = np.minimum(low[:size - span], low[span - size:])
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        low = low[first]
        found.append((first + at, np.diff(np.append(first, min(SLICE, len(text) - LENGTH + 1 - at))),
                      ((low >> 32) % buckets << 32) | (low & 0xFFFFFFFF)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _by_bucket(bucket: np.ndarray):
    """The places of each bucket's entries, in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[part[0]]), part) for part in np.split(order, cuts) if len(part)]


def _chunks(batches):
    """Lists of (row's other columns, text bytes) with a few megabytes of text each."""
    chunk, size = [], 0
    for batch in batches:
        for i in range(len(batch)):
            text = np.frombuffer(batch.column("text")[i].as_py().encode(), np.uint8)
            chunk.append(({c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "text"}, text))
            size += len(text)
            if size >= CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


ASKED = "bucket int, text_key array<long>, n array<int>, names binary"
OPEN = "text_key long, name long"


def _asked(batches, buckets: int):
    for chunk in _chunks(batches):
        found = [np.unique(pieces(text, buckets)[2]) for _, text in chunk]
        keys = np.array([row["text_key"] for row, _ in chunk], np.int64)
        owner, name = np.repeat(np.arange(len(chunk)), [len(f) for f in found]), np.concatenate(found)
        for bucket, part in _by_bucket(name >> 32):
            owners, n = np.unique(owner[part], return_counts=True)
            yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([keys[owners]], pa.list_(pa.int64())),
                                   pa.array([n], pa.list_(pa.int32())), pa.array([name[part].astype(np.uint32).tobytes()])],
                                  names=["bucket", "text_key", "n", "names"])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def shared_names(table: pa.Table, common: int = COMMON) -> pa.Table:
    """The representatives of one bucket that several texts have, a row for each text: twice the name, plus 1 for very
    common ones."""
    name = np.concatenate([np.frombuffer(b.as_py(), np.uint32) for b in table.column("names")])
    owner = np.repeat(_flat(table, "text_key"), _flat(table, "n"))
    order = np.lexsort((owner, name))
    name, owner = name[order], owner[order]
    first = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
    size = np.diff(np.append(first, len(name)))
    held = np.repeat(owner[first] != owner[first + size - 1], size)
    value = ((table.column("bucket")[0].as_py() << 32) + name.astype(np.int64)) * 2 + np.repeat(size > common, size)
    return pa.table({"text_key": owner[held], "name": value[held]})


PACKED = "bucket int, text_key array<long>, doc_id array<long>, n array<int>, at array<int>, size array<int>, bytes binary"
REPEATED = "text_key long, doc_id long, start int, end int"


def _open_pieces(text: np.ndarray, shared: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, number of strings and bucket of the pieces to compare.

    A very common representative would fill its bucket, so its strings go one by one to buckets of their own names."""
    at, size, name = pieces(text, buckets)
    alone = np.isin(2 * name + 1, shared)
    some = np.isin(2 * name, shared)
    start, n = at[alone], size[alone]
    each = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
    own = np.array([names(text[i:i + LENGTH], LENGTH)[0] for i in each], np.int64) % buckets
    return (np.concatenate([at[some], each]), np.concatenate([size[some], np.ones(len(each), np.int64)]),
            np.concatenate([name[some] >> 32, own]))


def _packed(batches, buckets: int):
    codec = pa.Codec(ZSTD)
    for chunk in _chunks(batches):
        found = [_open_pieces(text, np.array(row["names"], np.int64), buckets) for row, text in chunk]
        owner = np.repeat(np.arange(len(chunk)), [len(f[0]) for f in found])
        at, size, bucket = (np.concatenate(part) for part in zip(*found))
        keys, ids = (np.array([row[c] for row, _ in chunk], np.int64) for c in ("text_key", "doc_id"))
        for b, part in _by_bucket(bucket):
            owners, n = np.unique(owner[part], return_counts=True)
            data = b"".join([chunk[o][1][a:a + s + LENGTH - 1].tobytes() for o, a, s in
                             zip(owner[part].tolist(), at[part].tolist(), size[part].tolist())])
            lists = [pa.array([v], pa.list_(k)) for v, k in ((keys[owners], pa.int64()), (ids[owners], pa.int64()),
                     (n, pa.int32()), (at[part], pa.int32()), (size[part], pa.int32()))]
            yield pa.record_batch([pa.array([b], pa.int32()), *lists, pa.array([codec.compress(data, asbytes=True)])],
                                  names=["bucket", "text_key", "doc_id", "n", "at", "size", "bytes"])


def _sorted_places(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal 50-byte strings together, and whether each differs from its neighbour before.

    Strings are sorted by name and neighbours compared by their bytes; where different strings share a name, these are
    sorted by their bytes."""
    name = np.empty(len(places), np.int64)
    for at in range(0, len(data), SLICE):
        low, high = np.searchsorted(places, [at, at + SLICE])
        name[low:high] = names(data[at:at + SLICE + LENGTH - 1], LENGTH)[places[low:high] - at]
    order = np.argsort(name, kind="stable")
    name = name[order]
    text = np.lib.stride_tricks.sliding_window_view(data, LENGTH)

    def differs(at: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, bool), *[
            (text[places[order[part]]] != text[places[order[part - 1]]]).any(axis=1)
            for part in np.split(at, range(SLICE // 4, len(at), SLICE // 4))]])

    new = np.append(True, name[1:] != name[:-1])
    same = np.flatnonzero(~new)
    for value in np.unique(name[same[differs(same)]]):
        low, high = np.searchsorted(name, value), np.searchsorted(name, value, "right")
        order[low:high] = sorted(order[low:high], key=lambda i: data[places[i]:places[i] + LENGTH].tobytes())
        new[low + 1:high] = differs(np.arange(low + 1, high))
    return order, new


def repeated_ranges(table: pa.Table) -> pa.Table:
    """The byte ranges of each text covered by strings of one bucket that a smaller id has too."""
    codec = pa.Codec(ZSTD)
    at, size = _flat(table, "at").astype(np.int64), _flat(table, "size").astype(np.int64)
    piece_owner = np.repeat(np.arange(len(_flat(table, "n"))), _flat(table, "n"))
    row_bytes = [int((s := np.array(r.as_py())).sum() + len(s) * (LENGTH - 1)) for r in table.column("size")]
    data = np.frombuffer(b"".join(codec.decompress(b.as_py(), n, asbytes=True)
                                  for b, n in zip(table.column("bytes"), row_bytes)), np.uint8)
    piece = np.repeat(np.arange(len(at)), size)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(size) - size, size)
    order, new = _sorted_places(data, np.arange(len(piece)) + piece * (LENGTH - 1))
    doc = _flat(table, "doc_id")[piece_owner[piece]][order]
    first = np.flatnonzero(new)
    repeated = np.zeros(len(piece) + 1, bool)
    repeated[order] = doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    starts = np.flatnonzero(repeated[:-1] & ((within == 0) | ~np.append(False, repeated[:-2])))
    ends = np.flatnonzero(repeated[:-1] & (np.append(within[1:] == 0, True) | ~repeated[1:]))
    owner = piece_owner[piece[starts]]
    return pa.table({"text_key": _flat(table, "text_key")[owner], "doc_id": _flat(table, "doc_id")[owner],
                     "start": (at[piece[starts]] + within[starts]).astype(np.int32),
                     "end": (at[piece[ends]] + within[ends] + LENGTH).astype(np.int32)})


def repeats(texts: DataFrame, common: int = COMMON) -> DataFrame:
    """``text_key, doc_id, starts, ends``: the parts of each text that a text with a smaller ``doc_id`` has too.

    ``texts`` has ``doc_id``, ``text`` (50 bytes or more) and ``text_key``, equal for equal texts. Of equal texts only
    the one with the smallest id is looked at. Strings whose representative more than ``common`` texts have are spread
    over all buckets."""
    ship_package(texts.sparkSession)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    shared = texts.select("text_key", "text").mapInArrow(lambda b: _asked(b, buckets), ASKED).groupBy(
        "bucket").applyInArrow(lambda t: shared_names(t, common), OPEN)
    firsts = texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    left = stored(shared.groupBy("text_key").agg(F.collect_list("name").alias("names")).join(
        firsts, "text_key"), "shared")
    found = texts.join(left, ["text_key", "doc_id"]).mapInArrow(lambda b: _packed(b, buckets), PACKED).groupBy(
        "bucket").applyInArrow(repeated_ranges, REPEATED)
    ranges = found.groupBy("text_key", "doc_id").agg(F.collect_list("start").alias("starts"),
                                                     F.collect_list("end").alias("ends"))
    return firsts.join(ranges, ["text_key", "doc_id"], "left")


def without_repeats(docs: DataFrame, keep: list[str] | None = None, common: int = COMMON) -> DataFrame:
    """Every document without the bytes that an earlier document already holds.

    A byte goes if a 50-byte string covering it also starts in a document with a
    smaller ``doc_id``, judged on the input. Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining UTF-8 bytes).
    The kept columns (all by default) come back in ``row``. Of equal texts the one
    with the smallest id stays; rows that repeat an id are treated alike; a row
    without an id neither loses bytes nor takes them from others. Null and empty
    texts are empty; an empty table gives an empty result. ``docs`` is read several
    times, so store it first where it is costly to compute. ``common`` is as in ``repeats``."""
    columns = docs.columns if keep is None else keep
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs["doc_id"].cast("long").alias("doc_id"),
                       text.alias("text"), F.xxhash64(text).alias("text_key"))
    long_enough = F.octet_length("text") >= LENGTH
    texts = rows.where(long_enough & F.col("doc_id").isNotNull()).select("doc_id", "text_key", "text")
    known = repeats(texts, common).withColumn("first", F.lit(True))
    whole = long_enough & F.col("doc_id").isNotNull() & F.col("first").isNull()
    joined = rows.join(known, ["text_key", "doc_id"], "left").select(
        F.struct("row", F.when(whole, F.array(F.lit(0))).otherwise(F.col("starts")).alias("starts"),
                 F.when(whole, F.array(F.octet_length("text"))).otherwise(F.col("ends")).alias("ends")).alias("packed"), "text")
    return _cut(joined)


def _cut(joined: DataFrame) -> DataFrame:
    ship_package(joined.sparkSession)
    schema = T.StructType([joined.schema["packed"].dataType["row"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())])

    def run(batches):
        for batch in batches:
            packed = batch.column(0)
            for i in range(len(batch)):
                data = np.frombuffer(batch.column(1)[i].as_py().encode(), np.uint8)
                gone = np.zeros(len(data) + 1, np.int64)
                np.add.at(gone, np.array(packed.field("starts")[i].as_py() or [], np.int64), 1)
                np.add.at(gone, np.array(packed.field("ends")[i].as_py() or [], np.int64), -1)
                cut = np.cumsum(gone)[:len(data)] > 0
                yield pa.RecordBatch.from_arrays(
                    [packed.field("row").slice(i, 1), pa.array([len(data)]), pa.array([int(cut.sum())]),
                     pa.array([int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())]), pa.array([data[~cut].tobytes()])],
                    names=schema.fieldNames())

    return joined.mapInArrow(run, schema)
