"""Quality rules, near copies, repeated bytes, licenses and shards against plain versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kalaplan.llm import licenses, near_copies, quality, repeats, sharding
from kalaplan.llm.components import connected_components
from kalaplan.llm.storage import stored


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_quality_counts(odd_docs, no_docs, spark):
    extra = spark.createDataFrame([(20, "a b c a b c a b c d", "a", "", 0, 0), (21, "x y\nx y\n\n## $ z\nx y", "a", "", 0, 0)],
                                  odd_docs.schema)
    found = quality.judged(odd_docs.unionByName(extra)).collect()
    assert len(found) == 16
    for r in found:
        text = r["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judged(no_docs).count() == 0
    assert quality.keep_good(odd_docs).columns == odd_docs.columns


def test_suspect_hosts_are_judged_strictly(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    junk = " ".join(f"w{i}#" if i % 3 == 0 else f"w{i}" for i in range(60))
    rows = [(i, clean, "good") for i in range(50)] + [(100, junk, "good")]
    rows += [(200 + i, junk if i % 4 else clean, "bad") for i in range(40)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {*range(50), 100} <= kept
    assert {i for i in kept if i >= 200} == {200 + i for i in range(0, 40, 4)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(items, linked):
    root = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_copies(odd_docs, no_docs):
    found = near_copies.near_copy_groups(odd_docs).collect()
    prints = [plain_fingerprint(r["row"]["text"]) for r in found]
    assert [r["fingerprint"] % 2 ** 64 for r in found] == prints
    root = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    for i, r in enumerate(found):
        ids = [x["row"]["doc_id"] for x, g in zip(found, root) if g == root[i] and x["row"]["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    assert near_copies.near_copy_groups(no_docs).count() == 0
    kept = near_copies.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root))


def test_close_pairs_find_every_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 40, dtype=np.int64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 7), replace=False)) for c in centres for _ in range(30)]
    prints = sorted(set(prints) | {0, 1, 3})
    links = near_copies.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    number = {p: i for i, p in enumerate(prints)}
    assert [number[found.get(p, p)] for p in prints] == groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(200, 199), (7, 7), (6, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 60)}, 199: 199, 200: 199}


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeated_bytes(odd_docs, no_docs, spark, common):
    shared = "".join(chr(97 + i * i % 26) for i in range(49))
    rows = [(30, "x" + shared + "yz" + shared, "a"), (31, "q" + shared + "y" + shared, "a"), (32, shared + "w", "b"), (32, "z" * 120, "b"),
            (33, "z" * 60, "b")]
    docs = odd_docs.unionByName(spark.createDataFrame([(*r, "", 0, 0) for r in rows], odd_docs.schema))
    first = {}
    for r in docs.collect():
        data = (r.text or "").encode()
        for i in range(len(data) - 49 if r.doc_id is not None else 0):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], r.doc_id), r.doc_id)
    for r in repeats.without_repeats(docs, common=common).collect():
        data, doc = (r["row"]["text"] or "").encode(), r["row"]["doc_id"]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49 if doc is not None else 0):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = True
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), gone.sum(), runs)
        assert bytes(r["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert repeats.without_repeats(no_docs).count() == 0


def test_different_strings_with_one_name_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeats, "names", lambda text, length: np.zeros(max(len(text) - length + 1, 0), np.int64))
    a, b, c = (bytes([x]) * 25 + bytes(range(40)) for x in (65, 66, 67))
    data = np.frombuffer(a + b + a + c + b, np.uint8)
    places = np.concatenate([np.arange(16) + 65 * i for i in range(5)])
    order, new = repeats._sorted_places(data, places)
    groups = {}
    for i, group in zip(order, np.cumsum(new)):
        groups.setdefault(group, set()).add(bytes(data[places[i]:places[i] + 50]))
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len({bytes(data[p:p + 50]) for p in places})


def test_licenses(odd_docs, no_docs, spark):
    texts = ["Released under the MIT License. And under the\nMIT license!", "Apache License, Version 2.0", "CC BY-NC 4.0",
             "w " * 61 + "under the MIT License", "the mit under license", "This work is licensed under the GNU General Public License, version 3",
             "Permission is hereby granted, free of charge, to any person who obtains a copy of this software"]
    docs = odd_docs.unionByName(spark.createDataFrame([(50 + i, t, "a", "", 0, 0) for i, t in enumerate(texts)], odd_docs.schema))
    labels = {}
    for r in licenses.license_statements(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r["row"]["text"]))
        places = [(i, name) for name, phrase in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_places"], r["first_word"], r["last_word"], r["phrase_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({n for _, n in places}))
        labels[r["row"]["doc_id"]] = r["labels"]
    assert labels[55] == ["gpl-3"] and labels[56] == ["mit"] and labels[54] == [] and labels[1] == []
    assert licenses.license_statements(no_docs).count() == 0


def test_notices_with_several_licenses(spark):
    gpl = "Licensed under the GNU General Public License, version "
    texts = {"Licensed under the Apache License, Version 2.0. Redistribution and use in source and binary forms, "
             "with or without modifications, are permitted.": ["apache-2", "bsd"],
             gpl + "2. Parts are licensed under the Apache License, version 2.": ["apache-2", "gpl-2"],
             gpl + "2.0": ["gpl-2"], "GNU General Public License. " + gpl + "3": ["gpl-3"],
             "Licensed under the GNU General Public License.": ["gpl"],
             "Licensed under the GNU Affero General Public License, version 3": ["agpl-3"],
             "Licensed under the GNU Lesser General Public License, version 2.1": ["lgpl"]}
    for kind, label in (("Attribution", "cc-by"), ("Attribution-NonCommercial", "cc-by-nc"),
                        ("Attribution-NoDerivatives", "cc-by-nd"), ("Attribution-NonCommercial-ShareAlike", "cc-by-nc-sa")):
        texts[f"This is licensed under a Creative Commons {kind} 4.0 International License."] = [label]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["row"]["text"]: r["labels"] for r in licenses.license_statements(docs).collect()} == texts


def test_licenses_of_a_long_text(spark):
    # known words throughout, with one statement near the end
    filler = "the license of this public version " * 12_000
    docs = spark.createDataFrame([(filler + "licensed under the Apache License, version 2.0 " + "w " * 90
                                   + "under the MIT license",)], "text string")
    found = licenses.license_statements(docs).first()
    assert found["labels"] == ["apache-2", "mit"] and found["n_places"] == 2


def test_records_that_come_in_another_order_each_time_fill_all_slots(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "cast(id as string) as text").coalesce(2)
    docs = docs.mapInPandas(lambda frames: (f.sample(frac=1) for f in frames), docs.schema)
    found = sharding.shuffled_shards(docs, 3, bucket_bytes=8_000).collect()
    assert sorted(r["row"].doc_id for r in found) == list(range(1000))
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in range(3) for i in range(334 - (s > 0))]


def test_shards(odd_docs, no_docs, spark, tmp_path):
    stored = odd_docs.unionByName(odd_docs.where("doc_id < 7"))
    stored.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = sharding.shuffled_shards(docs, 4, bucket_bytes=60_000).collect()
    assert Counter(map(str, (r["row"] for r in found))) == Counter(map(str, docs.collect()))
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    again = sharding.shuffled_shards(docs, 4, bucket_bytes=60_000).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert sharding.shuffled_shards(no_docs, 4).count() == 0


def test_several_tasks_make_the_orders_of_shards(spark, monkeypatch):
    written = []
    monkeypatch.setattr(sharding, "stored", lambda df, purpose: written.append(stored(df, purpose)) or written[-1])
    docs = stored(spark.range(2000).select(F.col("id").cast("string").alias("text")), "texts")
    assert sharding.shuffled_shards(docs, 4, bucket_bytes=10_000).count() == 2000
    assert written[0].select(F.input_file_name()).distinct().count() > 1
