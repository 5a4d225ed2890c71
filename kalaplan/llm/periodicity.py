"""Stretches of a text that repeat the same few words over and over.

A run is a maximal stretch of words with smallest period p. Every run of exponent
two or more has a Lyndon root: a word smaller than all its proper suffixes, in the
order of words or in the reversed one, whose length is the period. So the longest
Lyndon word at each place, in both orders, names every period that can occur there.

These lengths come from the first phase of Baier's suffix sorter. It keeps suffixes in
groups, from the highest down, and joins each group's context to that of the nearest
earlier suffixes of lower groups. A group's context is then the longest Lyndon word at
its suffixes, without sorting them any further. Each root that occurs again right after
itself is then extended to both sides, as far as words one period apart agree.

In a run of exponent four or more every four words in a row occur twice, so only stretches
where that holds are looked at. Ordinary prose has few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kalaplan.llm.storage import map_texts

EXPONENT = 4  # least number of times that a run repeats its period
LENGTH = 6    # least number of words in a run
GRAM = 4      # words in a row that occur twice throughout such a run

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def lyndon_lengths(text: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of ``text``; its end counts as smallest."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    low = np.searchsorted(text[order], text)  # a group is named by its first place in the sorted order
    group = low.tolist()
    members: dict[int, list[int]] = {}
    for place, name in enumerate(group):
        members.setdefault(name, []).append(place)
    size = {name: len(places) for name, places in members.items()}
    length = [1] * n
    before = list(range(-1, n - 1))  # a step towards the nearest earlier suffix of a lower group

    for name in range(n - 1, -1, -1):
        places = members.pop(name, None)
        if not places:
            continue
        places = sorted({p for p in places if group[p] == name})
        if not places:
            continue
        context = length[places[0]]
        joined: dict[int, int] = {}
        for place in places:
            at = before[place]
            passed = [place]
            while at >= 0 and group[at] >= name:
                passed.append(at)
                at = before[at]
            for p in passed:  # later groups are lower still, so all of these may skip ahead
                before[p] = at
            if at >= 0:
                joined[at] = joined.get(at, 0) + 1
        by_move: dict[tuple[int, int], list[int]] = {}
        for place, times in joined.items():
            by_move.setdefault((times, group[place]), []).append(place)
        for (times, old), moved in sorted(by_move.items(), reverse=True):
            new = old + size[old] - len(moved)
            for place in moved:
                length[place] += times * context
                group[place] = new
            if new != old:
                size[old] -= len(moved)
                size[new] = len(moved)
                members[new] = moved
    return np.array(length, np.int64)


def agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words of both agree."""
    most, at, step = min(len(left), len(right)), 0, 16
    while at < most:
        different = np.flatnonzero(left[at:min(at + step, most)] != right[at:min(at + step, most)])
        if len(different):
            return at + int(different[0])
        at, step = at + step, 2 * step
    return most


def runs_within(text: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of a stretch of words given as numbers."""
    found = set()
    for ordered in (text, -text):
        root = lyndon_lengths(ordered)
        # a root of a long enough run occurs at least three times in a row, each time as the longest Lyndon word
        place = np.arange(len(text))
        twice = place + 2 * root
        again = twice < len(text)
        place, twice = place[again], twice[again]
        same = (root[place + root[place]] == root[place]) & (root[twice] == root[place])
        done: dict[int, int] = {}  # period: end of its last run
        for i in place[same].tolist():
            p = int(root[i])
            if i + p <= done.get(p, -1):
                continue
            end = i + p + agreeing(text[i:], text[i + p:])
            start = i - agreeing(text[:i][::-1], text[:i + p][::-1])
            done[p] = end
            if end - start >= max(LENGTH, EXPONENT * p):
                found.add((start, end - start, p))
    return found


def repeated_stretches(words: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of at least LENGTH words in which every GRAM words occur twice in their text."""
    count = len(words) - GRAM + 1
    if count < LENGTH - GRAM + 1:
        return []
    gram = text_of[:count].astype(np.uint64)
    for k in range(GRAM):
        gram = (gram ^ words[k:k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
    order = np.argsort(gram)
    equal = gram[order][1:] == gram[order][:-1]
    twice = np.zeros(count + 2, bool)
    twice[order[1:][equal] + 1] = True
    twice[order[:-1][equal] + 1] = True
    twice[1:-1] &= text_of[:count] == text_of[GRAM - 1:]
    edges = np.flatnonzero(twice[1:] != twice[:-1])
    return [(s, e + GRAM - 1) for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()) if e - s > LENGTH - GRAM]


def find_runs(texts: list[str]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """The runs of each text, by start and period, and the text without what they repeat."""
    split = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
    sizes = np.array([len(s) for s in split], np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    all_words = [w for s in split for w in s]
    numbers = pa.array(all_words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in repeated_stretches(numbers, text_of):
        i = int(text_of[start])
        runs[i] += [(int(start - first[i]) + s, n, p) for s, n, p in runs_within(numbers[start:end])]
    kept = []
    for words, found in zip(split, runs):
        found.sort(key=lambda r: (r[0], r[2]))
        if found:
            drop = np.zeros(len(words) + 1, np.int64)
            for s, n, p in found:
                drop[s + p] += 1
                drop[s + n] -= 1
            words = [w for w, d in zip(words, np.cumsum(drop).tolist()) if d == 0]
        kept.append(b" ".join(words).decode())
    return runs, kept


def periodic_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document with its runs of repeated words and its text without the repetitions.

    Words are what white space separates. Adds ``runs``, an array of (start, length, period)
    in words by start and period, for runs of at least six words that repeat their period at
    least four times, and ``collapsed``, the words that no run repeats, joined by one space.
    The kept columns (all by default) come back in ``row``. Texts are judged alone, so repeated
    rows and ids, ties and missing ids change nothing. Null and empty texts have no runs and
    an empty ``collapsed``; an empty table gives an empty result."""
    def make():
        def work(texts):
            runs, kept = find_runs(texts)
            return [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], kept
        return work
    return map_texts(docs, make, [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())],
                     keep)
