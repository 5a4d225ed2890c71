"""Runs of repeated words, phrases and secrets, each against a plain version of its definition."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from kalaplan.llm import jobs, periodicity, phrases, secrets

from llm.conftest import prose


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = set()
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            size = i + p - start
            smaller = (q for q in range(1, p) if all(words[k] == words[k + q] for k in range(start, start + size - q)))
            if size >= max(6, 4 * p) and next(smaller, None) is None:
                found.add((start, size, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng: random.Random) -> list[int]:
    letters = rng.randint(1, 4)
    words = [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
    root = [rng.randrange(letters) for _ in range(rng.randint(1, 7))]
    at = rng.randrange(len(words))
    return words[:at] + (root * 9)[:rng.randint(0, 60)] + words[at:]


def test_lyndon_lengths_and_runs_equal_their_definitions():
    rng = random.Random(5)
    for _ in range(1500):
        words = random_words(rng)
        lengths = []
        for i in range(len(words)):
            end = i + 1
            while end < len(words) and words[end:] > words[i:]:
                end += 1
            lengths.append(end - i)
        assert periodicity.lyndon_lengths(np.array(words)).tolist() == lengths
        found, _ = periodicity.find_runs(["0 1 2", " ".join(map(str, words)), "1 1 1"])
        assert found == [[], plain_runs(words), []]


def test_repetitions_are_dropped(spark, odd_docs, no_docs):
    text = "so\tso so so  so so. " + "a b c " * 4 + "a b end"
    docs = spark.createDataFrame([(1, text, "s"), (2, "w " * 70_000, "s")], "doc_id long, runs string, collapsed string") \
        .withColumnRenamed("runs", "text")
    rows = {r["row"].doc_id: r for r in periodicity.periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(6, 14, 3)]
    assert rows[1].collapsed == "so so so so so so. a b c end"
    assert [tuple(r) for r in rows[2].runs] == [(0, 70_000, 1)] and rows[2].collapsed == "w"
    odd = jobs.runs_of(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("runs_sha256 is null or collapsed_sha256 is null").count() == 0
    assert jobs.runs_of(no_docs).count() == 0


def plain_phrases(rows: list[tuple], top: int) -> list[tuple]:
    count, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                count[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, known in count.items():
        often = {p: a for p, a in known.items() if a >= 30 and len(p) > 1}
        part = {p[i:i + s] for p, a in often.items() for s in range(2, len(p)) for i in range(len(p) - s + 1)
                if 100 * a >= 80 * known[p[i:i + s]]}
        found = []
        for p, a in often.items():
            if p not in part:
                score, k = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [phrases.BUDGET, 3000])
def test_phrases_equal_plain_counts(spark, monkeypatch, budget):
    monkeypatch.setattr(phrases, "BUDGET", budget)
    rng = random.Random(8)
    # made-up texts of few words, so that many phrases are frequent, with odd characters and breaks
    words = ["the", "The", "cat", "É", "é", "a\x01", "a", "\x00", "new york", "new york city", "x\xa0y", "st.", "b,", "o\n", "\t"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "en", "en", "fr", None, "und"]))
            for _ in range(400)] + [(None, "en"), ("", "de"), ("rare words", "xx"), ("very very " * 20_000, "long")]
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, count int, phrase string")
    want = plain_phrases(rows, 40)
    assert sorted(tuple(r) for r in phrases.collocations(docs, 40).collect()) == want and len(want) > 60


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0 and phrases.collocations(docs.limit(0)).count() == 0


PATTERNS = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
            ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]


def test_certain_secrets_equal_the_plain_patterns():
    rng = random.Random(4)
    # made-up pieces of assignments and keys
    parts = ["password", "Api_Key", "apikey", "ſecret", "SECRET", "token", "=", ":", " ", '"', "'", "abc", "12345678",
             "AKIA", "AKIAABCDEFGHIJKL", "0f" * 16, "0f" * 9, "é", "\n", "."]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = sorted((m.start(), i, m.end()) for i, (_, pattern, part, least) in enumerate(PATTERNS)
                      for m in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if i == 0 else 0)) if len(m[part]) >= least)
        found = [(s["start"], secrets.KINDS.index(s["kind"]), s["end"]) for s in secrets.find_spans(text) if s["kind"] != "random"]
        assert found == want


def test_random_tokens_are_told_from_ordinary_ones(spark, odd_docs, no_docs):
    rng = random.Random(6)
    # made-up keys, and paths and names as ordinary texts hold them
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(300)]
    plain = ["/usr/local/share/documents/report-2024", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "internationalizationframework",
             "ThisIsAnOrdinaryClassNameForATest", "1234567890123456789012345678901234567890", "Ab1" * 12]
    docs = spark.createDataFrame([(i, f"see {k} there", "x") for i, k in enumerate(keys)]
                                 + [(1000 + i, f"{prose(i, 9)} {plain[i % len(plain)]}", "x") for i in range(300)],
                                 "doc_id long, text string, spans string")
    found = {r["row"].doc_id: [tuple(s) for s in r.spans] for r in secrets.secrets(docs).collect()}
    right = sum(found[i] == [("random", 4, 44)] for i in range(300))
    assert right >= 280 and not any(s[0] == "random" for i in range(300) for s in found[1000 + i])
    assert secrets.secrets(odd_docs).where("spans is not null").count() == odd_docs.count()
    assert secrets.secrets(no_docs).count() == 0
