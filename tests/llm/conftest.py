"""Small document tables with the odd rows every corpus operator has to handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, place long, fingerprint long"


def prose(seed: int, n: int) -> str:
    """Made-up sentences of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "li", "mu", "ne", "ra", "so", "ti"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty and long texts, repeated rows and ids, and clashing column names."""
    long = prose(1, 30_000)
    rows = [(1, prose(2, 80), "a"), (2, prose(2, 80), "a"), (3, None, "a"), (4, "", None), (None, prose(3, 70), "b"),
            (None, None, None), (5, long, "b"), (5, long, "b"), (6, prose(4, 60), "b"), (6, prose(5, 60), "c"),
            (7, " \t\n", "c"), (8, prose(2, 80) + " " + prose(6, 3), "c"), (9, "one two", "a"), (10, "é漢字 ÀÉ 😀", "a")]
    return spark.createDataFrame([(i, t, s, "x", 7, 8) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
