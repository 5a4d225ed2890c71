"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Spans that match a kind's fixed pattern and pass its check always count. They
miss data that stands in unusual company, such as a phone number directly
followed by a card number, which the pattern reads as one number that is too
long. So generous generators also propose every plausible span, overlapping ones
included, and boosted trees that have learnt from the certain cases select among
them by format and context, at a threshold calibrated for each kind.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.llm.boosting import BoostedTrees
from kalaplan.llm.storage import map_texts, stored
from kalaplan.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LONG = 40  # longer spans, and larger counts in them, look alike to the trees
PRECISION = 0.98  # wanted share of right spans among the added ones, on candidates the trees have not learnt from

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"\+?\(?[0-9][0-9 ().-]*[0-9]")
SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+",
                           re.IGNORECASE)
DIGIT = re.compile(r"[0-9]")
HINTS = re.compile(r"phone|tel|call|fax|mobile|card|visa|pay|mail|contact|address|host|ip\b", re.IGNORECASE)

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("certain", T.BooleanType())])


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def checked(kind: int, text: str) -> bool:
    """Whether a span of text passes the check of its kind."""
    digits = "".join(DIGIT.findall(text))
    if kind == 1:
        parts = [p.lstrip("0") or "0" for p in text.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Leftmost, non-overlapping matches of each kind's pattern that pass its check."""
    found = []
    at = text.find("@")
    free = 0
    while at >= 0:  # from each @ outward, so that long words without one cost nothing
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((0, start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    if DIGIT.search(text):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if checked(kind, m.group())]
    return found


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """Every plausible span of each kind, overlapping ones included."""
    found = [(0, *m.span()) for m in SPELLED_EMAIL.finditer(text)] if re.search(r"[\[(]at[\])]", text, re.I) else []
    if not DIGIT.search(text):
        return found
    for run in NUMBERS.finditer(text):
        groups = [m.span() for m in re.finditer(r"[0-9]+", run.group())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for j in range(i, len(groups)):
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                a, b = run.start() + start, run.start() + groups[j][1]
                between = text[a:b]
                if j == i + 3 and re.fullmatch(r"[0-9]+(\.[0-9]+){3}", between):
                    found.append((1, a, b))
                if digits >= 13 and re.fullmatch(r"[0-9]+([ -][0-9]+)*", between):
                    found.append((2, a, b))
                if 7 <= digits <= 15:
                    found.append((3, a - (a > 0 and text[a - 1] == "+"), b))
    return found


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of one span."""
    span = text[start:end]
    digits = "".join(DIGIT.findall(span))
    groups = re.findall(r"[0-9]+", span)
    side = lambda c: 0 if not c or c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3
    sizes = (len(span), len(digits), len(groups), max(map(len, groups), default=0))
    return [kind, *(min(n, LONG) for n in sizes), int(digits[:1] or -1),
            checked(kind, span), span.startswith("+"), "(" in span, " " in span, "-" in span, "." in span,
            side(text[start - 1:start]), side(text[end:end + 1]),
            bool(HINTS.search(text[max(0, start - 30):start]))]


def candidates(text: str) -> tuple[bytes, bytes]:
    """Certain spans, and proposals as rows (label, kind, start, end, features...).

    A proposal's label is 1 if it is a certain span, 0 if it fails its kind's check
    or cuts through a certain span, and -1 if nothing is known about it."""
    sure = certain_spans(text)
    known = set(sure)
    taken = sorted((s, e) for _, s, e in sure)
    starts = np.array([s for s, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
    rows = []
    for kind, start, end in dict.fromkeys([*sure, *proposed_spans(text)]):
        before = np.searchsorted(starts, end) - 1
        crossing = before >= 0 and ends[before] > start
        label = 1 if (kind, start, end) in known else 0 if crossing or not checked(kind, text[start:end]) else -1
        rows.append([label, kind, start, end, *features(text, kind, start, end)])
    return np.array(sure, np.int32).tobytes(), np.array(rows, np.float64).tobytes()


WIDTH = 4 + len(features("0", 1, 0, 1))


def unpack(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows, np.float64).reshape(-1, WIDTH)


def plain_rule(x: np.ndarray) -> np.ndarray:
    """Which proposals, given by their features, have the format of their kind beyond doubt.

    They pass the check and do not touch a letter or digit; a phone number also starts with a plus."""
    alone = ~np.isin(x[:, 12:14], (1, 2)).any(axis=1)
    return (x[:, 6] == 1) & alone & ((x[:, 0] != 3) | (x[:, 7] == 1))


class Selector:
    """Boosted trees with a threshold per kind; a plain rule where there is too little to learn from."""

    def __init__(self, labelled: np.ndarray, count: np.ndarray):
        """``labelled`` has rows (label, features...), each standing for ``count`` equal candidates.

        The trees learn from all candidates. So do the thresholds: each fourth of the candidates is
        scored by trees that have learnt from the other three."""
        self.trees, self.least = None, np.full(len(KINDS), np.inf)
        y, x = labelled[:, 0], labelled[:, 1:]
        fourths = [(count + (np.arange(len(count)) + k) % 4) // 4 for k in range(4)]  # they add up to the count
        if min((count - f)[y == label].sum() for f in fourths for label in (0, 1)) < 20:
            return
        self.trees = BoostedTrees().fit(x, y, count)
        score = np.concatenate([BoostedTrees().fit(x, y, count - f).predict(x) for f in fourths])
        kinds, labels, scored = np.tile(x[:, 0], 4), np.tile(y, 4), np.concatenate(fourths)
        for kind in range(len(KINDS)):
            own = (kinds == kind) & (scored > 0)
            order = np.argsort(-score[own], kind="stable")
            s, right, n = score[own][order], labels[own][order], scored[own][order]
            last = np.r_[s[1:] != s[:-1], True] if len(s) else np.zeros(0, bool)
            good = last & (np.cumsum(n * right) >= PRECISION * np.cumsum(n)) & (s >= 0.5)
            if good.any():
                self.least[kind] = s[good].min()

    def select(self, sure: bytes, rows: bytes) -> list[dict]:
        """The certain spans and the selected proposals, by kind and start."""
        certain = np.frombuffer(sure, np.int32).reshape(-1, 3).tolist()
        spans = [(k, s, e, True) for k, s, e in certain]
        table = unpack(rows)
        table = table[table[:, 0] < 0]
        if len(table):
            if self.trees is None:
                score = plain_rule(table[:, 4:]).astype(float)
                good = np.flatnonzero(score)
            else:
                score = self.trees.predict(table[:, 4:])
                good = np.flatnonzero(score >= self.least[table[:, 1].astype(int)])
            free: list[tuple[int, int]] = []
            for i in sorted(good, key=lambda i: (-score[i], -(table[i, 3] - table[i, 2]), table[i, 2])):
                kind, start, end = map(int, table[i, 1:4])
                if all(end <= s or e <= start for s, e in free):
                    free.append((start, end))
                    spans.append((kind, start, end, False))
        return [{"kind": KINDS[k], "start": s, "end": e, "certain": c} for k, s, e, c in sorted(spans)]


def labelled_counts(found: DataFrame) -> DataFrame:
    """How many labelled candidates of all texts are alike, as (``candidate``, ``n``).

    A candidate is packed as (label, features...). There are few different ones however many
    texts there are, because features only tell formats apart."""
    def count(frames):
        for frame in frames:
            rows = np.concatenate([unpack(b) for b in frame["proposed"]])
            rows = rows[rows[:, 0] >= 0]
            alike, n = np.unique(np.column_stack([rows[:, 0], rows[:, 4:]]), axis=0, return_counts=True)
            yield pd.DataFrame({"candidate": [r.tobytes() for r in alike], "n": n})

    return (found.where(F.length("proposed") > 0).select("proposed").mapInPandas(count, "candidate binary, n long")
                 .groupBy("candidate").agg(F.sum("n").alias("n")))


def personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document with its ``spans`` of personal data, by kind and start.

    Starts and ends count code points, the end is exclusive; ``certain`` marks
    matches of the fixed patterns. The kept columns (all by default) come back in
    ``row``. The trees learn from the labelled candidates of all documents, counted by
    their features, and leave the choice to a plain rule of format and check when there
    are only a few. Null and empty texts have no spans; an empty table gives an empty result."""
    def make():
        return lambda texts: list(zip(*map(candidates, texts)))

    found = stored(map_texts(docs, make, [T.StructField("sure", T.BinaryType()),
                                          T.StructField("proposed", T.BinaryType())], keep), "candidates")

    counts = sorted((bytes(r["candidate"]), r["n"]) for r in labelled_counts(found).collect())
    selector = Selector(np.frombuffer(b"".join(c for c, _ in counts)).reshape(-1, WIDTH - 3),
                        np.array([n for _, n in counts], np.int64))
    ship_package(docs.sparkSession)

    @F.pandas_udf(T.ArrayType(SPAN))
    def select(sure: pd.Series, proposed: pd.Series) -> pd.Series:
        return pd.Series([selector.select(s, p) for s, p in zip(sure, proposed)], dtype=object)

    return found.select("row", select("sure", "proposed").alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, named after the first. Texts without
    personal data, null texts included, stay as they are."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = personal_data(docs)
    text = F.when(F.size("spans") > 0, replace(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def cut(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]
