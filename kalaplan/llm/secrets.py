"""Credentials in texts: known forms, and tokens that only a random generator would write.

Values assigned to a telling name, access key ids and long hexadecimal strings always count. Keys in no
known form are told by their randomness. Each long token is read in the smallest encoding that holds it
(hexadecimal, base 32, letters and digits, base 64) and must pass a battery of tests there: all characters
about equally frequent, as many runs above and below the middle of the alphabet as chance gives, and no
correlation between neighbours.

Short tokens pass such tests too easily. So for each token there is also the chance that ordinary writing
changes between lower case, upper case, digits and signs as often as it does. Of the tokens of about one length
in the whole corpus, as many are reported as keep the expected share of false ones below a bound
(Benjamini and Hochberg's procedure). The chances are counted in classes, so nothing is sorted and only a
small table leaves the executors.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.llm.storage import map_texts, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
NAMES = ("passw", "secret", "token", "api")  # one of these is in every text that ASSIGN matches
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Characters of each encoding, the smallest first.
ENCODINGS = tuple(string.digits + more for more in (
    "abcdef", "ABCDEF", string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters,
    string.ascii_letters + "+/", string.ascii_letters + "-_", string.ascii_letters + "+/-_"))
PASS = 0.01        # least probability of a random token's battery result
FALSE_SHARE = 0.001  # expected share of ordinary tokens among the reported ones
CHANGE = 0.2       # how often ordinary tokens change between kinds of characters, at most
CLASSES = 400      # classes of chances, each half as large as the class before

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("rarity", T.IntegerType())])


def both_sides(z: float) -> float:
    """Probability that a standard normal value is at least as far from zero."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float:
    """Probability of the worst of three test results if the token were random in its encoding."""
    alphabet = next((e for e in ENCODINGS if set(token) <= set(e)), None)
    if alphabet is None:
        return 0.0
    n, size = len(token), len(alphabet)
    place = np.array([alphabet.index(c) for c in token], float)
    spread = sum(token.count(c) ** 2 for c in set(token)) * size / n - n  # chi-squared, with size - 1 degrees of freedom
    free = size - 1
    uniform = both_sides(max(0.0, (math.cbrt(spread / free) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))))
    high = place >= size / 2
    above = int(high.sum())
    below = n - above
    if not above or not below:
        return 0.0
    expected = 1 + 2 * above * below / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    ordered = both_sides((runs - expected) / math.sqrt(variance)) if variance > 0 else 1.0
    off = place - place.mean()
    serial = both_sides((off[1:] * off[:-1]).sum() / max((off ** 2).sum(), 1e-9) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, ordered, serial))


def rarity(token: str) -> int:
    """How seldom ordinary writing changes its kind of character this often: -log2 of the chance, rounded down."""
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in token]
    n, changes = len(kinds) - 1, sum(a != b for a, b in zip(kinds, kinds[1:]))
    if changes <= CHANGE * n:
        return 0
    # Chernoff's bound on the binomial tail, exact enough and never too small
    share = changes / n
    bits = share * math.log2(share / CHANGE) + ((1 - share) * math.log2((1 - share) / (1 - CHANGE)) if share < 1 else 0)
    return min(int(n * bits), CLASSES)


def find_spans(text: str) -> list[dict]:
    """Certain spans and the tokens that pass the battery, by start and then kind."""
    spans = []
    small = text.lower()
    if any(name in small for name in NAMES):
        spans += [("assign", m.start(), m.end(), None) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    certain = sorted((s, e) for _, s, e, _ in spans)
    at = 0
    for m in TOKEN.finditer(text):
        while at < len(certain) and certain[at][1] <= m.start():
            at += 1
        if any(s < m.end() and e > m.start() for s, e in certain[at:at + len(KINDS)]):
            continue
        token = m[0].rstrip("=")
        rare = rarity(token)
        if rare and randomness(token) >= PASS:
            spans.append(("random", m.start(), m.end(), rare))
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "rarity"), s)) for s in spans]


def length_class(span: Column) -> Column:
    """Tokens of about one length are judged together: classes a quarter of a doubling wide."""
    return F.floor(F.log2(span["end"] - span["start"]) * 4).cast("int")


def least_rarity(found: DataFrame) -> DataFrame:
    """Per length class, the least rarity that keeps the expected share of false finds below the bound.

    Every long token of the class counts as tested, whatever its result."""
    counts = found.select(F.explode(F.filter("spans", lambda s: s["rarity"].isNotNull())).alias("span")).select(
        length_class(F.col("span")).alias("length_class"), "span.rarity").groupBy("length_class", "rarity").count()
    tested = found.select(F.explode("tested").alias("length_class", "tested")).groupBy("length_class").agg(
        F.sum("tested").alias("tested"))
    rarer = Window.partitionBy("length_class").orderBy(F.desc("rarity"))
    fine = F.col("tested") * F.pow(F.lit(2.0), -F.col("rarity")) <= FALSE_SHARE * F.col("found")
    return (counts.withColumn("found", F.sum("count").over(rarer)).join(tested, "length_class").where(fine)
                  .groupBy("length_class").agg(F.min("rarity").alias("least")))


def secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document with the credentials in it.

    Adds ``spans``: kind, start and end in code points, by start and then kind. The kinds ``assign``,
    ``access`` and ``hex`` are certain; ``random`` tokens overlap none of them. The kept columns (all by
    default) come back in ``row``. Repeated rows and ids are searched alike; ties do not matter, since tokens
    of one length class and chance are reported together or not at all. Null and empty texts have no
    spans; an empty table gives an empty result."""
    def make():
        def work(texts):
            spans = [find_spans(t) for t in texts]
            tested = []
            for text in texts:
                classes: dict[int, int] = {}
                for m in TOKEN.finditer(text):
                    c = math.floor(math.log2(m.end() - m.start()) * 4)
                    classes[c] = classes.get(c, 0) + 1
                tested.append(list(classes.items()))
            return spans, tested
        return work
    found = stored(map_texts(docs, make, [T.StructField("spans", T.ArrayType(SPAN)),
                                          T.StructField("tested", T.MapType(T.IntegerType(), T.LongType()))], keep), "secrets")
    # one short row for each length class, of which there are four for every doubling
    least = least_rarity(found).agg(F.map_from_entries(F.collect_list(F.struct("length_class", "least"))).alias("least"))
    chosen = F.filter("spans", lambda s: s["rarity"].isNull() | F.coalesce(
        s["rarity"] >= F.try_element_at("least", length_class(s)), F.lit(False)))
    return found.crossJoin(F.broadcast(least)).select(
        "row", F.transform(chosen, lambda s: s.dropFields("rarity")).alias("spans"))
