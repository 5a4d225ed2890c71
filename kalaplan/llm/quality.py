"""Quality rules per document, with the strictness set by the document's host.

Each document is measured once. Rule failures are then counted per host, the
host's failure rate is shrunk toward the corpus rate with a beta prior fitted to
all hosts, and hosts whose shrunk rate is high are judged by stricter limits.
Everything runs as DataFrame expressions; a host that holds a large part of the
corpus is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalaplan.llm.storage import stored, with_text
from kalaplan.operators.joins import checked_broadcast

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """The largest shares a document may have before a rule counts as failed."""
    symbols_per_word: float
    capitals_per_letter: float
    repeated_lines_per_line: float


LENIENT = Limits(symbols_per_word=0.5, capitals_per_letter=0.7, repeated_lines_per_line=0.6)
STRICT = Limits(symbols_per_word=0.1, capitals_per_letter=0.3, repeated_lines_per_line=0.3)


def measured(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and the counts the rules use, one row per input row.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words inside three-word windows that occur twice or more
    in the text. An empty or null text has all counts zero. Windows are compared
    by 64-bit hash within one text."""
    base = with_text(docs, keep)
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(SPACE))
    step = base.select(
        "row", text,
        F.when(trimmed == "", F.array().cast("array<string>"))
         .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"))
    n_words = F.size("words")
    words = F.col("words")
    step = step.select(
        "row",
        n_words.cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.when(n_words >= 3, F.transform(
            F.sequence(F.lit(0), n_words - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).alias("windows"))
    # Only texts with a repeated window need their windows put in order.
    step = step.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    ordered = F.col("ordered")
    step = step.withColumn("places", F.sort_array(F.transform(
        F.filter(ordered, lambda x, k: (F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False))
                                        | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)))),
        lambda x: x["at"])))
    places = F.col("places")
    repeated = F.aggregate(
        F.transform(places, lambda p, k: F.coalesce(F.least(F.get(places, k + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n)
    return step.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop(
        "windows", "ordered", "places")


def fails(limits: Limits) -> Column:
    """Whether the measured document breaks one of the rules under ``limits``."""
    return ((F.col("n_symbols") > limits.symbols_per_word * F.col("n_words"))
            | (F.col("n_capitals") > limits.capitals_per_letter * F.col("word_chars"))
            | (F.col("n_dup_lines") > limits.repeated_lines_per_line * F.col("n_lines")))


def too_poor() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def host_verdicts(measures: DataFrame, suspect_rate: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, and ``suspect``.

    The beta prior's mean is the corpus failure rate and its strength comes from
    how much the hosts' rates differ, so a host with few documents stays close to
    the corpus while a large one speaks for itself."""
    hosts = stored(measures.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum((too_poor() | fails(STRICT)).cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("bad"),
                      F.sum(rate * rate * F.col("documents")).alias("squares")).first()
    mean = total["bad"] / total["n"] if total["n"] else 0.0
    spread = total["squares"] / total["n"] - mean * mean if total["n"] else 0.0
    strength = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 1e-9 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength)
                            ).withColumn("suspect", F.col("rate") > suspect_rate)


def judged(docs: DataFrame, host: str = "source", keep: list[str] | None = None,
           suspect_rate: float = 0.3) -> DataFrame:
    """Every document with its counts, ``base_failed``, its host's rate and ``kept``.

    A document is rejected when it is too poor (see ``too_poor``) or breaks a
    rule under the limits that apply to its host: strict for suspect hosts,
    lenient for the others. A document that breaks no strict rule is kept
    wherever it comes from. Documents without a host are judged as one host.
    ``keep`` names the input columns to return (all by default, in ``row``);
    an empty table gives an empty result; repeated rows are judged alike."""
    if host not in docs.columns:
        raise ValueError(f"no column {host} to group documents by")
    columns = docs.columns if keep is None else keep
    counts = measured(docs, list(dict.fromkeys([*columns, host])))
    counts = stored(counts.withColumn("host", F.coalesce(F.col("row")[host].cast("string"), F.lit(""))), "measured")
    hosts = host_verdicts(counts, suspect_rate).select("host", F.col("rate").alias("host_rate"), "suspect")
    verdict = F.when(F.col("suspect"), ~fails(STRICT)).otherwise(~fails(LENIENT))
    return (counts.join(checked_broadcast(hosts), "host", "left")
            .withColumn("base_failed", too_poor())
            .withColumn("kept", ~F.col("base_failed") & verdict)
            .withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in columns])))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judged(docs, host).where("kept").select("row.*")
