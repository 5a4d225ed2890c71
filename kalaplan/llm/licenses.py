"""License statements in texts, found by an exact set-similarity join.

Texts are cut into blocks of 64 words, each overlapping half of the one before.
A block matches a template when it contains at least the threshold's share of
the template's distinct words. Words are ordered by how often the corpus has
them, rarest first: a block can only match if it holds one of the template's
first few words (prefix filter), has enough template words at all (length
filter), and enough of them from the shared word on (positional filter). Only
blocks that pass are compared with the template.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalaplan.llm.storage import stored

HALF_BLOCK = 32
THRESHOLD = 0.8

# Phrases that name a license where their words stand consecutively: (label, phrase).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Usual statements of common licenses, matched by the share of their words: (label, statement, words it
# must have, words it must not have among them).
CC = "licensed under a creative commons attribution {} 4 0 international license"
STATEMENTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "", ""),
    ("apache-2", "licensed under the apache license version 2 0", "apache 2", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "", ""),
    ("gpl", "licensed under the gnu general public license", "gnu general", "lesser affero version"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu 2", "lesser affero"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu 3", "lesser affero"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "affero 3", ""),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser", ""),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla 2", ""),
    ("cc-by", CC.format(""), "attribution", "noncommercial noderivatives sharealike"),
    ("cc-by-sa", CC.format("sharealike"), "sharealike", "noncommercial"),
    ("cc-by-nc", CC.format("noncommercial"), "noncommercial", "noderivatives sharealike"),
    ("cc-by-nd", CC.format("noderivatives"), "noderivatives", "noncommercial"),
    ("cc-by-nc-sa", CC.format("noncommercial sharealike"), "noncommercial sharealike", ""),
    ("cc-by-nc-nd", CC.format("noncommercial noderivatives"), "noncommercial noderivatives", ""),
    ("cc0", "dedicated to the public domain under creative commons zero cc0", "", ""),
]
SLICE = 256  # known words of a text that are looked through at once


def shortest_passage(hits: Column, wanted: Column) -> Column:
    """Where the shortest passage with all wanted words starts, and its length, from hits (at, rank) in text order."""
    def end(start: Column) -> Column:
        return F.array_max(F.transform(wanted, lambda w: F.coalesce(F.array_min(F.transform(
            F.filter(hits, lambda h: (h["rank"] == w) & (h["at"] >= start)), lambda h: h["at"])), F.lit(2**31 - 1))))
    return F.array_min(F.transform(hits, lambda h: F.struct((end(h["at"]) - h["at"]).alias("length"), h["at"].alias("start"))))


def license_statements(docs: DataFrame, keep: list[str] | None = None, phrases: list[tuple[str, str]] = PHRASES,
                       statements: list[tuple[str, str, str, str]] = STATEMENTS, threshold: float = THRESHOLD) -> DataFrame:
    """Every document with the licenses it states.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters. Adds ``n_words``, ``n_places`` (places where a phrase's words stand
    consecutively), ``first_word`` and ``last_word`` (the smallest and largest such
    start, null if none), ``phrase_labels``, ``labels`` (of statements too; both
    sorted) and ``score``, the largest share of a template found. The kept columns
    (all by default) come back in ``row``. Null and empty texts state nothing; an
    empty table gives an empty result. Templates may have up to 32 words."""
    spark = docs.sparkSession
    templates = [(i, label, text.split(), exact, must.split(), never.split()) for i, (label, text, must, never, exact)
                 in enumerate([(*p, "", "", True) for p in phrases] + [(*s, False) for s in statements])]
    if any(not 1 <= len(t[2]) <= HALF_BLOCK for t in templates):
        raise ValueError(f"templates have 1 to {HALF_BLOCK} words")
    vocabulary = sorted({w for t in templates for w in t[2]})
    if any(not set(t[4]) <= set(t[2]) or not set(t[5]) <= set(vocabulary) for t in templates):
        raise ValueError("telling words come from the statement, excluding ones from any of the statements")
    columns = docs.columns if keep is None else keep
    lowered = F.translate(F.coalesce(docs["text"], F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    base = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), F.filter(
        F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "").alias("words"))
    known = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                     lambda h: h["word"].isin(vocabulary))
    base = stored(base.select("row", F.monotonically_increasing_id().alias("place"),
                              F.size("words").cast("long").alias("n_words"), known.alias("hits")), "words")

    # Templates with their words from the rarest in the corpus to the most frequent.
    counts = base.select(F.explode("hits.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    spelled = spark.createDataFrame([(i, label, words, exact, w) for i, label, words, exact, *_ in templates
                                     for w in sorted(set(words))],
                                    "template int, label string, phrase array<string>, exact boolean, word string")
    order = Window.orderBy("n", "word")  # as many rows as the templates have words
    ranks = stored(spelled.select("word").distinct().join(counts, "word", "left").select(
        "word", F.row_number().over(order).alias("rank"), F.coalesce("n", F.lit(0)).alias("n")).drop("n"), "ranks")
    ranked = spelled.join(F.broadcast(ranks), "word").groupBy("template", "label", "phrase", "exact").agg(
        F.sort_array(F.collect_list("rank")).alias("wanted"))
    least = F.when(F.col("exact"), F.size("wanted")).otherwise(F.ceil(threshold * F.size("wanted"))).cast("int")
    ranked = stored(ranked.withColumn("least", least), "templates")
    prefixes = ranked.select("*", F.posexplode(F.slice("wanted", 1, F.size("wanted") - F.col("least") + 1)
                                               ).alias("spot", "shared"))
    rare = [r["word"] for r in prefixes.join(ranks, F.col("shared") == F.col("rank")).select("word").distinct().collect()]
    number = F.create_map(*[F.lit(x) for r in ranks.collect() for x in (r["word"], r["rank"])])

    # Blocks with a word from some template's prefix; the other blocks cannot match.
    half = F.lit(HALF_BLOCK)
    near = F.array_distinct(F.flatten(F.transform(
        F.filter("hits", lambda h: h["word"].isin(rare)),
        lambda h: F.array(F.floor(h["at"] / half), F.greatest(F.floor(h["at"] / half) - 1, F.lit(0))))))
    # A block belongs to the slice of known words in which its first one lies; as many words as a block can hold follow.
    cut = F.explode(F.sequence(F.lit(0), F.size("hits") - 1, F.lit(SLICE)))
    blocks = base.where(F.size("hits") > 0).select("place", "hits", cut.alias("from"))
    blocks = blocks.select("place", F.slice("hits", F.col("from") + 1, SLICE + 2 * HALF_BLOCK).alias("hits"),
                           F.coalesce(F.get("hits", F.col("from") - 1)["at"], F.lit(-1)).alias("before"),
                           F.coalesce(F.get("hits", F.col("from") + SLICE)["at"], F.lit(2**31 - 1)).alias("next"))
    blocks = blocks.select("place", "hits", "before", "next", F.explode(near).alias("block"))
    blocks = blocks.select("place", "block", "before", "next", F.filter("hits", lambda h: (h["at"] >= F.col("block") * half) & (
        h["at"] < F.col("block") * half + 2 * half)).alias("hits"))
    blocks = blocks.where((F.col("before") < F.col("block") * half) & (F.get("hits", F.lit(0))["at"] < F.col("next"))).drop(
        "before", "next")
    blocks = blocks.withColumn("found", F.sort_array(F.array_distinct(F.transform("hits", lambda h: number[h["word"]]))))
    pairs = blocks.select("*", F.posexplode("found").alias("seen", "shared")).join(F.broadcast(prefixes), "shared")
    possible = (F.size("found") >= F.col("least")) & (F.least(
        F.size("wanted") - F.col("spot"), F.size("found") - F.col("seen")) >= F.col("least"))
    overlap = F.array_intersect("found", "wanted")
    # Each pair is taken up at its rarest shared word, which always is in the prefix.
    matched = pairs.where(possible).withColumn("overlap", overlap).where(
        (F.size("overlap") >= F.col("least")) & (F.col("shared") == F.get("overlap", F.lit(0))))

    # A phrase counts at each place in the block's first half where its words follow one another.
    hits, phrase = F.col("hits"), F.col("phrase")
    starts = F.filter(F.transform("hits", lambda h, i: F.when(
        (h["at"] < (F.col("block") + 1) * half) & F.forall(
            F.transform(phrase, lambda w, k: (F.get(hits, i + k)["word"] == w) & (F.get(hits, i + k)["at"] == h["at"] + k)),
            lambda ok: F.coalesce(ok, F.lit(False))), h["at"])), lambda at: at.isNotNull())
    matched = matched.withColumn("starts", F.when(F.col("exact"), starts).otherwise(F.array().cast("array<int>")))
    matched = matched.where(~F.col("exact") | (F.size("starts") > 0)).withColumn("share", F.size("overlap") / F.size("wanted"))
    # Statements of related licenses share most of their words; the closest one names the license. It displaces
    # those that match nothing but its words or largely the same places; a block may state other licenses as well.
    # A statement that has all matched words of another and more, such as a version, says the same more exactly.
    matched = matched.withColumn("own", F.when(~F.col("exact"), F.filter(
        F.transform("hits", lambda h: F.struct(h["at"].alias("at"), number[h["word"]].alias("rank"))),
        lambda h: F.array_contains(F.col("overlap"), h["rank"]))))
    matched = matched.withColumn("passage", shortest_passage(F.col("own"), F.col("overlap")))
    matched = matched.withColumn("spots", F.transform(F.filter("own", lambda h: (h["at"] >= F.col("passage.start")) & (
        h["at"] <= F.col("passage.start") + F.col("passage.length"))), lambda h: h["at"]))
    # Words that tell a license must be there, and those of a related one must not stand among its own.
    within = F.transform(F.filter("hits", lambda h: (h["at"] >= F.col("passage.start")) & (
        h["at"] <= F.col("passage.start") + F.col("passage.length"))), lambda h: h["word"])
    telling = spark.createDataFrame([(i, must, never) for i, *_, must, never in templates],
                                    "template int, must array<string>, never array<string>")
    matched = matched.withColumn("within", within).join(F.broadcast(telling), "template").where(
        F.col("exact") | ((F.size(F.array_except("must", "within")) == 0) & ~F.arrays_overlap("never", "within")))
    matched = matched.withColumn("rivals", F.collect_list(F.struct("share", "overlap", "spots")).over(
        Window.partitionBy("place", "block", "exact")))
    matched = matched.where(F.col("exact") | ~F.exists("rivals", lambda r: (
        (F.size(F.array_except("overlap", r["overlap"])) == 0) & (F.size(r["overlap"]) > F.size("overlap"))) | (
        r["share"] > F.col("share")) & (
        (F.size(F.array_except("overlap", r["overlap"])) == 0)
        | (F.size(F.array_intersect("spots", r["spots"])) >= threshold * F.size("spots")))))
    labelled = stored(matched.groupBy("place").agg(
        F.sum(F.size("starts")).cast("long").alias("n_places"),
        F.min(F.array_min("starts")).cast("long").alias("first_word"),
        F.max(F.array_max("starts")).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score")), "licenses")
    none = F.array().cast("array<string>")
    return base.select("row", "place", "n_words").join(labelled, "place", "left").select(
        "row", "n_words", F.coalesce("n_places", F.lit(0).cast("long")).alias("n_places"), "first_word", "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
