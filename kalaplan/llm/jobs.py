"""Corpus jobs over the tables of a folder: ``job(spark, root)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.llm import (bpe, contamination, html, language_model, licenses, near_copies, periodicity, personal_data,
                          phrases, quality, repeats, secrets, sharding)

SHARDS = 16
PHRASES = 2000  # phrases reported for each language


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule failures and the verdict for every document."""
    found = quality.judged(table(spark, root, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "host_rate")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-copy group of every document."""
    found = near_copies.near_copy_groups(table(spark, root, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with its alignment score and place."""
    found = contamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = html.page_texts(table(spark, root, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document states."""
    found = licenses.license_statements(table(spark, root, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    found = bpe.encoded(table(spark, root, "documents"), vocabulary(), keep=["doc_id"])
    return found.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def span_places(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts and places."""
    found = personal_data.personal_data(table(spark, root, "documents"), keep=["doc_id"])
    certain = F.filter("spans", lambda s: s["certain"])
    return found.select("row.doc_id", *[span_count(certain, kind) for kind in personal_data.KINDS],
                        F.sha2(span_places(certain).cast("binary"), 256).alias("base_sha256"),
                        span_places(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: counts and places."""
    found = secrets.secrets(table(spark, root, "documents"), keep=["doc_id"])
    certain = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("row.doc_id", *[span_count(certain, kind) for kind in secrets.KINDS[:-1]],
                        F.sha2(span_places(certain).cast("binary"), 256).alias("base_sha256"),
                        span_places(F.col("spans")).alias("spans"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(table(spark, root, "documents"), PHRASES)


def runs_of(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, and digests of all runs and of the text without them."""
    found = periodicity.periodic_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    period = -F.col("longest.period")
    return found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                        F.col("longest.length").alias("length"), period.alias("period"),
                        F.floor(F.col("longest.length") * 1000 / period).cast("long").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in a uniform shuffle over equal shards."""
    found = sharding.shuffled_shards(table(spark, root, "documents"), SHARDS)
    text = F.coalesce("row.text", F.lit(""))
    return found.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of what is left."""
    found = repeats.without_repeats(table(spark, root, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model learnt from six sevenths of them."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = language_model.scored(docs, ~held_out, keep=["doc_id"])
    return found.select("row.doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
