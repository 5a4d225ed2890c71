"""From raw documents to token ids: the stages a training corpus passes through.

Each stage takes the documents its predecessor kept. Between stages the
documents are written as Parquet and read again, so a stage can be rerun alone.

1. ``quality``        drops documents that fail the quality rules of their host
2. ``near_copies``    keeps one document of each group of near copies
3. ``contamination``  drops documents that contain a benchmark item
4. ``personal_data``  replaces personal data by the name of its kind
5. ``tokens``         adds the token ids of every document and the text they decode to
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.llm import bpe, contamination, jobs, near_copies, personal_data, quality
from kalaplan.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.keep_one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.without_benchmark(docs, jobs.table(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without personal data; ``n_chars``, where given, counts the new text."""
    found = personal_data.redacted(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' columns, ``ids``, their token ids as 32-bit little-endian integers, and the ``decoded`` text."""
    return bpe.encoded(docs, jobs.vocabulary()).select("row.*", "ids", "decoded")


STAGES = [
    ("quality", good_documents),
    ("near_copies", distinct_documents),
    ("contamination", uncontaminated_documents),
    ("personal_data", redacted_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
