"""Readers for the planning tables.

A "root" is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Tables are read with their declared schema so that a
file with a drifted type fails loudly instead of being silently inferred.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def source_scan(spark: SparkSession, root: str, name: str, since: dt.date | str | None = None,
                until: dt.date | str | None = None, date_col: str = "as_of_datetime") -> DataFrame:
    """Read a source fact table with an optional inclusive date range.

    The range is a plain column predicate, so it reaches the Parquet reader as
    a pushed filter and prunes row groups by their min/max statistics.
    """
    df = read_table(spark, root, name)
    if since is not None:
        df = df.where(F.col(date_col) >= F.lit(since).cast("date"))
    if until is not None:
        df = df.where(F.col(date_col) <= F.lit(until).cast("date"))
    return df
