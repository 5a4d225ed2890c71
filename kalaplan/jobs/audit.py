"""Audit jobs over the run ledger, extract manifests and factory stock staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.operators import audit as au
from kalaplan.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def batch_ledger(spark: SparkSession, root: str) -> DataFrame:
    return au.batch_ledger(_t(spark, root, "batch_events"))


def extract_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return au.extract_fingerprints(_t(spark, root, "extract_manifests")).select(
        "batch_id", "batch_type", "fingerprint", "matches")


def row_count_check(spark: SparkSession, root: str) -> DataFrame:
    return au.row_count_check(_t(spark, root, "extract_manifests"), _t(spark, root, "stg_factory_stock"))


def batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    ledger = au.batch_ledger(_t(spark, root, "batch_events"))
    return au.batch_reconcile(ledger, _t(spark, root, "extract_manifests"), _t(spark, root, "stg_factory_stock"))


def staging_profile(spark: SparkSession, root: str) -> DataFrame:
    return au.staging_profile(_t(spark, root, "stg_factory_stock"))


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return au.latest_batch(_t(spark, root, "stg_factory_stock"))


def batch_cardinality(spark: SparkSession, root: str) -> DataFrame:
    staging = _t(spark, root, "stg_factory_stock")
    a, b = au.last_two_batches(staging)
    return au.batch_cardinality(staging, a, b)


def batch_cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    return au.batch_cardinality_approx(_t(spark, root, "stg_factory_stock"))


def _diff(spark, root):
    staging = _t(spark, root, "stg_factory_stock")
    a, b = au.last_two_batches(staging)
    return au.batch_diff(staging, a, b)


def batch_diff(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).select("factory_id", "product_id", "product_batch_no", "qty_a", "qty_b", "delta")


def batch_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    return au.batch_diff_summary(_diff(spark, root))


def top_batch_differences(spark: SparkSession, root: str) -> DataFrame:
    return au.top_differences(_diff(spark, root))


def late_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    return au.late_rows_audit(_t(spark, root, "stg_factory_stock"))


def batch_compare_report(spark: SparkSession, root: str) -> DataFrame:
    """One long-format report comparing the two newest staging batches.

    Rows are (section, item, metric, value): the cardinalities of each side, the
    diff summary, every changed key, and the 100 largest changes by rank. A key is
    written as factory/product/lot."""
    staging = _t(spark, root, "stg_factory_stock")
    a, b = au.last_two_batches(staging)
    diff = au.batch_diff(staging, a, b)

    def long(df, section, item_col, metrics):
        return df.select(F.lit(section).alias("section"), F.col(item_col).cast("string").alias("item"),
                         F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in metrics]),
                                                     F.array(*[F.col(m).cast("double") for m in metrics])))
                         .alias("metric", "value"))
    card = long(au.batch_cardinality(staging, a, b), "cardinality", "side",
                ["batch_id", "rows", "factories", "products", "lots", "triples"])
    summ = long(au.batch_diff_summary(diff).withColumn("item", F.lit("all")), "summary", "item",
                ["total", "changed", "unchanged", "only_a", "only_b", "min_delta", "max_delta", "max_abs_delta",
                 "mean_abs_change", "gains", "losses"])
    key = F.concat_ws("/", "factory_id", "product_id", "product_batch_no")
    changed = long(diff.where(F.col("delta") != 0).withColumn("item", key), "differences", "item",
                   ["qty_a", "qty_b", "delta"])
    top = long(au.top_differences(diff).withColumn("item", F.concat_ws(" ", "rank", key)), "top_changes", "item",
               ["qty_a", "qty_b", "delta"])
    return card.unionByName(summ).unionByName(changed).unionByName(top)
