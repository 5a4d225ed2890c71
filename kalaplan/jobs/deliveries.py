"""Delivery workbook jobs: archive listing, table matching, typing and the delivery snapshot."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, month_shift_table
from kalaplan.functions.lenient import lenient_date as lenient_date_col
from kalaplan.functions.lenient import lenient_int as lenient_int_col
from kalaplan.functions.text import factory_from_filename as factory_col
from kalaplan.functions.text import name_keys
from kalaplan.jobs.params import DEFAULT_DATE
from kalaplan.operators import deliveries as dl
from kalaplan.plans.store import PlanningStore
from kalaplan.session import materialize, new_work_folder
from kalaplan.sources.tables import read_table
from kalaplan.sources.workbooks import with_table_sizes


def _t(spark, root, name):
    return read_table(spark, root, name)


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    return dl.archive_scan(_t(spark, root, "archive_members")).select("member_path", "file_name", "size_bytes", "factory")


def match_factory_table(spark: SparkSession, root: str) -> DataFrame:
    return dl.match_factory_table(dl.archive_scan(_t(spark, root, "archive_members"))).select(
        "member_path", "factory", "table_name")


def union_delivery_files(spark: SparkSession, root: str) -> DataFrame:
    return dl.union_delivery_files(_t(spark, root, "delivery_cells"), _t(spark, root, "archive_members"))


def file_completeness(spark: SparkSession, root: str) -> DataFrame:
    return dl.file_completeness(_t(spark, root, "delivery_cells"), _t(spark, root, "archive_members"))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    return dl.conform_columns(_t(spark, root, "delivery_cells"))


def delivery_reconcile(spark: SparkSession, root: str, store: PlanningStore | None = None) -> DataFrame:
    """Loaded rows of each delivery file against those its workbooks hold.

    Workbooks that can't be read are written to the store's ``unreadable_workbooks`` table."""
    store = store or PlanningStore(spark)
    workbooks = materialize(with_table_sizes(_t(spark, root, "delivery_workbooks").select(
        "workbook_id", "file_name", "content")))
    store.write_table("unreadable_workbooks", workbooks.where(F.col("error").isNotNull()).drop("tables"))
    return dl.reconcile_files(_t(spark, root, "delivery_cells"), workbooks)


def drop_empty_rows(spark: SparkSession, root: str, store: PlanningStore | None = None) -> DataFrame:
    """Rows in and kept per file; files with nothing kept have failed and are written to ``failed_files``."""
    store = store or PlanningStore(spark)
    report = materialize(dl.empty_row_report(_t(spark, root, "delivery_cells")))
    store.write_table("failed_files", report.where("failed").drop("failed"))
    return report.select("source_file", "rows_in", "rows_kept")


def type_delivery_rows(spark: SparkSession, root: str) -> DataFrame:
    typed = dl.type_delivery_rows(dl.drop_empty_rows(_t(spark, root, "delivery_cells")))
    return typed.select("source_file", "row_no", "product_name", "distributor_name", "receipt_status",
                        "delivery_date", "expiry_date", "delivered_quantity", "days_between_delivery_release",
                        "month")


def received_deliveries(spark: SparkSession, root: str) -> DataFrame:
    typed = dl.type_delivery_rows(dl.drop_empty_rows(_t(spark, root, "delivery_cells")))
    return dl.received_deliveries(typed).select("source_file", "row_no", "product_name", "distributor_name",
                                                "delivered_quantity", "month")


def resolve_delivery_ids(spark: SparkSession, root: str, rejects_folder: str | None = None) -> DataFrame:
    """Rows whose product and distributor names both resolve to one id each.

    The other rows are written to ``rejects_folder`` (default: a new work folder)
    with the side that did not match in ``unmatched``."""
    matched, rejected = dl.resolve_delivery_ids(_t(spark, root, "delivery_cells"), _t(spark, root, "dim_product"),
                                         _t(spark, root, "dim_distributor"))
    rejected.write.mode("errorifexists").parquet(rejects_folder or os.path.join(
        new_work_folder(spark, "unmatched-deliveries"), "rows"))
    return matched.select("source_file", "row_no", "product_id", "distributor_id")


def delivery_rejects(spark: SparkSession, root: str) -> DataFrame:
    return dl.delivery_rejects(_t(spark, root, "delivery_cells"), _t(spark, root, "dim_product"),
                               _t(spark, root, "dim_distributor"))


def delivery_stats(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Six-month delivery average and flag per pair, from received rows of counted files."""
    cells = dl.cells_of_counted_files(_t(spark, root, "delivery_cells"), _t(spark, root, "archive_members"))
    kept = dl.kept_delivery_rows(cells, _t(spark, root, "dim_product"), _t(spark, root, "dim_distributor"),
                                 six_digit_month=False)
    return dl.delivery_stats(kept, date_parts(snapshot_date)["yyyymm"])


def jalali_month_shift(spark: SparkSession, root: str) -> DataFrame:
    typed = dl.type_delivery_rows(dl.drop_empty_rows(_t(spark, root, "delivery_cells")))
    return month_shift_table(typed.select("month"))


def lenient_date(spark: SparkSession, root: str) -> DataFrame:
    raw = _t(spark, root, "delivery_cells").select(F.col("delivery_date").alias("raw")).where(
        F.col("raw").isNotNull()).distinct()
    return raw.select("raw", lenient_date_col(F.col("raw")).alias("value"))


def lenient_int(spark: SparkSession, root: str) -> DataFrame:
    raw = _t(spark, root, "delivery_cells").select(F.col("delivered_quantity").alias("raw")).where(
        F.col("raw").isNotNull()).distinct()
    return raw.select("raw", lenient_int_col(F.col("raw")).alias("value"))


def factory_from_filename(spark: SparkSession, root: str) -> DataFrame:
    names = (_t(spark, root, "archive_members").select(F.col("file_name"))
             .union(_t(spark, root, "delivery_cells").select(F.col("source_file").alias("file_name")))
             .where(F.col("file_name").isNotNull()).distinct())
    return names.select("file_name", factory_col(F.col("file_name")).alias("factory"))


def name_match_keys(spark: SparkSession, root: str) -> DataFrame:
    names = (_t(spark, root, "delivery_cells").select(F.col("factory_name").alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", name_keys(F.col("name")).alias("k")).select("name", "k.*")
