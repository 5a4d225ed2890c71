"""Jobs over the small copy of the tables with nulls, repeated rows and repeated keys.

Each job must run and keep its keys unique where it promises a key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kalaplan.jobs import audit, deliveries, snapshots

KEYS = {
    (snapshots, "daily_sales"): ["distributor_id", "product_id", "as_of_datetime"],
    (snapshots, "monthly_sales"): ["product_id", "distributor_id", "month_start"],
    (snapshots, "sales_month_to_date"): ["product_id", "distributor_id"],
    (snapshots, "sales_moving_averages"): ["product_id", "distributor_id", "month_start"],
    (snapshots, "coverage_demand"): ["product_id", "distributor_id"],
    (snapshots, "remaining_target"): ["product_id"],
    (snapshots, "monthly_targets"): ["product_id", "year", "month"],
    (snapshots, "factory_stock_snapshot"): ["product_id"],
    (snapshots, "distributor_stock_snapshot"): ["product_id", "distributor_id"],
    (snapshots, "snapshot_regrain"): ["as_of_datetime", "product_id"],
    (snapshots, "calendar_join"): ["as_of_datetime"],
    (snapshots, "source_profile"): ["as_of_datetime"],
    (snapshots, "incremental_scope"): ["mode"],
    (deliveries, "archive_scan"): ["member_path"],
    (deliveries, "match_factory_table"): ["member_path"],
    (deliveries, "union_delivery_files"): ["source_file"],
    (deliveries, "file_completeness"): ["file_name"],
    (deliveries, "drop_empty_rows"): ["source_file"],
    (deliveries, "delivery_rejects"): ["source_file", "reason"],
    (deliveries, "delivery_stats"): ["product_id", "distributor_id"],
    (deliveries, "lenient_date"): ["raw"],
    (deliveries, "lenient_int"): ["raw"],
    (deliveries, "jalali_month_shift"): ["month"],
    (deliveries, "factory_from_filename"): ["file_name"],
    (audit, "batch_ledger"): ["batch_id"],
    (audit, "row_count_check"): ["batch_id"],
    (audit, "batch_reconcile"): ["batch_id", "reason"],
    (audit, "staging_profile"): ["batch_id"],
    (audit, "batch_diff"): ["factory_id", "product_id", "product_batch_no"],
    (audit, "top_batch_differences"): ["rank"],
    (audit, "late_rows_audit"): ["batch_id"],
    (audit, "batch_cardinality_approx"): ["batch_id"],
}


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("job", sorted(KEYS, key=lambda k: k[1]), ids=lambda k: k[1])
def test_job_runs_on_odd_tables_with_unique_keys(spark, odd_root, job):
    module, name = job
    df = getattr(module, name)(spark, odd_root)
    keys = KEYS[job]
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    assert dupes == 0, f"{name}: a key repeats"
