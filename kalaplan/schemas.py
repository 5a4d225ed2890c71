"""Declared schemas of the input tables; tables are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, TS, B, DB = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                         T.TimestampType(), T.BinaryType(), T.DoubleType())


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# The 21 delivery workbook columns, in workbook order.
DELIVERY_COLUMNS = [
    "drug_code", "product_name", "distributor_name", "batch_number", "expiry_date",
    "delivered_quantity", "delivered_quantity_round_up", "delivered_quantity_round_down",
    "request_date", "delivery_date", "month", "warehouse_exit_letter_number",
    "warehouse_exit_quantity", "warehouse_exit_details", "receipt_status", "release_date",
    "days_between_delivery_release", "routine_delivery_quantity",
    "supply_chain_request_quantity", "factory_name", "description",
]

# Persian workbook headers of the 21 delivery columns, in the same order as
# DELIVERY_COLUMNS.
DELIVERY_HEADERS = [
    "کد دارو", "کالا", "نام پخش", "شماره بچ", "تاریخ انقضاء", "تعداد تحویلی", "تعداد تحویلی رند بالا",
    "تعداد تحویلی رند پایین", "تاریخ درخواست", "تاریخ تحویل", "ماه", "شماره نامه خروج از انبار",
    "تعداد خروج از انبار", "جزئیات خروج از انبار", "وضعیت رسید", "تاریخ ریلیز",
    "تعداد روز بین تاریخ تحویلی و ریلیز", "تعداد تحویل روتین", "تعداد درخواست زنجیره تامین", "کارخانه",
    "توضیحات",
]

TABLES: dict[str, T.StructType] = {
    "dim_product": _struct(("product_id", L), ("title", S), ("title_en", S)),
    "dim_distributor": _struct(("distributor_id", L), ("title", S)),
    "src_sales": _struct(("distributor_id", L), ("center_id", L), ("product_id", L),
                         ("as_of_datetime", D), ("sales_qty", L)),
    "src_factory_stock": _struct(("factory_id", L), ("product_id", L), ("product_batch_no", S),
                                 ("as_of_datetime", D), ("on_hand_qty", L)),
    "src_distributor_stock": _struct(("distributor_id", L), ("center_id", L), ("product_id", L),
                                     ("product_batch_no", S), ("as_of_datetime", D),
                                     ("on_hand_qty", L), ("status", S)),
    "src_targets": _struct(("product_id", L), ("year", I), ("month", I), ("target_quantity", L)),
    "stg_factory_stock": _struct(("batch_id", L), ("ingested_at", TS), ("factory_id", L),
                                 ("product_id", L), ("product_batch_no", S), ("as_of_datetime", D),
                                 ("on_hand_qty", L), ("source_system", S), ("source_table", S),
                                 ("row_hash", B)),
    "batch_events": _struct(("event_id", L), ("batch_id", L), ("batch_type", S), ("status", S),
                            ("event_at", TS), ("message", S), ("triggered_by", S)),
    "extract_manifests": _struct(("batch_id", L), ("batch_type", S), ("status", S),
                                 ("extract_query_hash", S), ("row_count", L),
                                 ("source_row_count", L), ("column_names", T.ArrayType(S)),
                                 ("last_verified_step", S), ("created_at", TS)),
    "archive_members": _struct(("member_path", S), ("file_name", S), ("size_bytes", L),
                               ("modified_at", TS), ("table_names", T.ArrayType(S))),
    "delivery_cells": _struct(("source_file", S), ("row_no", L),
                              *[(c, S) for c in DELIVERY_COLUMNS]),
    "scenario_overrides": _struct(("scenario", S), ("preset", S), ("coverage_ratio", DB),
                                  ("target_coverage_ratio", DB), ("sales_window", I),
                                  ("delivery_lower", DB), ("delivery_upper", DB),
                                  ("weight_demand", DB), ("weight_target_units", DB),
                                  ("weight_smoothing", DB), ("weight_shipment", DB)),
}

# Key of each snapshot the feeds publish.
SNAPSHOT_KEYS = {
    "factory_stock": ["snapshot_date", "product_id"],
    "distributor_stock": ["snapshot_date", "product_id", "distributor_id"],
    "sales": ["snapshot_month", "product_id", "distributor_id"],
    "target": ["snapshot_date", "product_id", "year", "month"],
    "deliveries": ["snapshot_date", "product_id", "distributor_id"],
}
