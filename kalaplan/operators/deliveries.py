"""Delivery workbooks: from raw cells to the per-pair delivery history snapshot.

Workbook rows arrive with every cell as text. The chain is

    archive listing -> factory table match -> counted files
    -> conform headers -> drop blank rows -> type cells -> received rows
    -> resolve names to ids -> six-month delivery average and eligibility

Everything after decoding is native Column work. The dimension lookups are
broadcast joins behind a size check; a name that matches several ids is
treated as unmatched, so duplicate titles never multiply rows.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.functions.jalali import month6, month_first_day, shift_yyyymm
from kalaplan.functions.lenient import clean_text, lenient_date, lenient_int, lenient_plain_int
from kalaplan.functions.numeric import mean_half_up
from kalaplan.functions.text import (STATUS_RECEIVED, factory_from_filename, keys_overlap,
                                     name_key_lists, rtrim_spaces, title_key)
from kalaplan.operators.joins import checked_broadcast
from kalaplan.schemas import DELIVERY_COLUMNS

TEXT_COLUMNS = ["drug_code", "product_name", "distributor_name", "batch_number",
                "warehouse_exit_letter_number", "warehouse_exit_details", "receipt_status",
                "factory_name", "description"]
DATE_COLUMNS = ["expiry_date", "request_date", "delivery_date", "release_date"]
BIGINT_COLUMNS = ["delivered_quantity", "delivered_quantity_round_up", "delivered_quantity_round_down",
                  "warehouse_exit_quantity", "routine_delivery_quantity", "supply_chain_request_quantity"]
INT_COLUMNS = ["days_between_delivery_release"]


# ---------------------------------------------------------------- archive side

def archive_scan(members: DataFrame, pattern: str = r"(?i)\.xlsx$",
                 ignore_prefixes: tuple[str, ...] = ("~$",)) -> DataFrame:
    """Workbooks of the archive: names matching ``pattern`` minus office lock files."""
    keep = F.col("file_name").rlike(pattern)
    for prefix in ignore_prefixes:
        keep = keep & ~F.col("file_name").startswith(prefix)
    return (members.where(keep)
                   .select("member_path", "file_name", "size_bytes", "table_names",
                           factory_from_filename(F.col("file_name")).alias("factory")))


def with_factory_table(workbooks: DataFrame) -> DataFrame:
    """Add ``table_name``: the first of ``table_names`` (in workbook order) that matches the ``factory``.

    Names compare by their comparison keys (see :func:`name_key_lists`); a match
    is equality or containment in either direction. The first match wins, not
    the best one. Each workbook row is handled on its own with array functions,
    so the match needs no shuffle and no join."""
    texts = F.concat(F.array(F.col("factory")), F.coalesce(F.col("table_names"), F.array()))
    keyed = workbooks.withColumn("_keys", name_key_lists(texts))
    entries = F.arrays_zip(F.col("table_names").alias("name"), F.slice("_keys", F.lit(2), F.size("_keys")).alias("keys"))
    fkeys = F.try_element_at(F.col("_keys"), F.lit(1))
    hits = F.filter(entries, lambda e: keys_overlap(e["keys"], fkeys))
    first = F.when(F.col("factory").isNotNull(), F.try_element_at(hits, F.lit(1))["name"])
    return keyed.withColumn("table_name", first).drop("_keys")


def match_factory_table(workbooks: DataFrame) -> DataFrame:
    """The factory and its table for each workbook of the archive."""
    return with_factory_table(workbooks).select("member_path", "file_name", "factory", "table_name")


def counted_files(members: DataFrame) -> DataFrame:
    """File names of archive workbooks that have a matching factory table."""
    m = match_factory_table(archive_scan(members))
    return m.where(F.col("table_name").isNotNull()).select("file_name", "member_path", "table_name")


def union_delivery_files(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Rows per counted file (files without rows show 0). Cells of other files are left out."""
    files = counted_files(members).select(F.col("file_name").alias("source_file")).distinct()
    counts = cells.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return (files.join(counts, "source_file", "left")
                 .select("source_file", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def cells_of_counted_files(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Cells restricted to counted files (a semi-join against the tiny file list)."""
    files = counted_files(members).select(F.col("file_name").alias("source_file")).distinct()
    return cells.join(F.broadcast(files), "source_file", "left_semi")


def file_completeness(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Expected files (named by loaded rows) against found files (the archive listing)."""
    loaded = cells.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    found = archive_scan(members).select("file_name").distinct().withColumn("found", F.lit(True))
    both = loaded.join(found, "file_name", "full")
    return both.select(
        "file_name",
        F.when(F.col("found").isNotNull() & F.col("loaded_rows").isNotNull(), "found")
         .when(F.col("loaded_rows").isNotNull(), "missing").otherwise("unexpected").alias("state"),
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"))


def reconcile_files(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Loaded rows of each delivery file against the rows of its factory's table.

    ``workbooks`` has ``file_name``, ``tables`` (name, rows) and ``error`` per workbook; several
    workbooks of one name are one file. ``workbook_rows`` is null where they can't be counted."""
    named = workbooks.withColumns({"factory": factory_from_filename(F.col("file_name")),
                                   "table_names": F.col("tables.name")})
    counted = with_factory_table(named).withColumn(
        "table", F.try_element_at(F.filter("tables", lambda t: t["name"] == F.col("table_name")), F.lit(1)))
    files = counted.groupBy("file_name").agg(
        F.count_if(F.col("error").isNotNull()).alias("unreadable"), F.count_if(F.col("table").isNull()).alias("without"),
        F.sum("table.rows").alias("rows"))
    loaded = cells.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    both = loaded.join(files, "file_name", "full").withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0).cast("long")))
    state = (F.when(F.col("unreadable").isNull(), "missing").when(F.col("unreadable") > 0, "unreadable")
              .when(F.col("without") > 0, "no_table").when(F.col("rows") == F.col("loaded_rows"), "equal")
              .otherwise("differs"))
    return both.select("file_name", "loaded_rows", F.when(F.col("without") == 0, F.col("rows")).alias("workbook_rows"),
                       state.alias("state"))


# ---------------------------------------------------------------- row side

def conform_columns(df: DataFrame, expected: list[str] = DELIVERY_COLUMNS,
                    keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Rename headers to their trimmed NFC form, fail on a missing expected
    column, and keep ``keep`` plus the expected columns in order."""
    renamed = {}
    for c in df.columns:
        renamed.setdefault(unicodedata.normalize("NFC", c.strip()), c)
    missing = [c for c in expected if unicodedata.normalize("NFC", c) not in renamed]
    if missing:
        raise ValueError(f"workbook is missing expected columns: {', '.join(missing)}")
    cols = [F.col(f"`{renamed[k]}`").alias(k) for k in keep if k in renamed]
    cols += [F.col(f"`{renamed[unicodedata.normalize('NFC', c)]}`").alias(c) for c in expected]
    return df.select(*cols)


def blank_row(cols: list[str] = DELIVERY_COLUMNS):
    """True when every cell column is null or empty after trimming white space."""
    return reduce(lambda a, b: a & b,
                  [F.coalesce(F.length(clean_text(F.col(c))) == 0, F.lit(True)) for c in cols])


def drop_empty_rows(cells: DataFrame) -> DataFrame:
    return cells.where(~blank_row())


def empty_row_report(cells: DataFrame) -> DataFrame:
    """Per file: rows in and rows kept after dropping blank rows; ``failed`` when none are kept."""
    return (cells.groupBy("source_file")
                 .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(~blank_row()).alias("rows_kept"))
                 .withColumn("failed", F.col("rows_kept") == 0))


def type_delivery_rows(cells: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows: text null -> '', lenient dates and integers, plain-int month."""
    cols = [c for c in ("source_file", "row_no", *carry) if c in cells.columns]
    out = [F.col(c) for c in cols]
    for c in DELIVERY_COLUMNS:
        if c in TEXT_COLUMNS:
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif c in DATE_COLUMNS:
            out.append(lenient_date(F.col(c)).alias(c))
        elif c in BIGINT_COLUMNS:
            out.append(lenient_int(F.col(c)).alias(c))
        elif c in INT_COLUMNS:
            out.append(lenient_int(F.col(c)).try_cast("int").alias(c))
        elif c == "month":
            out.append(lenient_plain_int(F.col(c)).alias(c))
    return cells.select(*out)


def is_received(status) -> "F.Column":
    """Receipt status equals the received literal, trailing spaces ignored."""
    return rtrim_spaces(status) == F.lit(STATUS_RECEIVED)


def received_deliveries(typed: DataFrame) -> DataFrame:
    """Typed rows that count: names and month present, quantity not 0, status received."""
    return typed.where((F.length("product_name") > 0) & (F.length("distributor_name") > 0)
                       & F.col("month").isNotNull() & F.col("delivered_quantity").isNotNull()
                       & (F.col("delivered_quantity") != 0) & is_received(F.col("receipt_status")))


def title_lookup(dim: DataFrame, id_col: str, title_col: str = "title") -> DataFrame:
    """Unambiguous title keys of a dimension: (key, id) where the key names one id only."""
    return (dim.where(F.col(title_col).isNotNull() & F.col(id_col).isNotNull())
               .select(title_key(F.col(title_col)).alias("name_key"), id_col)
               .groupBy("name_key")
               .agg(F.min(id_col).alias(id_col), F.max(id_col).alias("_max"))
               .where(F.col(id_col) == F.col("_max")).drop("_max"))


def with_resolved_ids(rows: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """Left-join product and distributor ids by name key (null id = unmatched)."""
    p = checked_broadcast(title_lookup(products, "product_id").withColumnRenamed("name_key", "_pkey"))
    d = checked_broadcast(title_lookup(distributors, "distributor_id").withColumnRenamed("name_key", "_dkey"))
    return (rows.withColumn("_pkey", title_key(F.col("product_name")))
                .withColumn("_dkey", title_key(F.col("distributor_name")))
                .join(p, "_pkey", "left").join(d, "_dkey", "left")
                .drop("_pkey", "_dkey"))


def resolve_delivery_ids(rows: DataFrame, products: DataFrame, distributors: DataFrame):
    """Split rows into (matched rows with ids, rejected rows with the unmatched side)."""
    res = with_resolved_ids(rows, products, distributors)
    matched = res.where(F.col("product_id").isNotNull() & F.col("distributor_id").isNotNull())
    rejected = (res.where(F.col("product_id").isNull() | F.col("distributor_id").isNull())
                   .withColumn("unmatched", F.when(F.col("product_id").isNull() & F.col("distributor_id").isNull(), "both")
                                             .when(F.col("product_id").isNull(), "product")
                                             .otherwise("distributor")))
    return matched, rejected


def delivery_stats(kept: DataFrame, snapshot_yyyymm: int, months: int = 6) -> DataFrame:
    """Per pair among kept rows: the mean quantity per delivery over Jalali months
    [m - months + 1, m] (current month included, negatives counted), rounded half
    up to 4 decimals, 0 with none; and whether any delivery fell in that window."""
    lo = shift_yyyymm(F.lit(snapshot_yyyymm), -(months - 1))
    m6 = month6(F.col("month"))
    in_window = (m6 >= lo) & (m6 <= F.lit(snapshot_yyyymm))
    qty = F.when(in_window, F.col("delivered_quantity"))
    agg = (kept.groupBy("product_id", "distributor_id")
               .agg(F.sum(qty).alias("_sum"), F.count(qty).alias("_n")))
    return agg.select("product_id", "distributor_id",
                      F.coalesce(mean_half_up(F.col("_sum"), F.col("_n")),
                                 F.lit(0).cast("decimal(18,4)")).alias("delivered_qty_ma_6"),
                      (F.col("_n") > 0).alias("has_delivery_last_6m"))


def delivery_stats_by_month(kept: DataFrame, yyyymms: list[int], months: int = 6) -> DataFrame:
    """:func:`delivery_stats` for many snapshot months in one job, told apart by ``snapshot_date``,
    the first day of each month.

    Deliveries are first summed per pair and month. A pair's months then fit one short array,
    from which every requested snapshot takes those of its window. Every pair with kept rows
    gets a row in every snapshot."""
    month = month6(F.col("month"))
    index = (F.floor(month / 100) * 12 + F.pmod(month, F.lit(100))).cast("int")
    monthly = (kept.where(month.isNotNull()).groupBy("product_id", "distributor_id", index.alias("index"))
                   .agg(F.sum("delivered_quantity").alias("sum"), F.count("delivered_quantity").alias("n")))
    pairs = monthly.groupBy("product_id", "distributor_id").agg(
        F.collect_list(F.struct("index", "sum", "n")).alias("history"))
    wanted = F.array(*[F.struct(F.lit(month_first_day(m)).alias("date"), F.lit(m // 100 * 12 + m % 100).alias("index"))
                       for m in yyyymms])
    rows = pairs.withColumn("snapshot", F.explode(wanted))
    inside = F.filter("history", lambda h: (h["index"] <= F.col("snapshot.index"))
                      & (h["index"] > F.col("snapshot.index") - months))
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("inside", inside).withColumns({
        "sum": F.aggregate("inside", zero, lambda total, h: total + h["sum"]),
        "n": F.aggregate("inside", zero, lambda total, h: total + h["n"])})
    return rows.select(F.col("snapshot.date").alias("snapshot_date"), "product_id", "distributor_id",
                       F.coalesce(mean_half_up(F.col("sum"), F.col("n")),
                                  F.lit(0).cast("decimal(18,4)")).alias("delivered_qty_ma_6"),
                       (F.col("n") > 0).alias("has_delivery_last_6m"))


def kept_delivery_rows(cells: DataFrame, products: DataFrame, distributors: DataFrame,
                       six_digit_month: bool = True) -> DataFrame:
    """Received, resolved rows with product and distributor ids.

    With ``six_digit_month`` the month is first reduced to ``yyyymm`` (8-digit
    values keep their first 6, other lengths become null and drop out)."""
    typed = type_delivery_rows(drop_empty_rows(cells))
    if six_digit_month:
        typed = typed.withColumn("month", month6(F.col("month")))
    matched, _ = resolve_delivery_ids(received_deliveries(typed), products, distributors)
    return matched


def reject_reasons(cells: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """Every cells row with the first reason it is left out of the snapshot (null if kept).

    Reasons in order: blank, not_received, no_month, bad_quantity,
    unmatched_product, unmatched_distributor."""
    flagged = cells.withColumn("_blank", blank_row())
    typed = type_delivery_rows(flagged, carry=("_blank",))
    res = with_resolved_ids(typed, products, distributors)
    qty = F.col("delivered_quantity")
    reason = (F.when(F.col("_blank"), "blank")
               .when(~F.coalesce(is_received(F.col("receipt_status")), F.lit(False)), "not_received")
               .when(F.col("month").isNull(), "no_month")
               .when(qty.isNull() | (qty == 0), "bad_quantity")
               .when(F.col("product_id").isNull() | (F.length("product_name") == 0), "unmatched_product")
               .when(F.col("distributor_id").isNull() | (F.length("distributor_name") == 0), "unmatched_distributor"))
    return res.withColumn("reason", reason).drop("_blank")


def delivery_rejects(cells: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """Count of left-out rows per (file, first failing reason)."""
    return (reject_reasons(cells, products, distributors)
            .where(F.col("reason").isNotNull())
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows")))
