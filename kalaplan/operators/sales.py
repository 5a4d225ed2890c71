"""Sales snapshot: month-to-date sales and 3- and 6-month moving averages per pair.

For a snapshot date D in Jalali month M the snapshot covers sale days from the
first of the Gregorian month six months before D's through D (the oldest
Jalali month may therefore be partial). Per (product, distributor):

* ``sales_mtd``  = sales from M's first day through D (0 if none);
* ``sales_ma_k`` = mean monthly sales of the latest k earlier Jalali months
  that have sales rows. Months without rows are skipped, not counted as 0.

Plan shape: a single partial+final hash aggregate per pair with a conditional
sum and count for each of the few Jalali months a window can touch; the
averages are read from those columns. No sort, one shuffle. Several
snapshot dates (a backfill) run as one job: each day row is routed to the
snapshots whose window contains it through an equi-join on a month index
against the broadcast list of snapshots, never a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalaplan.functions.jalali import add_jalali, date_parts, jalali_month, jalali_year
from kalaplan.functions.numeric import mean_half_up
from kalaplan.operators.extract import kept_sales, rolling_window_start

PAIR = ["product_id", "distributor_id"]
SNAPSHOT_COLUMNS = ["snapshot_month", "product_id", "distributor_id", "jalali_year", "jalali_month",
                    "sales_mtd", "sales_ma_3", "sales_ma_6"]


def monthly_sales(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum of ``sales_qty`` per (by..., product, distributor, Jalali month start)."""
    by = by or []
    dated = add_jalali(rows, "as_of_datetime")
    return (dated.groupBy(*by, *PAIR, "month_start", "jalali_year", "jalali_month")
                 .agg(F.sum("sales_qty").alias("monthly_sales"))
                 .select(*by, *PAIR, "month_start", "jalali_year", "jalali_month", "monthly_sales"))


def zero_fill_current_month(monthly: DataFrame, current_month, by: list[str] | None = None) -> DataFrame:
    """Add a ``monthly_sales = 0`` row at ``current_month`` for every pair whose
    rows stop before it. ``current_month`` is a date or a column name.

    The newest row of each pair is found with a window over the pair and the
    missing row is produced by exploding that one row, so no join is needed."""
    by = by or []
    cur = F.col(current_month) if isinstance(current_month, str) else F.lit(current_month).cast("date")
    w = Window.partitionBy(*by, *PAIR)
    latest = F.max("month_start").over(w)
    base = monthly.withColumn("_latest", latest)
    fill = (F.col("month_start") == F.col("_latest")) & (F.col("_latest") < cur)
    cols = [c for c in monthly.columns if c not in ("month_start", "monthly_sales")]
    entries = F.array(
        F.struct(F.col("month_start").alias("month_start"), F.col("monthly_sales").alias("monthly_sales")),
        F.struct(cur.alias("month_start"), F.lit(0).cast("long").alias("monthly_sales")))
    exploded = base.select(*cols, F.explode(F.when(fill, entries).otherwise(F.slice(entries, 1, 1))).alias("_e"))
    out = exploded.select(*cols, F.col("_e.month_start").alias("month_start"),
                          F.col("_e.monthly_sales").alias("monthly_sales"))
    if "jalali_year" in cols:
        out = add_jalali(out.drop("jalali_year", "jalali_month"), "month_start", month_start=None)
        out = out.drop("jalali_day", "jalali_yyyymm")
    return out


def moving_averages(monthly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``sales_ma_3`` and ``sales_ma_6``: the mean of the pair's previous 3 and
    6 *existing* monthly rows, rounded half up to 4 decimals; null with no history."""
    by = by or []
    w = Window.partitionBy(*by, *PAIR).orderBy("month_start")
    out = monthly
    for k in (3, 6):
        frame = w.rowsBetween(-k, -1)
        out = (out.withColumn(f"_s{k}", F.sum("monthly_sales").over(frame))
                  .withColumn(f"_n{k}", F.count("monthly_sales").over(frame)))
    for k in (3, 6):
        out = out.withColumn(f"sales_ma_{k}", mean_half_up(F.col(f"_s{k}"), F.col(f"_n{k}")))
    return out.drop("_s3", "_n3", "_s6", "_n6")


def sales_month_to_date(src: DataFrame, snapshot_date) -> DataFrame:
    """Per pair with kept sales in the rolling window, sales from the Jalali month start through D."""
    m = date_parts(snapshot_date)["month_start"]
    rows = kept_sales(src, rolling_window_start(snapshot_date), snapshot_date)
    return (rows.groupBy(*PAIR)
                .agg(F.coalesce(F.sum(F.when(F.col("as_of_datetime") >= F.lit(m), F.col("sales_qty"))),
                                F.lit(0)).cast("long").alias("sales_mtd")))


def sales_snapshot(src: DataFrame, snapshot_date) -> DataFrame:
    """The sales snapshot for one date (see module docstring)."""
    return snapshot_from_rows(kept_sales(src, rolling_window_start(snapshot_date), snapshot_date), snapshot_date)


def snapshot_from_rows(rows: DataFrame, snapshot_date) -> DataFrame:
    """The sales snapshot from kept rows of the window (raw lines or daily sums)."""
    parts = date_parts(snapshot_date)
    index = parts["year"] * 12 + parts["month"] - 1
    dated = add_jalali(rows, "as_of_datetime").withColumn(
        "_offset", F.lit(index) - (F.col("jalali_year") * 12 + F.col("jalali_month") - 1))
    snap = snapshot_by_offset(dated)
    return snap.select(F.lit(parts["month_start"]).cast("date").alias("snapshot_month"), *PAIR,
                       F.lit(parts["year"]).cast("int").alias("jalali_year"),
                       F.lit(parts["month"]).cast("int").alias("jalali_month"),
                       "sales_mtd", "sales_ma_3", "sales_ma_6")


# Jalali months a rolling window can touch before the current one: six
# Gregorian months plus the current month's days span at most eight.
MAX_OFFSET = 9


def snapshot_by_offset(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """MTD and moving averages per (by..., pair) in one hash aggregate.

    ``rows`` are the window's kept rows with ``_offset`` = months between the
    snapshot month and the row's Jalali month (0 = current). Each offset gets a
    conditional sum and row count, so the aggregate is partial-aggregated
    map-side and ships one row per group and task; the averages then read the
    latest 3 and 6 earlier offsets that have rows (months without rows are
    skipped), and the MTD is offset 0 (0 if none)."""
    by = by or []
    aggs = []
    for o in range(MAX_OFFSET + 1):
        hit = F.col("_offset") == o
        aggs += [F.sum(F.when(hit, F.col("sales_qty"))).alias(f"_s{o}"),
                 F.count(F.when(hit, F.lit(1))).alias(f"_n{o}")]
    grouped = rows.groupBy(*by, *PAIR).agg(*aggs)
    earlier = F.array(*[F.struct(F.col(f"_n{o}").alias("n"), F.col(f"_s{o}").alias("s"))
                        for o in range(1, MAX_OFFSET + 1)])
    present = F.filter(earlier, lambda e: e["n"] > 0)
    out = grouped.withColumn("_present", present)
    cols = {"sales_mtd": F.coalesce(F.col("_s0"), F.lit(0)).cast("long")}
    for k in (3, 6):
        latest = F.slice(F.col("_present"), 1, k)
        total = F.aggregate(latest, F.lit(0).cast("long"), lambda acc, e: acc + e["s"])
        cols[f"sales_ma_{k}"] = mean_half_up(total, F.size(latest))
    out = out.withColumns(cols)
    return out.select(*by, *PAIR, "sales_mtd", "sales_ma_3", "sales_ma_6")


def snapshot_dates_frame(spark, dates: list[dt.date]) -> DataFrame:
    """One row per snapshot date with its window start, month start and month index."""
    rows = []
    for d in dates:
        p = date_parts(d)
        rows.append((d, rolling_window_start(d), p["month_start"], p["year"], p["month"],
                     p["year"] * 12 + p["month"] - 1))
    return spark.createDataFrame(
        rows, "snapshot_date date, window_start date, snapshot_month date, jalali_year int, "
              "jalali_month int, month_index int")


def sales_snapshots(src: DataFrame, dates: list[dt.date], max_span_months: int = 8) -> DataFrame:
    """Sales snapshots for many dates in one job (a backfill).

    Kept rows are first reduced to buckets, one row per (pair, Jalali month,
    Gregorian month) -- or per (pair, day) when some snapshot date is not the
    last day of its Jalali month -- so the fan-out below starts from a table
    already an order of magnitude smaller than the lines. With month-end dates
    every bucket lies wholly inside or outside each window (windows start on a
    Gregorian month and end on a Jalali month), so bucket sums are exact.
    Each bucket is then routed to every snapshot month within
    ``max_span_months`` after its own Jalali month by an equi-join against the
    broadcast snapshot list (one row per requested month, so its size is
    bounded by the request) and kept only where it lies inside that
    snapshot's window. ``max_span_months`` must cover the rolling window
    (6 Gregorian months plus the current, at most 8 Jalali months).
    """
    spark = src.sparkSession
    snaps = snapshot_dates_frame(spark, dates).withColumn(
        "window_gmi", F.year("window_start") * 12 + F.month("window_start") - 1)
    lo = min(rolling_window_start(d) for d in dates)
    hi = max(dates)
    month_ends = all((d + dt.timedelta(days=1)) == date_parts(d + dt.timedelta(days=1))["month_start"]
                     for d in dates)
    dated = add_jalali(kept_sales(src, lo, hi), "as_of_datetime")
    dated = dated.withColumns({"_jmi": F.col("jalali_year") * 12 + F.col("jalali_month") - 1,
                               "_gmi": F.year("as_of_datetime") * 12 + F.month("as_of_datetime") - 1})
    if month_ends:
        buckets = (dated.groupBy(*PAIR, "_jmi", "month_start", "_gmi")
                        .agg(F.sum("sales_qty").alias("sales_qty")))
        inside = F.col("_gmi") >= F.col("window_gmi")
    else:
        buckets = (dated.groupBy(*PAIR, "_jmi", "month_start", "as_of_datetime")
                        .agg(F.sum("sales_qty").alias("sales_qty")))
        inside = ((F.col("as_of_datetime") >= F.col("window_start"))
                  & (F.col("as_of_datetime") <= F.col("snapshot_date")))
    # A condition on the month alone would be moved before the sums and work it out again for every line,
    # so the months ahead are fixed numbers.
    ahead = F.explode(F.array(*[F.lit(o) for o in range(max_span_months + 1)]))
    routed = (buckets.withColumn("_offset", ahead).withColumn("month_index", F.col("_jmi") + F.col("_offset"))
                     .join(F.broadcast(snaps), "month_index")
                     .where(inside))
    by = ["snapshot_month"]
    snap = snapshot_by_offset(routed, by=by)
    return snap.select("snapshot_month", *PAIR,
                       jalali_year(F.col("snapshot_month")).alias("jalali_year"),
                       jalali_month(F.col("snapshot_month")).alias("jalali_month"),
                       "sales_mtd", "sales_ma_3", "sales_ma_6")


def jalali_month_ends(spark, first: tuple[int, int], last: tuple[int, int]) -> list[dt.date]:
    """Last Gregorian day of every Jalali month from ``first`` to ``last`` (year, month)."""
    out = []
    # Walk day by day from a safe lower bound; the range is a few years at most.
    start = dt.date(first[0] + 621, 1, 1)
    d = start
    seen = {}
    while True:
        p = date_parts(d)
        key = (p["year"], p["month"])
        if key > last:
            break
        if key >= first:
            seen[key] = d
        d += dt.timedelta(days=1)
    for key in sorted(seen):
        out.append(seen[key])
    return out
