"""Batch audit: the run ledger, count checks, reconciliation, profiles and batch diffs.

Every report is a grouped aggregate over the staging table or the ledger;
the comparisons between two batches are one pre-aggregation per side and a
full outer join on the (factory, product, lot) key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalaplan.functions.lenient import clean_text
from kalaplan.operators.joins import checked_broadcast

TRIPLE = ["factory_id", "product_id", "product_batch_no"]


# ---------------------------------------------------------------- ledger

def norm(c):
    """Trimmed, upper-case text (status and type comparisons)."""
    return F.upper(clean_text(c))


def batch_ledger(events: DataFrame) -> DataFrame:
    """Current state of each run from its start and finish events.

    A start is a RUNNING event with a non-blank type. Refused (ignored): starts
    with a blank type, events with a blank status, and finishes of batches that
    never started. Per started batch: type and time of the earliest start; status,
    finish time (null while RUNNING) and message of the latest accepted event,
    ties on time broken by the later event id. Repeated events change nothing."""
    status = norm(F.col("status"))
    btype = norm(F.col("batch_type"))
    is_start = (status == "RUNNING") & (F.coalesce(F.length(btype), F.lit(0)) > 0)
    is_finish = (status != "RUNNING") & (F.coalesce(F.length(status), F.lit(0)) > 0)
    ev = (events.select("batch_id", "event_id", "event_at", "message",
                        status.alias("status_n"), btype.alias("type_n"),
                        is_start.alias("is_start"), is_finish.alias("is_finish"))
                .where(F.col("is_start") | F.col("is_finish")))
    order = F.struct("event_at", "event_id")
    agg = ev.groupBy("batch_id").agg(
        F.min(F.when(F.col("is_start"), F.col("event_at"))).alias("started_at"),
        F.min_by(F.when(F.col("is_start"), F.col("type_n")), F.when(F.col("is_start"), order)).alias("batch_type"),
        F.max_by(F.struct(F.col("status_n").alias("status"), F.col("event_at").alias("at"),
                          F.col("message").alias("message")), order).alias("last"))
    return (agg.where(F.col("started_at").isNotNull())
               .select("batch_id", "batch_type", "started_at",
                       F.when(F.col("last.status") != "RUNNING", F.col("last.at")).alias("finished_at"),
                       F.col("last.status").alias("status"), F.col("last.message").alias("message")))


# ---------------------------------------------------------------- fingerprints and counts

def fingerprint(batch_type, query, since, snapshot_date, single_date) -> "F.Column":
    """Lower-case hex SHA-256 of the newline-joined extract description."""
    parts = [F.coalesce(batch_type, F.lit("")), query, F.coalesce(since, F.lit("")),
             snapshot_date, single_date]
    return F.sha2(F.concat_ws("\n", *parts), 256)


def extract_fingerprints(manifests: DataFrame, query: str = "factory_stock_extract") -> DataFrame:
    """Recompute each manifest's fingerprint (no since date, snapshot = creation day, not single-date)."""
    # the creation day in UTC, whatever the session time zone
    tz = manifests.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    utc_day = F.to_date(F.to_utc_timestamp(F.col("created_at"), tz))
    fp = fingerprint(F.col("batch_type"), F.lit(query), F.lit(""),
                     F.date_format(utc_day, "yyyy-MM-dd"), F.lit("False"))
    return manifests.select("batch_id", "batch_type", fp.alias("fingerprint"),
                            F.coalesce(fp == F.col("extract_query_hash"), F.lit(False)).alias("matches"),
                            "row_count", "extract_query_hash")


def staging_counts(staging: DataFrame) -> DataFrame:
    return staging.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staging_rows"))


def row_count_check(manifests: DataFrame, staging: DataFrame, batch_type: str = "FACTORY_INVENTORY") -> DataFrame:
    """Source, saved extract and staging counts per manifest of one type; ok when all equal."""
    m = manifests.where(clean_text(F.col("batch_type")) == batch_type)
    out = m.join(staging_counts(staging), "batch_id", "left")
    s = F.coalesce("staging_rows", F.lit(0)).cast("long")
    ok = (F.col("source_row_count").isNotNull() & F.col("row_count").isNotNull()
          & (F.col("source_row_count") == F.col("row_count")) & (F.col("row_count") == s))
    return out.select("batch_id", F.col("source_row_count").alias("source_rows"),
                      F.col("row_count").alias("extract_rows"), s.alias("staging_rows"),
                      F.coalesce(ok, F.lit(False)).alias("ok"))


def checked_batches(ledger: DataFrame, staging: DataFrame, expected_type: str) -> DataFrame:
    """Batches that reconciliation looks at: all staged ones and the ledger's runs of the expected type."""
    return (staging.select("batch_id")
                   .union(ledger.where(F.col("batch_type") == expected_type).select("batch_id")).distinct())


def batch_reconcile(ledger: DataFrame, manifests: DataFrame, staging: DataFrame,
                    expected_type: str = "FACTORY_INVENTORY", publishing: bool = True,
                    query: str = "factory_stock_extract", expected_fingerprint: str | None = None,
                    check_fingerprint: bool = True) -> DataFrame:
    """Every (batch_id, reason) where ledger, manifest and staging disagree.

    Checked batches: those in staging plus ledger runs of the expected type.
    Reasons: unknown_batch, wrong_type, manifest_type, hash_changed,
    staging_count (any manifest's row count) and (when publishing) no_staging. A run
    that knows its own ``expected_fingerprint`` is held to that one; without
    ``check_fingerprint``, as in a later publish that has no run settings to compare
    with, hash_changed is not looked for."""
    counts = staging_counts(staging)
    checked = checked_batches(ledger, counts, expected_type)
    fps = extract_fingerprints(manifests, query).join(counts, "batch_id", "left")
    if expected_fingerprint is not None:
        fps = fps.withColumn("matches", F.col("extract_query_hash") == expected_fingerprint)
    man = (fps.groupBy("batch_id").agg(
                  F.max((F.col("batch_type").isNotNull() & (norm(F.col("batch_type")) != expected_type))
                        .cast("int")).alias("_mt"),
                  F.max((F.col("extract_query_hash").isNotNull() & ~F.col("matches")).cast("int")).alias("_hc"),
                  F.max((F.col("row_count") != F.col("staging_rows")).cast("int")).alias("_sc")))
    led = ledger.select("batch_id", F.col("batch_type").alias("_ledger_type"), F.lit(True).alias("_known"))
    j = (checked.join(led, "batch_id", "left").join(man, "batch_id", "left").join(counts, "batch_id", "left"))
    staged = F.coalesce(F.col("staging_rows"), F.lit(0))
    reasons = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_batch")),
        F.when(F.col("_known").isNotNull() & (F.coalesce(F.col("_ledger_type"), F.lit("")) != expected_type),
               F.lit("wrong_type")),
        F.when(F.col("_mt") == 1, F.lit("manifest_type")),
        F.when(F.lit(check_fingerprint) & (F.col("_hc") == 1), F.lit("hash_changed")),
        F.when(F.col("_sc") == 1, F.lit("staging_count")),
        F.when(F.lit(publishing) & (staged == 0), F.lit("no_staging")))
    return (j.select("batch_id", F.explode(F.array_compact(reasons)).alias("reason")))


def backlog_decisions(ledger: DataFrame, manifests: DataFrame, staging: DataFrame,
                      expected_type: str = "FACTORY_INVENTORY") -> DataFrame:
    """What becomes of each staged or recorded batch when the whole backlog is published.

    ``blocked`` with its ``reasons`` when reconciliation finds any or no staged row has a date;
    of the others with the same newest date the largest batch id is ``published`` and the rest
    ``superseded``. One row per batch with ``snapshot_date``, its newest staged date."""
    found = batch_reconcile(ledger, manifests, staging, expected_type, check_fingerprint=False)
    reasons = found.groupBy("batch_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    dates = staging.groupBy("batch_id").agg(F.max("as_of_datetime").alias("snapshot_date"))
    batches = (checked_batches(ledger, staging, expected_type).join(dates, "batch_id", "left")
               .join(reasons, "batch_id", "left"))
    passes = F.col("reasons").isNull() & F.col("snapshot_date").isNotNull()
    last = F.max(F.when(passes, F.col("batch_id"))).over(Window.partitionBy("snapshot_date"))
    decision = F.when(~passes, "blocked").when(F.col("batch_id") == last, "published").otherwise("superseded")
    return batches.select("batch_id", "snapshot_date", decision.alias("decision"),
                          F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))


# ---------------------------------------------------------------- profiles

def staging_profile(staging: DataFrame) -> DataFrame:
    """Per batch and overall (batch_id null): rows, ingest and business date ranges,
    null keys and negative quantities, in one grouping-sets pass."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"), F.min("as_of_datetime").alias("first_date"),
            F.max("as_of_datetime").alias("last_date"),
            F.count_if(F.col("factory_id").isNull()).alias("null_factory"),
            F.count_if(F.col("product_id").isNull()).alias("null_product"),
            F.count_if(F.col("on_hand_qty") < 0).alias("negative_qty")]
    return staging.groupingSets([[F.col("batch_id")], []], "batch_id").agg(*aggs)


def latest_batch(staging: DataFrame) -> DataFrame:
    """Profile of the largest batch id."""
    top = staging.agg(F.max("batch_id")).first()[0]
    return (staging.where(F.col("batch_id") == F.lit(top))
                   .groupBy("batch_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("as_of_datetime").alias("first_date"),
                        F.max("as_of_datetime").alias("last_date"), F.max("ingested_at").alias("last_ingested"),
                        F.countDistinct("product_id").alias("distinct_products")))


def last_two_batches(staging: DataFrame) -> tuple[int, int]:
    """(second largest, largest) batch id."""
    rows = staging.select("batch_id").where(F.col("batch_id").isNotNull()).distinct() \
                  .orderBy(F.col("batch_id").desc()).limit(2).collect()
    ids = [r[0] for r in rows]
    if len(ids) < 2:
        raise ValueError("staging holds fewer than two batches")
    return ids[1], ids[0]


def batch_cardinality(staging: DataFrame, batch_a: int, batch_b: int) -> DataFrame:
    """Rows and distinct factories, products, lots and triples (nulls count as values) per side."""
    rows = staging.where(F.col("batch_id").isin(batch_a, batch_b))
    agg = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("factory_id").alias("factories"),
        F.countDistinct("product_id").alias("products"), F.countDistinct("product_batch_no").alias("lots"),
        F.countDistinct(F.struct(*TRIPLE)).alias("triples"))
    return agg.select(F.when(F.col("batch_id") == batch_a, "A").otherwise("B").alias("side"), "batch_id",
                      "rows", "factories", "products", "lots", "triples")


def batch_cardinality_approx(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per batch: exact rows and HyperLogLog++ distinct counts (relative std. error ``rsd``).

    The sketches merge map-side, so even a batch holding most of the rows costs
    one small sketch per task; nulls in a triple are kept by hashing a
    null-marked string of the three fields."""
    def marked(c):
        return F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n"))
    triple = F.concat_ws("\u0001", marked("factory_id"), marked("product_id"), marked("product_batch_no"))
    return staging.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("factory_id", rsd).alias("factories"),
        F.approx_count_distinct("product_id", rsd).alias("products"),
        F.approx_count_distinct("product_batch_no", rsd).alias("lots"),
        F.approx_count_distinct(triple, rsd).alias("triples"))


# ---------------------------------------------------------------- batch comparison

def batch_diff(staging: DataFrame, batch_a: int, batch_b: int, match_lot: bool = True) -> DataFrame:
    """Per (factory, product, lot): max staged quantity on each side and the delta.

    With ``match_lot=False`` the sides join on (factory, product) only, so lots
    cross-multiply (the historical report's behaviour)."""
    keyed = staging.where(F.col("factory_id").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("product_batch_no").isNotNull())

    def side(b, name):
        return (keyed.where(F.col("batch_id") == b).groupBy(*TRIPLE)
                     .agg(F.coalesce(F.max("on_hand_qty"), F.lit(0)).alias(name)))
    a, b = side(batch_a, "qty_a"), side(batch_b, "qty_b")
    if match_lot:
        j = a.join(b, TRIPLE, "full")
        out = j.select(*TRIPLE, "qty_a", "qty_b")
    else:
        a2 = a.withColumnRenamed("product_batch_no", "lot_a")
        b2 = b.withColumnRenamed("product_batch_no", "lot_b")
        j = a2.join(b2, ["factory_id", "product_id"], "full")
        out = j.select("factory_id", "product_id", F.coalesce("lot_a", "lot_b").alias("product_batch_no"),
                       "qty_a", "qty_b")
    out = (out.withColumn("only_a", F.col("qty_b").isNull()).withColumn("only_b", F.col("qty_a").isNull())
              .withColumn("qty_a", F.coalesce("qty_a", F.lit(0)).cast("long"))
              .withColumn("qty_b", F.coalesce("qty_b", F.lit(0)).cast("long")))
    return out.withColumn("delta", F.col("qty_b") - F.col("qty_a"))


def batch_diff_summary(diff: DataFrame) -> DataFrame:
    """Totals of a batch diff: changed, unchanged, one-sided, extremes, mean |change|, gains, losses."""
    d = F.col("delta")
    return diff.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(d != 0).alias("changed"), F.count_if(d == 0).alias("unchanged"),
        F.count_if(F.col("only_a")).alias("only_a"), F.count_if(F.col("only_b")).alias("only_b"),
        F.min(d).alias("min_delta"), F.max(d).alias("max_delta"), F.max(F.abs(d)).alias("max_abs_delta"),
        F.avg(F.when(d != 0, F.abs(d).cast("double"))).alias("mean_abs_change"),
        F.count_if(d > 0).alias("gains"), F.count_if(d < 0).alias("losses"))


def top_differences(diff: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest non-zero changes by |delta|, then factory, product, lot (a top-k report)."""
    order = [F.abs(F.col("delta")).desc(), F.col("factory_id").asc(), F.col("product_id").asc(),
             F.col("product_batch_no").asc()]
    top = diff.where(F.col("delta") != 0).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *TRIPLE, "qty_a", "qty_b", "delta")


def high_water_marks(staging: DataFrame) -> DataFrame:
    """Per batch, the newest date that all earlier batches had staged (``mark``, null for the first), and its rows.

    The running maximum is a window over one row per batch, however many rows are staged."""
    per_batch = staging.groupBy("batch_id").agg(F.max("as_of_datetime").alias("_max"), F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", F.max("_max").over(w).alias("mark"), "rows")


def late_rows_audit(staging: DataFrame) -> DataFrame:
    """Rows an incremental high-water mark would skip: for each batch, the rows
    dated on or before the newest date of all earlier batches.

    Staging is first reduced to one row per (batch, day)."""
    per_day = staging.groupBy("batch_id", "as_of_datetime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("on_hand_qty").alias("q"))
    marks = high_water_marks(staging)
    late = (per_day.join(checked_broadcast(marks.select("batch_id", "mark")), "batch_id")
                   .where(F.col("as_of_datetime") <= F.col("mark"))
                   .groupBy("batch_id").agg(F.sum("n").alias("late_rows"), F.sum("q").alias("late_qty")))
    return (marks.join(late, "batch_id", "left")
                 .select("batch_id", "mark", F.col("rows").cast("long"),
                         F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                         F.coalesce("late_qty", F.lit(0)).cast("long").alias("late_qty")))
