"""Keyed merges into the planning store: snapshot upserts, dimension copies, staging imports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.plans.store import PlanningStore
from kalaplan.sources.tables import read_table


def upsert(store: PlanningStore, table: str, source: DataFrame, keys: list[str],
           created_col: str = "created_at"):
    """Keyed update-or-insert of ``source`` into a versioned store table.

    Matched keys take the source's values and keep their creation time
    (action ``update``); new keys are inserted with the run's time
    (``insert``); target-only keys stay (``keep``); nothing is deleted. The
    result is written as a new table version and read back. Returns
    (merged, counts)."""
    target = store.read_table(table)
    values = [c for c in source.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], F.col(created_col).alias("_t_created"),
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full")
    action = (F.when(F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull(), "update")
               .when(F.col("_in_s").isNotNull(), "insert").otherwise("keep"))
    merged = j.select(*keys, *[F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
                               for c in values],
                      action.alias("action"),
                      F.coalesce(F.col("_t_created"), F.current_timestamp()).alias(created_col))
    store.write_table(table, merged)
    out = store.read_table(table)
    counts = {r["action"]: r["n"] for r in out.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    return out, counts


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern (``%`` any run, ``_`` one character) as an anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def list_tables(store: PlanningStore, root: str, pattern: str) -> list[str]:
    rx = re.compile(like_to_regex(pattern))
    names = [n[: -len(".parquet")] for n in store.list_dir(root) if n.endswith(".parquet")]
    return sorted(n for n in names if rx.match(n))


def copy_tables(store: PlanningStore, root: str, pattern: str, mode: str = "error") -> list[dict]:
    """Copy every source table whose name matches ``pattern`` into the store.

    ``mode`` when the target exists: ``error`` fails, ``skip`` leaves it,
    ``replace`` writes the source as a new version, ``merge`` upserts on the
    table's first column (matched rows updated in place, new rows inserted).
    Returns one report row per table with source and target row counts."""
    report = []
    for name in list_tables(store, root, pattern):
        src = read_table(store.spark, root, name)
        exists = store.table_exists(name)
        if exists and mode == "error":
            raise FileExistsError(f"table {name} already exists in the store")
        if not exists or mode == "replace":
            store.write_table(name, src)
        elif mode == "merge":
            key = src.columns[0]
            tgt = store.read_table(name)
            rest = [c for c in src.columns if c != key]
            merged = (tgt.select(key, *[F.col(c).alias(f"_t_{c}") for c in rest], F.lit(True).alias("_in_t"))
                         .join(src.select(key, *[F.col(c).alias(f"_s_{c}") for c in rest], F.lit(True).alias("_in_s")),
                               key, "full")
                         .select(key, *[F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}"))
                                         .otherwise(F.col(f"_t_{c}")).alias(c) for c in rest]))
            store.write_table(name, merged)
        elif mode != "skip":
            raise ValueError(f"unknown copy mode {mode!r}")
        report.append({"table_name": name, "source_rows": src.count(),
                       "target_rows": store.read_table(name).count()})
    return report


def load_staging_history(store: PlanningStore, feed: str, staged: DataFrame) -> None:
    """Import existing staged factory stock (all batches) into the store and publish
    each batch's snapshot (per product, on the batch's newest date, tagged with it)."""
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
           .parquet(store.path("staging", feed)))
    per_batch = staged.groupBy("batch_id").agg(F.max("as_of_datetime").alias("snapshot_date"))
    rows = (staged.where(F.col("product_id").isNotNull())
                  .join(F.broadcast(per_batch), ["batch_id"])
                  .where(F.col("as_of_datetime") == F.col("snapshot_date"))
                  .groupBy("snapshot_date", "product_id", "batch_id")
                  .agg(F.sum("on_hand_qty").alias("on_hand_qty")))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date")
         .parquet(store.path("snapshots", feed)))
