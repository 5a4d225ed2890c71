"""The planning store: staging, snapshots, saved extracts and the run ledger as Parquet.

Layout under the store root::

    ledger/                         append-only run events
    manifests/                      one row per saved extract (appended)
    extracts/<type>/batch_id=<b>/   saved extracts, for resuming a stopped run
    staging/<feed>/batch_id=<b>/    staged rows, one partition per batch
    reports/<feed>/<name>/batch_id=<b>/  rows a run left out, and why
    snapshots/<name>/<part>=<v>/    published snapshots, one partition per date
    tables/<name>/v<k>/             versioned tables (merges write a new version)

Writes replace whole partitions, also by no rows at all, so a rerun of
a batch or a snapshot date replaces instead of appending. Nothing is ever
overwritten while it is being read: merges and upserts write a new version
and readers take the newest complete one. One writer per batch id is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.session import new_work_folder

LEDGER_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("batch_type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("event_at", T.TimestampType()), T.StructField("message", T.StringType()),
    T.StructField("triggered_by", T.StringType())])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("batch_type", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("extract_query_hash", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("source_row_count", T.LongType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("last_verified_step", T.StringType()), T.StructField("created_at", T.TimestampType())])


class RefusedError(RuntimeError):
    """A saved extract or snapshot that may not be used (wrong fingerprint, status, count or key)."""


def _now() -> dt.datetime:
    """The current instant, time-zone aware so Spark stores it exactly whatever the zone settings."""
    return dt.datetime.now(dt.timezone.utc)


class PlanningStore:
    """Handle on one store root; every method is a Spark read or write below it."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_folder(spark, "store")
        self._own_extracts: set[str] = set()  # folders this handle wrote, the only ones it may delete

    # ------------------------------------------------------------ file system
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def list_dir(self, path: str) -> list[str]:
        """Names of the entries of a folder (empty if it does not exist)."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not self.exists(path):
            return self.spark.createDataFrame([], schema) if schema is not None else None
        found = reader.parquet(path)
        return found.withColumn("batch_id", F.col("batch_id").cast("long")) if "batch_id" in found.columns else found

    def _replace_partition(self, path: str, column: str, value, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of one partition, also when there are none."""
        rows.drop(column).write.mode("overwrite").parquet(os.path.join(path, f"{column}={value}"))

    # ------------------------------------------------------------ ledger
    def ledger_events(self) -> DataFrame:
        return self._read(self.path("ledger"), LEDGER_SCHEMA)

    def seed_ledger(self, events: DataFrame) -> None:
        """Start the ledger from existing events (e.g. the source system's run history)."""
        events.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(self.path("ledger"))

    def _append_event(self, batch_id: int, batch_type: str | None, status: str, message: str | None,
                      triggered_by: str | None) -> None:
        top = self.ledger_events().agg(F.max("event_id")).first()[0]
        row = (int(top or 0) + 1, batch_id, batch_type, status, _now(), message, triggered_by)
        self.spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("ledger"))

    def start_batch(self, batch_type: str, triggered_by: str = "kalaplan", batch_id: int | None = None) -> int:
        """Record a RUNNING event for a new (or given) batch id and return the id."""
        if not batch_type or not batch_type.strip():
            raise ValueError("batch_type must not be blank")
        if batch_id is None:
            top = self.ledger_events().agg(F.max("batch_id")).first()[0]
            batch_id = int(top or 0) + 1
        self._append_event(batch_id, batch_type.strip().upper(), "RUNNING", None, triggered_by)
        return batch_id

    def finish_batch(self, batch_id: int, status: str, message: str | None = None) -> None:
        status = (status or "").strip().upper()
        if not status:
            raise ValueError("status must not be blank")
        started = self.ledger_events().where((F.col("batch_id") == batch_id)
                                             & (F.upper(F.trim("status")) == "RUNNING")).limit(1).count()
        if not started:
            raise ValueError(f"batch {batch_id} was never started")
        self._append_event(batch_id, None, status, message, None)

    def batch_status(self, batch_id: int) -> str | None:
        from kalaplan.operators.audit import batch_ledger
        row = batch_ledger(self.ledger_events()).where(F.col("batch_id") == batch_id).select("status").first()
        return row[0] if row else None

    # ------------------------------------------------------------ extracts
    def manifests(self) -> DataFrame:
        return self._read(self.path("manifests"), MANIFEST_SCHEMA)

    def save_extract(self, batch_id: int, batch_type: str, extract: DataFrame, fingerprint: str,
                     source_row_count: int | None = None) -> dict:
        """Write the extract files, then a manifest row marking them complete.

        A manifest with status EXTRACTING is written first, so a crash between
        the two leaves a visibly incomplete extract that will not be reused."""
        self._write_manifest(batch_id, batch_type, "EXTRACTING", fingerprint, None, source_row_count,
                             extract.columns, "extract")
        path = self.path("extracts", batch_type, f"batch_id={batch_id}")
        self._own_extracts.add(path)
        taken = Observation()
        extract.observe(taken, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        if source_row_count is None:  # counted while writing, so the source is read once
            source_row_count = taken.get["rows"]
        saved = self.spark.read.parquet(path).count()
        return self._write_manifest(batch_id, batch_type, "EXTRACT_COMPLETE", fingerprint, saved,
                                    source_row_count, extract.columns, "cache")

    def _write_manifest(self, batch_id, batch_type, status, fingerprint, row_count, source_row_count,
                        columns, step) -> dict:
        row = dict(batch_id=batch_id, batch_type=batch_type, status=status, extract_query_hash=fingerprint,
                   row_count=row_count, source_row_count=source_row_count, column_names=list(columns),
                   last_verified_step=step, created_at=_now())
        self.spark.createDataFrame([tuple(row[f] for f in MANIFEST_SCHEMA.fieldNames())], MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.path("manifests"))
        return row

    def latest_manifest(self, batch_id: int, batch_type: str):
        m = self.manifests().where((F.col("batch_id") == batch_id) & (F.col("batch_type") == batch_type))
        return m.orderBy(F.col("created_at").desc()).first()

    def load_extract(self, batch_id: int, batch_type: str, fingerprint: str) -> DataFrame:
        """The saved extract, refused unless its manifest is complete, matches the
        fingerprint and records the number of rows actually saved."""
        m = self.latest_manifest(batch_id, batch_type)
        if m is None:
            raise RefusedError(f"no saved extract for batch {batch_id}")
        if m["status"] != "EXTRACT_COMPLETE":
            raise RefusedError(f"extract of batch {batch_id} is {m['status']}")
        if m["extract_query_hash"] != fingerprint:
            raise RefusedError(f"extract of batch {batch_id} was taken with another query")
        path = self.path("extracts", batch_type, f"batch_id={batch_id}")
        df = self.spark.read.parquet(path)
        if df.count() != m["row_count"]:
            raise RefusedError(f"extract of batch {batch_id} does not hold the manifest's row count")
        return df

    def has_extract(self, batch_id: int, batch_type: str) -> bool:
        """Whether a complete saved extract of the batch is there to be loaded."""
        m = self.latest_manifest(batch_id, batch_type)
        return m is not None and m["status"] == "EXTRACT_COMPLETE"

    def discard_extract(self, batch_id: int, batch_type: str) -> None:
        """Give up a batch's saved extract; no later load will use it.

        The manifest says so from then on. The files are deleted where this handle wrote
        them; those of an earlier session stay, unused, until the batch is extracted again."""
        m = self.latest_manifest(batch_id, batch_type)
        if m is None or m["status"] == "DISCARDED":
            return
        self._write_manifest(batch_id, batch_type, "DISCARDED", m["extract_query_hash"], m["row_count"],
                             m["source_row_count"], m["column_names"], m["last_verified_step"])
        path = self.path("extracts", batch_type, f"batch_id={batch_id}")
        if path in self._own_extracts:
            fs, p = self._fs(path)
            fs.delete(p, True)
            self._own_extracts.remove(path)

    # ------------------------------------------------------------ staging
    def write_staging(self, feed: str, rows: DataFrame, batch_id: int, source_system: str = "kalaplan",
                      source_table: str | None = None, replace_all: bool = False) -> int:
        """Stage rows tagged with the batch and one ingest time; replaces that batch's
        partition (or the whole table with ``replace_all``). Returns the staged count."""
        tagged = (rows.withColumn("ingested_at", F.lit(_now()).cast("timestamp"))
                      .withColumn("source_system", F.lit(source_system))
                      .withColumn("source_table", F.lit(source_table or feed))
                      .withColumn("batch_id", F.lit(batch_id).cast("long")))
        path = self.path("staging", feed)
        if replace_all:
            tagged.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                "batch_id").parquet(path)
        self._replace_partition(path, "batch_id", batch_id, tagged)
        return self.staging(feed).where(F.col("batch_id") == batch_id).count()

    def staging(self, feed: str) -> DataFrame | None:
        return self._read(self.path("staging", feed))

    def purge_batch(self, feed: str, batch_id: int, snapshot: tuple[str, str] | None = None) -> int:
        """Remove one batch from staging and its rows from a snapshot (name, partition
        column); returns the preview count of staged rows taken before deleting.
        A batch id that does not exist changes nothing."""
        path = self.path("staging", feed, f"batch_id={batch_id}")
        preview = self.spark.read.parquet(path).count() if self.exists(path) else 0
        if preview:
            self._replace_partition(self.path("staging", feed), "batch_id", batch_id,
                                    self.spark.read.parquet(path).limit(0))
        if snapshot is not None:
            self.remove_snapshot_rows(snapshot[0], snapshot[1], F.col("batch_id") == batch_id)
        return preview

    def remove_snapshot_rows(self, name: str, partition_col: str, predicate) -> int:
        """Delete the rows matching ``predicate`` from a snapshot, rewriting only the
        partitions that hold such rows (via a candidate copy, never in place)."""
        path = self.path("snapshots", name)
        current = self._read(path)
        if current is None:
            return 0
        hit = current.where(predicate).select(partition_col).distinct()
        if not hit.limit(1).count():
            return 0
        keep = current.join(hit, partition_col, "left_semi").where(~F.coalesce(predicate, F.lit(False)))
        candidate = new_work_folder(self.spark, f"candidate-{name}")
        keep.write.mode("overwrite").parquet(candidate)
        removed = current.where(predicate).count()
        parts = [r[0] for r in hit.collect()]
        kept = self.spark.read.schema(keep.schema).parquet(candidate)
        for value in parts:  # one at a time, so a crash loses nothing that is not in the candidate
            self._replace_partition(path, partition_col, value, kept.where(F.col(partition_col) == F.lit(value)))
        return removed

    # ------------------------------------------------------------ reports
    def write_report(self, feed: str, name: str, batch_id: int, rows: DataFrame) -> None:
        """Keep what a run found in its input but did not publish; a rerun replaces it."""
        self._replace_partition(self.path("reports", feed, name), "batch_id", batch_id, rows)

    def report(self, feed: str, name: str) -> DataFrame | None:
        return self._read(self.path("reports", feed, name))

    # ------------------------------------------------------------ snapshots
    def publish_snapshot(self, name: str, rows: DataFrame, keys: list[str], partition_col: str,
                         partition_value) -> dict:
        """Replace one partition of a snapshot with ``rows``.

        The rows are first written as a candidate version and checked for key
        uniqueness there; a duplicate key fails the publish and leaves the old
        partition in place. Returns inserted, updated (always 0: the partition is
        replaced) and total counts."""
        candidate = new_work_folder(self.spark, f"candidate-{name}")
        rows.write.mode("overwrite").parquet(candidate)
        staged = self.spark.read.parquet(candidate)
        dupes = staged.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        if dupes:
            raise RefusedError(f"snapshot {name} has a duplicate key; old snapshot kept")
        inserted = staged.count()
        self._replace_partition(self.path("snapshots", name), partition_col, partition_value, staged)
        total = self.snapshot(name, partition_col, partition_value).count()
        return {"inserted": inserted, "updated": 0, "total": total}

    def publish_snapshots(self, name: str, rows: DataFrame, keys: list[str], partition_col: str,
                          partition_values: list) -> dict:
        """Replace many partitions of a snapshot in one write; returns the rows of each.

        As :meth:`publish_snapshot`, a duplicate key in any of them fails the publish and
        leaves all old partitions in place. A value without rows gets an empty partition."""
        candidate = new_work_folder(self.spark, f"candidate-{name}")
        rows.write.mode("overwrite").parquet(candidate)
        staged = self.spark.read.parquet(candidate)
        if staged.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
            raise RefusedError(f"snapshot {name} has a duplicate key; old snapshots kept")
        counts = {r[0]: r["count"] for r in staged.groupBy(partition_col).count().collect()}
        unexpected = set(counts) - set(partition_values)
        if unexpected:
            raise RefusedError(f"snapshot {name} has rows of {sorted(unexpected, key=str)}, which were not to be published")
        path = self.path("snapshots", name)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(partition_col).parquet(path))
        for value in partition_values:
            if value not in counts:
                self._replace_partition(path, partition_col, value, staged.limit(0))
        return {value: counts.get(value, 0) for value in partition_values}

    def snapshot(self, name: str, partition_col: str, partition_value) -> DataFrame:
        """One partition of a snapshot (empty if it was never published)."""
        path = self.path("snapshots", name)
        df = self._read(path)
        if df is None:
            return self.spark.createDataFrame([], f"{partition_col} date")
        return df.where(F.col(partition_col) == F.lit(partition_value).cast(df.schema[partition_col].dataType))

    # ------------------------------------------------------------ versioned tables
    def _versions(self, name: str) -> list[int]:
        base = self.path("tables", name)
        out = []
        for entry in self.list_dir(base):
            m = re.fullmatch(r"v(\d+)", entry)
            if m and self.exists(os.path.join(base, entry, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def table_exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read_table(self, name: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(self.path("tables", name, f"v{versions[-1]}"))

    def write_table(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of a table; returns its version number."""
        versions = self._versions(name)
        k = (versions[-1] + 1) if versions else 1
        df.write.mode("overwrite").parquet(self.path("tables", name, f"v{k}"))
        return k
