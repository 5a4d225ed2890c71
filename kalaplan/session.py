"""Spark session settings and the shared work folder."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every kalaplan job relies on: UTC timestamps, adaptive execution
# (coalescing and skew-join splitting), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kalaplan",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir``. On a local master with no setting a
    private temporary folder is created and registered, which is only sound
    because every task then runs on this machine; on a cluster the setting is
    required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="kalaplan-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared dir, unique to this run."""
    folder = os.path.join(shared_dir(spark), "kalaplan", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in folder:
        os.makedirs(folder, exist_ok=True)
    return folder


def materialize(df):
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Cuts the lineage so a lost executor re-reads files instead of recomputing
    every upstream stage, and stops one plan from being evaluated again by each
    job that reuses it. One write job, columnar and compressed (unlike an RDD
    checkpoint, which computes its input a second time to save it)."""
    spark = df.sparkSession
    path = new_work_folder(spark, "table")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reuse(df):
    """Keep ``df`` (memory, spilling to disk) for the several jobs that read it.

    For intermediates reused within one run, such as the planning snapshots and
    model: cheaper than writing them out, and a lost block is recomputed from
    its lineage, so the run still survives a lost executor."""
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# Applications whose executors already get the package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the kalaplan package importable by executor Python workers.

    Pandas UDFs and ``applyInPandas`` functions defined in this package are
    pickled by reference, so the workers must be able to import it. The package
    is zipped once per application into a local temporary file and registered
    with ``addPyFile``, which hands it to every executor (it is code, not data,
    so it needs no shared folder); call this before building any Python UDF
    column or grouped pandas function.

    The file stays on this machine until the process ends, because Spark's driver
    serves it to executors that start later."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import kalaplan
    pkg = os.path.dirname(os.path.abspath(kalaplan.__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="kalaplan-code-"))
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    target = os.path.join(folder, "kalaplan.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
