"""A uniform random order of all records, cut into equal shards.

Two passes, as when shuffling more cards than fit on the table. The first
scatters records over buckets by a seeded hash of their place in the input, so
that every bucket is about as large as a task can hold, whatever ids or texts
repeat. The second shuffles each bucket (Fisher-Yates) and writes it. The buckets
laid end to end are the random order; shard s takes the s-th equal part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalaplan.llm.storage import stored
from kalaplan.session import new_work_folder

BUCKET_BYTES = 32_000_000


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 17, folder: str | None = None,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records in random order to ``shards`` shards and return the written table.

    ``folder`` (a fresh one in the shared folder by default) gets one directory
    per shard; each record keeps its columns in ``row`` and has its ``slot``, its
    place in the shard from 0 without gaps. Shard sizes differ by one record at
    most. Records are numbered once and stored with their numbers, so it does not matter
    how ``docs`` is split over tasks from one reading to the next. Repeated rows and null
    values are records like any other; an empty table gives an empty result."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    spark = docs.sparkSession
    folder = folder or f"{new_work_folder(spark, 'shards')}/records"
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64).alias("size")).first()["size"] or 0
    buckets = int(size // bucket_bytes) + 1
    placed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "numbered")
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)))

    counts = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("records"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    starts = counts.withColumn("start", F.coalesce(F.sum("records").over(before), F.lit(0)))
    # The orders are as long as the table, so many tasks make them; sorted buckets get the same orders every time.
    tasks = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    plan = stored(starts.repartition(tasks, "bucket").sortWithinPartitions("bucket").select(
        F.col("bucket").alias("dealt"), "start", "records",
        F.shuffle(F.sequence(F.lit(0), F.col("records").cast("int") - 1), seed).alias("order")), "order")
    records = plan.agg(F.sum("records").alias("n")).first()["n"] or 0

    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("place")) - 1
    position = F.col("start") + F.get("order", F.col("rank"))
    share, more = divmod(records, shards)  # the first shards have one record more
    edge = more * (share + 1)
    # as many tasks as buckets, so that a task holds about one, however large the table is
    dealt = placed.repartition(buckets, "bucket").withColumn("rank", rank).join(plan, F.col("bucket") == F.col("dealt")).select(
        "row", position.alias("position"))
    shard = F.when(F.col("position") < edge, F.floor(F.col("position") / (share + 1))).otherwise(
        more + F.floor((F.col("position") - edge) / max(share, 1))).cast("int")
    start = F.col("shard") * share + F.least(F.col("shard"), F.lit(more))
    out = dealt.withColumn("shard", shard).select("row", (F.col("position") - start).cast("long").alias("slot"), "shard")
    out.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)
