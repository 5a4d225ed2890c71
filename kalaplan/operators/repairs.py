"""Repairs of planning inputs: sales lines with keying errors, and deliveries lost to spelling.

Nothing is changed in the sources. Suspect sales lines are told apart by a flag, and recovered
deliveries come as extra resolved rows, so that any snapshot can be built with or without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalaplan.functions.text import ARABIC_YEH, PERSIAN_YEH, name_keys
from kalaplan.operators.deliveries import with_resolved_ids
from kalaplan.operators.extract import rolling_window_start
from kalaplan.operators.joins import checked_broadcast
from kalaplan.operators.sales import PAIR, snapshot_from_rows

# A line is suspect when it is this many times as large as the product's median line.
SUSPECT_FACTOR = 500

ARABIC_KAF = "ك"
PERSIAN_KAF = "ک"

AVERAGES = ["sales_mtd", "sales_ma_3", "sales_ma_6"]


# ---------------------------------------------------------------- sales lines

def typical_quantities(lines: DataFrame) -> DataFrame:
    """Median absolute quantity of each product's lines.

    Lines are first counted per quantity, so a product with very many lines reaches the
    median as its distinct quantities only."""
    sizes = (lines.groupBy("product_id", F.abs(F.col("sales_qty").cast("double")).alias("size"))
                  .agg(F.count(F.lit(1)).alias("lines")))
    return sizes.groupBy("product_id").agg(F.percentile("size", F.lit(0.5), F.col("lines")).alias("typical_qty"))


def flag_keying_errors(lines: DataFrame, typical: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Lines with ``suspect``: far larger, sold or returned, than what is usual for the product."""
    size = F.abs(F.col("sales_qty").cast("double"))
    return (lines.join(checked_broadcast(typical), "product_id")
                 .withColumn("suspect", size > factor * F.col("typical_qty")).drop("typical_qty"))


def in_window(lines: DataFrame, snapshot_date) -> DataFrame:
    """Lines that the sales snapshot of a date covers."""
    return lines.where(F.col("as_of_datetime").between(F.lit(rolling_window_start(snapshot_date)),
                                                       F.lit(snapshot_date).cast("date")))


def screening_effect(flagged: DataFrame, quarantine: DataFrame, snapshot_date) -> DataFrame:
    """Sales snapshot with and without the suspect lines, for each pair that has some in the window.

    ``quarantine`` holds the suspect lines alone; only the pairs it names are aggregated. A pair
    left without lines has sold nothing this month and has no averages."""
    affected = in_window(quarantine, snapshot_date).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("suspect_lines"))
    lines = in_window(flagged, snapshot_date).join(checked_broadcast(affected.select(*PAIR)), PAIR, "left_semi")
    before = snapshot_from_rows(lines, snapshot_date).select(*PAIR, *AVERAGES)
    after = snapshot_from_rows(lines.where(~F.col("suspect")), snapshot_date).select(
        *PAIR, *[F.col(c).alias(c.replace("sales", "clean")) for c in AVERAGES])
    return (affected.join(before, PAIR).join(after, PAIR, "left")
                    .select(*PAIR, "suspect_lines", *AVERAGES,
                            F.coalesce("clean_mtd", F.lit(0).cast("long")).alias("clean_mtd"),
                            "clean_ma_3", "clean_ma_6"))


# ---------------------------------------------------------------- deliveries

def spelling_key(name: Column) -> Column:
    """Name without case, white space, invisible marks and the difference of Arabic and Persian yeh and kaf."""
    return F.translate(name_keys(name)["key_nfkc"], ARABIC_YEH + ARABIC_KAF, PERSIAN_YEH + PERSIAN_KAF)


def match_by_spelling(names: DataFrame, dim: DataFrame, id_col: str) -> DataFrame:
    """(name, id) for each of ``names`` whose spelling key belongs to the titles of one id only."""
    titles = (dim.where(F.col("title").isNotNull() & F.col(id_col).isNotNull())
                 .select(id_col, spelling_key(F.col("title")).alias("key")).where(F.length("key") > 0)
                 .groupBy("key").agg(F.min(id_col).alias(id_col), F.max(id_col).alias("last"))
                 .where(F.col(id_col) == F.col("last")).drop("last"))
    keyed = names.select("name", spelling_key(F.col("name")).alias("key"))
    return keyed.join(checked_broadcast(titles), "key").select("name", id_col)


def resolve_strictly(received: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """Received deliveries with the ids that the feed's own rule finds; ``lost`` where one is missing."""
    return with_resolved_ids(received, products, distributors).withColumn(
        "lost", F.col("product_id").isNull() | F.col("distributor_id").isNull())


def resolve_by_spelling(lost: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """Try the missing ids of lost deliveries again by spelling key; ids found before stay.

    Keys are made for distinct names, not for rows."""
    out = lost
    for dim, id_col, name_col in ((products, "product_id", "product_name"),
                                  (distributors, "distributor_id", "distributor_name")):
        names = lost.where(F.col(id_col).isNull()).select(F.col(name_col).alias("name")).distinct()
        found = match_by_spelling(names, dim, id_col).select(F.col("name").alias(name_col), F.col(id_col).alias("found"))
        out = (out.join(checked_broadcast(found), name_col, "left")
                  .withColumn(id_col, F.coalesce(id_col, "found")).drop("found"))
    return out


def unknown_names(resolved: DataFrame) -> DataFrame:
    """Names that still match nothing, with the rows each one costs."""
    sides = [resolved.where(F.col(f"{side}_id").isNull())
                     .select(F.lit(side).alias("kind"), F.col(f"{side}_name").alias("name"))
             for side in ("product", "distributor")]
    return sides[0].unionByName(sides[1]).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows"))
