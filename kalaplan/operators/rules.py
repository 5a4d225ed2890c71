"""Planning settings and the six allocation rules as bound and cost columns.

Symbols (per scenario, product p and distributor d; ``z+ = max(0, z)``):

* ``demand``   coverage demand, ``(MA_w - MTD)+`` with the scenario's window w;
* ``A = coverage_ratio * demand - stock``            demand-coverage need (R3);
* ``remaining = (target - sum_d MTD)+``              per product (A8);
* ``G = target_coverage_ratio * remaining - sum_d stock``  target need (R4);
* ``U = delivery_upper * avg``; ``L = delivery_lower * avg`` if demand > 0 or
  remaining > 0, else 0                              smoothing band (R5);
* ``S``        factory supply, a hard cap on ``sum_d x`` (R1);
* eligibility  ``x = 0`` without a delivery in the last six months (R2);
* cost         ``weight_shipment * x`` (R6).

Every rule involves one product only, so all of this is per-row column
arithmetic plus per-product sums, and scoring any plan is two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.functions.numeric import pos

SETTING_COLUMNS = ["coverage_ratio", "target_coverage_ratio", "sales_window", "delivery_lower",
                   "delivery_upper", "weight_demand", "weight_target_units", "weight_smoothing",
                   "weight_shipment"]

# Built-in settings, then the named presets as changes to them.
DEFAULT_SETTINGS = {
    "coverage_ratio": 1.5, "target_coverage_ratio": 1.5, "sales_window": 3,
    "delivery_lower": 0.9, "delivery_upper": 1.2,
    "weight_demand": 1.0, "weight_target_units": 2.0, "weight_smoothing": 1.0, "weight_shipment": 1.0,
}
PRESETS = {
    "default": {},
    "focus_targets": {},
    "focus_demand": {"weight_demand": 2.0, "weight_target_units": 1.0},
    "high_coverage": {"coverage_ratio": 2.0, "target_coverage_ratio": 2.0, "sales_window": 6,
                      "weight_target_units": 1.0},
}

SETTINGS_SCHEMA = T.StructType(
    [T.StructField("scenario", T.StringType()), T.StructField("valid", T.BooleanType()),
     T.StructField("error", T.StringType())]
    + [T.StructField(c, T.IntegerType() if c == "sales_window" else T.DoubleType()) for c in SETTING_COLUMNS])


def preset_settings(name: str = "default", **overrides) -> dict:
    """Settings of a named preset with optional overrides (driver-side, for parameters)."""
    if name not in PRESETS:
        raise ValueError(f"unknown preset {name!r}")
    out = {**DEFAULT_SETTINGS, **PRESETS[name], **overrides}
    if out["sales_window"] not in (3, 6):
        raise ValueError("sales_window must be 3 or 6")
    if out["delivery_lower"] > out["delivery_upper"]:
        raise ValueError("delivery_lower must not exceed delivery_upper")
    return out


def settings_frame(spark, scenario: str = "default", **settings) -> DataFrame:
    """A one-row settings table for a single scenario."""
    s = preset_settings("default", **settings)
    row = (scenario, True, None, *[s[c] for c in SETTING_COLUMNS])
    return spark.createDataFrame([row], SETTINGS_SCHEMA)


def resolve_scenarios(overrides: DataFrame) -> DataFrame:
    """Resolve each scenario: defaults, then its preset (exact name; null = none), then
    non-null overrides; invalid rows (unknown preset, window not 3/6, lower > upper)
    keep an error and null settings."""
    spark = overrides.sparkSession
    preset_rows = [(name, *[{**DEFAULT_SETTINGS, **vals}[c] for c in SETTING_COLUMNS])
                   for name, vals in PRESETS.items()]
    presets = spark.createDataFrame(
        preset_rows, T.StructType([T.StructField("preset", T.StringType())]
                                  + [T.StructField(f"_p_{c}", f.dataType) for c, f in
                                     zip(SETTING_COLUMNS, SETTINGS_SCHEMA.fields[3:])]))
    joined = overrides.join(F.broadcast(presets.withColumn("_known", F.lit(True))), "preset", "left")
    resolved = []
    for c, f in zip(SETTING_COLUMNS, SETTINGS_SCHEMA.fields[3:]):
        default = F.lit(DEFAULT_SETTINGS[c]).cast(f.dataType)
        resolved.append(F.coalesce(F.col(c).cast(f.dataType), F.col(f"_p_{c}"), default).alias(c))
    out = joined.select("scenario", F.col("preset"), F.col("_known"), *resolved)
    unknown = F.col("preset").isNotNull() & F.col("_known").isNull()
    bad_window = ~F.col("sales_window").isin(3, 6)
    bad_bounds = F.col("delivery_lower") > F.col("delivery_upper")
    error = (F.when(unknown, F.concat(F.lit("unknown preset: "), F.col("preset")))
              .when(bad_window, F.concat(F.lit("sales_window must be 3 or 6, got "), F.col("sales_window").cast("string")))
              .when(bad_bounds, F.lit("delivery_lower exceeds delivery_upper")))
    valid = error.isNull()
    return out.select("scenario", valid.alias("valid"), error.alias("error"),
                      *[F.when(valid, F.col(c)).alias(c) for c in SETTING_COLUMNS])


def with_settings(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach every valid scenario's settings to every pair (scenario becomes part of the key).

    The settings table has one short row per requested scenario, and the result holds the
    pairs once for each of them, so the settings are small wherever the result can be
    stored; every task gets them whole and the pairs are not shuffled."""
    valid = settings.where(F.col("valid")).select("scenario", *SETTING_COLUMNS)
    return pairs.crossJoin(F.broadcast(valid))


def rule_columns(pairs: DataFrame) -> DataFrame:
    """Add demand, A, remaining, G, L, U, S and eligibility to pairs that carry
    settings and product inputs (factory_supply, target_units, stock_total, mtd_total)."""
    ma = F.when(F.col("sales_window") == 3, F.col("sales_ma_3")).otherwise(F.col("sales_ma_6"))
    demand = pos(ma - F.col("sales_mtd"))
    remaining = pos(F.col("target_units") - F.col("mtd_total"))
    out = pairs.withColumns({"coverage_demand": demand, "remaining": remaining})
    lower = F.when((F.col("coverage_demand") > 0) | (F.col("remaining") > 0),
                   F.col("delivery_lower") * F.col("delivery_ma_6")).otherwise(F.lit(0.0))
    return out.withColumns({
        "need": F.col("coverage_ratio") * F.col("coverage_demand") - F.col("distributor_inventory"),
        "target_need": F.col("target_coverage_ratio") * F.col("remaining") - F.col("stock_total"),
        "upper": F.col("delivery_upper") * F.col("delivery_ma_6"),
        "lower": lower,
        "supply": F.col("factory_supply"),
        "eligible": F.col("has_delivery_last_6m")})


def product_rule_columns(products: DataFrame) -> DataFrame:
    """Product-level rule inputs (remaining and G) for products carrying settings."""
    remaining = pos(F.col("target_units") - F.col("mtd_total"))
    out = products.withColumn("remaining", remaining)
    return out.withColumns({"target_need": F.col("target_coverage_ratio") * F.col("remaining") - F.col("stock_total"),
                            "supply": F.col("factory_supply")})


def pair_slacks(plan: DataFrame, x: str = "quantity") -> DataFrame:
    """Smallest pair slacks for a plan: demand (A - x)+, smoothing (L - x)+ and (x - U)+."""
    q = F.col(x)
    return plan.withColumns({"slack_coverage": pos(F.col("need") - q), "slack_low": pos(F.col("lower") - q),
                             "slack_high": pos(q - F.col("upper"))})


def score(plan: DataFrame, products: DataFrame, x: str = "quantity",
          keys: tuple[str, ...] = ("scenario",)) -> DataFrame:
    """Per (scenario, product): shipped, the four slack totals and the weighted objective.

    ``plan`` holds rule columns and the shipment per sparse pair; ``products``
    holds every product of the universe with settings and ``target_need``
    (products without pairs still pay their target slack)."""
    keys = list(keys)
    per_pair = pair_slacks(plan, x)
    sums = (per_pair.groupBy(*keys, "product_id")
                    .agg(F.sum(x).alias("shipped"), F.sum("slack_coverage").alias("slack_coverage"),
                         F.sum("slack_low").alias("slack_delivery_low"),
                         F.sum("slack_high").alias("slack_delivery_high")))
    out = products.join(sums, [*keys, "product_id"], "left").fillna(
        0.0, ["shipped", "slack_coverage", "slack_delivery_low", "slack_delivery_high"])
    out = out.withColumn("slack_units", pos(F.col("target_need") - F.col("shipped")))
    return out.withColumn(
        "objective",
        F.col("weight_shipment") * F.col("shipped") + F.col("weight_demand") * F.col("slack_coverage")
        + F.col("weight_target_units") * F.col("slack_units")
        + F.col("weight_smoothing") * (F.col("slack_delivery_low") + F.col("slack_delivery_high")))


SCORE_COLUMNS = ["shipped", "slack_coverage", "slack_units", "slack_delivery_low", "slack_delivery_high",
                 "objective"]


def score_with_total(scores: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-product scores plus one overall row (product_id null) per ``keys``, in one pass."""
    keys = list(keys)
    aggs = [F.sum(c).alias(c) for c in SCORE_COLUMNS]
    sets = [[F.col(k) for k in [*keys, "product_id"]], [F.col(k) for k in keys]]
    return scores.groupingSets(sets, *keys, "product_id").agg(*aggs)


def feasibility_violations(plan: DataFrame, products: DataFrame, x: str = "quantity",
                           tol: float = 1e-6, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows of violations: negative shipments, shipments to ineligible pairs,
    and products shipping more than their supply."""
    keys = list(keys)
    q = F.col(x)
    neg = plan.where(q < -tol).select(*keys, F.lit("negative").alias("kind"), "product_id", "distributor_id",
                                      (-q).alias("amount"))
    hist = plan.where(~F.col("eligible") & (F.abs(q) > tol)).select(
        *keys, F.lit("history").alias("kind"), "product_id", "distributor_id", F.abs(q).alias("amount"))
    shipped = plan.groupBy(*keys, "product_id").agg(F.sum(x).alias("_x"))
    sup = (products.join(shipped, [*keys, "product_id"], "left")
                   .withColumn("_x", F.coalesce("_x", F.lit(0.0)))
                   .where(F.col("_x") > F.col("supply") + tol)
                   .select(*keys, F.lit("supply").alias("kind"), "product_id",
                           F.lit(None).cast("long").alias("distributor_id"),
                           (F.col("_x") - F.col("supply")).alias("amount")))
    return neg.unionByName(hist).unionByName(sup)
