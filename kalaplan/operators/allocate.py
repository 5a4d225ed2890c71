"""Allocators: exact, greedy, annealed and user-supplied.

No rule couples two products and every cost is convex and piecewise linear,
so the exact minimum-cost plan is computed per (scenario, product) by filling
the cheapest marginal units first (separable convex resource allocation):

1. Each eligible pair's range [0, S] is cut at its rule bounds into at most a
   few segments with a constant marginal cost (slope).
2. Segments are ordered per product by (slope, distributor, start) and a
   running sum gives the units taken before each one.
3. A segment is filled while its marginal cost is negative: up to S when the
   slope itself is negative, up to min(S, G+) when only the target slack's
   reward makes it negative. Ties go to the least total, then to the lowest
   distributor id.

The plan is a ``posexplode`` of segment arrays, one window partitioned by
(scenario, product) and an aggregate that reuses that partitioning; no LP
library and no data on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.operators.grid import Snapshots, product_inputs, sparse_pairs
from kalaplan.operators.joins import checked_broadcast
from kalaplan.session import ship_package
from kalaplan.operators.rules import (SETTING_COLUMNS, product_rule_columns, rule_columns,
                                      with_settings)

KEYS = ("scenario",)

# Annealing presets: iteration cap, temperatures, cooling, step size as a
# fraction of supply, share of transfer moves, starting scale of the greedy
# plan and the bias toward decreasing single moves.
ANNEALING_PRESETS = {
    "default": dict(max_iter=5000, initial_temp=1000.0, min_temp=0.01, cooling_rate=0.995, step_scale=0.2,
                    transfer_fraction=0.5, initial_scale=0.15, decrease_bias=0.6),
    "fast": dict(max_iter=2000, initial_temp=500.0, min_temp=0.1, cooling_rate=0.99, step_scale=0.15,
                 transfer_fraction=0.5, initial_scale=0.15, decrease_bias=0.6),
    "thorough": dict(max_iter=10000, initial_temp=2000.0, min_temp=0.001, cooling_rate=0.999, step_scale=0.2,
                     transfer_fraction=0.5, initial_scale=0.15, decrease_bias=0.6),
}


# ---------------------------------------------------------------- model

def build_model(s: Snapshots, settings: DataFrame, by: tuple[str, ...] = (), keep=lambda df: df):
    """(pairs, products) with every valid scenario's settings and rule columns attached.

    ``pairs`` holds sparse pairs only; ``products`` every product of the universe.
    Snapshots of many dates give one model in which ``by`` tells the dates apart. The inputs of
    pairs and products are each used several times; ``keep`` may store them, so that the
    snapshots are computed once."""
    pairs = keep(sparse_pairs(s, by))
    products = keep(product_inputs(s, pairs, by))
    pairs = pairs.join(checked_broadcast(products), [*by, "product_id"], "left")
    pairs_m = rule_columns(with_settings(pairs, settings))
    products_m = product_rule_columns(with_settings(products, settings))
    return pairs_m, products_m


@dataclass(frozen=True)
class ProductException:
    """How planning differs for some products.

    ``products`` tells which (a condition on ``product_id``); ``settings`` replaces the scenario's
    values for their pairs, where a weight of 0 switches a rule off; ``distributors`` (a condition on
    ``distributor_id``) names the only ones that may receive them."""
    name: str
    products: Column
    settings: dict[str, float] = field(default_factory=dict)
    distributors: Column | None = None


def exception_name(exceptions: list[ProductException]) -> Column:
    """Name of the first exception that fits a row's product, else null."""
    return F.coalesce(*[F.when(e.products, F.lit(e.name)) for e in exceptions], F.lit(None).cast("string"))


def with_exceptions(pairs: DataFrame, exceptions: list[ProductException]) -> DataFrame:
    """Planning pairs under exceptions for single products, the first that fits named in ``exception``.

    A distributor must still have the delivery history to receive a product. What distributors off
    the list hold and need keeps counting in the product's target. Products without an exception
    keep everything."""
    unknown = {s for e in exceptions for s in e.settings} - set(SETTING_COLUMNS)
    if unknown:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    out = pairs.withColumn("exception", exception_name(exceptions))

    def choose(column: str, own):
        """``own(e)`` under the exception ``e``, else the column as it is."""
        chosen = F.col(column)
        for e in exceptions:
            value = own(e)
            if value is not None:
                chosen = F.when(F.col("exception") == e.name, value).otherwise(chosen)
        return chosen
    out = rule_columns(out.withColumns({
        c: choose(c, lambda e: F.lit(e.settings[c]) if c in e.settings else None) for c in SETTING_COLUMNS}))
    return out.withColumn("eligible", choose("eligible", lambda e: None if e.distributors is None
                                             else F.col("eligible") & e.distributors))


def standard_terms() -> Column:
    """Pair penalty terms of the default model: demand (A - x)+, smoothing (L - x)+ and (x - U)+."""
    return F.array(
        F.struct(F.col("need").alias("bound"), F.lit(-1).alias("side"), F.col("weight_demand").alias("weight")),
        F.struct(F.col("lower").alias("bound"), F.lit(-1).alias("side"), F.col("weight_smoothing").alias("weight")),
        F.struct(F.col("upper").alias("bound"), F.lit(1).alias("side"), F.col("weight_smoothing").alias("weight")))


def _slope(terms: Column, at: Column, linear: Column) -> Column:
    return linear + F.aggregate(
        terms, F.lit(0.0),
        lambda acc, t: acc + F.when((t["side"] < 0) & (at < t["bound"]), -t["weight"])
                              .when((t["side"] > 0) & (at >= t["bound"]), t["weight"])
                              .otherwise(F.lit(0.0)))


def exact_allocation(model: DataFrame, terms: Column | None = None, linear: Column | None = None,
                     target_weight: Column | None = None, supply_cap: Column | None = None,
                     keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Minimum-cost shipment per pair of ``model`` (adds ``quantity`` and ``status``).

    ``terms`` are the pair penalty terms (array of struct(bound, side, weight),
    side -1 for ``weight*(bound - x)+`` and +1 for ``weight*(x - bound)+``);
    ``linear`` the per-unit shipment cost; ``target_weight`` the weight of the
    product target slack (G - sum x)+; ``supply_cap`` the hard cap on sum x.
    Ineligible pairs ship 0; a product with negative supply is infeasible and
    ships 0.
    """
    keys = list(keys)
    terms = terms if terms is not None else standard_terms()
    linear = linear if linear is not None else F.col("weight_shipment")
    wt = target_weight if target_weight is not None else F.col("weight_target_units")
    cap_total = supply_cap if supply_cap is not None else F.col("supply")
    s = F.greatest(cap_total, F.lit(0.0))
    g = F.greatest(F.col("target_need"), F.lit(0.0))

    active = (model.where(F.col("eligible") & (cap_total > 0))
                   .select(*keys, "product_id", "distributor_id", terms.alias("_terms"), linear.alias("_lin"),
                           wt.alias("_wt"), s.alias("_S"), g.alias("_G")))
    clamp = F.transform("_terms", lambda t: F.least(F.greatest(t["bound"], F.lit(0.0)), F.col("_S")))
    bps = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.col("_S")), clamp)))
    segs = F.transform(F.sequence(F.lit(1), F.size(bps) - 1),
                       lambda i: F.struct(F.element_at(bps, i).alias("lo"), F.element_at(bps, i + 1).alias("hi")))
    seg = (active.select(*keys, "product_id", "distributor_id", "_terms", "_lin", "_wt", "_S", "_G",
                         F.explode(segs).alias("_seg"))
                 .select(*keys, "product_id", "distributor_id", "_wt", "_S", "_G",
                         F.col("_seg.lo").alias("lo"), (F.col("_seg.hi") - F.col("_seg.lo")).alias("len"),
                         _slope(F.col("_terms"), F.col("_seg.lo"), F.col("_lin")).alias("slope")))
    w = (Window.partitionBy(*keys, "product_id").orderBy("slope", "distributor_id", "lo")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("len").over(w), F.lit(0.0))
    cap = (F.when(F.col("slope") < 0, F.col("_S"))
            .when(F.col("slope") < F.col("_wt"), F.least(F.col("_S"), F.col("_G")))
            .otherwise(F.lit(0.0)))
    take = F.least(F.greatest(cap - before, F.lit(0.0)), F.col("len"))
    x = (seg.withColumn("_take", take)
            .groupBy(*keys, "product_id", "distributor_id").agg(F.sum("_take").alias("_x")))
    return (model.join(x, [*keys, "product_id", "distributor_id"], "left")
                 .withColumn("quantity", F.coalesce("_x", F.lit(0.0))).drop("_x")
                 .withColumn("status", F.when(cap_total < 0, "Infeasible").otherwise("Optimal")))


def greedy_allocation(model: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Split all supply among eligible pairs by shortfall (adds ``quantity``).

    share = pair demand / eligible demand total (1/n if that is 0); need =
    (target_coverage_ratio * remaining * share - stock)+; x = S * need / sum(need),
    or S * share when no pair needs anything. Products with S <= 0 ship nothing."""
    keys = list(keys)
    w = Window.partitionBy(*keys, "product_id")
    elig = F.col("eligible")
    n = F.sum(F.when(elig, 1).otherwise(0)).over(w)
    dem_total = F.sum(F.when(elig, F.col("coverage_demand")).otherwise(0.0)).over(w)
    out = model.withColumns({"_n": n, "_dt": dem_total})
    out = out.withColumn("_share", F.when(F.col("_dt") > 0, F.try_divide(F.col("coverage_demand"), F.col("_dt")))
                                    .otherwise(F.try_divide(F.lit(1.0), F.col("_n"))))
    out = out.withColumn("_need", F.greatest(F.col("target_coverage_ratio") * F.col("remaining") * F.col("_share")
                                             - F.col("distributor_inventory"), F.lit(0.0)))
    need_total = F.sum(F.when(elig, F.col("_need")).otherwise(0.0)).over(w)
    out = out.withColumn("_nt", need_total)
    x = (F.when(~elig | (F.col("supply") <= 0) | (F.col("_n") == 0), F.lit(0.0))
          .when(F.col("_nt") > 0, F.try_divide(F.col("supply") * F.col("_need"), F.col("_nt")))
          .otherwise(F.col("supply") * F.col("_share")))
    return out.withColumn("quantity", x).drop("_n", "_dt", "_share", "_need", "_nt")


# ---------------------------------------------------------------- annealing

def anneal_product(x0: list, need: list, lower: list, upper: list, supply: float, target_need: float,
                   wd: float, wt: float, wsm: float, wsh: float, seed: int, opts: dict) -> list:
    """Seeded simulated annealing for one product's eligible pairs; returns the best plan found.

    The supply is seen as units spread over slots: one per pair and one for the
    stock that stays at the factory. Every move carries units from one slot to
    another, so a plan never ships more than the supply or less than nothing. The
    missed target depends on the factory's slot alone, so the cost is a sum over
    slots and a move changes two of its terms."""
    n = len(x0)
    if n == 0 or supply <= 0:
        return [0.0] * n
    home = n

    def cost(slot: int, units: float) -> float:
        if slot == home:
            return wt * max(target_need - supply + units, 0.0)
        return (wsh * units + wd * max(need[slot] - units, 0.0)
                + wsm * max(lower[slot] - units, units - upper[slot], 0.0))

    start = np.clip(np.asarray(x0, float), 0.0, None)
    start *= min(1.0, supply / max(start.sum(), 1e-12))
    held = [*start.tolist(), max(supply - float(start.sum()), 0.0)]

    moves = opts["max_iter"]
    heat = opts["initial_temp"] * opts["cooling_rate"] ** np.arange(moves)
    heat = heat[heat >= opts["min_temp"]]
    draw = np.random.default_rng(seed)
    pair, other = draw.integers(n, size=(2, len(heat)))
    other[draw.random(len(heat)) >= opts["transfer_fraction"]] = home
    back = (other != home) | (draw.random(len(heat)) < opts["decrease_bias"])
    giver, taker = np.where(back, pair, other), np.where(back, other, pair)
    load = draw.random(len(heat)) * opts["step_scale"] * supply
    patience = -np.log1p(-draw.random(len(heat))) * heat  # the largest rise in cost that is accepted

    change, least, best = 0.0, 0.0, held[:n]
    for g, t, units, rise in zip(giver.tolist(), taker.tolist(), load.tolist(), patience.tolist()):
        units = min(units, held[g])
        if g == t or units <= 0:
            continue
        extra = (cost(g, held[g] - units) - cost(g, held[g]) + cost(t, held[t] + units) - cost(t, held[t]))
        if extra <= rise:
            held[g] -= units
            held[t] += units
            change += extra
            if change < least:
                least, best = change, held[:n]
    return best


def annealed_allocation(model: DataFrame, seed: int = 42, preset: str = "default",
                        keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Anneal from ``initial_scale`` x the greedy plan, per (scenario, product), seeded.

    Runs as ``groupBy(...).applyInPandas``: each group is one product's
    eligible pairs (bounded by the number of distributors), so no group grows
    with the fact tables. The seed mixes the run seed with the product id, so
    a product's plan does not depend on partitioning or on other products."""
    keys = list(keys)
    opts = ANNEALING_PRESETS[preset]
    greedy = greedy_allocation(model, keys=tuple(keys))
    start = greedy.withColumn("x0", F.col("quantity") * F.lit(opts["initial_scale"]))
    cols = [*keys, "product_id", "distributor_id", "x0", "need", "lower", "upper", "supply", "target_need",
            "weight_demand", "weight_target_units", "weight_smoothing", "weight_shipment"]
    elig = start.where(F.col("eligible")).select(*cols)
    schema = T.StructType([*[model.schema[k] for k in keys],
                           T.StructField("product_id", T.LongType()), T.StructField("distributor_id", T.LongType()),
                           T.StructField("_x", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("distributor_id", kind="stable").reset_index(drop=True)
        first = pdf.iloc[0]
        x = anneal_product(pdf["x0"].astype(float).tolist(), pdf["need"].astype(float).tolist(),
                           pdf["lower"].astype(float).tolist(), pdf["upper"].astype(float).tolist(),
                           float(first["supply"]), float(first["target_need"]), float(first["weight_demand"]),
                           float(first["weight_target_units"]), float(first["weight_smoothing"]),
                           float(first["weight_shipment"]), seed * 1_000_003 + int(first["product_id"]), opts)
        out = pdf[[*keys, "product_id", "distributor_id"]].copy()
        out["_x"] = np.asarray(x, dtype=float)
        return out

    ship_package(model.sparkSession)
    x = elig.groupBy(*keys, "product_id").applyInPandas(run, schema)
    return (model.join(x, [*keys, "product_id", "distributor_id"], "left")
                 .withColumn("quantity", F.coalesce("_x", F.lit(0.0))).drop("_x"))


# ---------------------------------------------------------------- user allocators

def custom_allocation(model: DataFrame, allocate_fn, columns: list[str] | None = None,
                      keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Allocate each (scenario, product) group with a user function.

    ``allocate_fn(pdf)`` gets one product's pairs as a pandas frame (the
    ``columns`` listed, sorted by distributor) and returns an array-like of
    quantities in the same order. It runs inside ``applyInPandas``; its result
    is joined back and can be checked with :func:`rules.feasibility_violations`."""
    keys = list(keys)
    columns = columns or ["eligible", "need", "lower", "upper", "supply", "target_need", "coverage_demand",
                          "distributor_inventory", *SETTING_COLUMNS]
    cols = list(dict.fromkeys([*keys, "product_id", "distributor_id", *columns]))
    schema = T.StructType([*[model.schema[k] for k in keys],
                           T.StructField("product_id", T.LongType()), T.StructField("distributor_id", T.LongType()),
                           T.StructField("_x", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("distributor_id", kind="stable").reset_index(drop=True)
        out = pdf[[*keys, "product_id", "distributor_id"]].copy()
        out["_x"] = np.asarray(allocate_fn(pdf), dtype=float)
        return out

    ship_package(model.sparkSession)
    x = model.select(*cols).groupBy(*keys, "product_id").applyInPandas(run, schema)
    return (model.join(x, [*keys, "product_id", "distributor_id"], "left")
                 .withColumn("quantity", F.coalesce("_x", F.lit(0.0))).drop("_x"))
