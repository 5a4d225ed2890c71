"""The planning grid: every (distributor, product) pair with its planning inputs.

The five snapshots split into pair-level ones (distributor stock, sales,
deliveries) and product-level ones (factory supply, target). Pairs that no
pair-level snapshot mentions carry only zeros, ship nothing and add no slack,
so every allocation and score runs on the *sparse* pairs; the dense
D x P grid is only built where a report must list every pair.

Sparse pairs come from one union + one grouped aggregate (a single shuffle on
the pair key) instead of a chain of full outer joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.operators.joins import checked_broadcast

PAIR = ["distributor_id", "product_id"]
PAIR_VALUES = ["distributor_inventory", "sales_ma_3", "sales_ma_6", "sales_mtd", "delivery_ma_6"]


@dataclass
class Snapshots:
    """The five published snapshots for one date (key and value columns only)."""
    factory_stock: DataFrame       # product_id, on_hand_qty
    distributor_stock: DataFrame   # product_id, distributor_id, on_hand_qty
    sales: DataFrame               # product_id, distributor_id, sales_mtd, sales_ma_3, sales_ma_6
    target: DataFrame              # product_id, target_quantity
    deliveries: DataFrame          # product_id, distributor_id, delivered_qty_ma_6, has_delivery_last_6m


def entity_universe(s: Snapshots) -> DataFrame:
    """Distinct distributors (stock, sales, deliveries) and products (all five), as (kind, id)."""
    d = (s.distributor_stock.select("distributor_id").union(s.sales.select("distributor_id"))
         .union(s.deliveries.select("distributor_id")).where(F.col("distributor_id").isNotNull())
         .distinct().select(F.lit("distributor").alias("kind"), F.col("distributor_id").alias("id")))
    p = (s.factory_stock.select("product_id").union(s.distributor_stock.select("product_id"))
         .union(s.sales.select("product_id")).union(s.target.select("product_id"))
         .union(s.deliveries.select("product_id")).where(F.col("product_id").isNotNull())
         .distinct().select(F.lit("product").alias("kind"), F.col("product_id").alias("id")))
    return d.unionByName(p)


def sparse_pairs(s: Snapshots, by: tuple[str, ...] = ()) -> DataFrame:
    """Pairs mentioned by a pair-level snapshot, with their pair inputs (0/false when absent).

    Snapshots of many dates share one frame each and carry the columns ``by`` that tell them apart."""
    keys = [*by, *PAIR]
    nd = F.lit(None).cast("double")
    stock = s.distributor_stock.select(*keys, F.col("on_hand_qty").cast("double").alias("distributor_inventory"),
                                       nd.alias("sales_ma_3"), nd.alias("sales_ma_6"), nd.alias("sales_mtd"),
                                       nd.alias("delivery_ma_6"), F.lit(None).cast("boolean").alias("has_delivery_last_6m"))
    sales = s.sales.select(*keys, nd.alias("distributor_inventory"),
                           F.col("sales_ma_3").cast("double").alias("sales_ma_3"),
                           F.col("sales_ma_6").cast("double").alias("sales_ma_6"),
                           F.col("sales_mtd").cast("double").alias("sales_mtd"),
                           nd.alias("delivery_ma_6"), F.lit(None).cast("boolean").alias("has_delivery_last_6m"))
    deliv = s.deliveries.select(*keys, nd.alias("distributor_inventory"), nd.alias("sales_ma_3"),
                                nd.alias("sales_ma_6"), nd.alias("sales_mtd"),
                                F.col("delivered_qty_ma_6").cast("double").alias("delivery_ma_6"),
                                F.col("has_delivery_last_6m").alias("has_delivery_last_6m"))
    return (stock.unionByName(sales).unionByName(deliv)
            .groupBy(*keys)
            .agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in PAIR_VALUES],
                 F.coalesce(F.max("has_delivery_last_6m"), F.lit(False)).alias("has_delivery_last_6m")))


def product_inputs(s: Snapshots, pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every product of the universe with supply, target and its pairs' stock and MTD totals."""
    keys = [*by, "product_id"]
    nd = F.lit(None).cast("double")
    supply = s.factory_stock.select(*keys, F.col("on_hand_qty").cast("double").alias("factory_supply"),
                                    nd.alias("target_units"), nd.alias("stock_total"), nd.alias("mtd_total"))
    target = s.target.groupBy(*keys).agg(F.sum("target_quantity").cast("double").alias("target_units"))
    target = target.select(*keys, nd.alias("factory_supply"), "target_units",
                           nd.alias("stock_total"), nd.alias("mtd_total"))
    totals = (pairs.groupBy(*keys)
                   .agg(F.sum("distributor_inventory").alias("stock_total"), F.sum("sales_mtd").alias("mtd_total"))
                   .select(*keys, nd.alias("factory_supply"), nd.alias("target_units"),
                           "stock_total", "mtd_total"))
    return (supply.unionByName(target).unionByName(totals)
            .where(F.col("product_id").isNotNull())
            .groupBy(*keys)
            .agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c)
                   for c in ("factory_supply", "target_units", "stock_total", "mtd_total")]))


def distributor_universe(pairs: DataFrame) -> DataFrame:
    return pairs.select("distributor_id").where(F.col("distributor_id").isNotNull()).distinct()


def dense_grid(pairs: DataFrame, products: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Every distributor x product of the universe, pair values left-joined (missing -> default).

    The grid is the Cartesian product of the two id universes, which are
    bounded by the dimension sizes, not by fact volume. The distributors' ids, eight
    bytes each, are the factor by which the result outgrows the products, so they are
    small wherever the grid can be written at all, and every task gets them whole."""
    dists = F.broadcast(distributor_universe(pairs))
    skeleton = products.select("product_id").crossJoin(dists)
    grid = skeleton.join(pairs.drop(*[c for c in products.columns if c != "product_id" and c in pairs.columns]),
                         PAIR, "left")
    fill = {c: 0.0 for c in PAIR_VALUES}
    fill.update(defaults or {})
    grid = grid.fillna(fill)
    if "has_delivery_last_6m" in grid.columns:
        grid = grid.withColumn("has_delivery_last_6m", F.coalesce("has_delivery_last_6m", F.lit(False)))
    return grid


def planning_grid(s: Snapshots, sales_window: int = 3) -> DataFrame:
    """The dense grid with default-window coverage demand, target and supply attached."""
    pairs = sparse_pairs(s)
    products = product_inputs(s, pairs)
    ma = "sales_ma_3" if sales_window == 3 else "sales_ma_6"
    pairs = pairs.withColumn("coverage_demand", F.greatest(F.col(ma) - F.col("sales_mtd"), F.lit(0.0)))
    grid = dense_grid(pairs, products, {"coverage_demand": 0.0})
    grid = grid.join(checked_broadcast(products.select("product_id", "target_units", "factory_supply")),
                     "product_id", "left")
    return grid.select("distributor_id", "product_id", "distributor_inventory", "sales_ma_3", "sales_ma_6",
                       "sales_mtd", "coverage_demand", "delivery_ma_6", "has_delivery_last_6m",
                       "target_units", "factory_supply")
