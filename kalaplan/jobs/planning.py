"""Planning jobs: grid, rules, allocators, comparisons and exports.

Each job takes ``(spark, root)`` where ``root`` holds the source tables, plus
keyword parameters; the snapshot date defaults to :data:`params.DEFAULT_DATE`
and settings to the ``default`` preset.
"""

from __future__ import annotations

import os
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.lenient import clean_text
from kalaplan.functions.numeric import pos
from kalaplan.jobs.params import DEFAULT_DATE
from kalaplan.operators import allocate as al
from kalaplan.operators import grid as gr
from kalaplan.operators import reports as rp
from kalaplan.operators import rules as ru
from kalaplan.plans.inputs import snapshots_for
from kalaplan.session import materialize, new_work_folder, reuse
from kalaplan.sources.tables import read_table

TOL = 1e-6
PAIR_OUT = ["distributor_id", "product_id"]


# ---------------------------------------------------------------- shared model

class PlanningModel:
    """Sparse pairs and products with settings and rule columns, materialized once."""

    def __init__(self, spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, settings: DataFrame | None = None):
        self.spark = spark
        self.snapshots = snapshots_for(spark, root, snapshot_date)
        settings = settings if settings is not None else ru.settings_frame(spark)
        pairs, products = al.build_model(self.snapshots, settings)
        self.pairs = reuse(pairs)
        self.products = reuse(products)
        self.distributors = gr.distributor_universe(self.pairs)

    def exact(self) -> DataFrame:
        return al.exact_allocation(self.pairs)

    def greedy(self) -> DataFrame:
        return al.greedy_allocation(self.pairs)

    def annealed(self, seed: int = 42, preset: str = "default") -> DataFrame:
        return al.annealed_allocation(self.pairs, seed=seed, preset=preset)

    def dense(self, sparse: DataFrame, cols: dict, keys: tuple[str, ...] = ("scenario",)) -> DataFrame:
        """Every (scenario, distributor, product) of the universe with ``cols`` from ``sparse``.

        ``cols`` maps an output name to (column of ``sparse``, default for absent pairs)."""
        keys = list(keys)
        skeleton = (self.products.select(*keys, "product_id")
                    .crossJoin(F.broadcast(self.distributors)))
        vals = sparse.select(*keys, *PAIR_OUT, *[F.col(src).alias(name) for name, (src, _) in cols.items()])
        out = skeleton.join(vals, [*keys, *PAIR_OUT], "left")
        for name, (_, default) in cols.items():
            if default is not None:
                out = out.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
        return out


def _product_status(products: DataFrame) -> DataFrame:
    return products.select("scenario", "product_id",
                           F.when(F.col("supply") < 0, "Infeasible").otherwise("Optimal").alias("status"))


# ---------------------------------------------------------------- grid and universe

def planning_grid(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Every distributor x product with its planning inputs (window-3 coverage demand)."""
    return gr.planning_grid(snapshots_for(spark, root, snapshot_date))


def entity_universe(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Distributors and products named by any planning snapshot."""
    return gr.entity_universe(snapshots_for(spark, root, snapshot_date))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display names for every (product, distributor) pair with sales."""
    pairs = (read_table(spark, root, "src_sales").where(F.col("product_id").isNotNull()
                                                      & F.col("distributor_id").isNotNull())
             .select("product_id", "distributor_id").distinct())
    out = rp.labels(read_table(spark, root, "dim_product"), read_table(spark, root, "dim_distributor"), pairs)
    return out.select("product_id", "distributor_id", "product_name", "product_name_en", "distributor_name")


def resolve_product(spark: SparkSession, root: str, extra: tuple[str, ...] = ("no-such-product",)) -> DataFrame:
    """Resolve every id, every English title and a few extra identifiers to a product id."""
    products = read_table(spark, root, "dim_product")
    ids = products.select(F.col("product_id").cast("string").alias("identifier"))
    names = products.select(clean_text(F.col("title_en")).alias("identifier")).where(F.length("identifier") > 0)
    more = spark.createDataFrame([(e,) for e in extra], "identifier string")
    identifiers = ids.union(names).union(more).distinct()
    return rp.resolve_product(identifiers, products)


# ---------------------------------------------------------------- rules

def rule_factory_supply(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    shipped = m.exact().groupBy("scenario", "product_id").agg(F.sum("quantity").alias("shipped"))
    out = m.products.join(shipped, ["scenario", "product_id"], "left").fillna(0.0, ["shipped"])
    holds = (F.col("supply") >= 0) & (F.col("shipped") <= F.col("supply") + TOL)
    return out.select("product_id", F.col("supply"), "shipped", holds.alias("holds"))


def rule_delivery_history(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    return m.dense(m.pairs, {"eligible": ("eligible", False)}).select(*PAIR_OUT, "eligible")


def rule_demand_coverage(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    plan = ru.pair_slacks(m.exact())
    return m.dense(plan, {"need": ("need", 0.0), "slack": ("slack_coverage", 0.0)}).select(*PAIR_OUT, "need", "slack")


def rule_target_coverage(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    shipped = m.exact().groupBy("scenario", "product_id").agg(F.sum("quantity").alias("shipped"))
    out = m.products.join(shipped, ["scenario", "product_id"], "left").fillna(0.0, ["shipped"])
    return out.select("product_id", F.col("remaining"), F.col("target_need").alias("need"),
                      pos(F.col("target_need") - F.col("shipped")).alias("slack"))


def rule_delivery_smoothing(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    plan = ru.pair_slacks(m.exact())
    return m.dense(plan, {"lower": ("lower", 0.0), "upper": ("upper", 0.0), "slack_low": ("slack_low", 0.0),
                          "slack_high": ("slack_high", 0.0)}).select(
        *PAIR_OUT, "lower", "upper", "slack_low", "slack_high")


def rule_shipment_cost(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    plan = m.exact().withColumn("cost", F.col("weight_shipment") * F.col("quantity"))
    return m.dense(plan, {"cost": ("cost", 0.0)}).select(*PAIR_OUT, "cost")


def model_size(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Variables, slacks and constraints of the allocation problem with all six rules."""
    m = PlanningModel(spark, root, snapshot_date)
    d = m.distributors.count()
    counts = m.products.agg(F.count(F.lit(1)).alias("products"))
    eligible = m.pairs.agg(F.count_if(F.col("eligible")).alias("eligible"))
    out = counts.crossJoin(eligible).select(
        F.lit(d).cast("long").alias("distributors"), F.col("products").cast("long").alias("products"),
        (F.lit(d) * F.col("products")).cast("long").alias("pairs"),
        (F.lit(d) * F.col("products") - F.col("eligible")).cast("long").alias("ineligible"))
    slacks = 3 * F.col("pairs") + F.col("products")
    return out.select("distributors", "products", "pairs", "ineligible",
                      (F.col("pairs") + slacks).cast("long").alias("variables"), slacks.cast("long").alias("slacks"),
                      (F.col("ineligible") + 3 * F.col("pairs") + 2 * F.col("products")).cast("long").alias("constraints"))


# ---------------------------------------------------------------- allocators

def allocate_exact(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    dense = m.dense(m.exact(), {"quantity": ("quantity", 0.0)})
    return (dense.join(_product_status(m.products), ["scenario", "product_id"], "left")
                 .select(*PAIR_OUT, "quantity", "status"))


def allocate_greedy(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    return m.dense(m.greedy(), {"quantity": ("quantity", 0.0)}).select(*PAIR_OUT, "quantity")


def allocate_annealed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, seed: int = 42) -> DataFrame:
    """Per product: objective of the annealed plan against its start and the exact optimum."""
    m = PlanningModel(spark, root, snapshot_date)
    start = m.greedy().withColumn("quantity", F.col("quantity") * al.ANNEALING_PRESETS["default"]["initial_scale"])
    annealed = materialize(m.annealed(seed=seed))
    s_start = ru.score(start, m.products).select("scenario", "product_id", F.col("objective").alias("start_objective"))
    s_ann = ru.score(annealed, m.products).select("scenario", "product_id", "objective")
    s_exact = ru.score(m.exact(), m.products).select("scenario", "product_id",
                                                      F.col("objective").alias("exact_objective"))
    bad = (ru.feasibility_violations(annealed, m.products, keys=("scenario",))
             .select("scenario", "product_id").distinct().withColumn("_bad", F.lit(True)))
    out = (s_start.join(s_ann, ["scenario", "product_id"]).join(s_exact, ["scenario", "product_id"])
                  .join(bad, ["scenario", "product_id"], "left"))
    return out.select("product_id", "start_objective", "objective", "exact_objective",
                      F.col("_bad").isNull().alias("feasible"))


def score_plan(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Slacks and objective of the greedy plan per product, plus an overall row."""
    m = PlanningModel(spark, root, snapshot_date)
    scores = ru.score(m.greedy(), m.products)
    return ru.score_with_total(scores).select("product_id", *ru.SCORE_COLUMNS)


def check_feasibility(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Violations of a plan that ships each pair its coverage demand, ignoring all rules."""
    m = PlanningModel(spark, root, snapshot_date)
    plan = m.pairs.withColumn("quantity", F.col("coverage_demand"))
    return (ru.feasibility_violations(plan, m.products, keys=("scenario",))
              .select("kind", "product_id", "distributor_id", "amount"))


def custom_rules(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, demand_weight: float = 2.0,
                 penalty_bound: float = 200.0, penalty_weight: float = 0.5) -> DataFrame:
    """Exact plan under supply, history, demand coverage and shipment cost only, plus a user
    penalty ``penalty_weight * (x - penalty_bound)+`` per pair."""
    m = PlanningModel(spark, root, snapshot_date)
    terms = F.array(
        F.struct(F.col("need").alias("bound"), F.lit(-1).alias("side"), F.lit(demand_weight).alias("weight")),
        F.struct(F.lit(penalty_bound).alias("bound"), F.lit(1).alias("side"), F.lit(penalty_weight).alias("weight")))
    plan = al.exact_allocation(m.pairs, terms=terms, target_weight=F.lit(0.0))
    return m.dense(plan, {"quantity": ("quantity", 0.0)}).select(*PAIR_OUT, "quantity")


def example_exceptions() -> list[al.ProductException]:
    """By the last digit of the product id: smoothing off, a lower coverage ratio, even distributor ids only."""
    digit = F.col("product_id") % 10
    return [al.ProductException("no_smoothing", digit == 1, {"weight_smoothing": 0.0}),
            al.ProductException("coverage_ratio", digit == 2, {"coverage_ratio": 1.2}),
            al.ProductException("whitelist", digit == 3, distributors=F.col("distributor_id") % 2 == 0)]


def allocate_with_exceptions(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE,
                             exceptions: list[al.ProductException] | None = None) -> DataFrame:
    """Exact plan in which single products follow their own settings and distributor lists."""
    exceptions = example_exceptions() if exceptions is None else exceptions
    m = PlanningModel(spark, root, snapshot_date)
    plan = al.exact_allocation(al.with_exceptions(m.pairs, exceptions))
    dense = m.dense(plan, {"quantity": ("quantity", 0.0)})
    return (dense.join(_product_status(m.products), ["scenario", "product_id"], "left")
                 .select(*PAIR_OUT, "quantity", "status", al.exception_name(exceptions).alias("exception")))


def need_proportional(pdf):
    """Example user allocator: split supply in proportion to each eligible pair's
    positive demand-coverage need, never shipping more than the need."""
    supply = max(float(pdf["supply"].iloc[0]), 0.0)
    need = np.where(pdf["eligible"].astype(bool), np.maximum(pdf["need"].astype(float), 0.0), 0.0)
    total = need.sum()
    if total <= 0 or supply <= 0:
        return np.zeros(len(pdf))
    return need * min(1.0, supply / total)


def custom_allocator(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, allocate_fn=need_proportional) -> DataFrame:
    """Allocate each product with a user function, then flag the product's feasibility."""
    m = PlanningModel(spark, root, snapshot_date)
    plan = al.custom_allocation(m.pairs, allocate_fn)
    bad = (ru.feasibility_violations(plan, m.products, keys=("scenario",))
             .select("scenario", "product_id").distinct().withColumn("_bad", F.lit(True)))
    return (plan.join(bad, ["scenario", "product_id"], "left")
                .select(*PAIR_OUT, "quantity", F.col("_bad").isNull().alias("product_feasible")))


# ---------------------------------------------------------------- comparisons

def _method_row(name: str, plan: DataFrame, m: PlanningModel, seconds: float, status: str):
    totals = ru.score(plan, m.products).agg(*[F.sum(c).alias(c) for c in ru.SCORE_COLUMNS])
    violations = ru.feasibility_violations(plan, m.products, keys=("scenario",)).limit(1).count()
    return totals.select(
        F.lit(name).alias("solver"), F.lit(status).alias("status"), F.lit(violations == 0).alias("is_feasible"),
        F.col("objective").alias("objective_value"), F.col("shipped").alias("total_delivery"),
        "slack_coverage", "slack_units", "slack_delivery_low", "slack_delivery_high",
        F.lit(float(seconds)).alias("time_seconds"), F.lit(None).cast("string").alias("error"))


def compare_methods(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, seed: int = 42) -> DataFrame:
    """Exact, greedy and annealed plans on one grid: status, objective, totals, slacks and time."""
    m = PlanningModel(spark, root, snapshot_date)
    rows = []
    for name in ("exact", "greedy", "annealed"):
        t0 = time.perf_counter()
        try:
            if name == "exact":
                plan = materialize(m.exact())
                infeasible = plan.where(F.col("status") != "Optimal").limit(1).count() > 0
                status = "Infeasible" if infeasible else "Optimal"
            elif name == "greedy":
                plan, status = materialize(m.greedy()), "Feasible"
            else:
                plan, status = materialize(m.annealed(seed=seed)), "Feasible"
            rows.append(_method_row(name, plan, m, time.perf_counter() - t0, status))
        except Exception as exc:  # a failing method is reported, not fatal
            rows.append(spark.createDataFrame(
                [(name, "Error", None, None, None, None, None, None, None, time.perf_counter() - t0, str(exc))],
                "solver string, status string, is_feasible boolean, objective_value double, total_delivery double, "
                "slack_coverage double, slack_units double, slack_delivery_low double, slack_delivery_high double, "
                "time_seconds double, error string"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def scenario_settings(spark: SparkSession, root: str) -> DataFrame:
    return ru.resolve_scenarios(read_table(spark, root, "scenario_overrides"))


def _scenario_model(spark, root, snapshot_date):
    settings = materialize(ru.resolve_scenarios(read_table(spark, root, "scenario_overrides")))
    return settings, PlanningModel(spark, root, snapshot_date, settings)


def compare_scenarios(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Exact plan per valid scenario, scored under that scenario's own settings."""
    settings, m = _scenario_model(spark, root, snapshot_date)
    plan = m.exact()
    scores = ru.score(plan, m.products, keys=("scenario",))
    metrics = scores.groupBy("scenario").agg(
        F.sum("objective").alias("objective_value"), F.sum("shipped").alias("total_delivery"),
        F.sum("slack_coverage").alias("slack_coverage"), F.sum("slack_units").alias("slack_units"),
        F.sum("slack_delivery_low").alias("slack_delivery_low"),
        F.sum("slack_delivery_high").alias("slack_delivery_high"),
        F.max(F.when(F.col("supply") < 0, 1).otherwise(0)).alias("_inf"))
    out = settings.select("scenario", "valid", "error").join(metrics, "scenario", "left")
    status = F.when(~F.col("valid"), "Error").when(F.col("_inf") == 1, "Infeasible").otherwise("Optimal")
    return out.select("scenario", status.alias("status"), "objective_value", "total_delivery", "slack_coverage",
                      "slack_units", "slack_delivery_low", "slack_delivery_high", "error")


def scenario_plans(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, out_folder: str | None = None) -> DataFrame:
    """Exact plans of every valid scenario over the dense grid; written and exported as CSV per scenario."""
    settings, m = _scenario_model(spark, root, snapshot_date)
    dense = materialize(m.dense(m.exact(), {"quantity": ("quantity", 0.0)}))
    folder = out_folder or new_work_folder(spark, "scenario-plans")
    dense.write.mode("overwrite").partitionBy("scenario").parquet(os.path.join(folder, "plans"))
    labelled = rp.labels(read_table(spark, root, "dim_product"), read_table(spark, root, "dim_distributor"), dense)
    rp.write_plan_csv(labelled, folder)
    return dense.select("scenario", *PAIR_OUT, "quantity")


def plan_distance(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    keys = ["scenario", *PAIR_OUT]
    return rp.plan_distance(m.exact().select(*keys, "quantity"), m.greedy().select(*keys, "quantity"), keys)


def explain_allocation(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    plan = ru.pair_slacks(m.exact())
    cols = {"stock": ("distributor_inventory", 0.0), "demand": ("coverage_demand", 0.0), "need": ("need", 0.0),
            "lower": ("lower", 0.0), "upper": ("upper", 0.0), "eligible": ("eligible", False),
            "quantity": ("quantity", 0.0), "slack_coverage": ("slack_coverage", 0.0),
            "slack_low": ("slack_low", 0.0), "slack_high": ("slack_high", 0.0)}
    return m.dense(plan, cols).select(*PAIR_OUT, *cols)


def cost_curves(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, steps: int = 500) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    return rp.cost_curves(m.exact(), steps)


def _explained(m: PlanningModel) -> DataFrame:
    return rp.explain_products(m.exact(), m.products)


def explain_products(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Per product, what the exact plan covers of its target and demand, and from what."""
    return _explained(PlanningModel(spark, root, snapshot_date)).select(
        "product_id", "factory_supply", "target_units", "remaining", "target_coverage", "demand_coverage", "stock",
        "shipped", "coverage", "target_slack")


def product_cost_curves(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, steps: int = 500) -> DataFrame:
    """Each product's approximate cost over its total shipment, for sensitivity charts."""
    return rp.product_cost_curves(_explained(PlanningModel(spark, root, snapshot_date)), steps)


# ---------------------------------------------------------------- run and exports

def _labelled_plan(spark, root, m: PlanningModel, exact: DataFrame) -> DataFrame:
    dense = m.dense(exact, {"quantity": ("quantity", 0.0)})
    return rp.labels(read_table(spark, root, "dim_product"), read_table(spark, root, "dim_distributor"), dense)


def run_allocation(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, out_folder: str | None = None):
    """Build the grid, plan exactly with default settings and export CSV and JSON.

    The report is a folder of JSON rows: ``summary`` (one row), ``totals`` by product and by
    distributor, and ``shipments`` with every row of the plan. The list stays as rows instead of one
    long value, so no task has to hold it whole.

    Returns (plan, folder, csv_path, report_path)."""
    m = PlanningModel(spark, root, snapshot_date)
    exact = materialize(m.exact())
    plan = materialize(_labelled_plan(spark, root, m, exact))
    folder = out_folder or new_work_folder(spark, "allocation-run")
    csv_path = rp.write_plan_csv(plan, folder)
    report = os.path.join(folder, "plan_report")
    plan_report(exact, m).coalesce(1).write.mode("overwrite").json(os.path.join(report, "summary"))
    rp.plan_totals(exact, m.products, m.distributors).write.mode("overwrite").partitionBy("level").json(
        os.path.join(report, "totals"))
    plan.select(*PAIR_OUT, F.col("distributor_name").alias("distributor"), F.col("product_name_en").alias("product"),
                F.bround("quantity", 2).alias("quantity")).write.mode("overwrite").json(os.path.join(report, "shipments"))
    status_path = os.path.join(folder, "product_status")
    _product_status(m.products).write.mode("overwrite").parquet(status_path)
    return plan, folder, csv_path, report


def plan_report(plan: DataFrame, m: PlanningModel) -> DataFrame:
    """One-row report: status, objective, shipped total and counts of shipping entities."""
    scores = ru.score(plan, m.products).agg(F.sum("objective").alias("objective"))
    status = m.products.agg(F.max(F.when(F.col("supply") < 0, 1).otherwise(0)).alias("_inf"))
    shipped = plan.agg(F.sum("quantity").alias("total_shipped"),
                       F.countDistinct(F.when(F.col("quantity") > 0, F.col("product_id"))).alias("products"),
                       F.countDistinct(F.when(F.col("quantity") > 0, F.col("distributor_id"))).alias("distributors"),
                       F.count_if(F.col("quantity") > 0).alias("shipments"))
    out = scores.crossJoin(status).crossJoin(shipped)
    return out.select(F.when(F.col("_inf") == 1, "Infeasible").otherwise("Optimal").alias("status"),
                      F.coalesce("objective", F.lit(0.0)).alias("objective"),
                      F.coalesce("total_shipped", F.lit(0.0)).alias("total_shipped"),
                      F.col("products").cast("long"), F.col("distributors").cast("long"),
                      F.col("shipments").cast("long"))


def allocation_run(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    plan, *_ = run_allocation(spark, root, snapshot_date)
    return plan.select("product_id", "distributor_id", "product_name", "distributor_name", "quantity")


def plan_totals(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = PlanningModel(spark, root, snapshot_date)
    return rp.plan_totals(m.exact(), m.products, m.distributors)


def plan_export_csv(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Export the default plan as CSV and read the file back as text."""
    _, folder, csv_path, _ = run_allocation(spark, root, snapshot_date)
    if not rp.csv_has_bom(spark, csv_path, "default"):
        raise RuntimeError("exported CSV lacks the byte-order mark")
    return rp.read_plan_csv(spark, csv_path, "default")


def plan_export_inputs(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Export the default plan as CSV beside each pair's planning inputs, and read the file back."""
    m = PlanningModel(spark, root, snapshot_date)
    by_product = ["target_units", "factory_supply"]
    absent = {c: (c, 0.0) for c in rp.PLAN_INPUTS if c not in by_product} | {"has_delivery_last_6m": ("has_delivery_last_6m", False)}
    dense = m.dense(m.exact(), {"quantity": ("quantity", 0.0), **absent}).join(
        m.products.select("scenario", "product_id", *by_product), ["scenario", "product_id"])
    labelled = rp.labels(read_table(spark, root, "dim_product"), read_table(spark, root, "dim_distributor"), dense)
    path = rp.write_plan_csv(labelled, new_work_folder(spark, "plan-inputs"), inputs=tuple(rp.PLAN_INPUTS))
    if not rp.csv_has_bom(spark, path, "default"):
        raise RuntimeError("exported CSV lacks the byte-order mark")
    back = rp.read_plan_csv(spark, path, "default")
    return back.withColumn("has_delivery_last_6m", F.col("has_delivery_last_6m").cast("boolean"))


def plan_export_json(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Write the plan report as JSON and read its summary back."""
    *_, report = run_allocation(spark, root, snapshot_date)
    schema = ("status string, objective double, total_shipped double, products bigint, "
              "distributors bigint, shipments bigint")
    return spark.read.schema(schema).json(os.path.join(report, "summary"))


def plan_report_shipments(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Write the plan report as JSON and read its list of shipments back."""
    *_, report = run_allocation(spark, root, snapshot_date)
    schema = "distributor_id bigint, product_id bigint, distributor string, product string, quantity double"
    return spark.read.schema(schema).json(os.path.join(report, "shipments"))
