"""Repaired inputs against the SQL statements over repaired tables; centres, months ahead and forecasts."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from statistics import median

import duckdb
import pytest

from kalaplan import statements
from kalaplan.jobs import repairs
from kalaplan.operators import repairs as rp
from kalaplan.operators.allocate import build_model, exact_allocation

DAY = dt.date(2025, 3, 10)
SUSPECT = """SELECT s.* FROM src_sales_raw s JOIN (
    SELECT product_id, median(abs(sales_qty)) AS usual FROM src_sales_raw
    WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND as_of_datetime IS NOT NULL AND sales_qty <> 0
    GROUP BY product_id) m ON m.product_id = s.product_id
WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND as_of_datetime IS NOT NULL AND abs(sales_qty) {} 500 * usual"""


def plain_spelling(name: str) -> str:
    kept = "".join(c for c in name if unicodedata.category(c) != "Cf" and not c.isspace())
    return unicodedata.normalize("NFKC", kept).lower().replace("ي", "ی").replace("ك", "ک")


def tables(root: str, repaired: bool):
    """The source tables in DuckDB; repaired ones lack suspect lines and spell delivery names as the titles do."""
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            name = f[:-8] + ("_raw" if f[:-8] in ("src_sales", "delivery_cells") else "")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    if not repaired:
        con.execute("CREATE VIEW src_sales AS FROM src_sales_raw; CREATE VIEW delivery_cells AS FROM delivery_cells_raw")
        return con
    con.execute(f"CREATE VIEW src_sales AS {SUSPECT.format('<=')}")
    for side in ("product", "distributor"):
        dim = con.execute(f"SELECT {side}_id, title FROM dim_{side} WHERE title IS NOT NULL").fetchall()
        strict, loose = {}, {}
        for i, title in dim:
            strict.setdefault(re.sub(r"^\s+|\s+$", "", title).replace("ي", "ی"), {})[i] = title
            loose.setdefault(plain_spelling(title), {})[i] = title
        spelled = []
        for (name,) in con.execute(f"SELECT DISTINCT {side}_name FROM delivery_cells_raw WHERE {side}_name <> ''").fetchall():
            titles = loose.get(plain_spelling(name), {})
            known = len(strict.get(name.strip().replace("ي", "ی"), {})) == 1
            spelled.append((name, name if known or len(titles) != 1 or not plain_spelling(name) else next(iter(titles.values()))))
        con.execute(f"CREATE TABLE {side}_spelling (name VARCHAR, title VARCHAR)")
        con.executemany(f"INSERT INTO {side}_spelling VALUES (?, ?)", spelled)
    con.execute("""CREATE VIEW delivery_cells AS SELECT c.* REPLACE (
        coalesce(p.title, product_name) AS product_name, coalesce(d.title, distributor_name) AS distributor_name)
        FROM delivery_cells_raw c LEFT JOIN product_spelling p ON p.name = product_name
                                  LEFT JOIN distributor_spelling d ON d.name = distributor_name""")
    return con


@pytest.fixture(scope="module")
def as_is(root):
    return tables(root, repaired=False)


@pytest.fixture(scope="module")
def repaired(root):
    return tables(root, repaired=True)


def pair_values(con, name: str, columns: str, where: str = "true") -> dict:
    rows = con.execute(f"SELECT product_id, distributor_id, {columns} FROM ({statements.statement(name)}) WHERE {where}")
    return {r[:2]: r[2:] for r in rows.fetchall()}


def test_recovered_deliveries_equal_the_statement_over_corrected_names(spark, root, as_is, repaired):
    found = {(r.product_id, r.distributor_id): r for r in repairs.delivery_name_recovery(spark, root).collect()}
    before, after = (pair_values(con, "delivery_snapshot_backfill", "has_delivery_last_6m",
                                 "snapshot_date = DATE '2025-02-19'") for con in (as_is, repaired))
    assert found and {k: r.eligible_after for k, r in found.items()} == {k: after[k][0] for k in found}
    assert {k: r.eligible_before for k, r in found.items()} == {k: before.get(k, (False,))[0] for k in found}
    assert {k for k in after if after[k] != before.get(k, (False,))} <= found.keys()
    assert any(r.eligible_after and not r.eligible_before for r in found.values())


def test_names_are_told_by_spelling_but_never_guessed(spark):
    # made-up titles: two ids share one spelling, another differs by kaf, space and a joiner only
    dim = spark.createDataFrame([(1, "Kala A"), (2, "kalaa"), (3, "کالا یک"), (4, " "), (5, None)],
                                "product_id long, title string")
    names = spark.createDataFrame([("KALA a",), ("كالا‌يك",), ("",), (None,), ("other",)], "name string")
    assert [tuple(r) for r in rp.match_by_spelling(names, dim, "product_id").collect()] == [
        ("كالا‌يك", 3)]
