"""Delivery files: rows loaded against rows in the workbooks, and files without any filled row."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from kalaplan.jobs import deliveries
from kalaplan.operators.deliveries import reconcile_files
from kalaplan.plans.store import PlanningStore
from kalaplan.schemas import DELIVERY_COLUMNS
from kalaplan.sources.workbooks import decode_sheet, decode_tables, with_table_sizes

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: str = "", **tables: str) -> bytes:
    """A made-up workbook with one sheet for each named table, given by its range; all hold the same rows."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        numbered = list(enumerate(tables.items(), 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOCS}"><sheets>' + "".join(
            f'<sheet name="s{i}" sheetId="{i}" r:id="r{i}"/>' for i, _ in numbered) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{RELS}">' + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i, _ in numbered) + "</Relationships>")
        for i, (name, ref) in numbered:
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}" xmlns:r="{DOCS}"><sheetData>{rows}</sheetData>'
                       '<tableParts count="1"><tablePart r:id="t"/></tableParts></worksheet>')
            z.writestr(f"xl/worksheets/_rels/s{i}.xml.rels", f'<Relationships xmlns="{RELS}">'
                       f'<Relationship Id="t" Target="../tables/t{i}.xml"/></Relationships>')
            z.writestr(f"xl/tables/t{i}.xml", f'<table xmlns="{MAIN}" name="{name}" ref="{ref}"/>')
    return data.getvalue()


def test_files_are_held_against_all_their_workbooks(spark):
    good = workbook(notes="A1:B9", acme_data="A3:U6", acme="A1:U100")
    books = [(1, "d - acme - 1.xlsx", good), (2, "d - acme - 1.xlsx", workbook(acme="B2:C4")),
             (3, "d - acme - 2.xlsx", good), (4, "d - acme - 3.xlsx", good), (5, "d - acme - 3.xlsx", good[:200]),
             (6, "d - acme - 4.xlsx", None), (7, "d - other - 1.xlsx", good), (8, "plain.xlsx", good)]
    files = with_table_sizes(spark.createDataFrame(books, "workbook_id long, file_name string, content binary"))
    cells = spark.createDataFrame([("d - acme - 1.xlsx",)] * 5 + [("d - acme - 2.xlsx",), ("gone.xlsx",),
                                                                 ("plain.xlsx",)], "source_file string")
    assert {r.file_name: tuple(r)[1:] for r in reconcile_files(cells, files).collect()} == {
        "d - acme - 1.xlsx": (5, 5, "equal"), "d - acme - 2.xlsx": (1, 3, "differs"),
        "d - acme - 3.xlsx": (0, None, "unreadable"), "d - acme - 4.xlsx": (0, None, "unreadable"),
        "d - other - 1.xlsx": (0, None, "no_table"), "plain.xlsx": (1, None, "no_table"),
        "gone.xlsx": (1, None, "missing")}


def numbered_rows(numbers) -> str:
    return "".join(f'<row r="{r}">' + "".join(f'<c r="{c}{r}"><v>{r}</v></c>' for c in "ABCDEFGH") + "</row>"
                   for r in numbers)


def test_long_sheets_are_decoded_a_few_rows_at_a_time():
    book = workbook(numbered_rows(range(1, 20_001)), long="A1:H20000")
    for decode in (decode_tables, decode_sheet):
        tracemalloc.start()
        total = sum(int(row["cells"][7]) for row in decode("long.xlsx", book))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert total == sum(range(2, 20_001))
        assert peak < 8_000_000


def test_tables_keep_rows_that_the_sheet_leaves_out():
    book = workbook(numbered_rows([2, 3, 5, 9]), some="B2:C6")
    assert [(r["row_no"], r["header"], r["cells"]) for r in decode_tables("some.xlsx", book)] == [
        (n, ["2", "2"], cells) for n, cells in enumerate([["3"] * 2, [None] * 2, ["5"] * 2, [None] * 2], 1)]
    assert [(r["row_no"], r["cells"][0]) for r in decode_sheet("some.xlsx", book, header_row=3)] == [(2, "5"), (6, "9")]


def test_unreadable_workbooks_are_reported(spark, root):
    store = PlanningStore(spark)
    states = {r.file_name: r.state for r in deliveries.delivery_reconcile(spark, root, store).collect()}
    broken = {r.file_name for r in store.read_table("unreadable_workbooks").collect()}
    assert broken == {f for f, state in states.items() if state == "unreadable"}
    assert {"equal", "differs", "missing"} <= set(states.values())


def test_files_without_filled_rows_have_failed(spark, tmp_path):
    rows = [("full", 1, "x"), ("full", 2, " "), ("empty", 1, None), ("empty", 2, " \t")]
    cells = [(f, n, *[v if c == "description" else None for c in DELIVERY_COLUMNS]) for f, n, v in rows]
    schema = "source_file string, row_no long, " + ", ".join(f"{c} string" for c in DELIVERY_COLUMNS)
    spark.createDataFrame(cells, schema).write.parquet(str(tmp_path / "delivery_cells.parquet"))
    store = PlanningStore(spark)
    found = {tuple(r) for r in deliveries.drop_empty_rows(spark, str(tmp_path), store).collect()}
    assert found == {("full", 2, 1), ("empty", 2, 0)}
    assert [tuple(r) for r in store.read_table("failed_files").collect()] == [("empty", 2, 0)]
