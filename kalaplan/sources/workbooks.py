"""Spreadsheet workbooks (.xlsx) as DataFrames.

Workbooks are read with Spark's ``binaryFile`` source and decoded inside the
executors by ``mapInPandas`` using only ``zipfile`` and ``xml.etree``: shared
and inline strings, cached formula values, named table ranges. Every cell
comes out as text plus its stored type, so later steps can tell a serial
date from text. One output row per sheet row; a file that cannot be read
becomes one row with ``error`` set instead of failing the job.

A whole .xlsx is one compressed archive and cannot be split, so each file is
decoded by one task; the file list is repartitioned first so that files
spread over all executors. A task holds the compressed file, its shared strings
and a few rows at a time; the decoded rows wait in a temporary file until the
whole workbook has proved readable.
"""

from __future__ import annotations

import io
import pickle
import re
import tempfile
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, takewhile
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.session import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
SHEET_DATA, ROW, CELL, VALUE, TEXT, STRING, TABLE_PART = (
    f"{{{NS['m']}}}{tag}" for tag in ("sheetData", "row", "c", "v", "t", "si", "tablePart"))
ROWS = 1000  # rows held at a time

ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("row_no", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())), T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("cell_types", T.ArrayType(T.StringType())), T.StructField("error", T.StringType())])


@lru_cache(maxsize=None)
def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _ref_range(ref: str):
    a, _, b = ref.partition(":")
    ra = int(re.search(r"\d+", a).group(0))
    rb = int(re.search(r"\d+", b or a).group(0))
    return _col_index(a), ra, _col_index(b or a), rb


def _rels(z: zipfile.ZipFile, path: str) -> dict:
    folder, _, name = path.rpartition("/")
    rel_path = f"{folder}/_rels/{name}.rels"
    if rel_path not in z.namelist():
        return {}
    out = {}
    for rel in ET.fromstring(z.read(rel_path)).findall("p:Relationship", NS):
        target = rel.get("Target")
        if not target.startswith("/"):
            parts = (folder + "/" + target).split("/")
            stack = []
            for p in parts:
                if p == "..":
                    stack.pop()
                elif p and p != ".":
                    stack.append(p)
            target = "/".join(stack)
        out[rel.get("Id")] = target.lstrip("/")
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    strings = []
    with z.open("xl/sharedStrings.xml") as part:
        events = ET.iterparse(part, ("start", "end"))
        _, root = next(events)
        for event, element in events:
            if event == "end" and element.tag == STRING:
                strings.append("".join(t.text or "" for t in element.iter(TEXT)))
                root.clear()
    return strings


def _elements(z: zipfile.ZipFile, sheet_path: str) -> Iterator[ET.Element]:
    """Rows and table references of a worksheet in their order; a row is emptied when the next one is asked for."""
    data = None
    with z.open(sheet_path) as part:
        for event, element in ET.iterparse(part, ("start", "end")):
            if event == "start":
                if element.tag == SHEET_DATA:
                    data = element
            elif element.tag == ROW:
                yield element
                data.clear()
            elif element.tag == TABLE_PART:
                yield element


class SheetRows:
    """One worksheet's rows as (row number, column indexes, texts, types), kept in a temporary file.

    ``tables`` holds the relationship ids of its named tables and ``width`` its number of columns."""

    def __init__(self, z: zipfile.ZipFile, sheet_path: str, shared: list[str]):
        self.tables: list[str] = []
        self.width = 0
        self._file = tempfile.TemporaryFile()
        last, rows = 0, []
        for element in _elements(z, sheet_path):
            if element.tag == TABLE_PART:
                self.tables.append(element.get(R_ID))
                continue
            row = self._row(element, shared)
            if row[0] <= last:
                raise ValueError(f"row {row[0]} follows row {last}")
            last = row[0]
            self.width = max(self.width, max(row[1], default=-1) + 1)
            rows.append(row)
            if len(rows) == ROWS:
                pickle.dump(rows, self._file, pickle.HIGHEST_PROTOCOL)
                rows = []
        pickle.dump(rows, self._file, pickle.HIGHEST_PROTOCOL)
        self._end = self._file.tell()

    @staticmethod
    def _row(row: ET.Element, shared: list[str]) -> tuple[int, list[int], list[str | None], list[str]]:
        columns, texts, kinds = [], [], []
        for c in row:
            if c.tag != CELL:
                continue
            kind = c.get("t") or "n"
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(TEXT))
            else:
                text = next((v.text for v in c if v.tag == VALUE), None)
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            columns.append(_col_index(c.get("r").rstrip("0123456789")))
            texts.append(text)
            kinds.append(kind)
        return int(row.get("r")), columns, texts, kinds

    def __iter__(self) -> Iterator[tuple[int, list[int], list[str | None], list[str]]]:
        at = 0
        while at < self._end:
            self._file.seek(at)
            rows = pickle.load(self._file)
            at = self._file.tell()
            yield from rows


def _between(first: int, last: int, row: tuple) -> tuple[list, list]:
    """Texts and types of a row's cells from column ``first`` through ``last``, null where it has none."""
    texts, kinds = [None] * (last - first + 1), [None] * (last - first + 1)
    for c, text, kind in zip(*row[1:]):
        if first <= c <= last:
            texts[c - first], kinds[c - first] = text, kind
    return texts, kinds


def _range_rows(rows: SheetRows, first: int, last: int) -> Iterator[tuple]:
    """The rows numbered ``first`` through ``last``; those that the sheet leaves out are empty."""
    at = first
    for row in takewhile(lambda row: row[0] <= last, rows):
        if row[0] >= first:
            yield from ((r, [], [], []) for r in range(at, row[0]))
            yield row
            at = row[0] + 1
    yield from ((r, [], [], []) for r in range(at, last + 1))


def _sheets(z: zipfile.ZipFile):
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = _rels(z, "xl/workbook.xml")
    for s in wb.find("m:sheets", NS).findall("m:sheet", NS):
        yield s.get("name"), rels[s.get(R_ID)]


def _header(values: list) -> list[str]:
    return [v if (v is not None and str(v).strip() != "") else f"Column{i + 1}" for i, v in enumerate(values)]


def decode_tables(path: str, content: bytes, table: str | None = None) -> Iterator[dict]:
    """Rows of every named table (or only ``table``), with cached values and its header row.

    The whole workbook is read before the first row comes out, so a broken one gives none."""
    found = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        for sheet_name, sheet_path in _sheets(z):
            rels = _rels(z, sheet_path)
            sheet = SheetRows(z, sheet_path, shared)
            for part in sheet.tables:
                tdoc = ET.fromstring(z.read(rels[part]))
                name = tdoc.get("name") or tdoc.get("displayName")
                if table is None or name == table:
                    found.append((sheet_name, name, sheet, _ref_range(tdoc.get("ref"))))
    del shared
    for sheet_name, name, sheet, (c0, r0, c1, r1) in found:
        rows = _range_rows(sheet, r0, r1)
        head = _header(_between(c0, c1, next(rows))[0])
        for row in rows:
            cells, kinds = _between(c0, c1, row)
            yield dict(path=path, sheet=sheet_name, table_name=name, row_no=row[0] - r0, header=head,
                       cells=cells, cell_types=kinds, error=None)


def table_sizes(content: bytes) -> list[tuple[str, int]]:
    """Name and rows below the header of every named table, in sheet order; cells are not kept."""
    sizes = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for _, sheet_path in _sheets(z):
            rels = _rels(z, sheet_path)
            for part in _elements(z, sheet_path):
                if part.tag != TABLE_PART:
                    continue
                table = ET.fromstring(z.read(rels[part.get(R_ID)]))
                _, header, _, last = _ref_range(table.get("ref"))
                sizes.append((table.get("name") or table.get("displayName"), last - header))
    return sizes


def with_table_sizes(workbooks: DataFrame) -> DataFrame:
    """Replace ``content`` by ``tables``, an array of (name, rows), or the ``error`` that kept it from being read.

    One call opens one workbook, so a task holds a few of them at a time however many there are."""
    @F.udf("struct<tables: array<struct<name: string, rows: bigint>>, error: string>")
    def sizes(content):
        if content is None:
            return None, "no content"
        try:
            return table_sizes(bytes(content)), None
        except Exception as exc:  # a broken workbook is reported, whatever is wrong with it
            return None, f"{type(exc).__name__}: {exc}"

    ship_package(workbooks.sparkSession)
    return workbooks.withColumn("read", sizes("content")).drop("content").select("*", "read.*").drop("read")


def decode_sheet(path: str, content: bytes, sheet: str | None = None, header_row: int = 1,
                 min_rows: int = 1) -> Iterator[dict]:
    """Rows below ``header_row`` of a worksheet (the first one by default)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheets = list(_sheets(z))
        chosen = [s for s in sheets if sheet is None or s[0] == sheet][:1]
        if not chosen:
            raise ValueError(f"no sheet {sheet!r}")
        name, sheet_path = chosen[0]
        rows = SheetRows(z, sheet_path, shared)
    del shared
    below = sum(1 for row in rows if row[0] > header_row)
    if below < min_rows:
        raise ValueError(f"sheet {name!r} has {below} rows below the header, fewer than {min_rows}")
    last = rows.width - 1
    head = _header(_between(0, last, next(_range_rows(rows, header_row, header_row)))[0])
    for row in rows:
        if row[0] > header_row:
            cells, kinds = _between(0, last, row)
            yield dict(path=path, sheet=name, table_name=None, row_no=row[0] - header_row, header=head,
                       cells=cells, cell_types=kinds, error=None)


def _scan(spark: SparkSession, folder: str, decode, pattern: str) -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    n = max(1, spark.sparkContext.defaultParallelism)

    def decoded(path: str, content: bytes):
        try:
            yield from decode(path, content)
        except Exception as exc:
            yield dict(path=path, error=f"{type(exc).__name__}: {exc}")

    def run(batches):
        rows = (row for pdf in batches for path, content in zip(pdf["path"], pdf["content"])
                for row in decoded(unquote(path), content))
        for some in batched(rows, ROWS):
            yield pd.DataFrame(list(some), columns=ROW_SCHEMA.fieldNames())

    ship_package(spark)
    return files.repartition(n).mapInPandas(run, ROW_SCHEMA)


def workbook_table_scan(spark: SparkSession, folder: str, table: str | None = None,
                        pattern: str = "*.xlsx") -> DataFrame:
    """Rows of named tables of every workbook under ``folder`` (unreadable files give error rows)."""
    return _scan(spark, folder, lambda p, c: decode_tables(p, c, table), pattern)


def workbook_sheet_scan(spark: SparkSession, folder: str, sheet: str | None = None, header_row: int = 1,
                        min_rows: int = 1, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of one worksheet per workbook below ``header_row``; too few rows is an error row."""
    return _scan(spark, folder, lambda p, c: decode_sheet(p, c, sheet, header_row, min_rows), pattern)


def as_columns(rows: DataFrame, headers: list[str], names: list[str]) -> DataFrame:
    """Turn decoded rows into named text columns by header (missing header -> null column)."""
    def cell(h):
        at = F.nullif(F.array_position("header", F.lit(h)), F.lit(0).cast("long")).cast("int")
        return F.try_element_at("cells", at)
    return rows.select("path", "table_name", "row_no", *[cell(h).alias(n) for h, n in zip(headers, names)])
