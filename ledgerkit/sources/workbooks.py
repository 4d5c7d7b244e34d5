"""Spreadsheet workbooks (xlsx) read in parallel, one task per file.

``read_workbook_cells`` scans a folder of ``.xlsx`` files with the
``binaryFile`` source and parses each file's first sheet inside the tasks
(``mapInPandas``; an xlsx file is a zip of XML parts, read with the standard
library). The header is the row ``header_row`` (0-based); a blank header
cell becomes ``Unnamed: i``. Output is long form, one row per data cell:
``workbook, row_index, column_name, value`` (values as text), so one schema
serves workbooks with different columns. ``cells_to_table`` pivots the
cells of known columns into a wide table.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.session import ship_by_value

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_SCHEMA = "workbook string, row_index bigint, column_name string, value string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return "xl/worksheets/sheet1.xml"


def parse_first_sheet(data: bytes) -> list[list[str | None]]:
    """Rows of cell texts of the first sheet (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows: dict[int, dict[int, str | None]] = {}
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        r = int(row.get("r")) - 1
        cells = rows.setdefault(r, {})
        for c in row.findall("m:c", NS):
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif kind == "b" and v is not None:
                value = "true" if v.text == "1" else "false"
            else:
                value = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = value
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(max(rows) + 1)]


def _cells(header_row: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            grid = parse_first_sheet(bytes(content))
            if len(grid) <= header_row:
                continue
            header = [h if h not in (None, "") else f"Unnamed: {i}" for i, h in enumerate(grid[header_row])]
            name = posixpath.basename(path)
            for k, row in enumerate(grid[header_row + 1:]):
                for col, value in zip(header, row):
                    out.append((name, k, col, value))
        yield pd.DataFrame(out, columns=["workbook", "row_index", "column_name", "value"])


def read_workbook_cells(spark: SparkSession, path: str, header_row: int = 0,
                        pattern: str = "*.xlsx") -> DataFrame:
    """Cells of the first sheet of every workbook under ``path``, in long form."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("path", "content").mapInPandas(lambda it: _cells(header_row, it), CELL_SCHEMA)


def cells_to_table(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per workbook row with the given columns (text values)."""
    return (cells.filter(F.col("column_name").isin(*columns))
            .groupBy("workbook", "row_index").pivot("column_name", list(columns))
            .agg(F.first("value")))


# Tasks carry this module's code, so executors need not import the package.
ship_by_value(__name__)
