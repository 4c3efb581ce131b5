"""Spreadsheet workbooks (.xlsx) ingested in parallel, one task per group of files.

A workbook is a zip of XML parts; each task opens its files with ``zipfile``
and ``xml.etree`` (cell values only: no formulas, styles or encryption) and
emits typed rows for the requested sheet, starting at a given cell with a
header row. A cell that cannot be read as its column's type becomes null.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_N = {"m": MAIN_NS}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _row_index(ref: str) -> int:
    return int(re.search(r"\d+", ref).group(0))


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for s in wb.find("m:sheets", _N).findall("m:sheet", _N):
        target = targets[s.get(f"{{{DOC_REL_NS}}}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{MAIN_NS}}}t")) for si in root.findall("m:si", _N)]


def _cell_value(c, shared):
    t = c.get("t")
    if t == "inlineStr":
        return "".join(x.text or "" for x in c.iter(f"{{{MAIN_NS}}}t"))
    v = c.find("m:v", _N)
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "b":
        return v.text == "1"
    if t in ("str", "e"):
        return v.text
    return float(v.text) if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", v.text) else v.text


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    try:
        if isinstance(dtype, T.StringType):
            if isinstance(value, float) and value.is_integer():
                return str(int(value))
            return str(value)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return float(value)
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            f = float(value)
            return int(f) if f.is_integer() else None
        if isinstance(dtype, T.BooleanType):
            return bool(value) if isinstance(value, bool) else None
    except (TypeError, ValueError):
        return None
    return None


def _reader(sheet: str, start_cell: str, schema: T.StructType):
    start_col, start_row = _col_index(start_cell), _row_index(start_cell)
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, content in zip(b["path"], b["content"]):
                z = zipfile.ZipFile(io.BytesIO(content))
                part = dict(_sheets(z)).get(sheet)
                if part is None:
                    continue
                shared = _shared_strings(z)
                grid: dict[int, dict[int, object]] = {}
                for r in ET.fromstring(z.read(part)).iter(f"{{{MAIN_NS}}}row"):
                    for c in r.findall("m:c", _N):
                        ref = c.get("r")
                        grid.setdefault(_row_index(ref), {})[_col_index(ref)] = _cell_value(c, shared)
                header = grid.get(start_row, {})
                positions = {str(v): k for k, v in header.items() if k >= start_col and v is not None}
                file_name = path.rstrip("/").rsplit("/", 1)[-1]
                for rn in sorted(k for k in grid if k > start_row):
                    cells = grid[rn]
                    rows.append([file_name, rn] + [
                        _convert(cells.get(positions[f.name]), f.dataType) if f.name in positions else None
                        for f in schema.fields
                    ])
            yield pd.DataFrame(rows, columns=["file", "row_number"] + names)

    return parse


def read_workbooks(
    spark: SparkSession, path: str, sheet: str, schema: T.StructType, start_cell: str = "A1"
) -> DataFrame:
    """Rows of one sheet of every workbook under ``path``, typed by ``schema``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    )
    spread = files.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    out_schema = T.StructType(
        [T.StructField("file", T.StringType()), T.StructField("row_number", T.IntegerType())] + list(schema.fields)
    )
    return spread.mapInPandas(_reader(sheet, start_cell, schema), out_schema)


def _names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for path, content in zip(b["path"], b["content"]):
            z = zipfile.ZipFile(io.BytesIO(content))
            for i, (name, _) in enumerate(_sheets(z)):
                rows.append((path.rstrip("/").rsplit("/", 1)[-1], i, name))
        yield pd.DataFrame(rows, columns=["file", "sheet_index", "sheet_name"])


def sheet_names(spark: SparkSession, path: str) -> DataFrame:
    """(file, sheet_index, sheet_name) of every workbook under ``path``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    )
    return files.mapInPandas(_names, "file string, sheet_index int, sheet_name string").orderBy(
        "file", F.col("sheet_index")
    )
