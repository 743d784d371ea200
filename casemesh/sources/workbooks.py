"""Rows of .xlsx workbooks, read in parallel without exporting them first.

A workbook is a zip archive of XML parts.  Spark lists and reads the files;
each is parsed where it was read, row by row, so that a sheet is never held as
a whole.  Only a workbook's table of shared texts stays in memory meanwhile.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "file string, sheet string, row_num int, cells array<string>"
ROWS_AT_ONCE = 4096
_ESCAPED = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_COLUMN = re.compile(r"[A-Z]+")


def _tag(element) -> str:
    return element.tag.rpartition("}")[2]


def _attribute(element, name: str) -> str | None:
    """An attribute by its name without namespace."""
    return next((v for k, v in element.items() if k.rpartition("}")[2] == name), None)


def _unescape(text: str) -> str:
    """``_x000D_`` stands for the UTF-16 unit 000D, which XML could not hold as it is."""
    units = lambda m: bytes.fromhex(m[0].replace("_x", "").replace("_", "")).decode("utf-16-be", "replace")
    return _ESCAPED.sub(units, text) if "_x" in text else text


def _text(item) -> str:
    """The text of a shared or inline string: all its runs, without phonetic hints."""
    parts = [t.text or "" for child in item if _tag(child) in ("t", "r") for t in child.iter() if _tag(t) == "t"]
    return _unescape("".join(parts))


def _elements(stream, name: str) -> Iterator:
    """The elements called ``name``, each freed once the next is asked for."""
    parents = []
    for event, element in ElementTree.iterparse(stream, ("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if _tag(element) == name:
            yield element
            if parents:
                parents[-1].remove(element)


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """Name and archive path of each worksheet, in the workbook's order."""
    targets = {}
    for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if link.get("Type", "").endswith("/worksheet"):
            targets[link.get("Id")] = posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
    listed = [e for e in ElementTree.fromstring(book.read("xl/workbook.xml")).iter() if _tag(e) == "sheet"]
    return [(_unescape(e.get("name")), targets[_attribute(e, "id")]) for e in listed if _attribute(e, "id") in targets]


def _column(reference: str) -> int:
    """Position, from 0, of the column that a cell reference such as ``AB7`` names."""
    at = 0
    for letter in _COLUMN.match(reference)[0]:
        at = at * 26 + ord(letter) - ord("A") + 1
    return at - 1


def _value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    child = {_tag(c): c for c in cell}
    if kind == "inlineStr":
        return _text(child["is"]) if "is" in child else None
    if "v" not in child:
        return None
    text = child["v"].text or ""
    if kind == "s":
        return shared[int(text)]
    return _unescape(text) if kind == "str" else text


def sheet_rows(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Every row of every sheet of one workbook: sheet name, position from 0, cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                shared = [_text(item) for item in _elements(part, "si")]
        for name, path in _sheets(book):
            position = -1
            with book.open(path) as part:
                for row in _elements(part, "row"):
                    position = int(row.get("r", position + 2)) - 1
                    cells, at = [], -1
                    for cell in row:
                        if _tag(cell) != "c":
                            continue
                        at = _column(cell.get("r")) if cell.get("r") else at + 1
                        value = _value(cell, shared)
                        if value is not None:
                            cells += [None] * (at - len(cells)) + [value]
                    yield name, position, cells


def _parse(batches):
    columns = pa.schema([("file", pa.string()), ("sheet", pa.string()), ("row_num", pa.int32()), ("cells", pa.list_(pa.string()))])
    for batch in batches:
        for file, content in zip(*batch.columns):
            rows = []
            for sheet, position, cells in sheet_rows(content.as_py()):
                rows.append({"file": file.as_py(), "sheet": sheet, "row_num": position, "cells": cells})
                if len(rows) == ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, columns)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, columns)


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of all .xlsx files below ``folder``: file, sheet, row_num, cells.

    ``file`` is the path below the folder and ``row_num`` the position in the
    sheet from 0, so that empty positions stay gaps.  ``cells`` reaches to the
    row's last cell; cells missing before it are NULL, and a row without cells
    has an empty list.  Texts are unchanged; other values, dates included, come
    as the workbook stores them.  A damaged workbook fails the job.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xlsx").load(folder)
    below = F.substring("path", len(root.rstrip("/")) + 2, 1 << 30)
    return files.select(below.alias("file"), "content").mapInArrow(_parse, SCHEMA)
