"""Rows of exported petition workbooks.

A workbook export arrives as a table of ``(file, sheet, row_num, cells)``,
row 0 being each sheet's header and ``cells`` the row's text cells in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 0-based cell positions the petition load uses
CELL_DATE = 1
CELL_NUMBER = 3
CELL_ADDRESS = 7
CELL_STATUS = 9
CELL_TYPE = 12
CELL_REGISTRAR = 14
CELL_REQUEST = 18


def cell(i: int) -> Column:
    """Cell ``i`` counting from 0; a cell beyond the end of the row is NULL."""
    return F.get(F.col("cells"), i)


def data_rows(rows: DataFrame) -> DataFrame:
    """Skip header rows (``row_num`` 0) and rows whose cells are all NULL or empty."""
    blank = F.forall(F.col("cells"), lambda x: x.isNull() | (x == F.lit("")))
    return rows.where((F.col("row_num") != 0) & ~F.coalesce(blank, F.lit(True)))


def sheet_ingest(rows: DataFrame) -> DataFrame:
    """The six cells the petition load uses, per remaining sheet row, text unchanged."""
    return data_rows(rows).select(
        "file",
        "sheet",
        "row_num",
        cell(CELL_NUMBER).alias("petition_num"),
        cell(CELL_ADDRESS).alias("address"),
        cell(CELL_STATUS).alias("status_text"),
        cell(CELL_TYPE).alias("petition_type"),
        cell(CELL_REGISTRAR).alias("registrar"),
        cell(CELL_REQUEST).alias("request_text"),
    )

