"""Raw tables read from a JDBC database, in parallel.

A plain ``spark.read.jdbc(url, table)`` reads a whole table through one
task.  :func:`jdbc_scan` splits the read instead: by a numeric column's
range, or -- for the feeds, whose times are text -- by one predicate per
day of the load window, each pushed into the database as a ``WHERE``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casemesh.settings import LoadWindow
from casemesh.sources.window import TEXT_FORMATS


def window_predicates(column: str, window: LoadWindow, fmt: str, days_per_slice: int = 1) -> list[str]:
    """Half-open text ranges covering the window, one per slice of days.

    Bounds are rendered in the column's own format, so the database compares
    text with text and can use an index on the column."""
    render = TEXT_FORMATS[fmt]
    preds = []
    lo = window.begin
    while lo < window.end:
        hi = min(lo + dt.timedelta(days=days_per_slice), window.end)
        preds.append(f"{column} >= '{lo.strftime(render)}' AND {column} < '{hi.strftime(render)}'")
        lo = hi
    return preds


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    window: LoadWindow | None = None,
    time_column: str | None = None,
    fmt: str | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 20,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table``: per window slice when a window is given, else by range
    of ``partition_column``, else whole (one task)."""
    props = dict(properties, fetchsize=str(fetch_size), preferTimestampNTZ="true")
    if window is not None:
        if not (time_column and fmt):
            raise ValueError("a windowed read needs the time column and its text format")
        return spark.read.jdbc(url, table, predicates=window_predicates(time_column, window, fmt), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=props
        )
    return spark.read.jdbc(url, table, properties=props)
