"""Time-window selection of source rows (load windows on text time columns).

The feeds keep times as text.  A window filter is split in two:

* a coarse range on the stored text, by whole days, that Parquet can push
  down and use to skip row groups; it keeps every row whose parsed time can
  lie in the window, whatever the text's length or repaired seconds;
* the exact test on the parsed value.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemesh.functions.times import parse_compact_seconds, parse_dashed_or_date, ts_literal
from casemesh.settings import FIRST, LAST, LoadWindow

TEXT_FORMATS = {
    "dashed": "%Y-%m-%d %H:%M:%S",
    "date": "%Y-%m-%d",
    "compact": "%Y%m%d%H%M%S",
}
_DAY_FORMATS = {"dashed": "%Y-%m-%d", "date": "%Y-%m-%d", "compact": "%Y%m%d"}
PARSERS = {
    "dashed": parse_dashed_or_date,
    "date": parse_dashed_or_date,
    "compact": parse_compact_seconds,
}


def in_window(value: Column, window: LoadWindow) -> Column:
    """The window test on a timestamp column; NULL is never inside."""
    tests = []
    if window.begin != FIRST:
        begin = ts_literal(window.begin)
        tests.append(value > begin if window.bounds == "open" else value >= begin)
    if window.end != LAST:
        end = ts_literal(window.end)
        tests.append(value <= end if window.bounds == "closed" else value < end)
    return F.coalesce(reduce(and_, tests), F.lit(False)) if tests else value.isNotNull()


def coarse_text_range(text: Column, window: LoadWindow, fmt: str) -> Column:
    """A pushdown-friendly superset of the window on a text column."""
    day = _DAY_FORMATS[fmt]
    test = text.isNotNull()
    if window.begin != FIRST:
        test &= text >= F.lit(window.begin.strftime(day))
    if window.end != LAST:
        test &= text < F.lit((window.end + dt.timedelta(days=1)).strftime(day))
    return test


def window_scan(df: DataFrame, column: str, window: LoadWindow | None, fmt: str, parsed: str | None = None) -> DataFrame:
    """Keep rows whose ``column`` (text in ``fmt``) parses into ``window``.

    ``window=None`` reads everything.  With ``parsed`` the parsed time is
    kept as a column of that name.
    """
    parse = PARSERS[fmt]
    if window is None:
        return df.withColumn(parsed, parse(column)) if parsed else df
    narrowed = df.where(coarse_text_range(F.col(column), window, fmt))
    if parsed:
        narrowed = narrowed.withColumn(parsed, parse(column))
        return narrowed.where(in_window(F.col(parsed), window))
    return narrowed.where(in_window(parse(column), window))


def text_bounds(window: LoadWindow, fmt: str) -> tuple[str | None, str | None]:
    """The window's bounds rendered in ``fmt``; None at an open end."""
    w = window.to_days() if fmt == "date" else window
    return (
        None if w.begin == FIRST else w.begin.strftime(TEXT_FORMATS[fmt]),
        None if w.end == LAST else w.end.strftime(TEXT_FORMATS[fmt]),
    )


def text_slice(text: Column, window: LoadWindow, fmt: str) -> Column:
    """Rows whose stored text compares within the window rendered in ``fmt``.

    Used by the raw mirrors, which copy text unchanged: read and removal use
    this same predicate, so a slice is replaced exactly.
    """
    begin, end = text_bounds(window, fmt)
    test = text.isNotNull()
    if begin is not None:
        test &= text >= begin
    if end is not None:
        test &= text < end
    return F.coalesce(test, F.lit(False))
