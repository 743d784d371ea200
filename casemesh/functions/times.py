"""Parsing of the feeds' time texts into ``TIMESTAMP_NTZ`` values.

Every parser accepts exactly one textual shape, validated with a regular
expression, and casts it with ``try_cast`` to ``timestamp_ntz`` so that an
impossible calendar time (30 February, hour 24) gives NULL instead of being
rolled over, and no session time zone is ever applied.

The rules are written as SQL expression text: one expression per parsed
column, planned and code-generated like any built-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?!.) with (?s) allows nothing after the match, where $ would allow a line break
_COMPACT_SECONDS = r"(?s)^[0-9]{14}(?!.)"
_COMPACT_MINUTES = r"(?s)^[0-9]{12}(?!.)"
_DATE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?!.)"
_DASHED_OR_DATE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?(?!.)"


def _compact(c: str, second: str) -> str:
    """SQL for the time in the digits of text ``c``, which it reads once each."""
    part = lambda at, n: f"substr({c}, {at}, {n})"
    day = f"{part(1, 4)}, '-', {part(5, 2)}, '-', {part(7, 2)}"
    return f"try_cast(concat({day}, ' ', {part(9, 2)}, ':', {part(11, 2)}, ':', {second}) AS timestamp_ntz)"


def _sql_compact_seconds(c: str) -> str:
    repaired = f"CASE WHEN endswith({c}, '60') THEN '59' ELSE substr({c}, 13, 2) END"
    return f"CASE WHEN {c} RLIKE '{_COMPACT_SECONDS}' THEN {_compact(c, repaired)} END"


def _sql_compact_minutes(c: str) -> str:
    zero = "'00'"
    return f"CASE WHEN {c} RLIKE '{_COMPACT_MINUTES}' THEN {_compact(c, zero)} END"


def _sql_dashed_or_date(c: str) -> str:
    return f"CASE WHEN {c} RLIKE '{_DASHED_OR_DATE}' THEN try_cast({c} AS timestamp_ntz) END"


def _bind(rule, name: str) -> Column:
    """The rule applied to the column called ``name``."""
    if not isinstance(name, str):
        raise TypeError("time parsers take a column name")
    return F.expr(rule("`" + name.replace("`", "``") + "`"))


def parse_compact_seconds(c) -> Column:
    """``yyyyMMddHHmmss`` with second ``60`` repaired to ``59``; anything else NULL."""
    return _bind(_sql_compact_seconds, c)


def parse_compact_minutes(c) -> Column:
    """``yyyyMMddHHmm`` to the minute, seconds zero; nothing is repaired."""
    return _bind(_sql_compact_minutes, c)


def parse_dashed_or_date(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight); other text NULL."""
    return _bind(_sql_dashed_or_date, c)


def parse_date_text(name: str) -> Column:
    """``yyyy-MM-dd`` forming a real calendar date, as a DATE; other text NULL."""
    return F.when(F.col(name).rlike(_DATE), F.to_date(parse_dashed_or_date(name)))


def ts_literal(value) -> Column:
    """A wall-clock ``datetime`` as a ``TIMESTAMP_NTZ`` literal.

    Built from its text, so neither the Python process's nor the session's
    time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def normalize_second_times(df, columns: dict[str, str]):
    """Add parsed ``yyyyMMddHHmmss`` columns: ``{output: input}``."""
    return df.withColumns({out: parse_compact_seconds(src) for out, src in columns.items()})


def normalize_minute_times(df, columns: dict[str, str]):
    """Add parsed ``yyyyMMddHHmm`` columns: ``{output: input}``."""
    return df.withColumns({out: parse_compact_minutes(src) for out, src in columns.items()})
