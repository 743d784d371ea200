"""Event times of streams.

Spark keeps watermarks on instants only, and drops what lies before 1970 from
a new stream.  Wall-clock times therefore run on a clock of their own, which
starts before year 1 and knows no time zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AHEAD = 2001 * 366 * 86400  # seconds by which the stream clock runs ahead, so that year 1 lies after 1970


def to_clock(name: str) -> Column:
    """The wall-clock time in column ``name``, in whole seconds, as an instant on the stream clock."""
    seconds = F.hour(name) * 3600 + F.minute(name) * 60 + F.second(name)
    return F.timestamp_seconds(F.unix_date(F.to_date(name)).cast("long") * 86400 + seconds + F.lit(_AHEAD))


def from_clock(name: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(`{name}`) - {_AHEAD})")
