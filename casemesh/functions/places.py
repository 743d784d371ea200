"""Region path keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_path(province="province", city="city", county="county", town="town", village="village") -> Column:
    """``province,city,county,town,village`` as stored.

    A NULL town or village leaves an empty slot; a NULL in any of the first
    three makes the whole key NULL (``concat`` propagates NULL, unlike
    ``concat_ws``), so such organisations never match a committee.
    """
    comma = F.lit(",")
    return F.concat(
        F.col(province), comma, F.col(city), comma, F.col(county), comma,
        F.coalesce(F.col(town), F.lit("")), comma, F.coalesce(F.col(village), F.lit("")),
    )


def path_slot(path, n: int) -> Column:
    """The n-th (1-based) comma-separated slot of a path, '' when empty."""
    p = F.col(path) if isinstance(path, str) else path
    return F.coalesce(F.get(F.split(p, ",", -1), n - 1), F.lit(""))
