"""De-duplication: whole-row distinct and newest version per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one (NULL equals NULL).

    Planned as a partial aggregation before the shuffle, so repeated rows
    are merged on the map side."""
    return df.distinct()


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column | str], counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the remaining
    columns in their order, NULL lowest.

    Written as ``max(struct(...))`` per key, a partial aggregation: each map
    task keeps one candidate per key before the shuffle, so a key with a
    third of all rows costs one row per task, not one task's worth of rows.
    ``counts`` adds columns with aggregates over all rows of the key.
    """
    counts = counts or {}
    # a column moves once, also when it both orders the rows and belongs to them
    named = [c for c in dict.fromkeys(order) if c not in keys] if all(isinstance(o, str) for o in order) else []
    first = [] if named else [o.alias(f"_o{i}") for i, o in enumerate(F.col(o) if isinstance(o, str) else o for o in order)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    packed = F.struct(*first, F.struct(*named, *rest).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"), *(c.alias(n) for n, c in counts.items()))
    return best.select(*keys, "_best._row.*", *counts).select(*df.columns, *counts)
