"""Binding rows to a declared target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(
    df: DataFrame,
    schema: T.StructType,
    mapping: dict[str, Column | str | int | None],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Select ``schema``'s columns in order, each from ``mapping`` and cast to its
    declared type; unmapped columns are NULL.  ``extra`` columns (load
    metadata) follow.  One projection, so Catalyst prunes every source column
    the mapping does not use."""
    unknown = set(mapping) - set(schema.names)
    if unknown:
        raise ValueError(f"columns not in the target schema: {sorted(unknown)}")
    cols = []
    for field in schema.fields:
        value = mapping.get(field.name)
        if isinstance(value, Column):
            expr = value
        elif isinstance(value, str):
            expr = F.col(value)
        else:
            expr = F.lit(value)
        cols.append(expr.cast(field.dataType).alias(field.name))
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return df.select(*cols)
