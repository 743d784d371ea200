"""Writes of unified targets to a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column types (in Spark SQL DDL) for creating a target from a schema.  Text takes
# the unbounded type of the database, which Spark picks for columns not listed.
COLUMN_TYPES = {
    "int": "INT",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}


def create_column_types(df: DataFrame, overrides: dict | None = None) -> str:
    """``createTableColumnTypes`` text for ``df``; decimals need a type from
    the caller, and text columns may get one."""
    overrides = overrides or {}
    parts = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string" and f.name not in overrides:
            continue
        typ = overrides.get(f.name) or COLUMN_TYPES.get(f.dataType.simpleString())
        if typ is None:
            raise TypeError(f"no database type for {f.name} {f.dataType.simpleString()}")
        parts.append(f"{f.name} {typ}")
    return ", ".join(parts)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, writers: int = 20, batch_size: int = 1_000) -> None:
    """Append rows with at most ``writers`` concurrent connections."""
    props = dict(properties, numPartitions=str(writers), batchsize=str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def create_and_load(df: DataFrame, url: str, table: str, properties: dict, overrides: dict | None = None, writers: int = 20) -> None:
    """Create the table from ``df``'s schema if it does not exist, then append the rows."""
    props = dict(properties, numPartitions=str(writers))
    types = create_column_types(df, overrides)
    if types:
        props["createTableColumnTypes"] = types
    df.write.mode("append").jdbc(url, table, properties=props)
