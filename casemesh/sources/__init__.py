"""Readers of the raw feeds: Parquet folders, JDBC databases and sheet exports."""
