"""Writers of the unified targets and raw mirrors: versioned Parquet tables
with whole-batch commits, and JDBC tables."""
