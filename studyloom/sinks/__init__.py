"""Data sinks: versioned Parquet tables, merged tables, CSV backups and relational databases."""
