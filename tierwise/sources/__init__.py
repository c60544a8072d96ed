"""Data sources and sinks: Parquet directories, catalog tables, CSV, JSON, SQL and JDBC."""
