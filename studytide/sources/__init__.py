"""Data sources and sinks: declared schemas, Parquet tables, CSV, JDBC and reports."""
