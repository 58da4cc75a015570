"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input table and is treated as read-only. Queries
that write use a new scratch directory under ``spark.checkpoint.dir``, so they preview the underlying
job's output without modifying live tables. The ``*_sql`` modules provide equivalent DuckDB SQL.
"""
