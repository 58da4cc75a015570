"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from studytide.sources.schemas import INPUT_TABLES


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(sql: str, folder: str, **dataframes: pd.DataFrame) -> pa.Table:
    with connect(folder) as connection:
        for name, df in dataframes.items():
            connection.register(name, df)
        return connection.sql(sql).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return _to_arrow(data).to_pandas()


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_is_close, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.select(
        actual.column_names
    ).sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for i, (left, right) in enumerate(pairs):
                assert _is_close(
                    left, right
                ), f"{name}: {left!r}, not {right!r}, in {actual[i : i + 1].to_pylist()}"
