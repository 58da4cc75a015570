"""Read Parquet deliveries whose rows have no key and are identified only by position across files."""

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.operators.joins import Lookup
from studytide.operators.ordering import NumberedRows
from studytide.session import run_concurrently


def _natural_sort_key(name: str) -> list:
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split(r"(\d+)", name))
    ]


def read_in_order(spark: SparkSession, folder: str) -> NumberedRows:
    """Read a Parquet folder and add a 1-based ``position`` column without shuffling the rows.

    Files are in natural sort order (``part-9`` before ``part-10``). One row count per file is collected to the driver.
    """
    df = spark.read.parquet(folder).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    row_counts = dict(df.groupBy("_file").count().collect())
    file_paths = sorted(row_counts, key=_natural_sort_key)
    start_positions = list(
        accumulate((row_counts[path] for path in file_paths), initial=1)
    )[:-1]
    offsets = pa.table(
        {
            "_file": pa.array(file_paths, pa.string()),
            "_start": pa.array(start_positions, pa.int64()),
        }
    )
    joined_df = Lookup(spark.createDataFrame(offsets), ["_file"]).join(df)
    numbered_df = joined_df.withColumn("position", F.col("_start") + F.col("_row"))
    return NumberedRows(
        numbered_df.drop("_file", "_row", "_start"), sum(row_counts.values())
    )


def join_by_position(
    spark: SparkSession, attributes_dir: str, outcomes_dir: str
) -> DataFrame:
    """Join attributes to outcomes on row position. Both inputs must have the same row count."""
    attributes, outcomes = run_concurrently(
        spark,
        lambda: read_in_order(spark, attributes_dir),
        lambda: read_in_order(spark, outcomes_dir),
    )
    if attributes.total != outcomes.total:
        raise ValueError(
            f"Cannot pair {attributes.total} attribute rows with {outcomes.total} outcomes."
        )
    return attributes.rows.join(outcomes.rows, "position")
