"""Reports: a JSON summary and any number of Parquet tables, published atomically."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studytide.errors import MissingInputError
from studytide.session import run_concurrently
from studytide.sources import files
from studytide.sources.versions import get_current_path, new_version

SUMMARY_FILE = "summary.json"


def write_report(
    spark: SparkSession,
    folder: str,
    summary: dict,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish a report to ``folder``. Readers see the previous version until all writes complete."""
    with new_version(spark, folder) as version:
        write_actions = (
            partial(df.write.parquet, f"{version.path}/{name}")
            for name, df in (tables or {}).items()
        )
        run_concurrently(spark, *write_actions)
        files.write_json(spark, f"{version.path}/{SUMMARY_FILE}", summary)


def read_summary(spark: SparkSession, folder: str) -> dict:
    """Read the summary of the latest report in ``folder``."""
    return files.read_json(
        spark, f"{_get_latest_report_path(spark, folder)}/{SUMMARY_FILE}"
    )


def read_report_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from the latest report in ``folder``."""
    return spark.read.parquet(f"{_get_latest_report_path(spark, folder)}/{name}")


def _get_latest_report_path(spark: SparkSession, folder: str) -> str:
    path = get_current_path(spark, folder)
    if path is None:
        raise MissingInputError(f"No report at {folder}.")
    return path
