"""The platform's writable tables, stored under one root folder."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import STUDENT_WEEK
from studytide.session import run_concurrently, create_scratch_folder
from studytide.sources import schemas
from studytide.sources.table import (
    BY_EVENT_WEEK,
    BY_WEEK,
    Table,
    by_bucket,
    by_id_range,
)

FORECAST_TABLE = "engagement_forecasts"
LAYOUTS = {
    "cohorts": {"schema": schemas.COHORTS, "keys": ("cohort_id",)},
    "modules": {"schema": schemas.MODULES, "keys": ("module_id",)},
    "students": {"schema": schemas.STUDENTS, "keys": ("student_id",)},
    "lms_events": {
        "schema": schemas.EVENTS,
        "keys": ("event_id",),
        "partitioning": BY_EVENT_WEEK,
        "sort_by": ("event_ts",),
    },
    "weekly_features": {
        "schema": schemas.WEEKLY,
        "keys": STUDENT_WEEK,
        "partitioning": BY_WEEK,
    },
    "predictions": {
        "schema": schemas.STORED_PREDICTIONS,
        "keys": ("prediction_id",),
        "partitioning": by_id_range("prediction_id"),
    },
    "alerts": {
        "schema": schemas.STORED_ALERTS,
        "keys": ("alert_id",),
        "partitioning": by_id_range("alert_id"),
    },
    FORECAST_TABLE: {
        "schema": schemas.FORECASTS,
        "keys": ("cohort_id",),
        "partitioning": by_bucket("cohort_id"),
    },
}


class TableSource(Protocol):
    """Any object that looks up tables by name, such as a ``Dataset``, a ``Warehouse`` or a dict of DataFrames."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Warehouse:
    """A table catalog. Read with ``warehouse["alerts"]`` (empty if never written); write via ``table("alerts")``."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return name in LAYOUTS and self.table(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", **LAYOUTS[name])

    def rejects(self, name: str) -> Table:
        """Return the table of rejected rows, with their ``reasons``, any ``unreadable`` text and a ``copies`` count."""
        schema = LAYOUTS[name]["schema"] | {
            "reasons": "string",
            "unreadable": "string",
            "copies": "bigint",
        }
        return replace(
            self.table(name), path=f"{self.folder}/rejected_{name}", schema=schema
        )


def create_scratch_warehouse(
    spark: SparkSession, source: TableSource, *table_names: str
) -> Warehouse:
    """Create a warehouse in a new scratch folder and copy the named tables into it."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    run_concurrently(
        spark,
        *(partial(warehouse.table(name).replace, source[name]) for name in table_names),
    )
    return warehouse
