"""Read-only access to a folder of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studytide.errors import MissingInputError
from studytide.sources import files
from studytide.sources.csv_files import read_csv
from studytide.sources.schemas import (
    CSV_HEADERS,
    INPUT_TABLES,
    POSITION_COLUMNS,
    to_ddl,
)
from studytide.sources.versions import get_current_path
from studytide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Input tables stored as ``<table>.parquet`` or ``<table>.csv``, each a single file or a folder of files.

    ``dataset["students"]`` reads a table with its declared schema. The folder may also be a
    ``Warehouse``, so the same jobs can run on both exports and warehouse tables.
    """

    spark: SparkSession
    folder: str

    def __contains__(self, table: str) -> bool:
        return self.path_of(table) is not None or table in Warehouse(
            self.spark, self.folder
        )

    def __getitem__(self, table: str) -> DataFrame:
        path = self.path_of(table)
        if path is None:
            if table in (warehouse := Warehouse(self.spark, self.folder)):
                return warehouse[table]
            raise MissingInputError(
                f"{self.folder} holds neither {table}.parquet nor {table}.csv."
            )
        if path.endswith(".parquet"):
            return self.spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(path)
        return read_csv(
            self.spark,
            path,
            INPUT_TABLES[table],
            CSV_HEADERS.get(table),
            POSITION_COLUMNS.get(table),
        )

    def with_all_columns(self, table: str) -> DataFrame:
        """Read a table, including any Parquet columns that are not in its declared schema."""
        path = self.path_of(table)
        return (
            self.spark.read.parquet(path)
            if path and path.endswith(".parquet")
            else self[table]
        )

    def create_views(self) -> None:
        """Register each available table as a temporary view of the same name."""
        for table in filter(self.__contains__, INPUT_TABLES):
            self[table].createOrReplaceTempView(table)

    def path_of(self, table: str) -> str | None:
        parquet_path = f"{self.folder}/{table}.parquet"
        if files.exists(self.spark, parquet_path):
            return parquet_path
        return get_current_path(self.spark, f"{self.folder}/{table}.csv")
