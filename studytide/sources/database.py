"""JDBC access to the platform's tables in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from studytide.sources.schemas import conform_to_schema
from studytide.sources.warehouse import LAYOUTS

ROWS_PER_REQUEST = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink. ``database["students"]`` reads a table using up to ``connections`` parallel connections.

    Filters and projections on the result are pushed down to the database. ``options`` holds additional
    JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def __getitem__(self, table: str) -> DataFrame:
        schema = LAYOUTS[table]["schema"]
        partition_column = next(iter(schema))
        lower_bound, upper_bound = self._load(
            query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}"
        ).first()
        partition_options = (
            {}
            if lower_bound is None
            else {
                "partitionColumn": partition_column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
        )
        return conform_to_schema(
            self._load(dbtable=table, fetchsize=ROWS_PER_REQUEST, **partition_options),
            schema,
        )

    def write(self, table: str, df: DataFrame, *, truncate: bool = False) -> None:
        """Append ``df`` to an existing table, ignoring extra columns. ``truncate`` empties it first, keeping its indexes."""
        target_columns = set(self._load(dbtable=table).columns)
        writer = df.select(
            *(name for name in df.columns if name in target_columns)
        ).write.format("jdbc")
        writer = writer.options(
            dbtable=table, batchsize=ROWS_PER_REQUEST, truncate=truncate
        )
        writer.options(**self._connection()).mode(
            "overwrite" if truncate else "append"
        ).save()

    def _connection(self) -> dict:
        return {"url": self.url, "numPartitions": self.connections, **self.options}

    def _load(self, **options) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**options | self._connection())
            .load()
        )
