"""File stream sources and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studytide.operators.joins import Lookup
from studytide.sources import files
from studytide.sources.schemas import Schema, to_ddl
from studytide.sources.table import BY_WEEK, Partitioning, Table

# Compact a partition once appends have spread it over more than this many folders, to keep reads fast.
MAX_FOLDERS = 100


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, reading at most ``max_files`` per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob pattern, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(to_ddl(schema))
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def read_matching_rows(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` that match a row of ``batch_df`` on ``keys``.

    Only the partitions that the batch's rows belong to are read. A micro-batch is small relative to the
    table, so its keys are the lookup side of the join, to avoid shuffling the table.
    """
    if not table.partitions():
        return table.read()
    existing_df = table.read(table.partitions_of(batch_df))
    return Lookup(batch_df.select(*keys).distinct(), keys).join(
        existing_df, "left_semi"
    )


def filter_new_rows(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` for which ``read_matching_rows`` finds no match in ``table``."""
    if not table.partitions():
        return batch_df
    return Lookup(read_matching_rows(table, batch_df, keys).select(*keys), keys).join(
        batch_df, "left_anti"
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, and any tables it owns, in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same rows and ID. Tables skip batches
    that are already committed, so every row is applied exactly once. State is kept in tables rather than
    in Spark's state store, so no watermark is needed and late data is never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, *written_elsewhere: Table):
        self.spark, self.folder = spark, folder
        self._written = list(written_elsewhere)

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: str) -> None:
        """Process one micro-batch, passing ``batch_id`` to every table write."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; without one, stop once caught up."""
        checkpoint_path = f"{self.folder}/progress"

        def process_batch(rows: DataFrame, epoch_id: int) -> None:
            for table in self._written:
                table.compact(MAX_FOLDERS)
            query_id = files.read_json(self.spark, f"{checkpoint_path}/metadata")["id"]
            self.process(rows, f"{query_id}@{epoch_id}")

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()

    def _own_table(
        self,
        name: str,
        schema: Schema,
        keys: tuple[str, ...] = (),
        partitioning: Partitioning = BY_WEEK,
    ) -> Table:
        table = Table(self.spark, f"{self.folder}/{name}", schema, keys, partitioning)
        self._written.append(table)
        return table
