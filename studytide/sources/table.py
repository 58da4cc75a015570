"""A partitioned Parquet table with atomic overwrite, append and upsert, so an interrupted write loses no rows.

Each commit lists the folders that make up each partition. A write only touches the partitions that its
rows belong to, and a read is always a plain Parquet scan.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.session import checkpoint
from studytide.sources import files
from studytide.sources.schemas import Schema, conform_to_schema, to_ddl
from studytide.sources.versions import VERSION, new_version, get_latest_version

DEFAULT_BUCKETS = 16
IDS_PER_PARTITION = 10_000_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A partition column, not necessarily in the table schema, and the date or numeric SQL expression for it."""

    column: str
    sql: str


SINGLE_PARTITION = Partitioning("part", "0")
BY_WEEK = Partitioning("week_start", "week_start")
BY_EVENT_WEEK = Partitioning(
    "event_week",
    "trunc(date_from_unix_date(int(unix_seconds(event_ts) div 86400)), 'week')",
)


def by_bucket(key: str, num_buckets: int = DEFAULT_BUCKETS) -> Partitioning:
    return Partitioning("bucket", f"pmod(xxhash64(bigint({key})), {num_buckets})")


def by_id_range(id_column: str) -> Partitioning:
    return Partitioning("id_range", f"{id_column} div {IDS_PER_PARTITION}")


class _CommitState(NamedTuple):
    """Commit metadata, including the versions that make up each partition and each writer's last batch."""

    schema: Schema
    partitioning: Partitioning
    partitions: dict[str, list[str]]
    batches: dict[str, dict]


@dataclass(frozen=True)
class Table:
    """A versioned table whose ``append`` and ``upsert`` skip a ``batch_id`` that is already committed.

    This makes job restarts and micro-batch replays idempotent. For IDs of the form ``writer@number``, only
    each writer's latest is tracked. ``keys`` are the upsert keys, and rows with equal keys must belong
    to the same partition. A table keeps its partitioning until it is replaced or truncated.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: tuple[str, ...] = ()
    partitioning: Partitioning = SINGLE_PARTITION
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return get_latest_version(self.spark, self.path) is not None

    def partitions(self) -> list[str]:
        """Return the non-empty partitions as ``column=value`` folder names."""
        return list(self._state().partitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        column, sql = self._state().partitioning
        values = df.select(F.expr(sql)).distinct().collect()
        return [
            f"{column}={_NULL_PARTITION if value is None else value}"
            for (value,) in values
        ]

    def has_batch(self, batch_id: str) -> bool:
        return _get_committed_batch_folders(self._state(), batch_id) is not None

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all); later writes do not affect the result."""
        state = self._state()
        selected = state.partitions if partitions is None else partitions
        return self._scan(
            state,
            [
                f"{name}/{part}"
                for part in selected
                for name in state.partitions.get(part, ())
            ],
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows that were appended under ``batch_id``."""
        state = self._state()
        return self._scan(state, _get_committed_batch_folders(state, batch_id) or [])

    def create_if_absent(self) -> None:
        if not self.exists():
            self.truncate()

    def truncate(self) -> None:
        """Empty the table and clear its batch history."""
        with new_version(self.spark, self.path, **self._blank()._asdict()):
            pass

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and clear its batch history."""
        self._write(df, self._blank())

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with corrected data, keeping its batch history. String columns are not cast."""
        string_columns = {
            name: dtype
            for name, dtype in df.dtypes
            if dtype == "string" and name in self.schema
        }
        self._write(
            df,
            self._state()._replace(
                schema={**self.schema, **string_columns}, partitions={}
            ),
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        if not self.has_batch(batch_id):
            self._write(df, self._state(), (), batch_id)

    def upsert(self, df: DataFrame, batch_id: str = "") -> None:
        """Insert the rows of ``df``, replacing all existing rows with matching keys."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by.")
        if self.has_batch(batch_id):
            return
        state, affected_partitions = self._state(), []
        if state.partitions:
            df = checkpoint(conform_to_schema(df, state.schema))
            affected_partitions = self.partitions_of(df)
            df = df.unionByName(
                self.read(affected_partitions).join(df, list(self.keys), "left_anti")
            )
        self._write(df, state, affected_partitions, batch_id)

    def compact(self, max_folders: int = 1) -> None:
        """Compact the partitions that appends have fragmented across more than ``max_folders`` folders."""
        state = self._state()
        if fragmented := [
            part for part, names in state.partitions.items() if len(names) > max_folders
        ]:
            self._write(self.read(fragmented), state, fragmented)

    def _blank(self) -> _CommitState:
        return _CommitState(dict(self.schema), self.partitioning, {}, {})

    def _state(self) -> _CommitState:
        version = get_latest_version(self.spark, self.path)
        return _CommitState(**version.facts) if version else self._blank()

    def _scan(self, state: _CommitState, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).limit(0), state.schema)
        reader = self.spark.read.schema(
            to_ddl({**state.schema, VERSION: "string"})
        ).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *state.schema
        )

    def _write(
        self,
        df: DataFrame,
        base: _CommitState,
        replaced: Collection[str] = (),
        batch_id: str = "",
    ) -> None:
        column, sql = base.partitioning
        # Rebalance to avoid small files and to split partitions that are too large for one task.
        df = (
            conform_to_schema(df, base.schema)
            .withColumn(column, F.expr(sql))
            .hint("rebalance", column)
        )
        with new_version(self.spark, self.path, **base._asdict()) as version:
            df.sortWithinPartitions(column, *self.sort_by).write.partitionBy(
                column
            ).parquet(version.path)
            written = [
                path.rpartition("/")[2]
                for path in files.glob(self.spark, version.path, f"{column}=*")
            ]
            retained = {
                part: names
                for part, names in base.partitions.items()
                if part not in replaced
            }
            version.facts["partitions"] = retained | {
                part: [*retained.get(part, ()), version.name] for part in written
            }
            if batch_id:
                batch_entry = {
                    "name": batch_id,
                    "folders": [version.name] if written else [],
                }
                version.facts["batches"] = base.batches | {
                    batch_id.partition("@")[0]: batch_entry
                }


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders of a table or report that are no longer referenced, for a retention policy to delete."""
    current = get_latest_version(spark, folder)
    if current is None:
        return []
    partitions = current.facts.get("partitions", {})
    live = {(name, part) for part, names in partitions.items() for name in names}
    live_versions = {name for name, _ in live}
    current_prefix = current.name.partition("-")[0]
    superseded = []
    for path in files.glob(spark, folder, f"{VERSION}=*"):
        name = path.rpartition("/")[2]
        if name in live_versions:
            superseded += [
                p
                for p in files.glob(spark, path, "*=*")
                if (name, p.rpartition("/")[2]) not in live
            ]
        elif name != current.name and name.partition("-")[0] <= current_prefix:
            superseded.append(path)
    return superseded


def _get_committed_batch_folders(
    state: _CommitState, batch_id: str
) -> list[str] | None:
    batch_entry = state.batches.get(batch_id.partition("@")[0])
    return (
        batch_entry["folders"]
        if batch_entry and batch_entry["name"] == batch_id
        else None
    )
