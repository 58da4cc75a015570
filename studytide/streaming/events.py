"""Streaming jobs over the event log that tolerate out-of-order, at-least-once delivery.

Duplicates of an event share its timestamp, so a batch is only deduplicated against events from the same weeks.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import STUDENT_WEEK, TRENDS
from studytide.functions.numeric import safe_divide
from studytide.operators.cohorts import with_cohort
from studytide.operators.constraints import validate_events
from studytide.operators.features import trend_window, with_trends
from studytide.operators.weekly import (
    ADDITIVE_AGGREGATES,
    event_facts,
    aggregate_facts,
    with_derived_measures,
)
from studytide.session import checkpoint, run_concurrently
from studytide.sources.schemas import WEEKLY_MEASURES
from studytide.sources.table import DEFAULT_BUCKETS, by_bucket
from studytide.sources.warehouse import TableSource, Warehouse
from studytide.streaming.base import StreamJob, filter_new_rows, read_matching_rows

_WEEKLY_AGGREGATES_SCHEMA = WEEKLY_MEASURES | dict.fromkeys(
    ADDITIVE_AGGREGATES, "bigint"
)
_COHORT_WEEK_KEYS = ("cohort_id", "week_start")
_COHORT_SUM_COLUMNS = ("active_students", "login_count", "login_seconds")


def _merge_increments(
    existing_df: DataFrame,
    increments_df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the increments to the existing ``sum_columns`` per key; ``touched`` flags keys that had an increment."""
    combined_df = existing_df.select(
        *keys, *sum_columns, F.lit(False).alias("touched")
    ).unionByName(
        increments_df.select(*keys, *sum_columns, F.lit(True).alias("touched"))
    )
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.max("touched").alias("touched")
    )


class EventIngest(StreamJob):
    """Appends valid events to the warehouse's event table and routes invalid ones to its rejects table.

    Events are validated against the students and modules in ``parents``, which defaults to the warehouse.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, parents: TableSource | None = None
    ):
        self.accepted = warehouse.table("lms_events")
        self.refused = warehouse.rejects("lms_events")
        self.parents = parents or warehouse
        super().__init__(warehouse.spark, folder, self.accepted, self.refused)

    def process(self, rows: DataFrame, batch_id: str) -> None:
        valid_df, rejected_df = validate_events(rows, self.parents)

        def write_valid() -> None:
            # These rows are only read more than once when there are existing events to deduplicate against.
            batch_df = checkpoint(valid_df) if self.accepted.partitions() else valid_df
            self.accepted.append(
                filter_new_rows(self.accepted, batch_df, ["event_id"]), batch_id
            )

        def write_rejected() -> None:
            batch_df = checkpoint(rejected_df)
            combined_df = read_matching_rows(
                self.refused, batch_df, ["event_id"]
            ).unionByName(batch_df, allowMissingColumns=True)
            grouped = combined_df.groupBy(
                *(name for name in combined_df.columns if name != "copies")
            )
            self.refused.upsert(grouped.agg(F.sum("copies").alias("copies")), batch_id)

        run_concurrently(self.spark, write_valid, write_rejected)


class _IncrementalAggregationJob(StreamJob):
    """Deduplicates events across batches and passes the aggregates of the new ones to ``add``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = self._own_table(
            "seen_events", {"event_id": "bigint", "week_start": "date"}
        )

    @abstractmethod
    def add(self, aggregates_df: DataFrame, batch_id: str) -> None:
        """Merge a batch's student-week aggregates into the running totals."""

    def process(self, rows: DataFrame, batch_id: str) -> None:
        new_events_df = checkpoint(
            filter_new_rows(self._seen, event_facts(rows), ["event_id"]).distinct()
        )
        self.add(aggregate_facts(new_events_df, F.lit(1)), batch_id)
        # Mark events as seen last, so that until this commits a replay treats the same events as new.
        self._seen.append(new_events_df, batch_id)


class WeeklyMeasures(_IncrementalAggregationJob):
    """Maintains the nine measures for each student-week in ``table``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._own_table(
            "weekly_measures", _WEEKLY_AGGREGATES_SCHEMA, STUDENT_WEEK
        )

    def add(self, aggregates_df: DataFrame, batch_id: str) -> None:
        existing_df = read_matching_rows(self.table, aggregates_df, STUDENT_WEEK)
        self.table.upsert(
            with_derived_measures(
                _merge_increments(
                    existing_df, aggregates_df, STUDENT_WEEK, ADDITIVE_AGGREGATES
                )
            ),
            batch_id,
        )


class WeeklyTrends(_IncrementalAggregationJob):
    """Maintains measures, trends and deltas in ``table``. A late event also updates the subsequent rows it affects.

    A student's previous rows may be any number of inactive weeks earlier, so the table is hash-partitioned
    by student into ``buckets`` rather than partitioned by week.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        schema = _WEEKLY_AGGREGATES_SCHEMA | dict.fromkeys(TRENDS, "double")
        self.table = self._own_table(
            "weekly_trends", schema, STUDENT_WEEK, by_bucket("student_id", buckets)
        )

    def add(self, aggregates_df: DataFrame, batch_id: str) -> None:
        existing_df = read_matching_rows(self.table, aggregates_df, ["student_id"])
        trends_df = with_trends(
            with_derived_measures(
                _merge_increments(
                    existing_df, aggregates_df, STUDENT_WEEK, ADDITIVE_AGGREGATES
                )
            )
        )
        is_changed = F.max("touched").over(trend_window())
        self.table.upsert(
            trends_df.withColumn("changed", is_changed).filter("changed"), batch_id
        )


class CohortEngagement(_IncrementalAggregationJob):
    """Maintains exact active student counts and mean logins and minutes for each cohort-week in ``table``."""

    def __init__(self, spark: SparkSession, folder: str, parents: TableSource):
        super().__init__(spark, folder)
        self.parents = parents
        schema = {
            "cohort_id": "bigint",
            "week_start": "date",
            **dict.fromkeys(_COHORT_SUM_COLUMNS, "bigint"),
        }
        schema |= {"avg_logins": "double", "avg_time_min": "double"}
        self.table = self._own_table("cohort_engagement", schema, _COHORT_WEEK_KEYS)
        self._counted = self._own_table(
            "counted_students", {"student_id": "bigint", "week_start": "date"}
        )

    def add(self, aggregates_df: DataFrame, batch_id: str) -> None:
        # Count a student as active only the first time they appear in a given week.
        counted_df = read_matching_rows(
            self._counted, aggregates_df, STUDENT_WEEK
        ).withColumn("active_students", F.lit(0))
        members_df = with_cohort(aggregates_df, self.parents["students"]).join(
            counted_df, list(STUDENT_WEEK), "left"
        )
        members_df = members_df.fillna({"active_students": 1})
        increments_df = checkpoint(
            members_df.select("student_id", *_COHORT_WEEK_KEYS, *_COHORT_SUM_COLUMNS)
        )
        totals_df = _merge_increments(
            self.table.read(self.table.partitions_of(increments_df)),
            increments_df,
            _COHORT_WEEK_KEYS,
            _COHORT_SUM_COLUMNS,
        )
        mean_columns = {
            "avg_logins": safe_divide("login_count", "active_students"),
            "avg_time_min": safe_divide("login_seconds", F.col("active_students") * 60),
        }
        self.table.upsert(
            totals_df.filter("touched").withColumns(mean_columns), batch_id
        )
        self._counted.append(increments_df.filter("active_students = 1"), batch_id)
