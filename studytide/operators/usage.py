"""Platform usage metrics: active students and activity by device and app."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.dates import utc_monday
from studytide.functions.numeric import safe_divide
from studytide.functions.payload import (
    number_member,
    object_member,
    parse_object,
    string_member,
)

UNKNOWN = "unknown"
# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def active_students(events: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct student counts using HyperLogLog.

    Only one fixed-size sketch per week is shuffled, and the cumulative union processes one row per week.
    """
    weekly_sketches = (
        events.dropna(subset=["student_id", "event_ts"])
        .groupBy(utc_monday("event_ts").alias("week_start"))
        .agg(
            F.hll_sketch_agg("student_id", SKETCH_BITS).alias("seen"),
            F.max("event_ts").alias("last"),
        )
    )
    cumulative_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly_sketches.select(
        "week_start",
        F.hll_sketch_estimate("seen").alias("active_students"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(cumulative_window)).alias(
            "students_to_date"
        ),
        F.col("last").alias("last_event_ts"),
    )


def extract_payload_fields(events: DataFrame) -> DataFrame:
    """Extract ``device``, client ``app`` and ``latency_ms`` from each event's payload."""
    parsed = events.withColumn(
        "payload", parse_object("metadata", ["device", "client", "latency_ms"])
    )
    return parsed.withColumn(
        "client", object_member("payload", "client", ["app"])
    ).select(
        "event_id",
        "student_id",
        F.coalesce(string_member("payload", "device"), F.lit(UNKNOWN)).alias("device"),
        F.coalesce(string_member("client", "app"), F.lit(UNKNOWN)).alias("app"),
        number_member("payload", "latency_ms").alias("latency_ms"),
    )


def payload_usage(events: DataFrame) -> DataFrame:
    """Compute event count, student count and mean latency per device and app, without shuffling raw payloads."""
    per_student = (
        extract_payload_fields(events)
        .distinct()
        .groupBy("device", "app", "student_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("latency_ms").alias("ms"),
            F.count("latency_ms").alias("timed"),
        )
    )
    return per_student.groupBy("device", "app").agg(
        F.sum("n").alias("n_events"),
        F.count("student_id").alias("n_students"),
        safe_divide(F.sum("ms"), F.sum("timed")).alias("avg_latency_ms"),
    )
