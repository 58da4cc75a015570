"""Aggregate events by student and week, and expand weekly totals back into events."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import STUDENT_WEEK
from studytide.functions.dates import utc_midnight, utc_monday
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    zero_if_null,
    safe_divide,
    round_ratio,
    round_double,
    to_fixed_point,
)
from studytide.functions.text import recode
from studytide.session import repartition_for_compute
from studytide.sources.schemas import WEEKLY_MEASURES, conform_to_schema

# Event types included in each weekly count.
COUNTED_TYPES = {
    "login_count": ("login",),
    "videos_watched": ("video_view",),
    "quiz_attempts": ("quiz_attempt",),
    "quiz_passes": ("quiz_pass",),
    "forum_posts": ("forum_post", "forum_reply"),
    "assignments_on_time": ("assignment_submit",),
    "assignments_late": ("assignment_late",),
}
# Integer sums used to derive the measures. They are additive across disjoint sets of events.
ADDITIVE_AGGREGATES = (*COUNTED_TYPES, "login_seconds", "scores", "score_ticks")

# Defaults for sources that provide weekly totals: event duration in seconds, and the score
# for graded events when the week has none.
NOMINAL_SECONDS = {"login": 2700, "video_view": 900, "quiz_attempt": 600}
NOMINAL_SCORES = {
    "quiz_attempt": 60,
    "quiz_pass": 60,
    "quiz_fail": 60,
    "assignment_submit": 65,
    "assignment_late": 50,
}
EVENTS_PER_CHUNK = 100_000


def latest_week(weekly: DataFrame) -> date | None:
    """Collect the maximum ``week_start`` as a scalar so that filters on it can be pushed down."""
    return weekly.agg(F.max("week_start")).first()[0]


def distinct_weeks(weekly: DataFrame) -> list[date]:
    """Collect the distinct weeks in ascending order. The result size is bounded by the date range."""
    return sorted(
        week for (week,) in weekly.select("week_start").dropna().distinct().collect()
    )


def filter_recent_events(events: DataFrame, weeks_back: int) -> DataFrame:
    """Filter events to the latest week and the ``weeks_back`` weeks before it; 0 keeps all weeks."""
    if weeks_back < 0:
        raise ValueError("weeks_back must not be negative.")
    if weeks_back == 0:
        return events
    max_week = (
        events.filter(F.col("student_id").isNotNull())
        .agg(utc_monday(F.max("event_ts")))
        .first()[0]
    )
    if max_week is None:
        return events
    return events.filter(
        F.col("event_ts") >= utc_midnight(F.lit(max_week - timedelta(weeks=weeks_back)))
    )


def event_facts(events: DataFrame) -> DataFrame:
    """Project events to the fixed-width columns needed for weekly aggregation.

    Events with a null student ID or timestamp cannot be assigned to a student-week and are dropped.
    """
    counter_by_type = {
        event_type: i
        for i, event_types in enumerate(COUNTED_TYPES.values())
        for event_type in event_types
    }
    return events.filter(
        F.col("student_id").isNotNull() & F.col("event_ts").isNotNull()
    ).select(
        "event_id",
        "student_id",
        utc_monday("event_ts").alias("week_start"),
        recode("event_type", counter_by_type).alias("counter"),
        F.when(F.col("event_type") == "login", F.col("duration_sec")).alias("seconds"),
        to_fixed_point("score").cast("bigint").alias("score"),
    )


def aggregate_facts(facts: DataFrame, weight: Column) -> DataFrame:
    """Compute ``ADDITIVE_AGGREGATES`` per student-week, weighting each fact by ``weight``."""
    terms = [F.when(F.col("counter") == i, weight) for i in range(len(COUNTED_TYPES))]
    terms += [
        F.col("seconds") * weight,
        F.when(F.col("score").isNotNull(), weight),
        F.col("score") * weight,
    ]
    sums = (
        zero_if_null(F.sum(term)).alias(name)
        for name, term in zip(ADDITIVE_AGGREGATES, terms, strict=True)
    )
    return facts.groupBy(*STUDENT_WEEK).agg(*sums)


def with_derived_measures(aggregates: DataFrame) -> DataFrame:
    """Add total minutes, quiz pass rate and average score, derived from the additive aggregates."""
    return aggregates.withColumns(
        {
            "total_time_min": round_ratio("login_seconds", 60, 2),
            "quiz_pass_rate": round_ratio("quiz_passes", "quiz_attempts", 4),
            "avg_score": round_ratio(
                "score_ticks", F.col("scores") * FIXED_POINT_SCALE, 2
            ),
        }
    )


def weekly_measures(events: DataFrame) -> DataFrame:
    """Compute the nine measures per student-week, counting duplicate events once.

    Deduplicating first would spread each student's events across partitions and defeat partial
    aggregation before the next shuffle. Instead, all rows are summed map-side and the few
    duplicates are subtracted. Both steps use partial aggregation, so neither a hot student key
    nor a heavily duplicated event causes task skew.
    """
    facts = event_facts(events)
    duplicate_corrections = (
        facts.groupBy(*facts.columns)
        .agg((1 - F.count("*")).alias("weight"))
        .filter("weight < 0")
    )
    weighted = facts.withColumn("weight", F.lit(1).cast("bigint")).unionByName(
        duplicate_corrections
    )
    return conform_to_schema(
        with_derived_measures(aggregate_facts(weighted, F.col("weight"))),
        WEEKLY_MEASURES,
    )


def _implied_event_counts() -> dict[str, Column]:
    """Map each event type to an expression that derives its count from weekly totals."""

    def non_negative_count(measure: str) -> Column:
        return F.greatest(F.col(measure).cast("bigint"), F.lit(0))

    attempts = non_negative_count("quiz_attempts")
    passes = F.least(
        F.greatest(
            F.floor(attempts * to_fixed_point("quiz_pass_rate") / FIXED_POINT_SCALE),
            F.lit(0),
        ),
        attempts,
    )
    return {
        "login": non_negative_count("login_count"),
        "video_view": non_negative_count("videos_watched"),
        "quiz_attempt": attempts,
        "quiz_pass": passes,
        "quiz_fail": attempts - passes,
        "assignment_submit": non_negative_count("assignments_on_time"),
        "assignment_late": non_negative_count("assignments_late"),
    }


def _nonzero_avg_score() -> Column:
    return F.when(F.col("avg_score") != 0, F.col("avg_score").cast("double"))


def expand_to_events(totals: DataFrame) -> DataFrame:
    """Expand weekly totals into synthetic events, numbered by ``seq`` per student-week and event type.

    To avoid skew, large event counts are split into chunks and repartitioned. Other rows are not shuffled.
    """
    count_structs = [
        F.struct(F.lit(event_type).alias("event_type"), count.cast("int").alias("n"))
        for event_type, count in _implied_event_counts().items()
    ]
    nominal_score = recode("event_type", NOMINAL_SCORES)
    reported_score = _nonzero_avg_score().alias("given")
    event_counts = totals.select(
        *STUDENT_WEEK, reported_score, F.inline(F.array(*count_structs))
    )
    small_counts = event_counts.filter(
        F.col("n").between(1, EVENTS_PER_CHUNK)
    ).withColumn("first", F.lit(1))
    chunk_starts = F.explode(F.sequence(F.lit(1), "n", F.lit(EVENTS_PER_CHUNK)))
    chunks = event_counts.filter(F.col("n") > EVENTS_PER_CHUNK).withColumn(
        "first", chunk_starts
    )
    chunk_end = F.col("first") + F.least(
        F.col("n") - F.col("first"), F.lit(EVENTS_PER_CHUNK - 1)
    )
    return small_counts.union(
        repartition_for_compute(chunks, *STUDENT_WEEK, "event_type", "first")
    ).select(
        *STUDENT_WEEK,
        "event_type",
        F.explode(F.sequence("first", chunk_end)).alias("seq"),
        utc_midnight("week_start").alias("event_ts"),
        recode("event_type", NOMINAL_SECONDS).alias("duration_sec"),
        F.when(nominal_score.isNotNull(), F.coalesce("given", nominal_score)).alias(
            "score"
        ),
    )


def measures_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the ``weekly_measures`` of ``expand_to_events(totals)`` without generating the events."""
    count_exprs = _implied_event_counts()
    event_counts = totals.select(
        *STUDENT_WEEK,
        "avg_score",
        *(count.alias(event_type) for event_type, count in count_exprs.items()),
    )
    graded_count = sum(F.col(event_type) for event_type in NOMINAL_SCORES)
    nominal_score = safe_divide(
        sum(F.col(event_type) * score for event_type, score in NOMINAL_SCORES.items()),
        graded_count,
    )
    measures = {
        **{
            name: F.col(event_type)
            for name, (event_type, *_) in COUNTED_TYPES.items()
            if event_type in count_exprs
        },
        "forum_posts": F.lit(0),
        "total_time_min": F.col("login") * NOMINAL_SECONDS["login"] / 60,
        "quiz_pass_rate": round_ratio("quiz_pass", "quiz_attempt", 4),
        "avg_score": F.when(
            graded_count > 0,
            round_double(F.coalesce(_nonzero_avg_score(), nominal_score), 2),
        ),
    }
    return conform_to_schema(
        event_counts.filter(F.greatest(*count_exprs) > 0).withColumns(measures),
        WEEKLY_MEASURES,
    )
