"""Build the student, tutor and administrator dashboard tables for all users in batch."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import RISK_LEVELS, STUDENT_WEEK
from studytide.functions.engagement import (
    NEUTRAL_ENGAGEMENT,
    engagement_band,
    engagement_score,
)
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    exact_mean,
    zero_if_null,
    safe_divide,
    to_fixed_point,
)
from studytide.functions.risk import ALERT_SEVERITIES, dropped_out, format_percent
from studytide.functions.text import slugify
from studytide.operators.features import get_latest_rows
from studytide.operators.joins import Lookup
from studytide.operators.listings import list_alerts
from studytide.operators.ordering import top_per_key
from studytide.operators.predictions import risk_counts, with_latest_risk

# Schemas of the nested structs in a student's detail record.
RISK_FIELDS = {
    "prediction_id": "bigint",
    "dropout_prob": "double",
    "risk_label": "string",
    "model_version": "string",
    "predicted_at": "timestamp",
}
TREND_FIELDS = {
    "week_start": "date",
    "login_count": "int",
    "total_time_min": "double",
    "quiz_pass_rate": "double",
    "avg_score": "double",
    "forum_posts": "int",
    "dropout_risk_score": "double",
}
DEFAULT_PROFILE = "Engagé"
_SCOPE_KEYS = ["scope", "scope_id"]


def progress_series(weekly: DataFrame) -> DataFrame:
    """Return the engagement score, colour band and progress chart metrics for each student-week."""
    return weekly.withColumn("engagement_score", engagement_score()).select(
        *STUDENT_WEEK,
        "engagement_score",
        engagement_band("engagement_score").alias("band"),
        zero_if_null(F.col("avg_score").cast("double")).alias("score"),
        zero_if_null(to_fixed_point("quiz_pass_rate") * 100 / FIXED_POINT_SCALE).alias(
            "pass_pct"
        ),
        F.col("total_time_min").cast("double"),
    )


def latest_engagement(weekly: DataFrame) -> DataFrame:
    """Return each student's engagement score for their latest recorded week."""
    latest_score = F.max_by(engagement_score(), "week_start")
    return weekly.groupBy("student_id").agg(latest_score.alias("last_engagement"))


def detail_records(
    students: DataFrame,
    predictions: DataFrame,
    weekly: DataFrame,
    trend_weeks: int = 12,
) -> DataFrame:
    """Return every student with their ``latest_risk`` and a ``weekly_trend`` of recent rows, newest first."""
    risk_struct = F.struct(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in RISK_FIELDS.items())
    )
    week_struct = F.struct(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in TREND_FIELDS.items())
    )
    weekly_trend = F.sort_array(F.collect_list(week_struct), asc=False).alias(
        "weekly_trend"
    )
    trends = (
        get_latest_rows(weekly, trend_weeks).groupBy("student_id").agg(weekly_trend)
    )
    return (
        with_latest_risk(students, predictions)
        .join(trends, "student_id", "left")
        .select(
            *students.columns,
            F.when(F.col("prediction_id").isNotNull(), risk_struct).alias(
                "latest_risk"
            ),
            F.coalesce("weekly_trend", F.array()).alias("weekly_trend"),
        )
    )


def profile_cards(
    students: DataFrame, cohorts: DataFrame, predictions: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Build a card per student with cohort, current risk and latest engagement (neutral if there is no activity)."""
    cohort_lookup = Lookup(
        cohorts.select("cohort_id", F.col("name").alias("cohort_name")), ["cohort_id"]
    )
    student_cols = ["student_id", "first_name", "last_name", "status"]
    engagement = F.coalesce("last_engagement", F.lit(NEUTRAL_ENGAGEMENT))
    return (
        with_latest_risk(
            cohort_lookup.join(students.select(*student_cols, "cohort_id"), "left"),
            predictions,
        )
        .join(latest_engagement(weekly), "student_id", "left")
        .select(
            *student_cols,
            "cohort_name",
            "dropout_prob",
            "risk_label",
            engagement.alias("last_engagement"),
        )
        .withColumn("band", engagement_band("last_engagement"))
    )


def home_pages(cards: DataFrame, advice_cards: DataFrame) -> DataFrame:
    """Add profiles and recommendations to ``profile_cards``, defaulting to ``DEFAULT_PROFILE`` and an empty array."""
    joined_df = cards.join(
        advice_cards.select("student_id", "cluster_name", "recommendations"),
        "student_id",
        "left",
    )
    defaults = {"cluster_name": F.lit(DEFAULT_PROFILE), "recommendations": F.array()}
    return joined_df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def student_overview(
    students: DataFrame,
    latest_predictions: DataFrame,
    open_alerts: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return every student with their latest prediction, open alert count and behaviour profile."""
    risk = latest_predictions.select(
        "student_id", F.col("dropout_prob").cast("double"), "risk_label"
    )
    alert_counts = open_alerts.groupBy("student_id").agg(
        F.count("*").alias("open_alerts")
    )
    overview = students
    for df in (
        risk,
        alert_counts,
        profiles.select("student_id", "cluster_id", "cluster_name"),
    ):
        overview = overview.join(df, "student_id", "left")
    return overview.withColumn("open_alerts", zero_if_null("open_alerts"))


def platform_summary(
    students: DataFrame, weekly: DataFrame, predictions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row of platform-wide student counts, engagement, open alerts and risk distribution."""
    aggregates = [
        with_latest_risk(students, predictions).agg(
            F.count("*").alias("total_students"),
            F.count_if(dropped_out()).alias("dropouts"),
            *risk_counts(),
        ),
        latest_engagement(weekly).agg(
            exact_mean("last_engagement").alias("avg_engagement")
        ),
        list_alerts(alerts, resolved=False).rows.agg(F.count("*").alias("open_alerts")),
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned_df.agg(
        *(F.max(name).alias(name) for name in unioned_df.columns)
    ).select(
        "total_students",
        (F.col("total_students") - F.col("dropouts")).alias("active_students"),
        "dropouts",
        zero_if_null(safe_divide("dropouts", "total_students")).alias("dropout_rate"),
        "avg_engagement",
        "open_alerts",
        *(F.col(level).alias(f"risk_{level}") for level in RISK_LEVELS),
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once for the platform scope and once for its cohort, if it has one."""
    scopes = F.stack(
        F.lit(2), F.lit("all"), F.lit(0).cast("bigint"), F.lit("cohort"), "cohort_id"
    )
    return df.select("*", scopes.alias(*_SCOPE_KEYS)).filter(
        F.col("scope_id").isNotNull()
    )


def profile_shares(students: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the count and share of students with each profile, per cohort and overall."""
    scoped_profiles = _explode_scopes(
        students.select("student_id", "cohort_id").join(profiles, "student_id")
    )
    counts = scoped_profiles.groupBy(*_SCOPE_KEYS, "cluster_name").count()
    return counts.select(
        "scope",
        F.when(F.col("scope") == "cohort", F.col("scope_id")).alias("cohort_id"),
        "cluster_name",
        slugify("cluster_name").alias("profile_key"),
        F.col("count").alias("n_students"),
        safe_divide(
            "count", F.sum("count").over(Window.partitionBy(*_SCOPE_KEYS))
        ).alias("share"),
    )


def _top_n_by_risk(student_risks: DataFrame, cohorts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` students by risk, overall and per cohort in ``cohorts``. Unscored students rank last."""
    order_by = [F.desc_nulls_last("dropout_prob"), "student_id"]
    cohort_scopes = cohorts.select(
        F.lit("cohort").alias("scope"), F.col("cohort_id").alias("scope_id")
    )
    ranked_df = top_per_key(_explode_scopes(student_risks), _SCOPE_KEYS, order_by, n)
    flagged_df = ranked_df.join(
        cohort_scopes.withColumn("listed", F.lit(True)), _SCOPE_KEYS, "left"
    )
    return flagged_df.filter((F.col("scope") == "all") | F.col("listed")).drop("listed")


def most_at_risk(
    students: DataFrame, predictions: DataFrame, cohorts: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` high- or critical-risk students by dropout probability, per cohort and overall."""
    at_risk_students = with_latest_risk(students, predictions).filter(
        F.col("risk_label").isin(*ALERT_SEVERITIES)
    )
    output_cols = [
        "scope",
        "student_id",
        "cohort_id",
        "rank",
        "first_name",
        "last_name",
    ]
    prob_text = format_percent("dropout_prob", 1).alias("prob_text")
    return _top_n_by_risk(at_risk_students, cohorts, n).select(
        *output_cols, "dropout_prob", "risk_label", prob_text
    )


def heatmap(
    students: DataFrame,
    predictions: DataFrame,
    weekly: DataFrame,
    cohorts: DataFrame,
    n_students: int = 40,
    n_weeks: int = 8,
) -> DataFrame:
    """Pivot the highest-risk students' engagement over each scope's latest weeks; ``week_1`` is the most recent."""
    student_cohorts = students.select("student_id", "cohort_id")
    active_weeks = _explode_scopes(weekly.join(student_cohorts, "student_id")).select(
        *_SCOPE_KEYS, "week_start"
    )
    recent_weeks = (
        top_per_key(
            active_weeks.distinct(), _SCOPE_KEYS, [F.desc("week_start")], n_weeks
        )
        .groupBy(*_SCOPE_KEYS)
        .agg(F.sort_array(F.collect_list("week_start"), asc=False).alias("weeks"))
    )
    cells = (
        _top_n_by_risk(
            with_latest_risk(student_cohorts, predictions), cohorts, n_students
        )
        .join(recent_weeks, _SCOPE_KEYS)
        .join(
            weekly.select(*STUDENT_WEEK, engagement_score().alias("engagement")),
            "student_id",
        )
        .withColumn("slot", F.array_position("weeks", F.col("week_start")))
        .filter(F.col("slot") > 0)
    )
    week_cols = (
        zero_if_null(F.max(F.when(F.col("slot") == slot, F.col("engagement")))).alias(
            f"week_{slot}"
        )
        for slot in range(1, n_weeks + 1)
    )
    last_week = F.col("weeks")[0].alias("last_week")
    return cells.groupBy("scope", "student_id", "cohort_id", last_week).agg(*week_cols)
