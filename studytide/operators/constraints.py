"""Integrity constraints shared by loads, audits, streaming and deletes."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import EVENT_TYPES, RISK_LEVELS, SEVERITIES, STATUSES
from studytide.operators.joins import Lookup
from studytide.session import checkpoint, map_concurrently
from studytide.sources.warehouse import TableSource


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a single column. ``noun`` is its label in rejection reasons such as ``missing_time``.

    A column with a ``parent`` is a foreign key to that table's column of the same name. Deleting
    the parent row cascades if the key is ``required`` and sets the key to null otherwise.
    """

    column: str
    noun: str
    required: bool = False
    allowed: tuple = ()
    parent: str | None = None

    def is_missing(self) -> Column:
        return F.col(self.column).isNull()

    def is_out_of_domain(self) -> Column:
        return ~F.col(self.column).isin(*self.allowed)


_COHORT_RULE = ColumnRule("cohort_id", "cohort", parent="cohorts")
_STUDENT_RULE = ColumnRule("student_id", "student", required=True, parent="students")
_NAME_RULE = ColumnRule("name", "name", required=True)

# Listed in dependency order: parent tables before child tables.
RULES = {
    "cohorts": (_NAME_RULE, ColumnRule("start_date", "start", required=True)),
    "modules": (
        _COHORT_RULE,
        _NAME_RULE,
        ColumnRule("difficulty", "difficulty", allowed=(1, 2, 3, 4, 5)),
    ),
    "students": (
        _COHORT_RULE,
        ColumnRule("email", "email", required=True),
        ColumnRule("status", "status", allowed=STATUSES),
    ),
    "lms_events": (
        _STUDENT_RULE,
        ColumnRule("module_id", "module", parent="modules"),
        ColumnRule("event_type", "type", required=True, allowed=EVENT_TYPES),
        ColumnRule("event_ts", "time", required=True),
    ),
    "weekly_features": (_STUDENT_RULE, ColumnRule("week_start", "week", required=True)),
    "predictions": (
        _STUDENT_RULE,
        ColumnRule("dropout_prob", "probability", required=True),
        ColumnRule("risk_label", "label", allowed=RISK_LEVELS),
    ),
    "alerts": (_STUDENT_RULE, ColumnRule("severity", "severity", allowed=SEVERITIES)),
}
# Columns with a unique constraint, excluding the primary key.
UNIQUE_COLUMNS = {"students": ("email",)}


def foreign_keys(table: str) -> list[ColumnRule]:
    """Return the foreign key rules of ``table``."""
    return [rule for rule in RULES[table] if rule.parent]


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def find_orphan_keys(
    df: DataFrame, table: str, parent_tables: TableSource
) -> dict[str, Lookup]:
    """For each foreign key of ``table``, find the values in ``df`` that are missing from the parent table.

    There are far fewer orphan keys than parent rows, so wide rows can usually be checked against them
    without a shuffle, even when the parent table is too large to broadcast.
    """
    rules = foreign_keys(table)
    referenced_keys = _distinct_values(df, [rule.column for rule in rules])

    def build_orphan_lookup(rule: ColumnRule) -> Lookup:
        return Lookup(
            referenced_keys[rule.column].join(
                parent_tables[rule.parent], rule.column, "left_anti"
            ),
            [rule.column],
        )

    lookups = map_concurrently(df.sparkSession, build_orphan_lookup, rules)
    return {rule.column: lookup for rule, lookup in lookups.items()}


def _distinct_values(df: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """Return each column's distinct non-null values in one scan of ``df``. All ``columns`` must share a type."""
    if len(columns) < 2:
        return {column: df.select(column).dropna().distinct() for column in columns}
    values = checkpoint(
        df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .dropna()
        .distinct()
    )
    return {
        column: values.filter(F.col("position") == position).select(
            F.col("value").alias(column)
        )
        for position, column in enumerate(columns)
    }


def with_rejection_reasons(
    df: DataFrame,
    table: str,
    orphan_keys: Mapping[str, Lookup],
    extra_checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of constraint violations that is empty for valid rows.

    ``orphan_keys`` comes from ``find_orphan_keys``; ``extra_checks`` maps additional reasons to failure conditions.
    """
    violations, flagged_df = {}, df
    for rule in RULES[table]:
        if rule.required:
            violations[f"missing_{rule.noun}"] = rule.is_missing()
        if rule.allowed:
            violations[f"bad_{rule.noun}"] = rule.is_out_of_domain()
        if rule.parent:
            flagged_df = orphan_keys[rule.column].flag(
                flagged_df, f"unknown_{rule.noun}"
            )
            violations[f"unknown_{rule.noun}"] = F.col(f"unknown_{rule.noun}")
    reason_exprs = (
        F.when(condition, reason)
        for reason, condition in {**violations, **(extra_checks or {})}.items()
    )
    return flagged_df.select(
        *df.columns, F.concat_ws(",", *reason_exprs).alias("reasons")
    )


def is_valid() -> Column:
    """Return a predicate matching rows for which ``with_rejection_reasons`` found no violations."""
    return F.col("reasons") == ""


class ValidationResult(NamedTuple):
    """Events split by whether they satisfy the event table's constraints."""

    accepted: DataFrame
    refused: DataFrame


def validate_events(events: DataFrame, parent_tables: TableSource) -> ValidationResult:
    """Deduplicate events and split them by validity. Rejected rows include ``reasons`` and ``copies``."""
    checked_df = with_rejection_reasons(
        events, "lms_events", find_orphan_keys(events, "lms_events", parent_tables)
    )
    valid_df = checked_df.filter(is_valid()).drop("reasons").distinct()
    return ValidationResult(
        valid_df, deduplicate_with_counts(checked_df.filter(~is_valid()))
    )
