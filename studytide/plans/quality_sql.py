"""DuckDB reference queries for the ``quality`` plans."""

from studytide.plans.common_sql import VALID_STATUSES, VALID_EVENT_TYPES

_REQUIRED_COLUMNS = {
    "cohorts": ("name", "start_date"),
    "modules": ("name",),
    "students": ("email",),
    "lms_events": ("student_id", "event_type", "event_ts"),
    "weekly_features": ("student_id", "week_start"),
    "predictions": ("student_id", "dropout_prob"),
    "alerts": ("student_id",),
}
_ALLOWED_VALUES = {
    ("modules", "difficulty"): "(1, 2, 3, 4, 5)",
    ("students", "status"): VALID_STATUSES,
    ("lms_events", "event_type"): VALID_EVENT_TYPES,
    ("predictions", "risk_label"): "('low', 'medium', 'high', 'critical')",
    ("alerts", "severity"): "('info', 'warning', 'critical')",
}
_CHECKS = [
    (table, column, "not_null", "IS NULL")
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
]
_CHECKS += [
    (table, column, "domain", f"NOT IN {values}")
    for (table, column), values in _ALLOWED_VALUES.items()
]
_FOREIGN_KEYS = [
    ("modules", "cohort_id", "cohorts"),
    ("students", "cohort_id", "cohorts"),
    ("lms_events", "module_id", "modules"),
    ("lms_events", "student_id", "students"),
    ("weekly_features", "student_id", "students"),
    ("predictions", "student_id", "students"),
    ("alerts", "student_id", "students"),
]

COLUMN_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) AS rows_checked, count(*) FILTER ({column} {violation_predicate}) AS violations FROM {table}"""
    for table, column, rule, violation_predicate in _CHECKS
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}.{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS copies,
        min(student_id) AS first_student_id, max(student_id) AS last_student_id
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in [("students", "email"), ("lms_events", "event_id")]
)

ORPHAN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS child_column, '{parent}' AS parent_table,
        count(*) AS child_rows, count(*) - count(c.{key}) AS null_rows,
        count(c.{key}) - count(p.{key}) AS orphan_rows,
        count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS missing_keys
    FROM {child} c LEFT JOIN {parent} p ON c.{key} = p.{key}"""
    for child, key, parent in _FOREIGN_KEYS
)

REJECTED_EVENTS = f"""
SELECT event_id, e.student_id, e.module_id, event_type, event_ts,
    concat_ws(',',
        if(e.student_id IS NULL, 'missing_student', NULL),
        if(e.student_id IS NOT NULL AND s.student_id IS NULL, 'unknown_student', NULL),
        if(e.module_id IS NOT NULL AND m.module_id IS NULL, 'unknown_module', NULL),
        if(event_type IS NULL, 'missing_type', NULL),
        if(event_type NOT IN {VALID_EVENT_TYPES}, 'bad_type', NULL),
        if(event_ts IS NULL, 'missing_time', NULL)) AS reasons,
    count(*) AS copies
FROM lms_events e
LEFT JOIN students s ON e.student_id = s.student_id
LEFT JOIN modules m ON e.module_id = m.module_id
WHERE reasons <> '' GROUP BY ALL"""
