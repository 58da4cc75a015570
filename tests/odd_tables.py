"""Small input tables covering edge cases: nulls, ties, duplicates, rounding midpoints and skewed keys.

All people, addresses and payloads are synthetic.
"""

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from studytide.columns import EVENT_TYPES, RISK_LEVELS, SEVERITIES, STATUSES
from studytide.sources.schemas import INPUT_TABLES

STUDENT_IDS = range(1, 71)
UNKNOWN_ID = 999
WEEKS = [date(2024, 9, 16) + timedelta(weeks=n) for n in range(34) if n != 20]
WEEK_START_TIMESTAMPS = [
    datetime(week.year, week.month, week.day, tzinfo=UTC) for week in WEEKS
]
BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(hours=-11),
    timedelta(days=3),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " Ana ",
    'Bo "B"',
    "a,b",
    "back\\",
    '\\"',
    "two\nlines",
    "NULL",
    "露塔",
    "#1",
]
PAYLOADS = [
    None,
    "",
    "[]",
    '{"device": "mobile", "client": {"app": ',
    '{"device": "mobile"} and more',
    '{"device": 7, "client": "web", "latency_ms": "12"}',
    '{"device": "t\\u00e9l\\u00e9", "client": {"app": "web"}, "latency_ms": 1.5e2}',
    '{"device": "télé", "client": {"app": "web", "version": 4}, "latency_ms": -3}',
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _make_boundary_timestamps(midnights: list[datetime]) -> list:
    return [
        None,
        *(midnight + offset for midnight in midnights for offset in BOUNDARY_OFFSETS),
    ]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(key_column: str, ids, **choices) -> list[dict]:
        return [
            {
                key_column: id_,
                **{column: rng.choice(values) for column, values in choices.items()},
            }
            for id_ in ids
        ]

    skewed_student_ids = [1] * 35 + [*STUDENT_IDS[:64], UNKNOWN_ID]
    skewed_cohort_ids = [1] * 12 + [2, 2, 3, 3, 4, 5, UNKNOWN_ID, None]
    flag_values = [True, False, None]
    count_values = [None, -1, 0, 0, 1, 2, 3, 5, 16]
    student_weeks = [
        (s, w)
        for s in [*STUDENT_IDS[:66], UNKNOWN_ID]
        for w in WEEKS
        if rng.random() < (s % 5 + 0.2) / 5
    ]
    weekly_rows = generate_rows(
        "id",
        range(len(student_weeks)),
        **dict.fromkeys(
            ["login_count", "videos_watched", "quiz_attempts", "assignments_on_time"],
            count_values,
        ),
        total_time_min=[None, 0, 0.25, 0.5, 12.5, 99.99, 100.5, 300.01, 4321.45],
        quiz_pass_rate=[None, 0, 0.0001, 0.2, 0.3333, 0.6, 1, 2.5],
        avg_score=[None, 0, 0.01, 55.55, 60, 71.25, 104],
        forum_posts=[2],
        assignments_late=[None] * 4 + [0, 1],
        dropout_risk_score=[None, 0, 0.0001, 0.2, 0.4, 0.4001, 0.65, 0.75, 1],
    )
    events = generate_rows(
        "event_id",
        range(2500),
        student_id=[None, *skewed_student_ids],
        module_id=[None, UNKNOWN_ID, *range(12)],
        event_type=[
            None,
            "",
            "LOGIN",
            "login ",
            "login",
            "login",
            "quiz_attempt",
            *EVENT_TYPES,
        ],
        event_ts=_make_boundary_timestamps(
            [WEEK_START_TIMESTAMPS[-2] + timedelta(weeks=n) for n in range(10)]
        ),
        duration_sec=[None, -45, 0, 1, 3, 90, 2**31 - 1],
        score=[None, None, 0, 0.01, 50.5, 99.99, -5],
        metadata=PAYLOADS,
    )
    semester_choices = {
        "grade": [None, 0, 0.001, 0.003, 12.345, 65, -2],
        "approved": count_values,
        "evaluations": count_values,
    }
    semester_choices["enrolled"] = [None, 0, 3, 32, -2]
    vle_student_ids = [None, 1, 1, 1, *range(1, 15)]
    day_offsets = [
        None,
        "",
        "?",
        "-0.5",
        "-30",
        "6.999",
        "7",
        " 14 ",
        "+21.",
        ".5",
        "1e2",
        "7,5",
        "NaN",
    ]
    return {
        "cohorts": [
            {"cohort_id": 1, "name": "Open", "start_date": WEEKS[0], "capacity": 9},
            {
                "cohort_id": 2,
                "name": "Été",
                "start_date": WEEKS[1],
                "end_date": date(2024, 12, 31),
            },
            {
                "cohort_id": 3,
                "name": "Été",
                "start_date": WEEKS[1],
                "end_date": date(2025, 1, 1),
            },
            {"cohort_id": 4, "name": None, "start_date": WEEKS[2]},
            {"cohort_id": 5, "name": "", "start_date": None},
            {"cohort_id": 0, "name": "Nobody", "start_date": WEEKS[3]},
        ],
        "modules": generate_rows(
            "module_id",
            range(12),
            cohort_id=skewed_cohort_ids,
            name=EDGE_CASE_STRINGS,
            difficulty=[None, 0, 1, 3, 5, 6],
        ),
        "students": generate_rows(
            "student_id",
            STUDENT_IDS,
            cohort_id=skewed_cohort_ids,
            first_name=EDGE_CASE_STRINGS,
            last_name=EDGE_CASE_STRINGS,
            email=[None, "", "A@example.org", "a@example.org"] * 9
            + [f"{n}@example.org" for n in range(200)],
            age=[None, -1, 0, 1, 21, 22, 25, 26, 30, 31, 99, 100],
            gender=[None, "M", "M", "F", "F", "Other", "m", ""],
            has_job=flag_values,
            scholarship=flag_values,
            distance_km=[None, 0, 12.34, 99999.99],
            entry_grade=[None, 0, 11.5, 20],
            enrollment_date=[
                None,
                "",
                "2024-02-29",
                " 2024-09-02 ",
                "2023-02-29",
                "2024-9-2",
                "0000-00-00",
            ],
            status=[
                None,
                "",
                "Dropped_out",
                "enrolled",
                "enrolled",
                "dropped_out",
                "dropped_out",
                *STATUSES,
            ],
            dropout_date=[
                None,
                WEEKS[5],
                WEEKS[15] - timedelta(days=1),
                WEEKS[-1],
                date(2026, 1, 1),
            ],
        ),
        "lms_events": rng.sample(
            events + events[:60] + events[:1] * 400, len(events) + 460
        ),
        "weekly_features": [
            row | {"student_id": student_id, "week_start": week}
            for row, (student_id, week) in zip(
                weekly_rows, rng.sample(student_weeks, len(student_weeks)), strict=True
            )
        ],
        "predictions": generate_rows(
            "prediction_id",
            range(5, 2400, 3),
            student_id=skewed_student_ids,
            model_version=[None, "local", "v1", "V1"],
            predicted_at=_make_boundary_timestamps(WEEK_START_TIMESTAMPS[-5:]),
            dropout_prob=[
                0,
                0.1999,
                0.2,
                0.4999,
                0.5,
                0.625,
                0.635,
                0.75,
                0.8705,
                0.8715,
                1,
            ],
            risk_label=[None, "HIGH", *RISK_LEVELS],
        ),
        "alerts": generate_rows(
            "alert_id",
            range(300),
            student_id=skewed_student_ids,
            severity=[None, "urgent", *SEVERITIES],
            message=[*EDGE_CASE_STRINGS, "long " * 2000],
            triggered_at=_make_boundary_timestamps(WEEK_START_TIMESTAMPS[-1:]),
            resolved_at=[None, WEEK_START_TIMESTAMPS[-1]],
            resolved_by=[None, "tutor"],
        ),
        "degree_records": generate_rows(
            "record_no",
            rng.sample(range(-20, 500), 150),
            gender=[None, 0, 1, 9],
            age_at_enrollment=[None, 17, 70],
            admission_grade=[None, -1, 0, 133.3, 200, 999],
            scholarship_holder=[None, 0, 1, 2],
            daytime_attendance=[None, 0, 1],
            course=[None, -3, 0, 10, 10, 10, 11, 12, 50, 900],
            **{
                f"sem{n}_{name}": values
                for n in (1, 2)
                for name, values in semester_choices.items()
            },
            target=[
                None,
                "",
                "Dropout",
                "Dropout",
                "dropout",
                "Dropout ",
                "Graduate",
                "Enrolled",
            ],
        ),
        "vle_enrolments": generate_rows(
            "row_no",
            rng.sample(range(100), 30),
            id_student=vle_student_ids,
            code_presentation=[None, "", "2013B", "2013b", "2014J", "Z", "É"],
            gender=[None, "M", "F", "f"],
            age_band=[None, "0-35", "35-55", "55<=", "old"],
            num_of_prev_attempts=[None, -9, 0, 2, 7],
            disability=[None, "Y", "N", "y"],
            final_result=[None, "Withdrawn", "Fail", "Pass", "Distinction", "fail"],
        ),
        "vle_activity": generate_rows(
            "id_site",
            range(300),
            id_student=vle_student_ids,
            day_offset=day_offsets,
            sum_click=[None, -7, 0, 10, 20, 30, 900],
        ),
        "vle_assessments": generate_rows(
            "id_assessment", range(20), day_offset=day_offsets
        ),
        "vle_submissions": generate_rows(
            "day_submitted",
            range(120),
            id_assessment=[None, UNKNOWN_ID, *range(20)],
            id_student=vle_student_ids,
            score=[
                None,
                "",
                "absent",
                "61,5",
                "39.99",
                "40",
                " 72",
                "0",
                "0.005",
                "-4",
            ],
        ),
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to an Arrow table using the declared input schema for ``table_name``."""
    columns = {}
    for column, data_type in INPUT_TABLES[table_name].items():
        values = [row.get(column) for row in rows]
        if data_type in _ARROW_TYPES:
            columns[column] = pa.array(values, _ARROW_TYPES[data_type])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[column] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
    return pa.table(columns)


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)
