"""Tests comparing column expressions with plain Python reference results."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from studytide.functions import dates, numeric, risk, text
from studytide.functions.engagement import engagement_band, engagement_score
from studytide.functions.sql import register_functions
from studytide.operators.usage import extract_payload_fields
from studytide.session import create_small_df


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_small_df(spark, rows, schema).select(expression).toArrow()[0].to_pylist()
    )


def test_ratio_rounding_matches_exact_arithmetic(spark):
    pairs = [(n, d) for n in range(-40, 300, 7) for d in (1, 3, 8, 40, 200, 1600)]
    exact = [Fraction(100 * n, d) for n, d in pairs]
    expected_half_even = [round(value) / 100 for value in exact]
    expected_half_away = [
        int(value + Fraction(1 if value > 0 else -1, 2)) / 100 for value in exact
    ]
    assert expected_half_even != expected_half_away
    for half_away, expected in (
        (False, expected_half_even),
        (True, expected_half_away),
    ):
        ratio_expr = numeric.round_ratio("n", "d", 2, half_away=half_away)
        double_expr = numeric.round_double(
            numeric.safe_divide("n", "d"), 2, half_away=half_away
        )
        assert evaluate_expression(
            spark, "n int, d int", [*pairs, (1, 0)], ratio_expr
        ) == [*expected, None]
        assert evaluate_expression(
            spark, "n int, d int", [*pairs, (1, 0)], double_expr
        ) == [*expected, None]


def test_clip_preserves_null(spark):
    assert evaluate_expression(
        spark, "x int", [-5, 3, 50, None], numeric.clip("x", 0, 10)
    ) == [0, 3, 10, None]


def test_weeks_start_on_monday_in_utc(spark):
    mondays = [
        datetime(*day, tzinfo=UTC)
        for day in [(1969, 12, 22), (1970, 1, 5), (2024, 12, 30)]
    ]
    timestamps = [
        monday + timedelta(microseconds=offset)
        for monday in mondays
        for offset in (-1, 0, 1, 10**11)
    ]
    expected = [
        timestamp.date() - timedelta(timestamp.weekday()) for timestamp in timestamps
    ]
    assert evaluate_expression(
        spark, "t timestamp", [*timestamps, None], dates.utc_monday("t")
    ) == [*expected, None]


def test_week_label_supports_calendar_and_iso_year(spark):
    days = [date(2024, 12, 30), date(2025, 1, 6)]
    assert evaluate_expression(spark, "d date", days, dates.week_label("d")) == [
        "2024-W01",
        "2025-W02",
    ]
    assert evaluate_expression(
        spark, "d date", days, dates.week_label("d", iso_year=True)
    ) == ["2025-W01", "2025-W02"]


def test_parse_date_returns_null_for_invalid_dates(spark):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024",
        "2024-1-2",
        "0000-01-01",
        "2024-01-02x",
        "2024-01-02\n",
        "today",
    ]
    parsed = evaluate_expression(
        spark, "s string", [" 2024-02-29 ", *invalid], dates.parse_date("s")
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_parse_instant_defaults_to_utc(spark):
    equivalent = [
        "2025-03-01",
        "2025-03-01 00:00",
        " 2025-03-01T00:00:00.0 ",
        "2025-03-01T02:00:00+02:00",
    ]
    invalid = [None, "", "2025", "now", "2025-02-30 10:00:00", "12:00:00Z"]
    parsed = evaluate_expression(
        spark, "s string", equivalent + invalid, dates.parse_instant("s")
    )
    assert parsed == [datetime(2025, 3, 1, tzinfo=UTC)] * len(equivalent) + [
        None
    ] * len(invalid)


def test_parse_number_accepts_only_plain_decimals(spark):
    cases = {
        " -1.5 ": -1.5,
        "+7.": 7.0,
        ".25": 0.25,
        "1e3": None,
        "NaN": None,
        "5d": None,
        "6,5": None,
        ".": None,
    }
    assert evaluate_expression(
        spark, "s string", list(cases), text.parse_number("s")
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("threshold", "cuts"), [(0.5, (0.2, 0.5, 0.75)), (0.1, (0.04, 0.1, 0.55))]
)
def test_boundary_score_maps_to_higher_risk_level(spark, threshold, cuts):
    register_functions(spark)
    scores = [
        round(cutoff + offset, 4) for cutoff in cuts for offset in (-0.0001, 0)
    ] + [None]
    expected = ["low", "medium", "medium", "high", "high", "critical", None]
    assert (
        evaluate_expression(spark, "p double", scores, risk.risk_label("p", threshold))
        == expected
    )
    assert (
        evaluate_expression(
            spark, "p double", scores, F.expr(f"risk_label(p, {threshold})")
        )
        == expected
    )


def test_engagement_score_ranges_from_0_to_100(spark):
    schema = "login_count int, total_time_min double, quiz_pass_rate double"
    rows = [
        (None, None, None),
        (-3, -1.0, 0.0),
        (15, 0.5, 0.0),
        (15, 250.0, 0.0),
        (99, 999.0, 2.0),
    ]
    assert evaluate_expression(spark, schema, rows, engagement_score()) == [
        0.0,
        0.0,
        30.0,
        55.0,
        100.0,
    ]
    assert evaluate_expression(
        spark, schema, rows, engagement_band(engagement_score())
    ) == ["red", "red", "orange", "yellow", "green"]


def test_sql_functions_match_column_functions(spark, odd):
    register_functions(spark)
    sql_expr = F.expr("engagement_score(login_count, total_time_min, quiz_pass_rate)")
    assert (
        odd["weekly_features"]
        .filter(~sql_expr.eqNullSafe(engagement_score()))
        .isEmpty()
    )
    sql_expr = F.expr("utc_monday(event_ts)")
    assert (
        odd["lms_events"]
        .filter(~sql_expr.eqNullSafe(dates.utc_monday("event_ts")))
        .isEmpty()
    )


def parse_payload_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_typed_field(obj, name, *allowed_types):
        value = obj.get(name) if isinstance(obj, dict) else None
        return value if type(value) in allowed_types else None

    try:
        document = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        document = None
    names = get_typed_field(document, "device", str), get_typed_field(
        get_typed_field(document, "client", dict), "app", str
    )
    return *("unknown" if name is None else name for name in names), get_typed_field(
        document, "latency_ms", int, float
    )


def assert_payload_parsing_matches_python(spark, payloads):
    rows = [(event_id, 1, payload) for event_id, payload in enumerate(payloads)]
    fields_df = extract_payload_fields(
        create_small_df(
            spark, rows, "event_id int, student_id int, metadata string"
        ).repartition(1)
    )
    for event_id, _, *actual in fields_df.collect():
        assert tuple(actual) == parse_payload_in_python(payloads[event_id]), payloads[
            event_id
        ]


def test_malformed_payloads_are_not_partially_parsed(spark):
    # These payloads are synthetic, and most are deliberately malformed.
    valid = '{"device": "a\\"b\\\\", "x": [1, {"device": "no"}], "client": {"app": "w"}, "latency_ms": 1.5}'
    rng = random.Random(0)
    mutated = [
        valid[:i] + rng.choice(["", *'"{}[],:\\ 0']) + valid[i + 1 :]
        for i in [*range(len(valid))] * 4
    ]
    edge_cases = [
        None,
        f"  {valid}\n",
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
        f'{valid},{{"seal":1}}]',
        "{'device': 'x'}",
        '{"device": "x", "latency_ms": NaN}',
        '{"device": "x", "latency_ms": 01}',
        '{"device": "tab\there"}',
        '{"device": "x", "other": "bad \\q escape"}',
        '{"device": "x",}',
        '{"device": "cut \\u00", "client": {"app": "w"}, "latency_ms": 15}',
        '{"device": "x", "client": {\f"app": "w"}, "latency_ms": 15}',
        '{"device": "first", "device": "last", "client": {"app": "a", "app": "b"}}',
        '{"device": "first", "device": null, "client": {"app": "a"}, "client": {}}',
        '{"d\\u0065vice": "", "client": "{\\"app\\": \\"in text\\"}", "latency_ms": true}',
        '{"device": ["x"], "client": [{"app": "x"}], "latency_ms": "5"}',
        '{"Device": "x", "pad": "' + "long \\n" * 5000 + '", "latency_ms": -0.25E1}',
    ]
    assert_payload_parsing_matches_python(
        spark, [valid[:i] for i in range(len(valid) + 1)] + mutated + edge_cases
    )


_KEYS = strategies.sampled_from(
    ["device", "client", "app", "latency_ms", "_device", "seal"]
)
_VALUES = strategies.recursive(
    strategies.none()
    | strategies.booleans()
    | strategies.integers(-99, 99)
    | strategies.text(max_size=5),
    lambda children: strategies.lists(children, max_size=2)
    | strategies.dictionaries(_KEYS, children),
    max_leaves=4,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(strategies.dictionaries(_KEYS, _VALUES), min_size=10, max_size=20),
    strategies.booleans(),
)
def test_well_formed_payloads_are_parsed(spark, documents, ensure_ascii):
    assert_payload_parsing_matches_python(
        spark, [json.dumps(doc, ensure_ascii=ensure_ascii) for doc in documents]
    )
