"""All conversations, tools and tool results in these tests are synthetic."""

import json
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from studytide.llm.json_schema import canonicalize, parse_json_strict, find_violations
from studytide.llm.tool_calls import link_tool_calls
from studytide.session import create_small_df
from tests.llm.texts import sort_rows, collect_sorted_tuples, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "ping": {},
    "book": {
        "type": "object",
        "description": "Book a table.",
        "required": ["guests"],
        "properties": {
            "guests": {"type": "integer", "minimum": 1, "exclusiveMaximum": 9},
            "time": {
                "type": ["string", "null"],
                "pattern": r"^\d\d:\d\d$",
                "maxLength": 5,
            },
            "seat": {"enum": ["inside", 7, True]},
            "note": {
                "anyOf": [
                    {"const": "none"},
                    {"type": "object", "additionalProperties": {"type": "number"}},
                ]
            },
            "dishes": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "object", "required": ["name"]},
            },
        },
        "additionalProperties": False,
    },
}


def make_tool_call(call_id, *depends_on, name="ping", arguments=None) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_assistant_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def make_tool_response(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def link_messages(spark, messages, tools=TOOLS):
    return link_tool_calls(
        with_conflicting_columns(create_small_df(spark, messages, MESSAGES_SCHEMA)),
        tools,
    )


def evaluate(spark, build_expr, texts) -> dict:
    df = create_small_df(spark, list(zip(texts)), "text string")
    return dict(
        df.select("text", build_expr(parse_json_strict(F.col("text")))).collect()
    )


def test_json_is_parsed_strictly_and_canonicalized(spark):
    invalid_json = [
        None,
        "",
        "{",
        '{"a": 1}}',
        '{"a": 1} x',
        "1]",
        "1, 2",
        '1, "b": 2',
        '{"a": 1, "a": 2}',
        "{'a': 1}",
    ]
    expected = dict.fromkeys(invalid_json) | {
        ' {"b": [1.0, 1e2, 0.50], "a": {"z": null, "y": "\\u00e9\\n"}}': '{"a":{"y":"é\\n","z":null},"b":[1,100,0.5]}',
        "null": "null",
    }
    assert (
        evaluate(spark, lambda value: F.to_json(canonicalize(value)), expected)
        == expected
    )


def test_validates_every_schema_keyword(spark):
    expected = {
        '{"guests": 2.0, "time": null, "seat": 7.0, "note": {"tip": 1}, "dishes": [{"name": null}]}': [],
        "[]": ["$: type"],
        '{"pets": 1}': ["$.guests: required", "$.pets: additionalProperties"],
        '{"guests": "2"}': ["$.guests: type"],
        '{"guests": null}': ["$.guests: type"],
        '{"guests": 0.5}': ["$.guests: type", "$.guests: minimum"],
        '{"guests": 9, "time": "at 8:00"}': [
            "$.guests: exclusiveMaximum",
            "$.time: maxLength",
            "$.time: pattern",
        ],
        '{"guests": 1, "seat": "7", "note": {"tip": "no"}}': [
            "$.seat: enum",
            "$.note: anyOf",
        ],
        '{"guests": 1, "note": "none", "dishes": []}': ["$.dishes: minItems"],
        '{"guests": 1, "dishes": [{"name": "a"}, {}, 3]}': [
            "$.dishes[1].name: required",
            "$.dishes[2]: type",
        ],
    }
    assert (
        evaluate(spark, lambda value: find_violations(value, TOOLS["book"]), expected)
        == expected
    )


def test_validates_refs_and_composed_schemas(spark):
    point_schema = {
        "type": "array",
        "prefixItems": [{"maximum": 90}, {"maximum": 180}],
        "items": False,
    }
    schema = {
        "$defs": {
            "geo/point": point_schema,
            "stop": {"$ref": "#/$defs/geo~1point", "minItems": 2},
        },
        "properties": {
            "start": {"$ref": "#/$defs/stop"},
            "fare": {"multipleOf": 0.01, "not": {"const": 0}},
            "seats": {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
            "tags": {"uniqueItems": True, "contains": {"type": "string"}},
            "$ref": {"const": {"$ref": "plain data"}},
            "mode": True,
        },
        "patternProperties": {"^x_": {"type": "boolean"}},
        "additionalProperties": False,
        "propertyNames": {"maxLength": 5},
        "dependentRequired": {"seats": ["mode"]},
        "if": {"required": ["mode"], "properties": {"mode": {"const": "taxi"}}},
        "then": {"required": ["fare"]},
        "else": {"allOf": [{"minProperties": 1}, {"maxProperties": 2}]},
    }
    expected = {
        '{"mode": "taxi", "start": [1, 99], "fare": 19.99, "seats": 1, "tags": ["1", 1], "x_a": true}': [],
        '{"$ref": {"$ref": "plain data"}, "fare": "free"}': [],
        '"no object"': [],
        "{}": ["$: minProperties"],
        '{"x_a": true, "x_b": true, "x_c": true}': ["$: maxProperties"],
        '{"start": [91, 181, null]}': [
            "$.start[0]: maximum",
            "$.start[1]: maximum",
            "$.start[2]: not",
        ],
        '{"start": [1]}': ["$.start: minItems"],
        '{"fare": 0.075}': ["$.fare: multipleOf"],
        '{"fare": 0.0}': ["$.fare: not"],
        '{"mode": "bus", "seats": 3}': ["$.seats: oneOf"],
        '{"seats": 1.5}': ["$.mode: dependentRequired", "$.seats: oneOf"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]}': [
            "$.tags: uniqueItems",
            "$.tags: contains",
        ],
        '{"x_long": 1, "y": 1}': [
            "$.x_long: type",
            "$.y: additionalProperties",
            "$.x_long: propertyNames",
        ],
        '{"mode": "taxi"}': ["$.fare: required"],
    }
    assert (
        evaluate(spark, lambda value: find_violations(value, schema), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"items": {"unevaluatedProperties": False}}, "unevaluatedProperties"),
        ({"properties": {"child": {"$ref": "#"}}}, "recursive"),
        ({"$ref": "#/$defs/absent"}, "points to nothing"),
        ({"$ref": "other.json#/a"}, "points to nothing"),
        ({"items": [{}]}, "object or a boolean"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        find_violations(F.col("value"), schema)


def test_equivalent_tool_calls_have_same_canonical_json(spark):
    messages = [
        make_assistant_message(
            1,
            0,
            make_tool_call("a", name="book", arguments={"time": "19:30", "guests": 2}),
        ),
        make_assistant_message(
            2,
            0,
            {
                "id": "a",
                "function": {
                    "name": "book",
                    "arguments": '{"guests": 2.0,  "time": "19:30"}',
                },
            },
        ),
        *(make_tool_response(conv_id, 1, "a", "booked") for conv_id in (1, 2)),
    ]
    canonical_json = '{"arguments":{"guests":2,"time":"19:30"},"depends_on":[],"id":"a","name":"book","result":"booked"}'
    assert collect_sorted_tuples(link_messages(spark, messages)) == [
        (n, 0, "a", "book", 0, 1, 0, True, [], canonical_json) for n in (1, 2)
    ]


def test_reports_each_validation_error(spark):
    messages = [
        *(
            make_assistant_message(1, 0, make_tool_call("a")),
            make_assistant_message(1, 0, make_tool_call("a")),
            make_tool_response(1, 1, "a", "x" * 2_000_000),
        ),
        *(
            make_assistant_message(2, 0, make_tool_call("a")),
            make_tool_response(3, 1, "a"),
        ),
        *(
            make_assistant_message(4, 0, make_tool_call("a")),
            make_tool_response(4, 1, "a"),
            make_tool_response(4, 2, "a"),
        ),
        *(
            make_assistant_message(5, 0, make_tool_call("a"), make_tool_call("a")),
            make_tool_response(5, 1, "a"),
        ),
        *(
            make_assistant_message(6, 5, make_tool_call("a", name="pong")),
            make_tool_response(6, 1, "a"),
        ),
        *(
            make_assistant_message(7, 0, make_tool_call("a", "ghost", arguments="{")),
            make_tool_response(7, 1, "a"),
        ),
        *(
            make_assistant_message(8, 0, make_tool_call(None, name=None)),
            make_tool_response(8, 1, None),
        ),
        *(
            (9, 0, "assistant", None, "[oops", None),
            (9, 1, "user", "hello", None, None),
        ),
        *(
            make_assistant_message(10, 0, make_tool_call("a", name="book")),
            make_tool_response(10, 1, "a", ""),
            make_assistant_message(10, 2),
        ),
        *(
            make_assistant_message(None, None, make_tool_call("a")),
            make_tool_response(None, None, "a", None),
            (None,) * 6,
        ),
    ]
    assert collect_sorted_tuples(
        link_messages(spark, messages).select("conv_id", "position", "problems")
    ) == sort_rows(
        [
            (1, 0, []),
            *((2, 0, ["no_result"]), (3, 0, ["no_call"])),
            *((4, 0, []), (4, 1, ["surplus_result"])),
            *((5, 0, ["duplicate_id"]), (5, 1, ["duplicate_id"])),
            (6, 0, ["unknown_tool", "result_before_call"]),
            (7, 0, ["malformed_arguments", "unknown_dependency"]),
            *((8, 0, ["missing_id", "unknown_tool", "no_result"]), (8, 1, ["no_call"])),
            (9, 0, ["malformed_call"]),
            (10, 0, ["$.guests: required"]),
            (None, 0, []),
        ]
    )


def test_calls_are_topologically_sorted(spark, many_partitions):
    rng = random.Random(0)
    dependencies = {
        (1, n): rng.sample(range(n), min(n, rng.randrange(3))) for n in range(60)
    }
    dependencies |= {(2, n): [n - 1][:n] for n in range(300)}
    turns = {node: rng.randrange(40) for node in dependencies}
    messages = [
        make_assistant_message(
            conv_id,
            turns[conv_id, n],
            make_tool_call(str(n), *map(str, dependencies[conv_id, n])),
        )
        for conv_id, n in dependencies
    ]
    messages += [
        make_assistant_message(
            3,
            0,
            make_tool_call("a", "c"),
            make_tool_call("b", "a"),
            make_tool_call("c", "b"),
            make_tool_call("d", "c"),
        ),
        make_assistant_message(3, 9, make_tool_call("e")),
    ]

    @cache
    def get_ready_turn_and_depth(conv_id: int, n: int) -> tuple[int, int]:
        """Return the earliest turn at which a call can run and its depth in the dependency graph."""
        upstream = [
            get_ready_turn_and_depth(conv_id, dependency)
            for dependency in dependencies[conv_id, n]
        ]
        return max(
            [turns[conv_id, n], *(ready_turn for ready_turn, _ in upstream)]
        ), max((d + 1 for _, d in upstream), default=0)

    rows = link_messages(spark, messages).orderBy("conv_id", "position").collect()
    assert [row.position for row in rows] == [*range(60), *range(300), *range(5)]
    sort_keys = [
        (
            row.conv_id,
            *get_ready_turn_and_depth(row.conv_id, int(row.call_id)),
            row.call_turn,
        )
        for row in rows[:-5]
    ]
    assert sort_keys == sorted(sort_keys) and [row.depth for row in rows[:-5]] == [
        key[2] for key in sort_keys
    ]
    assert [(row.call_id, row.depth) for row in rows[-5:]] == [
        ("e", 0),
        *((call_id, None) for call_id in "abcd"),
    ]
    assert [row for row in rows if "cyclic_dependency" in row.problems] == rows[-4:]


def test_handles_empty_input_and_no_tool_definitions(spark):
    assert link_messages(spark, []).collect() == []
    assert link_messages(
        spark, [make_assistant_message(1, 0, make_tool_call("a"))], {}
    ).first().problems == ["unknown_tool", "no_result"]
