"""Tests for tool call formatting and validation. All chat turns and tools are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, parse_json

from assayer.llm.json_schema import conforms
from assayer.llm.tool_calls import CALLS_TYPE, format_chats
from assayer.session import create_local_dataframe
from tests.llm.corpus import collect_sorted_rows

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}


def make_tool_call(call_id, depends_on=None, name="add", arguments='{"a": 1}'):
    return call_id, name, arguments, depends_on


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {call_id}", None, call_id


def format_and_collect(spark, rows):
    conflicting_columns = {
        name: lit("x")
        for name in ("json", "step", "call", "calls", "message", "problems")
    }
    chats_df = format_chats(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
            conflicting_columns
        ),
        TOOLS,
    )
    return collect_sorted_rows(chats_df, "conv_id", "turn", "step", "json", "problems")


def to_canonical_json(**fields):
    return json.dumps(fields, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_formats_calls_and_results_as_canonical_json_in_dependency_order(spark):
    nested_json = '{ "z": [ {"y": null, "x": "é\\n"} ], "a": 2.50 }'
    rows = [
        (1, 0, "user", 'say "hi"', None, None),
        make_assistant_message(
            1,
            1,
            make_tool_call("d", ["b", "c"]),
            make_tool_call("c", ["a"]),
            make_tool_call("b", ["a"]),
            make_tool_call("a", [], "add", nested_json),
        ),
        *(
            make_tool_response(1, turn, call_id)
            for turn, call_id in zip((2, 3, 4, 9), "dbac")
        ),
        (1, 5, "assistant", "done", [], None),
    ]
    arguments = {"a": json.loads(nested_json)}
    calls = [
        {"id": n, "name": "add", "arguments": arguments.get(n, {"a": 1})}
        for n in "acbd"
    ]
    results = [
        to_canonical_json(
            role="tool", content=f"result {n}", tool_call_id=n, name="add"
        )
        for n in "acbd"
    ]
    assert format_and_collect(spark, rows) == [
        (1, 0, 0, to_canonical_json(role="user", content='say "hi"'), []),
        (
            1,
            1,
            0,
            to_canonical_json(role="assistant", content="", tool_calls=calls),
            [],
        ),
        *((1, 1, step, result, []) for step, result in enumerate(results, start=1)),
        (1, 5, 0, to_canonical_json(role="assistant", content="done"), []),
    ]


def test_reports_validation_errors_without_dropping_messages(spark):
    rows = [
        *(
            make_assistant_message(1, 0, make_tool_call("a", name="other")),
            make_tool_response(1, 1, "a"),
        ),
        *(
            make_assistant_message(2, 0, make_tool_call("a", arguments='{"a":')),
            make_tool_response(2, 1, "a"),
        ),
        *(
            make_assistant_message(3, 0, make_tool_call("a", arguments='{"a": "1"}')),
            make_tool_response(3, 1, "a"),
        ),
        *(
            make_assistant_message(4, 0, make_tool_call("a")),
            make_tool_response(4, 1, "a"),
            make_assistant_message(4, 2, make_tool_call("a")),
            make_tool_response(4, 3, "a"),
        ),
        *(
            make_assistant_message(
                5, 0, make_tool_call("a", ["b"]), make_tool_call("b", ["a"])
            ),
            make_tool_response(5, 1, "a"),
            make_tool_response(5, 2, "b"),
        ),
        *(
            make_assistant_message(6, 0, make_tool_call("a", ["b"])),
            make_assistant_message(6, 1, make_tool_call("b", ["a"])),
        ),
        *(
            make_tool_response(7, 0, "a"),
            make_tool_response(7, 1, None),
            make_assistant_message(7, 2, make_tool_call(None, None, None, None), None),
        ),
    ]
    actual = format_and_collect(spark, rows)
    assert len(actual) == len(rows)
    assert {
        (conv_id, turn): problems
        for conv_id, turn, _, _, problems in actual
        if problems
    } == {
        (1, 0): ["unknown_tool"],
        (2, 0): ["malformed_arguments"],
        (3, 0): ["invalid_arguments"],
        (4, 2): ["duplicate_id"],
        (4, 3): ["duplicate_result"],
        (5, 0): ["cyclic_dependency"],
        (6, 0): ["unanswered", "unknown_dependency"],
        (6, 1): ["unanswered"],
        (7, 0): ["orphan_result"],
        (7, 1): ["orphan_result"],
        (7, 2): ["malformed_arguments", "missing_id", "unanswered", "unknown_tool"],
    }
    assert json.loads(actual[2][3])["tool_calls"][0]["arguments"] == '{"a":'


def test_handles_nulls_long_texts_and_duplicate_rows(spark):
    long_text = "word " * 400_000
    rows = [(1, None, None, None, None, None), (None, 0, "user", "lost", None, None)]
    rows += [
        (1, 7, "user", long_text, None, None),
        *[
            make_assistant_message(1, 0, make_tool_call("a")),
            make_tool_response(1, 1, "a"),
        ]
        * 50,
    ]
    actual = format_and_collect(spark, rows)
    assert actual[0] == (1, -1, 0, to_canonical_json(role="unknown", content=""), [])
    assert actual[-1] == (
        1,
        7,
        0,
        to_canonical_json(role="user", content=long_text),
        [],
    )
    assert [(*row[:3], row[4]) for row in actual[1:-1]] == [(1, 0, 0, [])] * 50 + [
        (1, 0, 1, [])
    ] * 50


def test_empty_input_returns_no_rows(spark):
    assert format_and_collect(spark, []) == []


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"type": "integer", "minimum": 1, "exclusiveMaximum": 3},
            [1, 2.0],
            [0, 3, 1.5, "2", True, None],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            ["aé", None],
            ["abc", "b", 1],
        ),
        (
            {"enum": [1, "x", None, {"b": 1, "a": 2}]},
            [1.0, "x", None, {"a": 2, "b": 1}],
            ["1", True, []],
        ),
        (
            {"items": {"type": "boolean"}, "minItems": 1},
            [[True], "no array"],
            [[], [1], [None]],
        ),
        ({"anyOf": [{"const": "a"}, {"type": "array"}]}, ["a", []], ["b", {}]),
        (
            {
                "properties": {"p": {"type": "object", "required": ["q"]}},
                "additionalProperties": False,
            },
            [{}, {"p": {"q": None}}],
            [{"p": {}}, {"p": None}, {"P": {"q": 1}}],
        ),
    ],
)
def test_json_schema_validation(spark, schema, valid, invalid):
    df = create_local_dataframe(
        spark, [(json.dumps(value),) for value in valid + invalid], "json string"
    )
    results = df.select(conforms(parse_json("json"), schema)).collect()
    assert [is_valid for (is_valid,) in results] == [True] * len(valid) + [False] * len(
        invalid
    )


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        conforms(col("value"), {"oneOf": []})
