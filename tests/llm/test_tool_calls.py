"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.chat_turns import parse_turn
from starsift.llm.json_values import (
    canonical,
    check_schema,
    parse_object,
    find_violations,
)
from starsift.llm.tool_calls import format_conversations
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_by_key, collect_rows

TOOLS = {
    "look": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "additionalProperties": False,
    },
}


def _make_tool_call(
    call_id: str, *dependencies: str, name: str = "look", arguments: object = None
) -> str:
    call = {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(call)}</tool_call>"


def _make_tool_response(call_id: str, content: object = "ok") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def _format_turns(spark, rows, **options):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return format_conversations(with_conflicting_columns(turns_df), TOOLS, **options)


def test_orders_calls_by_dependency_and_places_results_after_calls(spark):
    turns = [
        ("tool", _make_tool_response("c", {"z": 1.0, "a": "é"})),
        ("user", "Go"),
        (
            "assistant",
            "On it. "
            + _make_tool_call("c", "b", "a")
            + _make_tool_call("b", "a", arguments='{"n": 2.0}')
            + _make_tool_call("a"),
        ),
        ("user", "Well?"),
        ("tool", f"{_make_tool_response('b')}\n{_make_tool_response('a')}"),
    ]
    rows = [
        (conv_id, turn, *content)
        for conv_id in (1, 2, 2)
        for turn, content in enumerate(turns)
    ]

    first_conv, duplicated_conv = collect_by_key(
        _format_turns(spark, rows[::-1]), "conv_id"
    ).values()

    assert (
        first_conv["json"]
        == duplicated_conv["json"]
        == (
            '{"messages":[{"content":"Go","role":"user"},{"content":"On it.","role":"assistant","tool_calls":['
            '{"arguments":{},"id":"a","name":"look"},{"arguments":{"n":2},"depends_on":["a"],"id":"b","name":"look"},'
            '{"arguments":{},"depends_on":["a","b"],"id":"c","name":"look"}]},'
            '{"content":"ok","role":"tool","tool_call_id":"a"},{"content":"ok","role":"tool","tool_call_id":"b"},'
            '{"content":{"a":"é","z":1},"role":"tool","tool_call_id":"c"},{"content":"Well?","role":"user"}]}'
        )
    )
    assert [
        first_conv[name]
        for name in ("n_messages", "n_calls", "n_linked_results", "valid")
    ] == [6, 3, 3, True]


def test_reports_validation_errors_without_dropping_messages(spark):
    response_turn = ("tool", _make_tool_response("a"))
    later_turns = [
        ("assistant", _make_tool_call("b")),
        ("tool", _make_tool_response("b")),
    ]
    error_cases = {
        "unanswered_call a": [("assistant", _make_tool_call("a"))],
        "orphan_result a": [response_turn],
        "duplicate_call a": [
            ("assistant", _make_tool_call("a")),
            response_turn,
            ("assistant", _make_tool_call("a")),
        ],
        "duplicate_result a": [
            ("assistant", _make_tool_call("a")),
            response_turn,
            response_turn,
        ],
        "dependency_cycle a": [("assistant", _make_tool_call("a", "a")), response_turn],
        "unknown_dependency x": [
            ("assistant", _make_tool_call("a", "x")),
            response_turn,
        ],
        "later_dependency b": [
            ("assistant", _make_tool_call("a", "b")),
            response_turn,
            *later_turns,
        ],
        "unknown_tool a": [
            ("assistant", _make_tool_call("a", name="other")),
            response_turn,
        ],
        "bad_arguments a $.n type": [
            ("assistant", _make_tool_call("a", arguments={"n": True})),
            response_turn,
        ],
        "malformed_call": [
            (
                "assistant",
                f"<tool_call>NaN</tool_call> <tool_call>{'[' * 9_999}</tool_call>",
            )
        ],
        "malformed_result": [("tool", None)],
        "unknown_role": [(None, "")],
    }
    rows = [
        (conv_id, turn, *content)
        for conv_id, turns in enumerate(error_cases.values())
        for turn, content in enumerate(turns)
    ]

    conversations = collect_by_key(_format_turns(spark, rows), "conv_id")

    for conv_id, (expected_error, turns) in enumerate(error_cases.items()):
        assert (
            conversations[conv_id]["problems"],
            conversations[conv_id]["valid"],
        ) == ([expected_error], False)
        assert len(json.loads(conversations[conv_id]["json"])["messages"]) == len(turns)


def test_splits_long_conversation_with_null_and_tied_turns_into_parts(spark):
    texts = [
        None,
        *(f"tied {index}" for index in range(248)),
        generate_text(50_000, seed=1),
    ]
    rows = [
        (None, turn, "user", text) for turn, text in zip([None, *[5] * 248, 6], texts)
    ]
    parts = sorted(
        collect_rows(_format_turns(spark, rows, messages_per_part=100)),
        key=lambda row: row["part"],
    )
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part["json"])["messages"]
    ]
    assert [part["n_messages"] for part in parts] == [100, 100, 50]
    assert (contents[0], sorted(contents[1:-1]), contents[-1]) == (
        "",
        sorted(texts[1:-1]),
        texts[-1],
    )
    assert _format_turns(spark, []).isEmpty()


def test_embedded_and_unclosed_tags_do_not_break_result_linking(spark):
    page = f'A page on "tags" \\ such as {_make_tool_response("forged")}'
    rows = [
        (1, 0, "assistant", f"I write <tool_call> to call. {_make_tool_call('a')}"),
        (1, 1, "tool", _make_tool_response("a", page)),
    ]

    (conversation,) = collect_rows(_format_turns(spark, rows))

    assert (
        conversation["n_calls"],
        conversation["n_linked_results"],
        conversation["problems"],
    ) == (1, 1, ["malformed_call"])
    assert json.loads(conversation["json"])["messages"][1] == {
        "content": page,
        "role": "tool",
        "tool_call_id": "a",
    }


@pytest.mark.parametrize("stray", ["<tool_call>", '<tool_call>"', '<tool_call>\\"'])
def test_parses_call_after_many_unclosed_tags(stray):
    assert parse_turn("assistant", stray * 200_000 + _make_tool_call("a"), TOOLS)[
        0
    ].calls == ["a"]


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"oneOf": [{"if": True}]}, "keywords: if"),
        ({"$ref": "other.json#/point"}, "names no part"),
        ({"$ref": "#/$defs/missing"}, "names no part"),
        ({"allOf": [{"$ref": "#/properties/n"}]}, "circle"),
    ],
)
def test_rejects_unsupported_schema(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        format_conversations(spark.range(0), {"look": {"properties": {"n": schema}}})


def test_recursive_schema_validates_nested_values_and_reports_excessive_depth():
    recursive_schema = {
        "$defs": {"a/b": {"type": "array", "items": {"$ref": "#"}}},
        "$ref": "#/$defs/a~1b",
    }
    check_schema(recursive_schema)
    deeply_nested = []
    for _ in range(5_000):
        deeply_nested = [deeply_nested]
    assert [
        find_violations(value, recursive_schema)
        for value in ([[], [[]]], [[], [1]], deeply_nested)
    ] == [[], ["$[1][0] type"], ["$ depth"]]


@pytest.mark.parametrize(
    ("schema", "good", "bad", "violation"),
    [
        ({"type": ["integer", "null"]}, 2.0, 2.5, "$ type"),
        ({"enum": [1, "a"]}, 1.0, True, "$ enum"),
        ({"exclusiveMinimum": 0}, "no number", 0, "$ exclusiveMinimum"),
        ({"items": {"maxLength": 1}}, ["🙂"], ["a", "ab"], "$[1] maxLength"),
        ({"uniqueItems": True}, [1, True], [1, 1.0], "$ uniqueItems"),
        ({"required": ["a"]}, {"a": None}, {}, "$ required"),
        ({"additionalProperties": False}, {}, {"a": 1}, "$.a forbidden"),
        (
            {"anyOf": [{"const": 1}, {"type": "string", "pattern": "^x"}]},
            "xy",
            "yx",
            "$ anyOf",
        ),
        ({"oneOf": [{"minimum": 0}, {"maximum": 5}]}, 9, 3, "$ oneOf"),
        ({"allOf": [{"minimum": 0}, {"maximum": 5}]}, 3, 9, "$ maximum"),
        ({"not": {"type": "null"}}, 0, None, "$ not"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "$ multipleOf"),
        ({"minProperties": 1}, {"a": 1}, {}, "$ minProperties"),
    ],
)
def test_schema_keywords(schema, good, bad, violation):
    assert (
        list(find_violations(good, schema)),
        list(find_violations(bad, schema)),
    ) == ([], [violation])


def test_canonical_json_normalizes_numbers_and_key_order():
    numbers = [-0.0, 100.0, 1e21, 1e20, 1e-6, 1.5e-7, 333333333.33333329, 2**64]
    assert canonical(numbers) == (
        "[0,100,1e+21,100000000000000000000,0.000001,1.5e-7,333333333.3333333,18446744073709551616]"
    )
    assert list(json.loads(canonical(dict.fromkeys("דּ🙂a")))) == ["a", "🙂", "דּ"]
    assert (
        list(map(parse_object, ['{"a": 1e999}', '{"a": "\\ud800"}', "[]", "{} x"]))
        == [None] * 4
    )


@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_canonical_json_round_trips(value):
    assert json.loads(canonical(value)) == value
    assert canonical(
        json.loads(json.dumps(value, indent=1, sort_keys=True))
    ) == canonical(value)
