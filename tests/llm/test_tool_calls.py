"""Tests for tool-call linking. All chat turns and tools are synthetic."""

import json
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.json_schema import parse_canonical_object, find_schema_violations
from ledgerflow.llm.tool_calls import format_conversations
from tests.llm.support import with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, frame, settings, collect_tuples

MESSAGE_SCHEMA = """conv_id bigint, turn bigint, role string, text string, tool_call_id string,
    tool_calls array<struct<id: string, name: string, arguments: string,
    depends_on: array<string>>>"""
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def call(call_id, *depends_on, name="add", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def asks(turn, *calls):
    return turn, "assistant", None, None, list(calls)


def make_tool_response(turn, call_id, text="ok"):
    return turn, "tool", text, call_id


def run_format_conversations(spark, conversations, **options):
    rows = [
        (conv_id, *message)
        for conv_id, turns in conversations.items()
        for message in turns
    ]
    messages_df = with_conflicting_columns(
        frame(spark, rows, MESSAGE_SCHEMA)
    ).repartition(3)
    return format_conversations(messages_df, TOOLS, **options)


def test_orders_calls_by_dependency_and_results_by_call(spark, capsys):
    arguments = ' {"z": [1.50, {"b": null, "a": "\\u00e9"}], "n": 2}'
    calls = (
        call("c", "b", "a"),
        call("b", "a"),
        call("a", arguments=arguments),
        call("d"),
    )
    turns = [
        (0, "user", 'say "hi"\n'),
        asks(1, *calls),
        make_tool_response(2, "c"),
        make_tool_response(3, "a"),
    ]
    turns += [
        make_tool_response(4, "d"),
        (5, "user", "well?"),
        make_tool_response(6, "b"),
        make_tool_response(6, "b"),
    ]
    result = run_format_conversations(spark, {1: turns})
    expected = [
        {"role": "user", "content": 'say "hi"\n'},
        {
            "role": "assistant",
            "tool_calls": [
                {"id": "a", "name": "add", "arguments": json.loads(arguments)},
                {"id": "d", "name": "add", "arguments": {}},
                {"id": "b", "name": "add", "arguments": {}, "depends_on": ["a"]},
                {"id": "c", "name": "add", "arguments": {}, "depends_on": ["a", "b"]},
            ],
        },
        *[
            {"role": "tool", "name": "add", "tool_call_id": call_id, "content": "ok"}
            for call_id in "adbc"
        ],
        {"role": "user", "content": "well?"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert collect_tuples(result) == [(1, None, 7, 4, [], True, canonical_json)]
    result.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "InArrow")
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    def with_responses(*calls):
        return [
            asks(1, *calls),
            *[
                make_tool_response(2, tool_call["id"], str(n))
                for n, tool_call in enumerate(calls)
            ],
        ]

    cases = [
        (with_responses(call("a", name="other")), "unknown_tool"),
        (with_responses(call("a", name=None)), "unknown_tool"),
        (with_responses(call("a", arguments='{"n": 1} x')), "invalid_arguments"),
        (with_responses(call("a", arguments='{"n": "1"}')), "$.n: type"),
        (with_responses(call("a", arguments=None)), ""),
        (with_responses(call("a", "b"), call("b", "a")), "dependency_cycle"),
        (with_responses(call("a", "a")), "dependency_cycle"),
        (with_responses(call("a", "nobody", None)), "unknown_dependency"),
        (
            with_responses(call("a", "b"))
            + [asks(3, call("b")), make_tool_response(4, "b")],
            "later_dependency",
        ),
        (
            with_responses(call("a"))
            + [asks(3, call("b", "a")), make_tool_response(4, "b")],
            "",
        ),
        (with_responses(call("a"), call("a")), "duplicate_id,orphan_result"),
        (with_responses(call(None)), "missing_id,missing_result,orphan_result"),
        ([asks(1, None)], "missing_id,missing_result,unknown_tool"),
        ([asks(1, call("a"))], "missing_result"),
        (with_responses(call("a")) + [make_tool_response(3, "a")], "duplicate_result"),
        ([make_tool_response(0, "a"), asks(1, call("a"))], "result_before_call"),
        ([make_tool_response(1, "a")], "orphan_result"),
    ]
    result = run_format_conversations(
        spark, {n: turns for n, (turns, _) in enumerate(cases)}
    ).sort("conv_id")
    for row, (turns, expected_problems) in zip(result.collect(), cases, strict=True):
        assert (
            ",".join(sorted({error.problem for error in row.problems}))
            == expected_problems
        )
        assert row.valid == (not expected_problems)
        assert row.n_messages == len(json.loads(row.json)) == len(turns)


def test_splits_oversized_conversation_and_preserves_content(spark):
    turns = [
        m
        for n in range(40)
        for m in (asks(n, call(f"c{n}")), make_tool_response(99 - n, f"c{n}"))
    ]
    conversations = {1: turns, 2: [(0, "user", "short")]}
    unsplit_row, short_row = (
        run_format_conversations(spark, conversations).sort("conv_id").collect()
    )
    *parts, last_row = (
        run_format_conversations(spark, conversations, max_bytes=500)
        .sort("conv_id", "part")
        .collect()
    )
    assert len(parts) == len(turns) and last_row == short_row
    assert [m for part in parts for m in json.loads(part.json)] == json.loads(
        unsplit_row.json
    )


def test_salts_skewed_call_id_without_changing_result(spark, capsys):
    turns = [asks(0, call("hot"))] + [
        asks(n, call(f"c{n}", "hot")) for n in range(1, 20)
    ]
    turns += [
        make_tool_response(20 + n, call_id, str(n))
        for n in range(20)
        for call_id in ("hot", None)
    ]
    (unsalted_row,) = run_format_conversations(spark, {1: turns}).collect()
    with settings(spark, LARGE_TABLE_CONF):
        salted_df = run_format_conversations(spark, {1: turns})
        assert salted_df.collect() == [unsalted_row] and unsalted_row.n_messages == len(
            turns
        )
        salted_df.explain()
    assert re.search("ShuffledHashJoin.*_salt", capsys.readouterr().out)


def test_handles_nulls_ties_long_texts_and_empty_input(spark):
    long_text = "x" * 3_000_000
    turns = [
        (None, None, None),
        (1, "user", "a"),
        (1, "user", "b"),
        (0, "user", long_text),
        (2, "", ""),
    ]
    (row,), (reversed_row,) = (
        run_format_conversations(spark, {None: messages}).collect()
        for messages in (turns, turns[::-1])
    )
    contents = [message.get("content") for message in json.loads(row.json)]
    assert row == reversed_row and row.conv_id is None
    assert [contents[0], *sorted(contents[1:3]), *contents[3:]] == [
        long_text,
        "a",
        "b",
        "",
        None,
    ]
    assert run_format_conversations(spark, {}).collect() == []


def test_tool_columns_are_optional(spark):
    chats_df = frame(spark, [(1, 0, "user", "hi")], MESSAGE_SCHEMA).drop(
        "tool_calls", "tool_call_id"
    )
    assert (
        format_conversations(chats_df, {}).first().json
        == '[{"content":"hi","role":"user"}]'
    )


def test_canonicalization_requires_single_well_formed_object(spark):
    invalid_inputs = [
        "[]",
        "1",
        '{"a":1',
        '{"a":1}{}',
        '{"a":1,"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        None,
    ]
    expected = {
        '{"b": 1,\n"B": {"é": true, "a": "\\/"}}': '{"B":{"a":"/","é":true},"b":1}'
    }
    expected |= dict.fromkeys(
        [*invalid_inputs, '{"a":1e999}', '{"a":' + "9" * 400 + "}", '{},"x"']
    )
    equivalent_numbers = [
        "100",
        "1e2",
        "100.00",
        "1.0E+2",
        "100." + "0" * 36,
        "100." + "0" * 50,
    ]
    expected |= {f'\n {{"a": {number}}}': '{"a":100}' for number in equivalent_numbers}
    df = frame(spark, [(text,) for text in expected], "text string")
    canonical_json = F.to_json(parse_canonical_object(F.col("text")))
    assert dict(collect_tuples(df.select("text", canonical_json))) == expected


def test_validates_json_schema_keywords(spark):
    point_schema = {"required": ["x"], "properties": {"x": {"exclusiveMinimum": 0}}}
    schema = {
        "description": "ignored",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "maximum": 5},
            "s": {"type": "string", "maxLength": 2, "pattern": "^a"},
            "e": {"enum": ["x", 1, None, {"k": [True]}]},
            "u": {"anyOf": [{"const": "all"}, {"type": "boolean"}]},
            "p": {"type": "array", "minItems": 1, "items": point_schema},
        },
    }
    expected = {
        '{"n": 2.0, "s": "aé", "e": 1e0, "u": false, "p": [{"x": 1}]}': [],
        '{"n": null, "e": {"k": [true]}, "u": "all"}': [],
        '{"n": 5.5, "s": 7}': ["$.n: type", "$.n: maximum", "$.s: type"],
        '{"n": true, "s": "bbb"}': ["$.n: type", "$.s: maxLength", "$.s: pattern"],
        '{"e": "1", "u": 0, "p": []}': ["$.e: enum", "$.u: anyOf", "$.p: minItems"],
        '{"p": [{}, {"x": 0}, 3]}': [
            "$.p[0].x: required",
            "$.p[1].x: exclusiveMinimum",
        ],
        '{"other": null, "p": {}}': ["$.other: not allowed", "$.p: type"],
    }
    df = frame(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            collect_tuples(
                df.select("text", find_schema_violations(F.parse_json("text"), schema))
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="not supported"):
        find_schema_violations(F.parse_json("text"), {"$ref": "#"})
