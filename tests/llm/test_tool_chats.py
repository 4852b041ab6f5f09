"""Tool calls are linked, ordered, checked and written; the chats here are made up for the tests."""

import json
from collections import Counter

import pytest

from leadmill.llm import tool_chats

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": "array", "items": {"type": "string"}}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"


def lines(spark, messages, calls, results):
    df = tool_chats.chat_lines(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, level int"),
                               spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"), SCHEMAS)
    return df.collect()


def test_calls_are_linked_and_ordered(spark):
    ok = '{ "a": 1 }'
    calls = [(1, 2, "c", "add", ok, ["a", "b"]), (1, 2, "b", "add", ok, ["a"]), (1, 2, "a", "add", '{"b":["é"],"a":2}', None), (2, 1, "a", "add", ok, [])]
    rows = lines(spark, [(1, 1, "user", "hi", 0), (1, 1, "user", "hi", 0), (1, 3, "assistant", None, 0)], calls, [(1, "a", "r1"), (1, "b", "r2"), (1, "c", "r3"), (2, "a", None)])
    assert all(r.problem is None for r in rows)
    chat = [json.loads(r.message) for r in sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.turn, r.level, r.call_id or "", r.part))]
    assert [m.get("tool_call_id") or (m["tool_calls"][0]["id"] if "tool_calls" in m else m["content"]) for m in chat] == [
        "hi", "hi", "a", "a", "b", "b", "c", "c", ""]
    assert '{"role":"assistant","tool_calls":[{"arguments":{"a":2,"b":["é"]},"id":"a","name":"add"}]}' in {r.message for r in rows}


def test_problems(spark):
    ok = '{"a":1}'
    calls = [(1, 1, "x", "add", ok, ["y"]), (1, 1, "y", "add", ok, ["x"]), (1, 1, "z", "add", ok, ["gone"]), (1, 1, "u", "sub", ok, []), (1, 1, "j", "add", "{", []),
             (1, 1, "s", "add", '{"a":-1}', []), (1, 1, "n", "add", ok, []), (1, 1, None, "add", ok, []), (None, 1, "q", "add", ok, []), (1, 1, "n", "add", ok, [])]
    rows = lines(spark, [], calls, [(1, "j", "r"), (1, "lost", "r"), (1, None, "r")])
    assert all(r.message is None for r in rows)
    assert Counter(r.problem for r in rows) == {"needs can't be met": 3, "unknown tool": 1, "arguments are not JSON": 1, "arguments.a is out of range": 1,
                                                "no result": 1, "no identifier": 3, "no call": 1, "its call has a problem": 1}


def test_empty_tables(spark):
    assert lines(spark, [], [], []) == []


@pytest.mark.parametrize("value, found", [({"a": 1}, None), ({}, "x.a is missing"), ({"a": True}, "x.a is not of type integer"), ({"a": 1, "c": 1}, "x.c is unknown"),
                                          ({"a": 1, "b": ["s", 1]}, "x.b[1] is not of type string"), ([], "x is not of type object")])
def test_schema_faults(value, found):
    assert tool_chats.fault(value, SCHEMAS["add"], "x") == found
