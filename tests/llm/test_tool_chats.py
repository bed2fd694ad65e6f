"""Chats with tool calls against a plain Python reading of the same rows."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from tessera.llm import queries, tool_calls

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def faults(schema: dict, value, place: str = "") -> set[str]:
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    found = set()

    def at(name):
        return f"{place}.{name}" if place else name

    if kinds and not any(isinstance(value, KINDS[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        found.add(f"mistyped {place}")
    if "enum" in schema and value not in schema["enum"]:
        found.add(f"not allowed {place}")
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.add(f"out of range {place}")
    if isinstance(value, dict):
        found |= {f"missing {at(n)}" for n in schema.get("required", []) if n not in value}
        for name, inner in value.items():
            if "properties" in schema and name not in schema["properties"]:
                found.add(f"unknown {at(name)}")
            elif "properties" in schema:
                found |= faults(schema["properties"][name], inner, at(name))
    if isinstance(value, list) and "items" in schema:
        for inner in value:
            found |= faults(schema["items"], inner, f"{place}[]")
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_call_is_judged_and_answered_as_in_the_chat(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    want, answers, texts = Counter(), Counter(), 0
    for chat in spark.read.parquet(f"{base}/tool_chats.parquet").collect():
        offered = {t.name: json.loads(t.parameters) for t in chat.tools or []}
        answered = Counter(m.call_id for m in chat.messages if m.role == "tool" and m.call_id is not None)
        made = {c.call_id for m in chat.messages for c in m.tool_calls or []}
        answers.update((chat.chat_id, m.call_id) for m in chat.messages if m.role == "tool" and m.call_id in made)
        texts += sum(m.role != "tool" and (m.content is not None or not m.tool_calls) for m in chat.messages)
        for turn, m in enumerate(chat.messages):
            for call in m.tool_calls or []:
                try:
                    given = json.loads(call.arguments)
                except ValueError:
                    given = None
                wrong = (["unknown tool"] if call.name not in offered else ["arguments are no JSON object"] if not isinstance(given, dict)
                         else sorted(faults(offered[call.name], given)))
                want[chat.chat_id, turn, str(call.call_id), tuple(wrong + ([] if answered[call.call_id] else ["no result"]))] += 1
    rows = queries.tool_call_messages(spark, base).collect()
    assert Counter((r.chat_id, r.turn, r.call_id, tuple(r.errors)) for r in rows if '"tool_calls"' in r.message and r.step % 2) == want
    assert Counter((r.chat_id, int(r.call_id)) for r in rows if r.step and r.step % 2 == 0) == answers
    assert sum(r.step == 0 for r in rows) == texts
    assert want and all(json.dumps(json.loads(r.message), sort_keys=True) for r in rows)


def test_a_long_chain_over_many_turns_is_ordered_at_once(spark, monkeypatch):
    """The calls are made up: each needs the one of the turn before, one needs a later one."""
    rows = [("c", n, f"k{n}", "f", "{}", [f"k{n - 1}"]) for n in range(300)] + [("c", 5, "eager", "f", "{}", ["k9"])]
    calls = spark.createDataFrame(rows, "conv_id string, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(c, i, "1") for c, _, i, *_ in rows], "conv_id string, call_id string, content string")
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    tools = spark.createDataFrame([("f", "no schema")], "name string, parameters string")
    written = []
    monkeypatch.setattr(tool_calls, "pinned", lambda df: written.append(1) or df.checkpoint())
    got = tool_calls.format_messages(turns, calls, results, tools).where("step = 1").collect()
    assert len(written) < 12
    assert {r.call_id: r.errors for r in got} == {f"k{n}": [] for n in range(300)} | {"eager": ["needs a later turn"]}


def test_calls_without_needs_are_judged_without_being_put_in_order(spark, monkeypatch):
    """The calls are made up for this test: one is fine, one is mistyped inside a list, one repeats an identifier."""
    rows = [("c", 0, "a", "f", '{"ids": [1, 2]}'), ("c", 0, "b", "f", '{"ids": [1, "2"]}'), ("c", 0, "b", "g", "{}")]
    calls = spark.createDataFrame(rows, "conv_id string, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([("c", "a", "1"), ("c", "b", "2"), ("c", "b", "3")], "conv_id string, call_id string, content string")
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    schema = '{"type": "object", "properties": {"ids": {"type": "array", "items": {"type": ["integer", "null"]}}}}'
    tools = spark.createDataFrame([("f", schema), ("g", None)], "name string, parameters string")
    monkeypatch.setattr(tool_calls, "call_levels", None)
    got = tool_calls.format_messages(turns, calls, results, tools).collect()
    assert sorted((r.step, r.call_id, tuple(r.errors)) for r in got) == [
        (1, "a", ()), (1, "b", ("mistyped ids[]",)), (1, "b", ("repeated identifier",)), (2, "a", ()), (2, "b", ("mistyped ids[]",)), (2, "b", ("mistyped ids[]",))]
    assert sorted(json.loads(r.message)["content"] for r in got if r.step == 2) == ["1", "2", "3"]
