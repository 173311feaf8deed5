"""Linked vectors and tool calls on small made-up rows."""

from __future__ import annotations

import json

import numpy as np

from tablework.llm.tool_calls import link_tool_calls
from tablework.llm.vectors import linked_vectors


def test_vectors_match_all_pairs(spark):
    some = np.random.default_rng(3)
    rows = some.normal(size=(900, 16))
    rows[300:600] = rows[7] + some.normal(size=(300, 16)) * 0.25
    rows[600] = rows[601] = rows[5] * 3
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] * 16), (1004, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id bigint, embedding array<double>")
    got = linked_vectors(table).toPandas().set_index("vec_id").sort_index()
    found = got.n_links.values[:900]
    assert (found <= linked.sum(axis=1) - 1).all() and found.sum() >= 0.99 * (linked.sum() - 900)
    assert got.loc[1000:1004].n_links.tolist() == [0] * 5 and got.loc[1000:1004].kept.all()
    assert got.loc[[5, 600, 601]].component_id.tolist() == [5, 5, 5]
    assert linked_vectors(table.limit(0)).count() == 0


def test_tool_calls(spark):
    # made-up calls: a chain, a circle, an unknown predecessor, and faulty arguments
    calls = spark.createDataFrame([
        (1, "a", 1, "find", '{"q": "x", "deep": {"b": 1, "a": [1, null]}}', None), (1, "b", 2, "find", '{"n": 2}', "a"),
        (1, "c", 3, "find", '{"q": 5, "n": 1.5}', "b"), (1, "c", 3, "find", '{"q": 5, "n": 1.5}', "b"),
        (2, "x", 1, "find", "[1]", "y"), (2, "y", 2, "lost", "{}", "x"), (2, "z", 3, "find", "no json", "gone"),
        (None, "a", 1, "find", "{}", None), (3, "a", 1, None, None, None),
    ], "conv_id int, call_id string, turn int, tool string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", 'said "so"'), (1, "a", "zz"), (2, "a", "other")], "conv_id int, call_id string, content string")
    schemas = spark.createDataFrame(
        [("find", "q", "string", True), ("find", "n", "integer", False), ("find", "deep", "object", None)],
        "tool string, field string, type string, required boolean",
    )
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert len(got) == 7
    assert {k: r.step for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "x"): None, (2, "y"): None, (2, "z"): None, (3, "a"): 0,
    }
    assert {k: r.faults for k, r in got.items()} == {
        (1, "a"): [], (1, "b"): ["missing q"], (1, "c"): ["type n", "type q"], (2, "x"): ["not an object"],
        (2, "y"): ["unknown tool"], (2, "z"): ["not an object"], (3, "a"): ["not an object"],
    }
    turn = {"arguments": {"deep": {"a": [1, None], "b": 1}, "q": "x"}, "call_id": "a", "result": 'said "so"', "tool": "find"}
    assert got[1, "a"].json == json.dumps(turn, separators=(",", ":"))


def test_calls_that_share_an_identifier_all_stay(spark):
    # made-up calls: one repeated exactly, one reusing its identifier
    calls = spark.createDataFrame(
        [(1, "a", 1, "f", "{}", None), (1, "a", 1, "f", "{}", None), (1, "a", 5, "f", "{}", None), (1, "b", 6, "f", "{}", "a")],
        "conv_id int, call_id string, turn int, tool string, arguments string, after string",
    )
    results = spark.createDataFrame([(1, "a", "done")], "conv_id int, call_id string, content string")
    schemas = spark.createDataFrame([("f", "q", "string", False)], "tool string, field string, type string, required boolean")
    got = [(r.call_id, r.turn, r.step, r.result, r.faults) for r in link_tool_calls(calls, results, schemas).orderBy("turn").collect()]
    assert got == [("a", 1, 0, "done", []), ("a", 5, None, None, ["repeated identifier"]), ("b", 6, 1, None, [])]
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0
