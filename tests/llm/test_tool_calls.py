from __future__ import annotations

import json
import random

import pytest

from tessera.llm.tool_calls import call_steps, canonical_json, link_tool_calls, pair_calls, schema_problem

CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, uses array<string>, step string"
RESULTS = "conv_id bigint, turn bigint, call_id string, content string, problem int"
TOOL = {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer", "minimum": 1}, "tags": {"type": "array", "items": {"enum": ["a", "b"]}}}, "additionalProperties": False}


def link(spark, calls, results):
    tools = spark.createDataFrame([("f", json.dumps(TOOL))], "name string, parameters string")
    rows = link_tool_calls(
        spark.createDataFrame([(*c, "x") for c in calls], CALLS), spark.createDataFrame([(*r, 0) for r in results], RESULTS), tools
    )
    return rows.collect()


def test_order_problems_and_canonical_form(spark):
    # made-up calls: c needs b, b needs a; p and q need each other
    calls = [
        (1, 5, "c", "f", '{"n": 3.0, "tags": ["b"]}', ["b", "a", "nowhere"]),
        (1, 7, "b", "f", '{"tags":[],"n":2}', ["a"]),
        (1, 9, "a", "f", '{"n": 0}', []),
        (1, 1, "p", "f", '{"n": 1}', ["q"]), (1, 2, "q", "f", '{"n": 1}', ["p"]),
        (2, 1, "a", "g", "{}", None), (2, 2, "b", "f", "{n}", None), (2, 3, "c", "f", '{"n": 1}', None), (2, 4, "d", "f", None, None),
        (3, 1, "a", "f", '{"n": 1}', []), (3, 1, "a", "f", '{"n": 1}', []), (3, 4, "a", "f", '{"n": 9}', []),
        (None, 1, "a", "f", "{}", None), (4, 1, None, "f", "{}", None), (5, 1, "a", None, None, None),
    ]
    results = [(1, 8, i, f"result {i}") for i in "abcpq"] + [(2, 9, "a", "x"), (2, 9, "b", None), (2, 9, "d", ""), (3, 2, "a", "first"), (3, 3, "a", "second"), (3, 1, "z", "stray")]
    rows = link(spark, calls, results)
    again = sorted((r["turn"], json.loads(r["message"])["result"], r["problem"]) for r in rows if (r["conv_id"], r["call_id"]) == (3, "a"))
    assert again == [(1, "first", "identifier is reused"), (3, "second", "no call; identifier is reused"), (4, None, "no result; identifier is reused")]
    got = {(r["conv_id"], r["call_id"]): r for r in rows if (r["conv_id"], r["call_id"]) != (3, "a")}
    assert len(got) == len(rows) - 3
    assert {k: r["step"] for k, r in got.items() if k[0] == 1} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "p"): None, (1, "q"): None}
    assert got[1, "c"]["message"] == '{"arguments":{"n":3,"tags":["b"]},"id":"c","name":"f","result":"result c"}'
    assert {k: r["problem"] for k, r in got.items()} == {
        (1, "a"): "arguments.n is out of range", (1, "b"): None, (1, "c"): None, (1, "p"): "circular use", (1, "q"): "circular use",
        (2, "a"): "unknown tool", (2, "b"): "arguments are not JSON", (2, "c"): "no result", (2, "d"): "arguments.n is missing",
        (3, "z"): "no call", (5, "a"): "no call",
    }


def test_identifiers_that_start_again_each_turn(spark):
    # made-up calls: every turn has a call 0, and a call 1 that uses it
    calls = [(1, t, str(i), "f", f'{{"n": {t + i}}}', ["0"] if i else []) for t in (1, 3, 5) for i in (0, 1)]
    results = [(1, t + 1, str(i), f"result {t + i}") for t in (1, 3, 5) for i in (0, 1) if t + i != 3]
    # two calls at once, with two results
    calls += [(2, 1, "a", "f", '{"n": 1}', None), (2, 1, "a", "f", '{"n": 2}', None)]
    results += [(2, 2, "a", "result 1"), (2, 2, "a", "result 2")]
    rows = link(spark, calls + calls, results + results)
    got = sorted((r["conv_id"], r["turn"], r["call_id"], r["step"], json.loads(r["message"])["arguments"]["n"], json.loads(r["message"])["result"]) for r in rows)
    assert got == [(1, t, str(i), i, t + i, None if t + i == 3 else f"result {t + i}") for t in (1, 3, 5) for i in (0, 1)] + [
        (2, 1, "a", 0, 1, "result 1"), (2, 1, "a", 0, 2, "result 2")
    ]
    assert all(r["problem"].endswith("identifier is reused") for r in rows)


def test_steps_of_long_chains_and_joints_equal_a_walk(spark):
    rng = random.Random(3)
    uses = {i: [] if i == 0 else [i - 1] for i in range(150)}  # one long chain
    for i in range(150, 260):  # then calls that use up to three earlier ones
        uses[i] = rng.sample(range(i), rng.randint(0, 3))
    uses |= {300: [301], 301: [302], 302: [300], 303: [302], 304: [303, 5]}  # a circle, and calls after it
    steps: dict = {}
    for i in range(260):
        steps[i] = max((steps[u] + 1 for u in uses[i]), default=0)
    rows = [(c, str(i), [str(u) for u in used]) for c in (1, 2) for i, used in uses.items()]
    got = call_steps(spark.createDataFrame(rows, "conv_id bigint, call_id string, uses array<string>")).collect()
    assert {(r["conv_id"], int(r["call_id"])): r["step"] for r in got} == {(c, i): s for c in (1, 2) for i, s in steps.items()}
    assert len(got) == 520


def test_arguments_that_no_double_or_stack_can_hold(spark):
    # made-up arguments, valid and not
    texts = {
        "long": f'{{"n": {"9" * 401}}}', "deep": "[" * 5000 + "]" * 5000, "nan": '{"n": NaN}', "huge": '{"n": 1e999}', "digits": f'{{"n": {"9" * 5000}}}',
        "minus": '{"n": -Infinity}', "good": '{"n": 1e3}',
    }
    rows = link(spark, [(1, 1, i, "f", text, None) for i, text in texts.items()], [(1, 2, i, "done") for i in texts])
    assert {r["call_id"]: r["problem"] for r in rows} == {
        "long": None, "deep": "arguments are nested too deeply", "nan": "arguments are not JSON", "minus": "arguments are not JSON",
        "huge": "arguments hold a number that is too large", "digits": "arguments are not JSON", "good": None,
    }
    messages = {r["call_id"]: json.loads(r["message"], parse_constant=pytest.fail)["arguments"] for r in rows}
    assert messages == {**texts, "long": {"n": int("9" * 401)}, "good": {"n": 1000}}


def test_calls_and_results_meet_in_a_hash_join(spark):
    calls = spark.createDataFrame([(1, 1, "a", "f", "{}", None, "x")], CALLS)
    pairs = pair_calls(calls, spark.createDataFrame([(1, 2, "a", "done", 0)], RESULTS))
    assert "ShuffledHashJoin" in pairs._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    assert link(spark, [], []) == []


def test_schema_keywords():
    assert schema_problem({"n": 1, "x": 2}, TOOL) == "arguments.x is unknown"
    assert schema_problem({"n": True}, TOOL) == "arguments.n is not integer"
    assert schema_problem({"n": 1, "tags": ["a", "c"]}, TOOL) == "arguments.tags[1] is not one of the allowed values"
    assert schema_problem([], TOOL) == "arguments is not object"
    assert canonical_json({"b": [1.0, 1.5, "ü"], "a": {"d": None, "c": True}}) == '{"a":{"c":true,"d":null},"b":[1,1.5,"ü"]}'
