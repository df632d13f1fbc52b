"""Tool-call linking.  The conversations below are made up for the tests."""

from __future__ import annotations

import json
import random

from pondreport.llm import tool_calls

CALLS = "conv_id long, call_id string, turn long, name string, arguments string"
RESULTS = "conv_id long, call_id string, turn long, content string"
SCHEMA = json.dumps({"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "additionalProperties": False})


def test_linking(spark):
    calls = [
        (1, "a", 1, "find", '{"q": "é", "n": 2.0}'),
        (1, "b", 2, "find", '{"n": "x", "q": {"$ref": "a"}, "z": 1}'),
        (1, "c", 3, "find", '{"q": [{"$ref": "b"}, {"$ref": "a"}]}'),
        (1, "c", 9, "find", "{}"),
        (1, "d", 4, "find", '{"q": {"$ref": "nowhere"}}'),
        (1, "e", 5, "other", "not json"),
        (2, "a", 1, "find", '{"q": {"$ref": "b"}}'),
        (2, "b", 2, "find", '{"q": {"$ref": "a"}}'),
        (None, None, None, None, None),
    ]
    results = [(1, "a", 2, '{"b": 1, "a": [1.50]}'), (1, "a", 3, "later"), (1, "b", 3, "text"), (1, "c", 4, None), (1, "x", 7, "?"), (2, "a", 5, "1"), (2, "b", 5, "1")]
    out = tool_calls.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame([("find", SCHEMA), ("find", SCHEMA)], "name string, schema string"))
    found = out.collect()
    again = {(r.conv_id, r.call_id, r.turn): r for r in found if (r.conv_id, r.call_id, r.turn) in {(1, "a", 3), (1, "c", 9)}}
    assert {k: (r.step, r.status) for k, r in again.items()} == {(1, "a", 3): (None, "orphan"), (1, "c", 9): (0, "unanswered")}
    rows = {(r.conv_id, r.call_id): r for r in found if r not in again.values()}
    assert len(found) == len(rows) + 2
    assert {k: (r.step, r.status) for k, r in rows.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "linked"), (1, "c"): (2, "linked"), (1, "d"): (None, "dangling"), (1, "e"): (0, "unanswered"),
        (1, "x"): (None, "orphan"), (2, "a"): (None, "cyclic"), (2, "b"): (None, "cyclic"), (None, None): (0, "unanswered"),
    }
    assert rows[1, "a"].json == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":{"a":[1.5],"b":1}}'
    assert rows[1, "a"].errors == [] and rows[1, "c"].repeats == 1
    assert rows[1, "b"].errors == ["$.n: not of type integer", "$.z: unknown"]
    assert rows[1, "c"].errors == ["$.q: not of type string"]
    assert rows[1, "e"].errors == ["$: not JSON", "no schema for this tool"]


def test_identifiers_used_again_and_missing(spark):
    text = lambda q: json.dumps({"q": q})
    calls = [(1, "call_0", t, "find", text(f"ask {t}")) for t in (1, 3, 5)]
    calls += [(1, "call_0", 7, "find", text({"$ref": "call_0"})), (1, "call_1", 7, "find", text({"$ref": "call_0"}))]
    calls += [(1, None, 8, "find", text("x")), (1, None, 8, "find", text("x")), (1, None, 9, "find", text({"$ref": "call_1"}))]
    calls += [(2, "b", 1, "find", text("p")), (2, "b", 2, "find", text("q")), (3, "late", 5, "find", text("r"))]
    # The call at turn 3 has no result.
    results = [(1, "call_0", t, f"told {t}") for t in (2, 6, 8)] + [(1, None, 9, "lost"), (1, None, 9, "lost"), (2, "b", 3, "P"), (2, "b", 4, "Q"), (3, "late", 1, "R")]
    out = tool_calls.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame([("find", SCHEMA)], "name string, schema string"))
    told = [(r.conv_id, r.call_id or "", r.turn, r.step, r.status, r.repeats, json.loads(r.json)["result"]) for r in out.collect()]
    assert sorted(told, key=str) == sorted([
        (1, "call_0", 1, 0, "linked", 3, "told 2"), (1, "call_0", 3, 0, "unanswered", 3, None), (1, "call_0", 5, 0, "linked", 3, "told 6"),
        (1, "call_0", 7, 1, "linked", 3, "told 8"), (1, "call_1", 7, 2, "unanswered", 0, None),
        (1, "", 8, 0, "unanswered", 0, None), (1, "", 8, 0, "unanswered", 0, None), (1, "", 9, 3, "unanswered", 0, None),
        (1, "", 9, None, "orphan", 0, "lost"), (1, "", 9, None, "orphan", 0, "lost"),
        (2, "b", 1, 0, "linked", 1, "P"), (2, "b", 2, 0, "linked", 1, "Q"), (3, "late", 5, 0, "linked", 0, "R"),
    ], key=str)


def test_steps_equal_a_plain_ordering(spark):
    """Random references of made-up calls: forward, backward, repeated, missing and cyclic, in blocks
    of few calls and in one block; among them a chain of 1,000 calls."""
    rng = random.Random(4)
    refers = {(1, f"c{i}"): [f"c{i - 1}"] if i else [] for i in range(1000)}
    for conv in (2, 3, None):
        near = lambda i: f"c{i - rng.randint(1, 9)}" if rng.random() < 0.95 else f"c{rng.randint(0, 130)}"
        refers |= {(conv, f"c{i}"): [near(i) for _ in range(rng.choice([0, 1, 1, 2]))] if i > 8 else [] for i in range(120)}
    steps = {}
    for _ in refers:
        ready = {k: 1 + max((steps[k[0], n] for n in needs), default=-1) for k, needs in refers.items() if k not in steps and all((k[0], n) in steps for n in needs)}
        if not ready:
            break
        steps |= ready
    rows = [(i, conv, name, int(name[1:]), needs) for i, ((conv, name), needs) in enumerate(refers.items())]
    calls = spark.createDataFrame(rows, "row long, conv_id long, call_id string, turn long, needs array<string>")
    ids = {(conv, name): i for i, conv, name, *_ in rows}
    links = [(ids[conv, name], ids.get((conv, n))) for (conv, name), needs in refers.items() for n in set(needs)]
    expected = {ids[k]: step for k, step in steps.items()}
    assert len(refers) > len(steps) > 1100
    for block in (150, 20_000):
        assert {r.row: r.step for r in tool_calls._steps(calls, spark.createDataFrame(links, "row long, needed long"), block).collect()} == expected


def test_nothing(spark):
    calls, results = spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS)
    assert tool_calls.link_tool_calls(calls, results, spark.createDataFrame([], "name string, schema string")).count() == 0


def test_odd_arguments_give_rows_with_valid_json(spark):
    schema = json.dumps({"properties": {"q": {"type": "string"}, "no": False, "any": True, "one": {"enum": [1]}, "odd": {"type": 7, "enum": 3, "required": 1, "properties": []}}})
    texts = {
        "half": '{"q": "\\ud83d"}',
        "deep": '{"q": ' + "[" * 5000 + "]" * 5000 + "}",
        "long": '{"q": ' + "9" * 401 + "}",
        "nan": '{"q": NaN}',
        "infinite": '{"q": 1e999}',
        "never": '{"no": 1, "any": [2], "odd": {"a": 1}}',
        "true": '{"one": true}',
        "whole": '{"one": 1.0, "q": "[[{\\""}',
    }
    calls = spark.createDataFrame([(1, k, i, "find", t) for i, (k, t) in enumerate(texts.items())], CALLS)
    found = tool_calls.link_tool_calls(calls, spark.createDataFrame([], RESULTS), spark.createDataFrame([("find", schema)], "name string, schema string")).collect()
    strict = lambda name: (_ for _ in ()).throw(ValueError(name))
    written = {r.call_id: json.loads(r.json, parse_constant=strict)["arguments"] for r in found}
    assert written["half"] == {"q": "\ufffd"} and written["whole"] == {"one": 1, "q": '[[{"'}
    assert all(written[k] == texts[k] for k in ("deep", "long", "nan", "infinite"))
    assert {r.call_id: r.errors for r in found} == dict.fromkeys(("deep", "long", "nan", "infinite"), ["$: not JSON"]) | {
        "half": [], "whole": [], "never": ["$.no: not allowed"], "true": ["$.one: not an allowed value"],
    }
