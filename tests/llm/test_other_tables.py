"""Operators on embeddings, URLs and chats; all rows are made up for the tests."""

import json

import numpy as np
import pytest

from wayfarer.llm import embedding_links as links
from wayfarer.llm.components import connected_components
from wayfarer.llm.embedding_links import embedding_links
from wayfarer.llm.tool_calls import check_schema, link_tool_calls, violations
from wayfarer.llm.url_rules import Rule, judge_urls
from wayfarer.operators.all_pairs import beside_all, parts_for


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 64))
    vectors = [c + rng.normal(size=64) * s for c in centres for s in (0, 0, 0.05, 0.2, 0.3, 0.33)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, float("inf")]]
    rows += [(1000 + i, v) for i, v in enumerate(bad)] + [(2000, [1.0, 2.0]), (2001, [2.0, 4.0])]
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([min([group[i], *group[close[i]]]) for i in range(len(unit))])
    assert [got[i].n_links for i in range(len(unit))] == close.sum(1).tolist()
    assert [got[i].component_id for i in range(len(unit))] == group.tolist()
    assert all((got[1000 + i].n_links, got[1000 + i].kept) == (0, True) for i in range(len(bad)))
    assert (got[2001].component_id, got[2001].kept, got[2000].n_links) == (2000, False, 1)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (7, None)], "a long, b long")
    assert dict(connected_components(links).collect()) == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_url_rules(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "long-host-name-of-many-letters.example.com", "/a/very/long/path/that/fills/more/than/one/word/")]
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"), "http://net/": ("net", "/", "net/", "block"), "http://planet/": ("planet", "/", None, "allow"),
        "https://m.example.net/en/1?q#f": ("m.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://x.com/a.net/": ("x.com", "/a.net/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"), "a.net/": ("", "", None, "allow"),
        "http://x.long-host-name-of-many-letters.example.com/a/very/long/path/that/fills/more/than/one/word/1": (
            "x.long-host-name-of-many-letters.example.com", "/a/very/long/path/that/fills/more/than/one/word/1", rules[2].name, "block"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_tool_calls_are_linked_in_order(spark):
    tools = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    call = [{"id": "c1", "name": "add", "arguments": {"b": 1, "a": "x"}}, {"id": "c2", "name": "add", "arguments": {"a": 2}}]
    messages = spark.createDataFrame([
        (1, 0, "user", "hi", None, None), (1, 2, "assistant", None, json.dumps(call), None), (1, 1, "tool", "early", None, "c2"),
        (1, 3, "tool", "r1", None, "c1"), (1, 4, "tool", "lost", None, "c9"), (None, None, None, None, None, None),
    ], "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    rows = sorted((r for r in link_tool_calls(messages, tools).collect() if r.conv_id == 1), key=lambda r: r.position)
    assert [(r.kind, r.call_id) for r in rows] == [("message", None), ("call", "c1"), ("result", "c1"), ("call", "c2"), ("result", "c2"), ("result", "c9")]
    assert rows[1].problems == ["arguments.b: unknown"] or sorted(rows[1].problems) == ["arguments.a: not of type integer", "arguments.b: unknown"]
    assert rows[3].json == '{"role":"assistant","tool_call":{"arguments":{"a":2},"id":"c2","name":"add"}}'
    assert rows[5].problems == ["no call"] and [r.position for r in rows] == list(range(6))


def test_schemas_may_allow_several_types():
    schema = {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}}
    assert violations({"n": None}, schema) == violations({"n": 3}, schema) == []
    assert violations({"n": "x"}, schema) == ["arguments.n: not of type integer or null"]


def test_unreadable_calls_stay_in_the_transcript(spark):
    messages = spark.createDataFrame([
        (1, 0, "assistant", None, "[{broken", None), (1, 1, "assistant", None, "[]", None), (1, 2, "assistant", "hi", "", None),
        (1, 3, "assistant", None, '[{"id":"c","name":"f","arguments":"{\\"a\\":NaN}"}]', None),
        (1, 4, "assistant", None, '[{"id":"d","name":"f","arguments":"{\\"a\\":\\"\\\\ud800\\"}"}]', None),
    ], "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string")
    rows = link_tool_calls(messages, {"f": {}}).orderBy("position").collect()
    assert [r.turn for r in rows] == [0, 1, 2, 3, 4]
    assert json.loads(rows[0].json)["tool_calls"] == "[{broken" and rows[0].problems == ["tool calls: not readable"]
    assert rows[1].problems == rows[2].problems == [] and rows[3].problems == ["no result", "arguments: not JSON"]
    assert json.loads(rows[4].json)["tool_call"]["arguments"] == {"a": "\ud800"}


def test_schemas_with_limits_and_alternatives():
    schema = {"anyOf": [{"type": "string"}, {"type": "number", "minimum": 1, "maximum": 3}]}
    assert violations("x", schema) == violations(3, schema) == []
    assert violations(0, schema) == violations(4, schema) == ["arguments: fits no alternative"]
    assert violations(4, schema["anyOf"][1]) == ["arguments: above 3"]
    for unknown in ({"pattern": "a"}, {"properties": {"a": {"type": "text"}}}):
        with pytest.raises(ValueError):
            check_schema(unknown)


def test_embeddings_in_several_tiles_with_short_ids(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE", 16)
    angles = np.linspace(0, 3, 90)
    frame = spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)], "vec_id int, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_links(frame).collect()}
    close = np.cos(np.subtract.outer(angles, angles)) >= 0.95
    assert [got[i] for i in range(90)] == (close.sum(1) - 1).tolist()


def test_tables_are_sent_once_per_part_whatever_their_size(spark):
    assert parts_for(600_000, links.TILE) == parts_for(100_000, links.TILE) == 24
    rows = spark.range(100)
    sent = beside_all(rows, rows.id % 4, rows, 4).groupBy("part", "reading").count().collect()
    assert sorted((r.part, r.reading, r["count"]) for r in sent) == [(p, b, 100 if b else 25) for p in range(4) for b in (False, True)]
