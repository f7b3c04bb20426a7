"""Vector search, URL verdicts and tool calls on small made-up rows."""

from __future__ import annotations

import json

import numpy as np

from runlens.llm import tool_calls, topk_search, url_rules
from runlens.llm.queries import URL_RULES


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 1, (300, 6)).round(2)
    vectors[100:180] = vectors[100]  # one vector many times, so scores tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(350, None, "x"), (400, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (450, [float("nan")] * 6, "x"), (None, [1.0] * 6, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = sorted(map(tuple, topk_search.top_k(frame, k=5, query_every=10).collect()))
    scaled = np.floor(256 * vectors).astype(int)
    want = []
    for query in range(0, 300, 10):
        scores = scaled @ scaled[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert got == want
    assert topk_search.top_k(frame.limit(0)).count() == 0


def test_listed_rules_decide_before_mined_ones(spark):
    urls = [
        ("HTTP://ExAmple.NET/en/x?q", "example.net", "/en/x", "example.net/en/", "allow"),
        ("a://net", "net", "", None, "allow"),
        ("x://b.example.com/de/..#f", "b.example.com", "/de/..", "example.com/de/", "block"),
        ("x://netx/", "netx", "/", None, "allow"),
        ("x://?a://net/", "", "", None, "allow"),
        ("nope", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://spam.example.org/a/9", "spam.example.org", "/a/9", None, "block"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    known = [(100 + i, f"http://{'spam' if i % 2 else 'good'}.example.org/a/{i}", "x") for i in range(80)]
    pages = pages.union(spark.createDataFrame(known, pages.schema))
    labels = spark.createDataFrame([(100 + i, "block" if i % 2 else "allow") for i in range(80)], "page_id long, verdict string")
    judged = {row["page_id"]: row for row in url_rules.judge_urls(pages, labels, URL_RULES).collect()}
    assert [tuple(judged[i])[1:5] for i in range(len(urls))] == [u[1:] for u in urls]
    assert judged[7]["mined_tokens"] is not None
    unlabelled = url_rules.judge_urls(pages, labels.limit(0), URL_RULES)
    assert unlabelled.where("verdict = 'block'").count() == 1


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Calls and results made up for this test.
    schemas = {"f": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}, "additionalProperties": False}}
    calls = [(1, f"c{i}", i, f"c{i - 1}" if i else None, "f", json.dumps({"n": i})) for i in range(20)]
    calls += [(2, "a", 1, "b", "f", '{"n": 1}'), (2, "b", 2, "a", "f", '{"n": 1}'), (2, "c", 3, "b", "f", '{"n": 1}')]
    calls += [(3, "x", 1, None, "f", '{"n": "1"}'), (3, "x", 0, None, "f", '{"m": 1}'), (3, "y", 2, "gone", "g", "{}"), (None, "z", 1, None, "f", "{}")]
    results = [(1, f"c{i}", i, f"r{i}") for i in range(1, 20)] + [(3, "x", 5, None), (3, "lost", 6, "é")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, parent_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        schemas,
    ).collect()
    by_id = {(row["conv_id"], row["call_id"]): row for row in linked}
    assert len(linked) == len(by_id) == 26
    assert [by_id[1, f"c{i}"]["depth"] for i in range(20)] == list(range(20))
    assert by_id[1, "c0"]["status"] == "no_result" and by_id[1, "c7"]["status"] == "ok"
    assert by_id[1, "c7"]["message"] == '{"arguments":{"n":7},"id":"c7","result":"r7","tool":"f"}'
    assert {by_id[2, c]["status"] for c in "abc"} == {"circular"}
    assert by_id[3, "x"]["fault"] == "$.n: missing" and by_id[3, "y"]["fault"] == "unknown tool"
    assert by_id[3, "lost"]["status"] == "no_call"


def test_a_long_url_on_many_labelled_pages_is_mined_quickly(spark):
    long_url = "x://a.example/" + "/".join(f"word{i}" for i in range(40))
    urls = [long_url] * 40 + [f"x://b{i % 7}.example/page" for i in range(160)] + ["x://new.example/word7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, "block" if i < 40 else "allow") for i in range(200)], "page_id long, verdict string")
    found = {row["page_id"]: row for row in url_rules.judge_urls(pages, labels, URL_RULES).collect()}
    # One word of the url is as telling as all of them.
    assert {i for i, row in found.items() if row["verdict"] == "block"} == {*range(40), 200}
    assert url_rules.judge_urls(pages.limit(0), labels, URL_RULES).count() == 0


def test_odd_arguments_are_written_without_ending_the_job(spark):
    schemas = {"t": {"type": ["object", "null"], "properties": {"n": {"type": "integer"}}}}
    # Made-up arguments.
    arguments = ['{"n": 1.0}', '{"n":1}', '{"n": 1e999}', "[" * 100_000, None, '{"n": NaN}', "3"]
    calls = [("c", str(i), i, None, "t", text) for i, text in enumerate(arguments)]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, turn int, parent_id string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id string, call_id string, turn int, content string")
    found = {int(row["call_id"]): (row["fault"], json.loads(row["message"])["arguments"]) for row in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert found[0] == found[1] == (None, {"n": 1}) and found[4] == (None, None)
    assert found[2] == ("$: not JSON", arguments[2]) and found[5] == ("$: not JSON", arguments[5])
    assert found[3] == ("$: nested too deeply", arguments[3]) and found[6] == ("$: not of type object or null", 3)
    assert tool_calls.link_tool_calls(calls.limit(0), results, schemas).count() == 0
