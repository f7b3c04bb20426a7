"""Rule versions, labelling with the rules in force, and rule clusters.

Each result is compared with a direct Python computation over the same
tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from runlens.operators import rule_history
from runlens.plans import batch
from runlens.plans import params as P
from runlens.sources import tables as T
from tests.conftest import data_dir

FIELDS = ["run_title", "run_file", "run_time", "stored_time", "collected_time", "run_sec", "large_category", "medium_category"]


def _load(tables: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _refused(query) -> bool:
    return query is not None and query["client_ip"] is not None


def _ordered_changes(changes):
    seen, out = set(), []
    for c in sorted(changes, key=lambda c: (c["change_time"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        out.append(c)
    return out


def replayed_versions(rules, changes):
    start = P.RULES_SNAPSHOT_TIME
    current, versions, count = {}, [], defaultdict(int)
    for r in rules:
        if not _refused(r["query"]):
            count[r["rule_id"]] += 1
            v = dict(rule_id=r["rule_id"], version=1, valid_from=start, valid_to=None, rule=r)
            versions.append(v)
            current[r["rule_id"]] = v
    for c in _ordered_changes(changes):
        rid = c["rule_id"]
        if c["action"] == "upsert":
            if _refused(c["query"]):
                continue
            if rid in current:
                current[rid]["valid_to"] = c["change_time"]
            count[rid] += 1
            v = dict(rule_id=rid, version=count[rid], valid_from=c["change_time"], valid_to=None, rule=c)
            versions.append(v)
            current[rid] = v
        elif rid in current:
            current.pop(rid)["valid_to"] = c["change_time"]
    return versions


def _clause_holds(c, v) -> bool:
    if c is None:
        return True
    base = (
        v is not None
        and (c["any_of"] is None or v in c["any_of"])
        and (c["lo"] is None or v >= c["lo"])
        and (c["hi"] is None or v <= c["hi"])
    )
    return (not base) if c["negate"] else base


def _matches(rule, log) -> bool:
    q = rule["query"]
    if q is None:
        return True
    return all(_clause_holds(q[f], log[f]) for f in FIELDS)


def _precedence(rule):
    return (rule["priority"] is None, rule["priority"] or 0, rule["rule_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rule_versions_match_direct_replay(spark, scale):
    tables = data_dir(scale)
    want = replayed_versions(_load(tables, "log_rules"), _load(tables, "rule_changes"))
    want_rows = sorted(
        (v["rule_id"], v["version"], _utc(v["valid_from"]), _utc(v["valid_to"]), v["rule"]["priority"],
         v["rule"]["large_category"], v["rule"]["medium_category"])
        for v in want
    )
    got_rows = sorted(
        (r["rule_id"], r["version"], r["valid_from"], r["valid_to"], r["priority"], r["large_category"], r["medium_category"])
        for r in batch.rule_versions(spark, tables).collect()
    )
    assert got_rows == want_rows


@pytest.mark.parametrize(("scale", "days_earlier"), [("sf0.001", 0), ("odd", 0), ("sf0.001", 20)])
def test_label_with_rules_as_of_matches_direct_replay(spark, scale, days_earlier):
    tables = data_dir(scale)
    rules, changes = _load(tables, "log_rules"), _load(tables, "rule_changes")
    versions = replayed_versions(rules, changes)
    initial = [v for v in versions if v["version"] == 1 and v["valid_from"] == P.RULES_SNAPSHOT_TIME
               and any(r["rule_id"] == v["rule_id"] and r is v["rule"] for r in rules)]
    want = {}
    for log in _load(tables, "run_logs"):
        t = log["stored_time"]
        if t is None:
            in_force = initial
        else:
            t = log["stored_time"] = t - dt.timedelta(days=days_earlier)
            in_force = [
                v for v in versions
                if (v["valid_from"] <= t or any(v is i for i in initial)) and (v["valid_to"] is None or t < v["valid_to"])
            ]
        hits = [v["rule"] for v in in_force if _matches(v["rule"], log)]
        if hits:
            best = min(hits, key=_precedence)
            want[log["log_id"]] = (best["rule_id"], best["large_category"], best["medium_category"])
        else:
            want[log["log_id"]] = (None, log["large_category"], log["medium_category"])
    logs = T.read_run_logs(spark, T.table_path(tables, "run_logs"))
    logs = logs.withColumn("stored_time", F.col("stored_time") - F.make_dt_interval(F.lit(days_earlier)))
    read = [f(spark, T.table_path(tables, n)) for f, n in ((T.read_rules, "log_rules"), (T.read_rule_changes, "rule_changes"))]
    got = {
        r["log_id"]: (r["rule_id"], r["large_category"], r["medium_category"])
        for r in rule_history.label_with_rules_as_of(logs, *read, P.RULES_SNAPSHOT_TIME).collect()
    }
    assert got == want


def test_rule_clusters_match_union_find(spark, sf001):
    pairs = [(r["log_id"], r["rule_id"]) for r in batch.match_rules(spark, sf001).collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_log = defaultdict(list)
    for log_id, rule_id in pairs:
        parent.setdefault(rule_id, rule_id)
        by_log[log_id].append(rule_id)
    for ids in by_log.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {node: min(group) for group in members.values() for node in group}
    got = {r["rule_id"]: r["component"] for r in batch.rule_overlap_components(spark, sf001).collect()}
    assert got == want
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_edits_loaded_in_any_order_give_one_history(spark, scale):
    tables = data_dir(scale)
    rules = T.read_rules(spark, T.table_path(tables, "log_rules"))
    changes = T.read_rule_changes(spark, T.table_path(tables, "rule_changes"))
    middle = sorted(r["change_time"] for r in changes.select("change_time").collect())[changes.count() // 2]
    early, late = changes.where(F.col("change_time") < F.lit(middle)), changes.where(F.col("change_time") >= F.lit(middle))
    start = rule_history.start_history(rules, P.RULES_SNAPSHOT_TIME)
    want = sorted(map(str, rule_history.extend_history(start, changes).collect()))
    for parts in ([early, late, early], [late, early]):
        history = start
        for part in parts:
            history = rule_history.extend_history(history, part).checkpoint()
        assert sorted(map(str, history.collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcomes_of_rule_submissions_match_direct_replay(spark, scale):
    tables = data_dir(scale)
    table, outcomes = {}, {}
    submissions = [{**r, "change_id": None, "action": "upsert"} for r in _load(tables, "log_rules")]
    for s in submissions + _ordered_changes(_load(tables, "rule_changes")):
        rule_id, key = s["rule_id"], (s["rule_id"], s["change_id"])
        if s["action"] == "delete":
            outcomes[key] = "deleted" if table.pop(rule_id, None) else "not_found"
        elif _refused(s["query"]):
            outcomes[key] = "refused"
        else:
            outcomes[key] = "updated" if rule_id in table else "created"
            table[rule_id] = key
    got = batch.apply_rule_changes(spark, tables).collect()
    assert {(r["rule_id"], r["change_id"]): r["outcome"] for r in got} == outcomes and len(got) == len(outcomes)
    assert {(r["rule_id"], r["change_id"]) for r in got if r["in_force"]} == set(table.values())
