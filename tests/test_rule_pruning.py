"""Pruned rule sets against judging one rule after another on the matches of every log."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.operators import rules as R
from runlens.operators.rule_pruning import prune_rules
from runlens.plans import batch
from tests.conftest import data_dir


def one_by_one(logs: list, rules: list, pairs: list) -> dict[int, bool]:
    """Rule id to whether it is dropped."""
    order = sorted(rules, key=lambda r: (r["priority"] is None, r["priority"] or 0, r["rule_id"]))
    place = {r["rule_id"]: i for i, r in enumerate(order)}
    matches = {log["log_id"]: [] for log in logs}
    for log_id, rule_id in pairs:
        matches[log_id].append(place[rule_id])
    stored = {log["log_id"]: (log["large_category"], log["medium_category"]) for log in logs}
    labels = [(r["large_category"], r["medium_category"]) for r in order]
    lists = {(tuple(sorted(found)), stored[log_id]) for log_id, found in matches.items()}

    def given(gone: set) -> list:
        return [next((labels[p] for p in found if p not in gone), own) for found, own in lists]

    lists = sorted(lists, key=repr)
    want, gone, size = given(set()), set(), -1
    while len(gone) > size:
        size = len(gone)
        for p in reversed(range(len(order))):
            if p not in gone and given(gone | {p}) == want:
                gone.add(p)
    return {r["rule_id"]: p in gone for p, r in enumerate(order)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pruned_rules_equal_those_judged_one_by_one(spark, scale):
    logs, rules = batch._logs(spark, data_dir(scale)), R.accepted_rules(batch._rules(spark, data_dir(scale)))
    want = one_by_one(logs.collect(), rules.collect(), R.match_rules(logs, rules).collect())
    found = {row["rule_id"]: row["dropped"] for row in batch.prune_rules(spark, data_dir(scale)).collect()}
    assert found == want and True in want.values()
    kept = rules.where(F.col("rule_id").isin([r for r, dropped in found.items() if not dropped]))
    labels = [R.label_logs(logs, some).select("log_id", "large_category", "medium_category") for some in (rules, kept)]
    assert labels[0].exceptAll(labels[1]).isEmpty()


def test_chains_of_overlapping_rules(spark):
    rng = random.Random(3)
    files = [f"f{i}" for i in range(12)]
    logs = [(i, rng.choice(files), rng.choice("ab"), "m") for i in range(150)]
    logs_df = spark.createDataFrame(logs, "log_id bigint, run_file string, large_category string, medium_category string")
    logs_df = logs_df.select("log_id", *[c if c in logs_df.columns else F.lit(None).cast(t).alias(c) for c, _, t in S.DECLARED_FIELDS])
    rules = [
        (i, rng.choice([None, 1, 2, 3]), rng.choice("ab"), "m",
         tuple((rng.sample(files, 4), None, None, None) if name == "run_file" else None for name, _ in S.RULE_FIELDS))
        for i in range(25)
    ]
    rules_df = spark.createDataFrame(rules, S.RULE_SCHEMA)
    want = one_by_one(logs_df.collect(), rules_df.collect(), R.match_rules(logs_df, rules_df).collect())
    assert {row["rule_id"]: row["dropped"] for row in prune_rules(logs_df, rules_df).collect()} == want
