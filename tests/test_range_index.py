"""Ranges found through the index are those that a direct test finds, for values and for rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.functions.columns import bound
from runlens.functions.ranges import holding, range_index
from runlens.operators import rules as R
from runlens.plans import batch


@pytest.mark.parametrize(("n", "span"), [(0, 5), (1, 5), (60, 40), (1500, 10**6)])
def test_a_value_finds_exactly_the_ranges_that_hold_it(spark, n, span):
    rng = random.Random(n)

    def end():
        return rng.choice([None] + [rng.randrange(-span, span)] * 6)

    ranges = [(end(), end(), i) for i in range(n)]
    index = spark.createDataFrame([(ranges,)], "r array<struct<lo: bigint, hi: bigint, item: int>>").select(range_index(F.col("r")))
    values = [None, *range(-12, 12), *(rng.randrange(-span, span) for _ in range(200))]
    found = spark.createDataFrame([(v,) for v in values], "v bigint").withColumn("index", index.scalar())
    for value, items in found.select("v", bound(F.col("index"), lambda i: holding(i, F.col("v")))).collect():
        fits = [i for lo, hi, i in ranges if value is not None and (lo is None or lo <= value) and (hi is None or value <= hi)]
        assert sorted(items) == fits


def test_ten_thousand_range_rules_match_as_tested_one_by_one(spark, sf0001):
    rng = random.Random(4)
    start = dt.datetime(2021, 3, 1)
    times = ["stored_time", "run_time", "collected_time"]
    tests = []
    for i in range(10_000):
        field = [*times, "run_sec"][i % 4]
        if field == "run_sec":
            lo = rng.randrange(5000)
            tests.append((field, lo, lo + rng.randrange(3)))
        else:
            lo = start + dt.timedelta(seconds=rng.randrange(30 * 86400))
            tests.append((field, lo, lo + dt.timedelta(seconds=rng.randrange(-60, 7200))))
    tests[:2] = [("run_sec", None, 3), ("stored_time", start, None)]
    rules = [
        (i, i % 9, "L", "M", tuple((None, lo, hi, None) if name == field else None for name, _ in S.RULE_FIELDS))
        for i, (field, lo, hi) in enumerate(tests)
    ]
    logs = batch._logs(spark, sf0001)
    found = R.match_rules(logs, spark.createDataFrame(rules, S.RULE_SCHEMA)).collect()
    want = []
    for log in logs.collect():
        for i, (field, lo, hi) in enumerate(tests):
            value = log[field]
            if value is not None and (lo is None or lo <= value) and (hi is None or value <= hi):
                want.append((log["log_id"], i))
    assert sorted(map(tuple, found)) == sorted(want)
