"""Undeclared payload keys and silent run files against a plain reading of every record."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from runlens import schema as S
from runlens.operators.messages import DECLARABLE
from runlens.plans import batch, streams
from runlens.plans import params as P
from runlens.streaming import live
from tests.conftest import data_dir
from tests.test_records import direct_decode


def distinct_records(spark, scale: str) -> list:
    return batch.dedupe_redelivered(spark, data_dir(scale)).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_undeclared_fields_are_counted_by_type(spark, scale):
    values = defaultdict(list)
    for record in distinct_records(spark, scale):
        if direct_decode(record["value"]) != ("json",):
            for field, value in json.loads(record["value"]).items():
                if field not in S.VALIDATION_ORDER:
                    values[field].append(value)
    want = set()
    for field, seen in values.items():
        counts = [sum(isinstance(v, t) and not (t is not bool and isinstance(v, bool)) for v in seen) for t in (str, (int, float), bool, (dict, list))]
        present = [v for v in seen if v is not None]
        types = [name for name, key in DECLARABLE.items() if present and all(direct_decode(json.dumps({key: v}))[0] == "ok" for v in present)]
        want.add((field, len(seen), *counts, len(seen) - len(present), next(iter(types), None)))
    assert set(map(tuple, batch.undeclared_fields(spark, data_dir(scale)).collect())) == want


def silent_times(records: list, limit: dt.timedelta) -> set:
    times = defaultdict(set)
    for record in records:
        decoded = direct_decode(record["value"])
        if decoded[0] == "ok" and decoded[1][1] is not None:
            times[decoded[1][1]].add(record["msg_time"])
    now = max(record["msg_time"] for record in records)
    found = set()
    for file, seen in times.items():
        ordered = sorted(seen)
        found |= {(file, a, b) for a, b in zip(ordered, ordered[1:], strict=False) if b - a > limit}
        found |= {(file, ordered[-1], None)} if now - ordered[-1] > limit else set()
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silences_are_those_between_the_records_of_a_file(spark, scale):
    want = silent_times(distinct_records(spark, scale), dt.timedelta(seconds=P.RUN_GAP_SECONDS))
    assert want and set(map(tuple, streams.silent_file_alerts(spark, data_dir(scale)).collect())) == want


def test_alerts_are_raised_while_a_file_is_silent_and_corrected_later(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "MERGE_EVERY", 3)
    rng, start = random.Random(5), dt.datetime(2021, 3, 1)
    records = [
        (0, i, start + dt.timedelta(minutes=rng.randrange(6000)), None, json.dumps({"run_file": rng.choice("abc")}) if i % 9 else "{")
        for i in range(60)
    ]
    report, table = live.active_times(6 * 3600), f"{scratch_dir}/table"
    for number in range(6):
        part = spark.createDataFrame(records[number * 10 : number * 10 + 10], S.MESSAGE_SCHEMA)
        for _ in range(1 + number % 2):  # every other micro-batch runs twice
            live.update_report(report, part, number, table)
        alerts = live.silences(live.read_report(spark, report, table), 6 * 3600).collect()
        seen = [dict(zip(S.MESSAGE_SCHEMA.fieldNames(), r, strict=True)) for r in records[: number * 10 + 10]]
        assert set(map(tuple, alerts)) == silent_times(seen, dt.timedelta(hours=6))
