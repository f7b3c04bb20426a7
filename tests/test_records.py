"""Payload decoding, validation, stamping and encoding.

The decoder is checked against a plain-Python reading of the acceptance
rules over every record of the test tables, and on hand-written edge cases.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.functions.records import client_ip_from_doc, encode_doc, stamp_stored_time, with_decoded
from runlens.operators import messages
from runlens.sources import tables as T
from tests.conftest import data_dir

TEXT_KEYS = {"run_title", "run_file", "large_category", "medium_category"}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class _Refused(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Refused("repeated key")
    return dict(pairs)


def _refuse_constant(name):
    raise _Refused(name)


def direct_decode(value):
    """The acceptance rules, written directly in Python."""
    if value is None:
        return ("json",)
    try:
        obj = json.loads(value, object_pairs_hook=_no_repeats, parse_float=Decimal, parse_constant=_refuse_constant)
    except (ValueError, _Refused):
        return ("json",)
    if not isinstance(obj, dict):
        return ("json",)
    out = {}
    for key in S.VALIDATION_ORDER:
        v = obj.get(key)
        if v is None:
            out[key] = None
            continue
        if key in TEXT_KEYS:
            if isinstance(v, (dict, list)):
                return (key,)
            out[key] = v if isinstance(v, str) else json.dumps(v) if isinstance(v, bool) else str(v)
        elif key in ("_datetime", "stored_time", "@timestamp"):
            pattern = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}" + (r"\.\d{3}" if key == "@timestamp" else "")
            if not isinstance(v, str) or not re.fullmatch(pattern, v):
                return (key,)
            fmt = "%Y-%m-%d %H:%M:%S" + (".%f" if key == "@timestamp" else "")
            try:
                out[key] = dt.datetime.strptime(v, fmt)
            except ValueError:
                return (key,)
        else:
            if isinstance(v, bool) or isinstance(v, (dict, list)):
                return (key,)
            if isinstance(v, str):
                if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
                    return (key,)
                n = int(v.split(".")[0])
            else:
                n = int(v)
            if not INT_MIN <= n <= INT_MAX:
                return (key,)
            out[key] = n
    return ("ok", tuple(out[k] for k in S.VALIDATION_ORDER))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoder_agrees_with_direct_reading_on_every_record(spark, scale):
    msgs = T.read_messages(spark, T.table_path(data_dir(scale), "log_messages"))
    decoded = messages.decode_messages(msgs)
    fields = ["run_title", "run_file", "run_time", "stored_time", "collected_time", "run_sec", "large_category", "medium_category"]
    got = {}
    for r in decoded.collect():
        key = (r["msg_partition"], r["msg_offset"])
        if r["reject_reason"] is not None:
            got[key] = (r["reject_reason"],)
        else:
            got[key] = ("ok", tuple(r[f] for f in fields))
    want = {}
    for r in msgs.dropDuplicates(["msg_partition", "msg_offset"]).collect():
        want[(r["msg_partition"], r["msg_offset"])] = direct_decode(r["value"])
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs[:5], f"{len(diffs)} records differ"
    reasons = {v[0] for v in want.values()}
    assert {"ok", "json", "run_sec"} <= reasons


# Payloads below are made up for the test.
CASES = [
    ('{"run_sec": 12}', "ok", 12),
    ('{"run_sec": "12"}', "ok", 12),
    ('{"run_sec": 12.7}', "ok", 12),
    ('{"run_sec": "12.7"}', "ok", 12),
    ('{"run_sec": -12.7}', "ok", -12),
    ('{"run_sec": "12.9999999999999999999"}', "ok", 12),
    ('{"run_sec": 3000000000}', "run_sec", None),
    ('{"run_sec": "abc"}', "run_sec", None),
    ('{"run_sec": "12d"}', "run_sec", None),
    ('{"run_sec": ""}', "run_sec", None),
    ('{"run_sec": true}', "run_sec", None),
    ('{"run_sec": [1,2]}', "run_sec", None),
    ("{}", "ok", None),
    ('{"run_sec": null, "run_file": null}', "ok", None),
    ("{bad", "json", None),
    ("[1]", "json", None),
    ("5", "json", None),
    ('{"a": 1, "a": 2}', "json", None),
    ('{"run_file": {"a": 1}}', "run_file", None),
    ('{"_datetime": "2021-03-01T10:00:00"}', "_datetime", None),
    ('{"_datetime": "2021-03-01 10:00:00.5"}', "_datetime", None),
    ('{"_datetime": "2021-02-30 10:00:00"}', "_datetime", None),
    ('{"_datetime": "2021-03-01 10:00"}', "_datetime", None),
    ('{"@timestamp": "2021-03-01 10:00:00"}', "@timestamp", None),
    ('{"@timestamp": "2021-03-01 10:00:00.1"}', "@timestamp", None),
    ('{"@timestamp": "2021-03-01 10:00:00.123"}', "ok", None),
    ('{"stored_time": ""}', "stored_time", None),
    ('{"run_title": "x", "_datetime": "bad", "run_sec": "bad"}', "_datetime", None),
]


def test_hand_written_cases(spark):
    rows = [(i, p) for i, (p, _, _) in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "id int, value string")
    out = {r["id"]: r for r in with_decoded(df).collect()}
    for i, (payload, expected, run_sec) in enumerate(CASES):
        r = out[i]
        if expected == "ok":
            assert r["reject_reason"] is None, payload
            assert r["run_sec"] == run_sec, payload
        else:
            assert r["reject_reason"] == expected, payload
    assert out[len(CASES)]["reject_reason"] == "json"


def test_text_fields_keep_exact_text_and_numbers_become_json_text(spark):
    # Made-up payloads.
    df = spark.createDataFrame(
        [('{"run_file": 7, "run_title": " Tab\\there ", "large_category": true}',)], "value string"
    )
    r = with_decoded(df).first()
    assert r["reject_reason"] is None
    assert r["run_file"] == "7"
    assert r["run_title"] == " Tab\there "
    assert r["large_category"] == "true"


def test_stamp_keeps_own_time_else_truncates_clock(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 30, 0, 20, 5), dt.datetime(2021, 3, 30, 0, 29, 59, 500000)),
         (None, dt.datetime(2021, 3, 30, 0, 29, 59, 500000))],
        "stored_time timestamp, msg_time timestamp",
    )
    got = [r[0] for r in df.select(stamp_stored_time(F.col("stored_time"), F.col("msg_time"))).collect()]
    assert got == [dt.datetime(2021, 3, 30, 0, 20, 5), dt.datetime(2021, 3, 30, 0, 29, 59)]


def test_encode_then_decode_round_trips_declared_values(spark, sf001):
    logs = T.read_run_logs(spark, T.table_path(sf001, "run_logs"))
    docs = logs.select("log_id", encode_doc(logs).alias("value"))
    back = with_decoded(docs).where(F.col("reject_reason").isNull())
    assert back.count() == logs.count()
    a = logs.select("log_id", *S.DECLARED_COLUMNS)
    b = back.select("log_id", *S.DECLARED_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_encoded_docs_leave_out_null_fields(spark):
    df = spark.createDataFrame(
        [(1, None, "f", dt.datetime(2021, 3, 1, 1, 2, 3), None, dt.datetime(2021, 3, 1, 1, 2, 3, 45000), 5, None, None)],
        "log_id long, run_title string, run_file string, run_time timestamp, stored_time timestamp, "
        "collected_time timestamp, run_sec int, large_category string, medium_category string",
    )
    doc = json.loads(df.select(encode_doc(df)).first()[0])
    assert doc == {"run_file": "f", "_datetime": "2021-03-01 01:02:03", "@timestamp": "2021-03-01 01:02:03.045", "run_sec": 5}


def test_client_ip_from_documents(spark):
    # Made-up stored documents.
    docs = ['{"client_ip": " 10.0.0.9"}', '{"client_ip": null}', '{"client_ip": 7}', "[1]", '{"x": 1}', "not json"]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(client_ip_from_doc(F.col("d"))).collect()]
    assert got == [" 10.0.0.9", None, "7", None, None, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_reports_match_direct_decoding(spark, scale):
    from runlens.plans import batch

    tables = data_dir(scale)
    msgs = T.read_messages(spark, T.table_path(tables, "log_messages"))
    distinct = msgs.dropDuplicates(["msg_partition", "msg_offset"]).collect()
    by_hour, by_day = {}, {}
    for r in distinct:
        decoded = direct_decode(r["value"])
        hour = r["msg_time"].replace(minute=0, second=0, microsecond=0)
        acc, rej = by_hour.get(hour, (0, 0))
        by_hour[hour] = (acc + 1, rej) if decoded[0] == "ok" else (acc, rej + 1)
        if decoded[0] == "ok" and decoded[1][2] is not None:
            run_time = decoded[1][2]
            delay = (r["msg_time"] - run_time).total_seconds()
            n, late, worst = by_day.get(run_time.date(), (0, 0, None))
            by_day[run_time.date()] = (n + 1, late + (delay > 3600), delay if worst is None else max(worst, delay))
    got = {r["hour"]: (r["accepted"], r["rejected"]) for r in batch.reject_rate_by_hour(spark, tables).collect()}
    assert got == by_hour
    got = {r["run_date"]: (r["records"], r["late_records"], r["max_delay_sec"]) for r in batch.late_arrivals(spark, tables).collect()}
    import math

    assert got == {d: (n, late, math.floor(w)) for d, (n, late, w) in by_day.items()}


def test_text_behind_the_object_and_trailing_newlines_are_refused(spark):
    # Payloads made up for this test.
    refused = ['{"run_sec": 5} trailing', '{"run_sec": 5}{"run_sec": 5}', '{"run_sec": 5}]', '{"run_sec": "12\\n"}',
               '{"_datetime": "2021-03-01 00:00:00\\n"}', '{"run_sec": 5},{"run_sec": 5}']
    kept = [' {"run_sec": 5} ', '{"run_sec": "12"}', "{}"]
    rows = with_decoded(spark.createDataFrame([(v,) for v in refused + kept], "value string")).collect()
    assert [row["reject_reason"] is None for row in rows] == [False] * len(refused) + [True] * len(kept)
    docs = spark.createDataFrame([('{"client_ip":"a"} junk',), ('{"client_ip":"a"}',)], "d string")
    assert [row[0] for row in docs.select(client_ip_from_doc(F.col("d"))).collect()] == [None, "a"]
