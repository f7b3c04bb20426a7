"""Streaming jobs: same rows as batch, and safe across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.operators import aggregate as agg
from runlens.operators import messages as M
from runlens.operators import upkeep
from runlens.operators.rules import build_rule_index, with_matched_rules
from runlens.plans import batch
from runlens.plans import params as P
from runlens.sources import tables as T
from runlens.streaming import ingest, live, source


def land_in_parts(tables: str, landing: str, parts: int) -> list[str]:
    """Copies log_messages into ``parts`` files in its row order."""
    os.makedirs(landing, exist_ok=True)
    con = duckdb.connect()
    src = f"{tables}/log_messages.parquet"
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        path = f"{landing}/part_{i:03d}.parquet"
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER () - 1 AS rn FROM read_parquet('{src}')) "
            f"WHERE rn >= {i * size} AND rn < {(i + 1) * size}) TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return paths


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def batch_stored(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("batch"))
    ingest.run_ingest_batch(
        spark, T.table_path(sf001, "log_messages"), T.table_path(sf001, "log_rules"), f"{out}/logs", f"{out}/q"
    )
    return rows_of(ingest.read_stored(spark, f"{out}/logs")), rows_of(ingest.read_quarantine(spark, f"{out}/q"))


def test_stream_survives_restarts_and_replays(spark, sf001, scratch_dir, batch_stored):
    landing = f"{scratch_dir}/landing"
    paths = land_in_parts(sf001, landing, 3)
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    rules = T.table_path(sf001, "log_rules")
    out, quarantine, checkpoint, alerts = (f"{scratch_dir}/{name}" for name in ("logs", "q", "ck", "alerts"))

    # First run sees two files, one micro-batch each.
    for p in paths[:2]:
        os.link(p, f"{staged}/{os.path.basename(p)}")
    tables = (rules, out, quarantine, checkpoint, alerts)
    ingest.start_ingest_stream(source.message_stream(spark, staged, 1), *tables).awaitTermination()
    # Forget that the last micro-batch committed: the restart must replay it.
    commits = sorted(os.listdir(f"{checkpoint}/stream/commits"), key=lambda n: (len(n), n))
    last = [c for c in commits if not c.startswith(".")][-1]
    os.remove(f"{checkpoint}/stream/commits/{last}")
    if os.path.exists(f"{checkpoint}/stream/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/stream/commits/.{last}.crc")
    # Second run: the replayed micro-batch, the third file, and a copy of the
    # first one with a time of weeks before.
    os.link(paths[2], f"{staged}/{os.path.basename(paths[2])}")
    late = f"{staged}/late_copy.parquet"
    shutil.copy(paths[0], late)
    os.utime(late, (time.time() - 40 * 86400,) * 2)
    ingest.start_ingest_stream(source.message_stream(spark, staged, 1), *tables).awaitTermination()

    stored, rejected = batch_stored
    assert rows_of(ingest.read_stored(spark, out)) == stored
    assert rows_of(ingest.read_quarantine(spark, quarantine)) == rejected

    # What is kept of the records taken grows with the gaps in their offsets.
    taken = spark.read.parquet(f"{checkpoint}/taken/3")
    assert taken.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] == len(stored) + len(rejected)
    gaps = M.offset_progress(T.read_messages(spark, T.table_path(sf001, "log_messages")))
    assert taken.count() <= gaps.agg(F.sum("missing_offsets") + F.count("*")).first()[0]

    found = {r[0]: r[1:] for r in ingest.read_progress(spark, out, quarantine, alerts).collect()}
    hits = [r[0] for r in ingest.read_alerts(spark, alerts).collect()]
    for partition, (next_offset, n_stored, n_rejected, n_alerts) in found.items():
        assert n_stored == sum(r[0] == partition for r in stored) and n_rejected == sum(r[0] == partition for r in rejected)
        assert next_offset == max(r[1] for r in stored + rejected if r[0] == partition) + 1
        assert n_alerts == hits.count(partition) > 0


def test_stored_rows_are_distinct_accepted_records(spark, sf001, batch_stored):
    stored, rejected = batch_stored
    keys = {(r[0], r[1]) for r in stored}
    assert len(keys) == len(stored)
    distinct = M.dedupe_redelivered(T.read_messages(spark, T.table_path(sf001, "log_messages"))).count()
    assert len(stored) + len(rejected) == distinct
    assert len({r[2] for r in stored}) == len(stored)


def _accepted(spark, tables):
    decoded = M.decode_messages(T.read_messages(spark, T.table_path(tables, "log_messages")))
    return M.stamped_records(decoded)


def test_stream_rank_equals_batch_ranking(spark, sf001, scratch_dir):
    records = source.message_stream(spark, f"{sf001}/log_messages.parque[t]")
    report = live.file_totals(*P.RANK_RANGE)
    live.start_report(records, report, f"{scratch_dir}/t", f"{scratch_dir}/ck").awaitTermination()
    got = rows_of(live.busiest(live.read_report(spark, report, f"{scratch_dir}/t")))
    want = rows_of(agg.rank_files(_accepted(spark, sf001), *P.RANK_RANGE))
    assert got == want and len(got) == 10


@pytest.mark.parametrize("merge_every", [2, 50])
def test_hourly_totals_and_latest_runs_equal_batch(spark, sf001, scratch_dir, monkeypatch, merge_every):
    monkeypatch.setattr(live, "MERGE_EVERY", merge_every)
    landing = f"{scratch_dir}/landing"
    land_in_parts(sf001, landing, 3)

    def run(report, name):
        records = source.message_stream(spark, landing, 1)
        live.start_report(records, report, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}_ck").awaitTermination()
        return live.read_report(spark, report, f"{scratch_dir}/{name}")

    got = rows_of(run(live.HOURLY_FILE_TOTALS, "hours"))
    want = rows_of(M.hourly_file_totals(_accepted(spark, sf001)))
    assert got == want

    latest = run(live.LATEST_RUNS, "latest")
    got = rows_of(latest.select("run_file", "run_time", "run_title", "run_sec", "msg_partition", "msg_offset"))
    acc = _accepted(spark, sf001).where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull())
    best = acc.groupBy("run_file").agg(
        F.max(F.struct("run_time", "msg_time", "msg_partition", "msg_offset", "run_title", "run_sec")).alias("w")
    )
    want = rows_of(best.select("run_file", "w.run_time", "w.run_title", "w.run_sec", "w.msg_partition", "w.msg_offset"))
    assert got == want


def test_alerts_equal_batch_matching(spark, sf001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    land_in_parts(sf001, landing, 2)
    rules_path = T.table_path(sf001, "log_rules")
    records = source.message_stream(spark, landing, 1)
    live.start_alerts(records, rules_path, f"{scratch_dir}/a", f"{scratch_dir}/ck").awaitTermination()
    got = rows_of(ingest.read_alerts(spark, f"{scratch_dir}/a"))
    index = build_rule_index(T.read_rules(spark, rules_path))
    matched = with_matched_rules(_accepted(spark, sf001), index, "m")
    want = rows_of(
        matched.select("msg_partition", "msg_offset", F.explode("m").alias("r")).select(
            "msg_partition", "msg_offset", "r.rule_id", "r.priority"
        )
    )
    assert got == want and len(got) > 0


def test_watermark_closes_windows_and_drops_late_records(spark, scratch_dir):
    # Made-up topic records: two on time, then records far ahead that move
    # the watermark, then one for the first window after it closed.  Spark
    # decides lateness by the watermark of the previous micro-batch.
    def payload(run_time: str) -> str:
        return '{"run_file": "f", "_datetime": "%s"}' % run_time

    t0 = dt.datetime(2021, 3, 1, 0, 0, 0)
    batches = [
        [(0, 1, t0, "f", payload("2021-03-01 00:01:00")), (0, 2, t0, "f", payload("2021-03-01 00:02:00"))],
        [(0, 3, t0, "f", payload("2021-03-01 05:00:00"))],
        [(0, 4, t0, "f", payload("2021-03-01 06:00:00"))],
        [(0, 5, t0, "f", payload("2021-03-01 00:03:00"))],
        [(0, 6, t0, "f", payload("2021-03-01 09:00:00"))],
    ]
    landing = f"{scratch_dir}/landing"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, msg_key string, value string")
        df.coalesce(1).write.parquet(f"{landing}/b{i}")
        time.sleep(1.2)  # the file source orders files by modification time
    records = source.message_stream(spark, f"{landing}/b*", 1)
    live.start_window_counts(records, f"{scratch_dir}/w", f"{scratch_dir}/ck", lateness="1 hour").awaitTermination()
    got = {(r["window_start"], r["records"]) for r in live.read_window_counts(spark, f"{scratch_dir}/w").collect()}
    assert (dt.datetime(2021, 3, 1, 0, 0), 2) in got
    assert (dt.datetime(2021, 3, 1, 5, 0), 1) in got
    assert all(count != 3 for _, count in got)


def test_replayed_batch_without_alerts_removes_the_old_ones(spark, sf0001, scratch_dir):
    rules = T.table_path(sf0001, "log_rules")
    records = source.message_stream(spark, f"{sf0001}/log_messages.parque[t]")
    live.start_alerts(records, rules, f"{scratch_dir}/a", f"{scratch_dir}/ck").awaitTermination()
    assert ingest.read_alerts(spark, f"{scratch_dir}/a").count() > 0
    for name in ("0", ".0.crc"):
        os.remove(f"{scratch_dir}/ck/stream/commits/{name}")
    none = f"{scratch_dir}/no_rules"
    T.read_rules(spark, rules).limit(0).write.parquet(none)
    live.start_alerts(records, none, f"{scratch_dir}/a", f"{scratch_dir}/ck").awaitTermination()
    assert ingest.read_alerts(spark, f"{scratch_dir}/a").count() == 0


def test_salvaged_records_lose_only_malformed_fields(spark, sf0001, scratch_dir):
    # Made-up records: one good, one with two malformed fields, one that is no JSON.
    values = ['{"run_file": "/a"}', '{"run_file": "/b", "run_sec": "x", "_datetime": "2021-02-30 00:00:00"}', "{"]
    rows = [(0, i, dt.datetime(2021, 3, 1, 0, 0, 1, 500), None, v) for i, v in enumerate(values)]
    messages = f"{scratch_dir}/messages"
    spark.createDataFrame(rows, S.MESSAGE_SCHEMA).write.parquet(messages)
    rules, logs = T.table_path(sf0001, "log_rules"), f"{scratch_dir}/logs"
    ingest.run_ingest_batch(spark, messages, rules, logs, f"{scratch_dir}/q")
    for _ in range(2):
        saved = ingest.salvage_rejected(spark, messages, rules, logs).collect()
        assert [(r["msg_offset"], r["run_file"], r["run_sec"], r["dropped_fields"]) for r in saved] == [
            (1, "/b", None, ["_datetime", "run_sec"])
        ]
        assert saved[0]["stored_time"] == dt.datetime(2021, 3, 1, 0, 0, 1)
        assert sorted(r["msg_offset"] for r in ingest.read_stored(spark, logs).collect()) == [0, 1]


def test_range_search_reads_only_its_dates_of_a_written_table(spark, sf0001, scratch_dir):
    logs = T.read_run_logs(spark, T.table_path(sf0001, "run_logs"))
    T.write_log_table(logs, T.table_path(scratch_dir, "run_logs"))
    found = batch.rank_files(spark, scratch_dir)
    assert rows_of(found) == rows_of(batch.rank_files(spark, sf0001))
    assert "PartitionFilters: [isnotnull(stored_date" in found._jdf.queryExecution().toString()


def test_batch_ingest_rerun_leaves_the_same_table(spark, sf0001, scratch_dir):
    args = (T.table_path(sf0001, "log_messages"), T.table_path(sf0001, "log_rules"), f"{scratch_dir}/logs", f"{scratch_dir}/q")
    ingest.run_ingest_batch(spark, *args)
    first = rows_of(ingest.read_stored(spark, f"{scratch_dir}/logs"))
    ingest.run_ingest_batch(spark, *args)
    assert rows_of(ingest.read_stored(spark, f"{scratch_dir}/logs")) == first and first


def test_kafka_rows_map_to_landed_records(spark):
    # Made-up rows in the Kafka source's shape.
    raw = spark.createDataFrame(
        [(b"/a.sh", b'{"run_file": "/a.sh"}', "logs", 3, 17, dt.datetime(2021, 3, 1, 1, 2, 3), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    out = source.from_kafka_records(raw)
    assert out.schema == S.MESSAGE_SCHEMA
    assert tuple(out.first()) == (3, 17, dt.datetime(2021, 3, 1, 1, 2, 3), "/a.sh", '{"run_file": "/a.sh"}')


def test_salvaged_records_count_once_and_upkeep_merges_micro_batches(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    land_in_parts(sf0001, landing, 6)
    rules = T.table_path(sf0001, "log_rules")
    out, quarantine, checkpoint, alerts = (f"{scratch_dir}/{name}" for name in ("logs", "q", "ck", "alerts"))
    ingest.start_ingest_stream(source.message_stream(spark, landing, 1), rules, out, quarantine, checkpoint, alerts).awaitTermination()
    before = rows_of(ingest.read_progress(spark, out, quarantine, alerts))
    stored = ingest.read_stored(spark, out).count()
    salvaged = ingest.salvage_rejected(spark, T.table_path(sf0001, "log_messages"), rules, out).count()
    assert salvaged and ingest.read_stored(spark, out).count() == stored + salvaged
    assert rows_of(ingest.read_progress(spark, out, quarantine, alerts)) == before

    # The same rows in fewer files, except for runs that were sent more than once.
    files = len(ingest.read_stored(spark, out).inputFiles())
    none = spark.createDataFrame([], S.EXCLUDED_CLIENT_SCHEMA)
    report = upkeep.maintain_logs(spark, out, none, "msg_partition int, msg_offset bigint").collect()
    left = ingest.read_stored(spark, out)
    assert left.count() == sum(row["docs_after"] for row in report) == stored + salvaged - sum(row["duplicates"] for row in report)
    assert len(left.inputFiles()) == len(report) < files and left.where("msg_offset is null").isEmpty()
