"""Upkeep of a log table that streams write: same rows, fewer files, safe when stopped."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from runlens.operators import upkeep
from runlens.operators.maintenance import dedupe_stored_logs
from runlens.operators.search import with_client_ip
from runlens.plans import batch
from runlens.sources import tables as T
from runlens.streaming.ingest import batch_folder
from tests.conftest import data_dir


def files_of(spark, table: str) -> dict[str, int]:
    """Each live file and when it was written."""
    files = [unquote(urlparse(file).path) for file in upkeep.read_live(spark, table).inputFiles()]
    return {file: os.stat(file).st_mtime_ns for file in files}


def rows_of(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


@pytest.fixture()
def streamed(spark, sf0001, scratch_dir) -> str:
    """The stored logs as thirty micro-batches leave them."""
    table = f"{scratch_dir}/log table"
    logs = batch._logs(spark, sf0001)
    for number in range(30):
        part = logs.where(F.col("log_id") % 30 == number).coalesce(1)
        T.with_stored_date(part).write.partitionBy(T.STORED_DATE).parquet(batch_folder(table, number))
    return table


def expected(spark, tables: str):
    logs = with_client_ip(batch._logs(spark, tables))
    listed = {row[0] for row in T.read_excluded_clients(spark, T.table_path(tables, "excluded_clients")).collect()}
    kept = logs.where(~F.coalesce(F.col("client_ip").isin(list(listed)), F.lit(False))).drop("client_ip")
    return logs, kept, dedupe_stored_logs(kept)


def test_upkeep_merges_files_and_keeps_the_right_rows(spark, sf0001, streamed, monkeypatch):
    excluded = T.read_excluded_clients(spark, T.table_path(sf0001, "excluded_clients"))
    before = files_of(spark, streamed)
    reader = upkeep.read_live(spark, streamed)

    # A run that stops before its change is listed leaves the table as it was.
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "replace_folders", lambda table, replaced, rows: (T.write_log_table(rows, f"{table}_upkeep/x"), stop()))
        with pytest.raises(KeyboardInterrupt):
            upkeep.maintain_logs(spark, streamed, excluded)
    assert files_of(spark, streamed) == before

    logs, _, kept = expected(spark, sf0001)
    report = upkeep.maintain_logs(spark, streamed, excluded).collect()
    assert rows_of(upkeep.read_live(spark, streamed)) == rows_of(kept)
    assert rows_of(reader) == rows_of(logs.drop("client_ip"))  # started before
    assert len(files_of(spark, streamed)) <= len(report) < len(before) / 5

    # An ingest adds a micro-batch, and runs an earlier one again.
    new = logs.drop("client_ip").where("stored_time is not null").limit(1).withColumn("log_id", F.lit(-1).cast("bigint"))
    new = new.withColumn("run_title", F.lit("added")).withColumn("source_doc", F.lit("{}"))
    T.write_log_table(new, batch_folder(streamed, 30))
    T.write_log_table(logs.drop("client_ip").where("log_id % 30 = 7"), batch_folder(streamed, 7))
    assert rows_of(upkeep.read_live(spark, streamed)) == rows_of(kept) + rows_of(new)

    # Only the date that has a new file is written again.
    before = files_of(spark, streamed)
    again = upkeep.maintain_logs(spark, streamed, excluded).collect()
    assert all(row["docs_before"] == row["docs_after"] for row in again)
    assert len(before.items() - files_of(spark, streamed).items()) == 2


def test_deleting_one_day_leaves_the_other_files(spark, sf0001, streamed):
    day = dt.date(2021, 3, 30)
    predicate = F.to_date("stored_time") == day
    before, logs = files_of(spark, streamed), batch._logs(spark, sf0001)
    counts = upkeep.delete_logs(spark, streamed, predicate)
    gone = logs.where(predicate).count()
    assert gone and counts == {"deleted": gone, "remaining": logs.count() - gone}
    assert files_of(spark, streamed).items() == {(f, at) for f, at in before.items() if str(day) not in f}
    assert upkeep.delete_logs(spark, streamed, predicate)["deleted"] == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_report_counts_each_log_once(spark, scale):
    logs, kept, unique = expected(spark, data_dir(scale))
    per_date = [Counter(row[0] for row in df.select(F.to_date("stored_time")).collect()) for df in (logs, kept, unique)]
    want = {(d, n, n - per_date[1][d], per_date[1][d] - per_date[2][d], per_date[2][d]) for d, n in per_date[0].items()}
    assert set(map(tuple, batch.maintain_log_table(spark, data_dir(scale)).collect())) == want
