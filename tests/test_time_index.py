"""Rankings over any range from block totals, and run time quantiles from merged sketches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.operators import aggregate as agg
from runlens.operators import time_index, trend
from runlens.plans import batch
from tests.conftest import data_dir


def shuffled_rows(plan) -> int:
    """Rows written to shuffles by an executed physical plan."""
    kind = plan.nodeName()
    if kind.startswith("AdaptiveSparkPlan"):
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    return sum(map(shuffled_rows, below)) + (written.get().value() if written.isDefined() else 0)


def test_ranges_rank_as_a_search_of_the_logs_does(spark, sf001):
    rng = random.Random(9)
    start = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    logs = batch._logs(spark, sf001)
    seconds = [(0, 10**10), (5, 4), (int(start.timestamp()),) * 2]
    for length in (0, 7, 600, 86_400, 10**6):
        first = int(start.timestamp()) + rng.randrange(30 * 86_400)
        seconds.append((first, first + rng.randrange(length + 1)))
    ranked = time_index.rank_ranges(time_index.block_totals(logs), spark.createDataFrame(seconds, "first bigint, last bigint")).collect()
    for first, last in seconds:
        want = agg.rank_files(logs, *(dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in (first, last))).collect()
        got = sorted(row for row in ranked if (row["first"], row["last"]) == (first, last))
        assert [(row["run_file"], row["doc_count"], row["rank_sum"]) for row in sorted(got, key=lambda r: r["rank"])] == list(map(tuple, want))


def test_only_the_busiest_files_of_many_short_ranges_leave_a_task(spark, scratch_dir):
    # Each of 500 overlapping ranges holds runs of 300 files: 150,000 totals, of which 5,000 are asked for.
    logs = spark.range(6_000).selectExpr("concat('f', id % 300) as run_file", "timestamp_seconds(id) as stored_time", "int(id % 7) as run_sec")
    time_index.block_totals(logs).write.parquet(f"{scratch_dir}/totals")
    ranges = spark.range(500).selectExpr("id * 3 as first", "id * 3 + 3000 + id % 5 as last")
    ranked = time_index.rank_ranges(spark.read.parquet(f"{scratch_dir}/totals"), ranges)
    rows = {(row["first"], row["rank"]): row for row in ranked.collect()}
    assert len(rows) == 5_000
    for first, last in ((0, 3000), (3, 3004), (1497, 4501)):
        seconds = defaultdict(list)
        for second in range(first, last + 1):
            seconds[f"f{second % 300}"].append(second % 7)
        want = sorted((-len(s), name, sum(s)) for name, s in seconds.items())[:10]
        assert [(-rows[first, r]["doc_count"], rows[first, r]["run_file"], rows[first, r]["rank_sum"]) for r in range(1, 11)] == want
    assert shuffled_rows(ranked._jdf.queryExecution().executedPlan()) < 60_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trend_stays_within_one_percent_of_the_ranks_in_any_order_of_loading(spark, scale, scratch_dir):
    logs = batch._logs(spark, data_dir(scale))
    # One more file with many runs, so that its sketches have to leave values out.
    busy = spark.range(60_000).selectExpr(
        "id as log_id", "'busy' as run_file", "timestamp'2021-03-05' + make_dt_interval(id % 9) as stored_time", "int(hash(id) % 5000) as run_sec"
    )
    logs = logs.select(busy.columns).unionByName(busy)
    for part in (2, 0, 1, 2):
        trend.load_run_times(logs.where(F.dayofmonth("stored_time") % 3 == part), f"{scratch_dir}/trend", f"part-{part}")
    values = defaultdict(lambda: defaultdict(list))
    for file, day, seconds in logs.select("run_file", F.to_date("stored_time"), "run_sec").dropna().collect():
        values[file][day].append(seconds)
    rows = trend.run_time_trend(spark, f"{scratch_dir}/trend", {"p50": 0.5, "p95": 0.95}).collect()
    assert len(rows) == sum(map(len, values.values()))
    for file, day, n, *found in map(tuple, rows):
        span = sorted(v for back in range(7) for v in values[file].get(day - dt.timedelta(days=back), []))
        assert n == len(span)
        for share, value in zip((0.5, 0.95), found, strict=True):
            places = [i + 1 for i, v in enumerate(span) if v == value]
            assert places and min(abs(place - share * n) for place in places) <= 0.01 * n + 1
