"""Time-based reports over the stored log table: gaps, staleness, delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.records import utc_date


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def run_gaps(logs: DataFrame, min_gap_seconds: int, bucket: str = "1 day") -> DataFrame:
    """Quiet periods longer than ``min_gap_seconds`` between consecutive runs of a file.

    Repeated run times of a file count once.  To keep a hot file from landing
    in one task, times are split into (file, time bucket) groups: gaps inside
    a bucket come from a window over that bucket alone, and gaps that cross
    buckets from a second window over one summary row (first and last time)
    per non-empty bucket.  Together they are exactly the gaps between
    neighbours.
    """
    times = (
        logs.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull())
        .select("run_file", "run_time")
        .distinct()
        .withColumn("__bucket", F.window("run_time", bucket).start)
    )
    inner_w = Window.partitionBy("run_file", "__bucket").orderBy("run_time")
    inner = times.select(
        "run_file",
        F.lag("run_time").over(inner_w).alias("gap_start"),
        F.col("run_time").alias("gap_end"),
    )
    edges = times.groupBy("run_file", "__bucket").agg(
        F.min("run_time").alias("__first"), F.max("run_time").alias("__last")
    )
    cross_w = Window.partitionBy("run_file").orderBy("__bucket")
    cross = edges.select(
        "run_file",
        F.lag("__last").over(cross_w).alias("gap_start"),
        F.col("__first").alias("gap_end"),
    )
    gaps = inner.unionByName(cross).where(F.col("gap_start").isNotNull())
    gap_sec = F.floor(_seconds_between("gap_end", "gap_start")).cast("bigint")
    return gaps.where(_seconds_between("gap_end", "gap_start") > F.lit(min_gap_seconds)).select(
        "run_file", "gap_start", "gap_end", gap_sec.alias("gap_sec")
    )


def stale_run_files(logs: DataFrame, as_of: datetime, stale_hours: int) -> DataFrame:
    """Run files whose latest run is more than ``stale_hours`` before ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    last = (
        logs.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull())
        .groupBy("run_file")
        .agg(F.max("run_time").alias("last_run"))
    )
    age_us = F.unix_micros(at) - F.unix_micros("last_run")
    return last.where(age_us > F.lit(stale_hours * 3600 * 1_000_000)).select(
        "run_file", "last_run", F.floor(age_us / F.lit(3600 * 1_000_000)).cast("bigint").alias("hours_since")
    )


def ingest_delay_stats(logs: DataFrame, late_seconds: int) -> DataFrame:
    """Per UTC save day: runs, mean and largest delay from running to saving, late runs."""
    base = logs.where(F.col("run_time").isNotNull() & F.col("stored_time").isNotNull())
    delay = _seconds_between("stored_time", "run_time")
    return base.groupBy(utc_date(F.col("stored_time")).alias("stored_date")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.avg(delay).alias("avg_delay_sec"),
        F.floor(F.max(delay)).cast("bigint").alias("max_delay_sec"),
        F.count_if(delay > F.lit(late_seconds)).alias("late_docs"),
    )


_HOUR_US = 3_600_000_000


def run_concurrency_by_hour(runs: DataFrame) -> DataFrame:
    """Per UTC hour with a run in progress: runs started, most at one moment, and seconds spent.

    A run is in progress from ``run_time`` until ``run_sec`` seconds later,
    the end excluded.  Runs become a gain and a loss of one at two moments,
    summed per moment before the shuffle; each hour then orders its own
    moments.  What an hour takes over from earlier ones is a running sum over
    one row per hour, so that last step grows with the time span only.
    """
    timed = runs.where(F.col("run_time").isNotNull() & (F.col("run_sec") > 0))
    begin = F.unix_micros("run_time")
    end = begin + F.col("run_sec").cast("bigint") * F.lit(1_000_000)
    moments = (
        timed.select(
            F.inline(
                F.array(
                    F.struct(begin.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
                    F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
                )
            )
        )
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumn("into", F.pmod("at", F.lit(_HOUR_US)))
        .withColumn("hour", F.col("at") - F.col("into"))
    )
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = (
        moments.withColumn("running", so_far)
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.max("running").alias("top"),
            F.min("into").alias("first"),
            F.sum("started").alias("started"),
            F.sum(F.col("change") * (F.lit(_HOUR_US) - F.col("into")).cast("decimal(20,0)")).alias("spent"),
        )
    )
    in_order = Window.orderBy("hour")
    carried = F.col("after") - F.col("change")
    linked = hours.withColumn("after", F.sum("change").over(in_order)).withColumn("next", F.lead("hour").over(in_order))
    busy = linked.select(
        "hour",
        "started",
        (carried + F.greatest("top", F.when(F.col("first") > 0, F.lit(0)))).alias("peak_runs"),
        ((carried * F.lit(_HOUR_US) + F.col("spent")) / F.lit(1_000_000)).cast("double").alias("busy_sec"),
    ).where("peak_runs > 0")
    # Hours in which nothing starts or ends, while runs go on.
    between = F.sequence(F.col("hour") + F.lit(_HOUR_US), F.col("next") - F.lit(_HOUR_US), F.lit(_HOUR_US))
    quiet = linked.where((F.col("after") > 0) & (F.col("next") - F.col("hour") > F.lit(_HOUR_US))).select(
        F.explode(between).alias("hour"),
        F.lit(0).cast("bigint").alias("started"),
        F.col("after").alias("peak_runs"),
        (F.col("after") * F.lit(3600.0)).alias("busy_sec"),
    )
    return busy.unionByName(quiet).withColumn("hour", F.timestamp_micros("hour"))
