"""Continuous reports over the log topic.

A report turns records into rows and merges rows by key.  Each micro-batch
writes its merged rows to a folder of its own in the result table, and every
so often one that takes in all folders before it; readers merge from there on.
So the table is brought up to date in place, a reader never has many folders
to merge, and a micro-batch that runs again replaces its own rows.  No running
state is kept beside the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runlens.functions.predicates import between
from runlens.operators.aggregate import sum_or_zero
from runlens.operators.messages import decoded_distinct
from runlens.sources.tables import read_rules
from runlens.streaming import source
from runlens.streaming.ingest import BATCH_COLUMN, alert_rows, batch_folder, matched_records

# Every so many micro-batches the folders of a result table are merged into one.
MERGE_EVERY = 50


@dataclass(frozen=True)
class Report:
    """``rows`` of a set of new records, and ``merge`` for rows of any number of sets."""

    schema: str
    rows: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def _accepted(records: DataFrame, columns: list[str]) -> DataFrame:
    return decoded_distinct(records, columns, F.col("reject_reason").isNull(), distinct=False)


def _merged_from(batch_id: int) -> int:
    """The newest micro-batch up to ``batch_id`` that took in all before it."""
    return (batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1


def _folders(spark: SparkSession, report: Report, table: str, first: int) -> DataFrame:
    schema = StructType.fromDDL(f"{report.schema}, {BATCH_COLUMN} bigint")
    return spark.read.schema(schema).parquet(table).where(F.col(BATCH_COLUMN) >= first)


def update_report(report: Report, new: DataFrame, batch_id: int, table: str) -> None:
    """Writes what one micro-batch of new records adds to the result table."""
    rows = report.rows(new)
    if batch_id and _merged_from(batch_id) == batch_id:
        before = _folders(new.sparkSession, report, table, _merged_from(batch_id - 1))
        rows = rows.unionByName(before.where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN))
    report.merge(rows).write.mode("overwrite").parquet(batch_folder(table, batch_id))


def start_report(
    records: DataFrame, report: Report, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps a report up to date from any stream of topic records; see :func:`source.start`."""
    return source.start(
        records, lambda new, batch_id: update_report(report, new, batch_id, table), checkpoint, trigger
    )


def read_report(spark: SparkSession, report: Report, table: str) -> DataFrame:
    """The result table as it stands, one row for each key."""
    newest = _folders(spark, report, table, -1).agg(F.max(BATCH_COLUMN)).first()[0]
    return report.merge(_folders(spark, report, table, _merged_from(newest or 0)).drop(BATCH_COLUMN))


# ------------------------------------------------------------- rankings


def file_totals(lo: datetime, hi: datetime) -> Report:
    """Records saved in ``[lo, hi]`` and their run seconds, for each run file."""

    def rows(new: DataFrame) -> DataFrame:
        saved = _accepted(new, ["run_file", "stored_time", "run_sec"])
        return saved.where(between("stored_time", lo, hi) & F.col("run_file").isNotNull()).select(
            "run_file", F.lit(1).cast("bigint").alias("doc_count"), F.col("run_sec").cast("double").alias("rank_sum")
        )

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("run_file").agg(
            F.sum("doc_count").alias("doc_count"), sum_or_zero("rank_sum", "double").alias("rank_sum")
        )

    return Report("run_file string, doc_count bigint, rank_sum double", rows, merge)


def busiest(totals: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` busiest files of :func:`file_totals`, ties by file name."""
    return totals.orderBy(F.desc("doc_count"), F.asc("run_file")).limit(size)


def _hourly_rows(new: DataFrame) -> DataFrame:
    timed = _accepted(new, ["run_file", "run_time", "run_sec"])
    return timed.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull()).select(
        F.date_trunc("hour", "run_time").alias("hour"),
        "run_file",
        F.lit(1).cast("bigint").alias("records"),
        F.col("run_sec").cast("bigint").alias("run_sec_total"),
    )


def _merge_hours(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour", "run_file").agg(
        F.sum("records").alias("records"), sum_or_zero("run_sec_total").alias("run_sec_total")
    )


# Records and run seconds for each hour of run time and run file.  A record
# counts in its own hour however late it arrives.
HOURLY_FILE_TOTALS = Report(
    "hour timestamp, run_file string, records bigint, run_sec_total bigint", _hourly_rows, _merge_hours
)

_LATEST_ORDER = ["run_time", "msg_time", "msg_partition", "msg_offset", "run_title", "run_sec"]


def _run_rows(new: DataFrame) -> DataFrame:
    runs = _accepted(new, ["run_file", "run_time", "msg_time", "run_title", "run_sec"])
    return runs.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull()).select("run_file", *_LATEST_ORDER)


def _merge_latest(parts: DataFrame) -> DataFrame:
    return parts.groupBy("run_file").agg(F.max(F.struct(*_LATEST_ORDER)).alias("latest")).select("run_file", "latest.*")


# The latest run of each run file; ties on run time go to the later delivery,
# then the larger partition, then the larger offset.
LATEST_RUNS = Report(
    "run_file string, run_time timestamp, msg_time timestamp, msg_partition int, msg_offset bigint, "
    "run_title string, run_sec int",
    _run_rows,
    _merge_latest,
)


# ------------------------------------------------------------- silences


def _seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def active_times(silent_seconds: int) -> Report:
    """Per run file, the stretches of time in which it never stayed silent for longer than ``silent_seconds``.

    A late record extends, joins or adds a stretch, so the order of arrival does
    not matter.  Records without a run file, refused ones included, have stretches
    of their own: they show how far the topic has come.
    """

    def rows(new: DataFrame) -> DataFrame:
        seen = decoded_distinct(new, ["msg_time", "run_file", "reject_reason"], distinct=False)
        file = F.when(F.col("reject_reason").isNull(), F.col("run_file")).alias("run_file")
        # Records of one such slot are never further apart than the limit.
        slot = F.floor(F.unix_micros("msg_time") / F.lit(silent_seconds * 1_000_000))
        slots = seen.groupBy(file, slot.alias("slot")).agg(F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))
        return slots.drop("slot")

    def merge(parts: DataFrame) -> DataFrame:
        order = Window.partitionBy("run_file").orderBy("first", "last")
        reached = parts.withColumn("reached", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        starts = F.coalesce(_seconds("first", "reached") > silent_seconds, F.lit(True)).cast("int")
        numbered = reached.withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy("run_file", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")

    return Report("run_file string, first timestamp, last timestamp", rows, merge)


def silences(active: DataFrame, silent_seconds: int) -> DataFrame:
    """One alert per silence between the stretches of :func:`active_times`; ``resumed_at`` is null while it lasts."""
    following = F.lead("first").over(Window.partitionBy("run_file").orderBy("first"))
    alerts = active.withColumn("resumed_at", following).withColumn("now", active.agg(F.max("last")).scalar())
    silent = F.col("resumed_at").isNotNull() | (_seconds("now", "last") > silent_seconds)
    return alerts.where(F.col("run_file").isNotNull() & silent).select("run_file", F.col("last").alias("silent_from"), "resumed_at")


# -------------------------------------------------------------- windows

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, run_file string, records bigint"


def start_window_counts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    width: str = "10 minutes",
    lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run counts per file and time window that close after a lateness allowance.

    The watermark trails the largest run time seen by ``lateness``; a window
    is emitted once, when the watermark passes its end, and records for an
    already closed window are dropped.  Copies of a record are recognised
    until then too, so all state is bounded by the open windows.
    """
    runs = _accepted(records, ["run_file", "run_time"])
    counts = (
        runs.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull())
        .withWatermark("run_time", lateness)
        .dropDuplicatesWithinWatermark(["msg_partition", "msg_offset"])
        .groupBy(F.window("run_time", width), "run_file")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("window.start", "window.end", "run_file", "records")
        .toDF("window_start", "window_end", "run_file", "records")
    )
    writer = (
        counts.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(batch_folder(table, batch_id)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return source.start_with_state_partitions(writer, records.sparkSession)


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Closed windows emitted so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(table).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- alerts


def start_alerts(
    records: DataFrame, rules_path: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emits one alert for each new record and rule that matches it.

    Rules are those of the table at that moment; see :func:`source.start`.
    """

    def match(new: DataFrame, batch_id: int) -> None:
        matched = matched_records(new, read_rules(new.sparkSession, rules_path))
        alert_rows(matched).write.mode("overwrite").parquet(batch_folder(table, batch_id))

    return source.start(records, match, checkpoint, trigger)
