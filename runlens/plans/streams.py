"""Named streaming and ingest jobs over a folder of run-log tables.

Each job streams the landed topic records of ``log_messages`` to the end,
with its outputs and checkpoint in a fresh folder under the session's shared
checkpoint folder, and returns the resulting table.  The ``start`` functions
they call take any stream of topic records, such as a Kafka topic, and a
trigger that keeps them running until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.plans import params as P
from runlens.session import work_dir
from runlens.sources.tables import table_path
from runlens.streaming import ingest, live
from runlens.streaming.source import message_stream


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic records as a stream.

    A stream source needs a folder or a glob pattern; the one-character
    class matches exactly the table file.
    """
    return message_stream(spark, f"{tables_dir.rstrip('/')}/log_messages.parque[t]")


def ingest_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the topic into a new stored log table and returns that table."""
    out = work_dir(spark, "ingest_stream")
    ingest.start_ingest_stream(
        _landed(spark, tables_dir),
        table_path(tables_dir, "log_rules"),
        f"{out}/logs",
        f"{out}/quarantine",
        f"{out}/checkpoint",
    ).awaitTermination()
    return ingest.read_stored(spark, f"{out}/logs")


def live_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps stored logs, quarantine and rule alerts from one reading of the topic.

    Returns, per topic partition, the next offset and the rows of each table.
    """
    out = work_dir(spark, "live_logs")
    tables = f"{out}/logs", f"{out}/quarantine", f"{out}/alerts"
    ingest.start_ingest_stream(
        _landed(spark, tables_dir), table_path(tables_dir, "log_rules"), *tables[:2], f"{out}/checkpoint", tables[2]
    ).awaitTermination()
    return ingest.read_progress(spark, *tables)


def ingest_log_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the landed topic records into a new stored log table in one batch."""
    out = work_dir(spark, "ingest_batch")
    ingest.run_ingest_batch(
        spark,
        table_path(tables_dir, "log_messages"),
        table_path(tables_dir, "log_rules"),
        f"{out}/logs",
        f"{out}/quarantine",
    )
    return ingest.read_stored(spark, f"{out}/logs")


def salvage_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores refused records without their malformed fields and names these fields."""
    messages, rules = table_path(tables_dir, "log_messages"), table_path(tables_dir, "log_rules")
    return ingest.salvage_rejected(spark, messages, rules, f"{work_dir(spark, 'salvage')}/logs")


def match_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for every (record, matching rule) of the topic stream."""
    out = work_dir(spark, "alerts")
    live.start_alerts(
        _landed(spark, tables_dir), table_path(tables_dir, "log_rules"), f"{out}/alerts", f"{out}/checkpoint"
    ).awaitTermination()
    return ingest.read_alerts(spark, f"{out}/alerts")


def _report(spark: SparkSession, tables_dir: str, report: live.Report, job: str) -> DataFrame:
    out = work_dir(spark, job)
    live.start_report(_landed(spark, tables_dir), report, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return live.read_report(spark, report, f"{out}/table")


def stream_rank_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest run files of the ranking window, from running totals of the topic stream."""
    return live.busiest(_report(spark, tables_dir, live.file_totals(*P.RANK_RANGE), "stream_rank"), P.TOP_SIZE)


def stream_hourly_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (hour, run file) running totals from the topic stream."""
    return _report(spark, tables_dir, live.HOURLY_FILE_TOTALS, "hourly_totals")


def latest_run_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run file, the latest run seen on the topic stream."""
    latest = _report(spark, tables_dir, live.LATEST_RUNS, "latest_run")
    return latest.select("run_file", "run_time", "run_title", "run_sec", "msg_partition", "msg_offset")


def silent_file_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for run files that sent no record for over six hours, open ones included."""
    active = _report(spark, tables_dir, live.active_times(P.RUN_GAP_SECONDS), "silent_files")
    return live.silences(active, P.RUN_GAP_SECONDS)


def watermarked_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed ten-minute windows of runs per file, with a one-hour lateness allowance."""
    out = work_dir(spark, "window_counts")
    live.start_window_counts(_landed(spark, tables_dir), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return live.read_window_counts(spark, f"{out}/counts")
