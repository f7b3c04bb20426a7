"""Ingest of the log topic into the stored log table, as a stream or a batch.

Both paths run the same steps on records not seen before:

1. decode and validate the payload (``functions.records``);
2. send refused records to a quarantine table with their reason;
3. stamp ``stored_time`` from the broker clock when the record has none;
4. give each record a log id packed from its partition and offset, so
   reruns and replays produce the same id;
5. match it with the rule table as it is at that moment: the winning rule
   labels it, and every matching rule gives an alert where alerts are kept;
6. write it partitioned by stored date.

Each micro-batch writes a folder of its own in every table and replaces that
folder when it runs again, so a restart at any point neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens import schema as S
from runlens.functions.records import stamp_stored_time, with_decoded
from runlens.operators.messages import RECORD_KEY, dedupe_redelivered, record_log_id, rejected_records
from runlens.operators.rules import apply_winner_labels, build_rule_index, with_matched_rules
from runlens.operators.upkeep import live_folders, read_live
from runlens.sources.tables import read_log_table, read_messages, read_rules, write_log_table
from runlens.streaming import source

BATCH_COLUMN = "ingest_batch"
# Folder of records that were refused first and stored later without their malformed fields.
SALVAGED = -1

QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, reason string, value string"
ALERT_SCHEMA = "msg_partition int, msg_offset bigint, rule_id bigint, priority int"
PROGRESS_COLUMNS = ["msg_partition", "next_offset", "stored", "rejected", "alerts"]


def batch_folder(table: str, batch_id: int) -> str:
    """The part of ``table`` that one micro-batch writes and may replace."""
    return f"{table}/{BATCH_COLUMN}={batch_id}"


def matched_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct records decoded and stamped, with the rules that match each."""
    decoded = with_decoded(records, "value").withColumnRenamed("value", "source_doc")
    stamped = decoded.withColumn("stored_time", stamp_stored_time(F.col("stored_time"), F.col("msg_time")))
    return with_matched_rules(stamped, build_rule_index(rules), "matched_rules")


def stored_rows(matched: DataFrame, *extra: str) -> DataFrame:
    """Rows of the stored log table, labelled by the winning rule, with ``extra`` columns."""
    won = matched.withColumn("winner", F.get("matched_rules", F.lit(0))).withColumn("log_id", record_log_id())
    return apply_winner_labels(won).select(*S.STORED_LOG_COLUMNS, *extra)


def alert_rows(matched: DataFrame) -> DataFrame:
    """One row for each accepted record and rule that matches it."""
    accepted = matched.where(F.col("reject_reason").isNull())
    return accepted.select(*RECORD_KEY, F.explode("matched_rules").alias("rule")).select(
        *RECORD_KEY, "rule.rule_id", "rule.priority"
    )


def write_records(
    records: DataFrame, batch_id: int, rules_path: str, output: str, quarantine: str, alerts: str | None = None
) -> None:
    """Decodes and matches distinct records once and writes them to all tables."""
    matched = matched_records(records, read_rules(records.sparkSession, rules_path)).drop("msg_key", "msg_time")
    # Kept on the executors for the writes below; lost parts are computed again.
    matched = matched.persist(StorageLevel.DISK_ONLY)
    try:
        write_log_table(stored_rows(matched.where(F.col("reject_reason").isNull())), batch_folder(output, batch_id))
        rejected_records(matched).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        if alerts:
            alert_rows(matched).write.mode("overwrite").parquet(batch_folder(alerts, batch_id))
    finally:
        matched.unpersist()


def start_ingest_stream(
    records: DataFrame,
    rules_path: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    alerts: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the streaming ingest of any stream of topic records.

    The rule table is read again for every micro-batch.  With ``alerts`` each
    match of a record and a rule is written there too.  See
    :func:`source.start` for ``checkpoint`` and ``trigger``.
    """
    return source.start(
        records,
        lambda new, batch_id: write_records(new, batch_id, rules_path, output, quarantine, alerts),
        checkpoint,
        trigger,
    )


def run_ingest_batch(spark: SparkSession, messages_path: str, rules_path: str, output: str, quarantine: str) -> None:
    """Loads one landed folder of records in one batch.

    Writes the same rows as the streaming ingest; a rerun replaces them.
    """
    write_records(dedupe_redelivered(read_messages(spark, messages_path)), 0, rules_path, output, quarantine)


def salvage_rejected(spark: SparkSession, messages_path: str, rules_path: str, output: str) -> DataFrame:
    """Adds refused records to the stored log table without their malformed fields.

    Records that are no JSON object stay refused.  ``dropped_fields`` of the
    result lists the payload keys left out.  A rerun replaces the rows.
    """
    refused = with_decoded(dedupe_redelivered(read_messages(spark, messages_path)), "value")
    partly_good = refused.where(F.size("dropped_fields") > 0).select(*S.MESSAGE_SCHEMA.fieldNames())
    matched = matched_records(partly_good, read_rules(spark, rules_path))
    folder = batch_folder(output, SALVAGED)
    write_log_table(stored_rows(matched, "dropped_fields"), folder)
    extra = "msg_partition int, msg_offset bigint, dropped_fields array<string>"
    return read_log_table(spark, folder, extra).select(*S.STORED_LOG_COLUMNS, "dropped_fields")


def read_stored(spark: SparkSession, output: str, salvaged: bool = True) -> DataFrame:
    """The stored log table as ingest and upkeep left it, with or without records that were refused first."""
    folders = live_folders(spark, output)
    if not salvaged:
        folders = [folder for folder in folders if f"{BATCH_COLUMN}={SALVAGED}/" not in folder]
    return read_live(spark, output, "msg_partition int, msg_offset bigint", folders).select(*S.STORED_LOG_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Refused records: key, reason and payload."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).drop(BATCH_COLUMN)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts emitted so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts).drop(BATCH_COLUMN)


def read_progress(spark: SparkSession, output: str, quarantine: str, alerts: str) -> DataFrame:
    """Per topic partition: the next offset, and the rows of the three kept tables.

    Reads no more of the tables than the record keys.  Salvaged records count as
    refused until upkeep merges them with others.
    """
    parts = [
        table.select(
            *RECORD_KEY, *[F.lit(int(name == column)).alias(column) for column in ("stored", "rejected", "alerts")]
        )
        for name, table in {
            "stored": read_stored(spark, output, salvaged=False),
            "rejected": read_quarantine(spark, quarantine),
            "alerts": read_alerts(spark, alerts),
        }.items()
    ]
    return (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy("msg_partition")
        .agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            *[F.sum(name).alias(name) for name in ("stored", "rejected", "alerts")],
        )
        .select(*PROGRESS_COLUMNS)
    )
