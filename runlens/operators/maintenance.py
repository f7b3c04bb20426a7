"""Table maintenance: delete by query, retention, de-duplication, export, rollups.

Parquet tables are immutable, so every rewrite goes to a new location and
never over the table being read (see :func:`sources.tables.refuse_overlap`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.functions.records import encode_doc, utc_date
from runlens.operators.aggregate import sum_or_zero
from runlens.sources.tables import STORED_DATE, refuse_overlap, write_log_table

# Two stored rows describe the same run when all declared fields agree.
RUN_IDENTITY = list(S.DECLARED_COLUMNS)


def delete_by_query(df: DataFrame, predicate: Column, source: str, destination: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` without the rows matching ``predicate``; returns the counts.

    A row is deleted only when the predicate is true for it; a null result
    keeps the row.  The rewritten table keeps the schema even when empty.
    ``destination`` may not equal, contain or lie inside ``source``.
    Returns one row: ``deleted`` and ``remaining``.
    """
    refuse_overlap(source, destination)
    hit = F.coalesce(predicate, F.lit(False))
    kept = df.where(~hit)
    writer = kept.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(destination)
    return df.agg(F.count_if(hit).alias("deleted"), F.count_if(~hit).alias("remaining"))


def purge_logs(logs: DataFrame, before, source: str, destination: str) -> dict[str, int]:
    """Retention: writes the logs saved at or after ``before`` (or never saved).

    Returns ``deleted``, the number of logs removed, and ``remaining``; the
    counts read only the save times.
    """
    old = F.col("stored_time").isNotNull() & (F.col("stored_time") < F.lit(before))
    refuse_overlap(source, destination)
    write_log_table(logs.where(~old), destination)
    return logs.agg(F.count_if(old).alias("deleted"), F.count_if(~old).alias("remaining")).first().asDict()


def dedupe_stored_logs(logs: DataFrame) -> DataFrame:
    """One row per run stored several times: the copy with the lowest ``log_id``.

    Copies agree on all declared fields (nulls equal); other columns are not compared.  A grouped minimum combines copies on
    each map partition before the shuffle, so even a very large group of
    copies leaves each partition as one row.
    """
    others = [name for name in logs.columns if name not in [*RUN_IDENTITY, "log_id"]]
    grouped = logs.groupBy(*RUN_IDENTITY).agg(F.min(F.struct("log_id", *others)).alias("__first"))
    return grouped.select("__first.*", *RUN_IDENTITY).select(*logs.columns)


def duplicate_runs(logs: DataFrame) -> DataFrame:
    """Runs stored more than once: lowest id, number of copies, file and run time."""
    return (
        logs.groupBy(*RUN_IDENTITY)
        .agg(F.min("log_id").alias("first_log_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_log_id", "copies", "run_file", "run_time")
    )


def export_json(logs: DataFrame) -> DataFrame:
    """(log_id, doc): each log as a JSON document of its non-null declared fields."""
    return logs.select("log_id", encode_doc(logs).alias("doc"))


def write_json_docs(docs: DataFrame, destination: str) -> None:
    """Writes the documents as text files, one document per line."""
    docs.select("doc").write.mode("overwrite").text(destination)


# ---------------------------------------------------------------- rollup

_SLICE = "slice"


def daily_file_rollup(logs: DataFrame) -> DataFrame:
    """Runs and run seconds per (UTC save date, run file)."""
    base = logs.where(F.col("stored_time").isNotNull() & F.col("run_file").isNotNull())
    return base.groupBy(utc_date(F.col("stored_time")).alias(STORED_DATE), "run_file").agg(
        F.count(F.lit(1)).alias("docs"), sum_or_zero("run_sec").alias("run_sec_total")
    )


def load_rollup_slice(logs: DataFrame, table: str, slice_id: str) -> None:
    """Merges one slice of logs into the rollup table at ``table``.

    The table keeps one partial row per (date, file, slice), partitioned by
    date and slice.  Loading a slice replaces exactly that slice's
    partitions, so reloading it changes nothing, and slices may arrive in
    any order; late rows of an old day simply add a slice to that day.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", slice_id):
        raise ValueError(f"slice id {slice_id!r} must be letters, digits, '_', '.' or '-'")
    partial = daily_file_rollup(logs).withColumn(_SLICE, F.lit(slice_id))
    (
        partial.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(STORED_DATE, _SLICE)
        .parquet(table)
    )


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The rollup table: slices merged per (date, file)."""
    parts = spark.read.parquet(table)
    return parts.groupBy(STORED_DATE, "run_file").agg(
        F.sum("docs").cast("bigint").alias("docs"), F.sum("run_sec_total").cast("bigint").alias("run_sec_total")
    )


def compact_rollup(spark: SparkSession, table: str, destination: str, slice_id: str = "compacted") -> None:
    """Writes the merged rollup as a single slice to a new table location."""
    refuse_overlap(table, destination)
    merged = read_rollup(spark, table).withColumn(_SLICE, F.lit(slice_id))
    merged.write.mode("overwrite").partitionBy(STORED_DATE, _SLICE).parquet(destination)
