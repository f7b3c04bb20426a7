"""Upkeep of the stored log table in place, while streams write it and readers read it.

Every writer adds folders, one for each date, and nothing is ever changed or
removed in them.  What upkeep rewrites goes to new folders beside the table.  A
small change list names the folders that these replace; it grows by one file per
run, which appears whole or not at all.  So

* a stop at any point leaves the table as it was, and the next run does the work;
* readers that have started go on reading the folders they started with;
* folders that an ingest adds meanwhile belong to the table at once, and a
  micro-batch that runs again writes into a folder that stays replaced.

Replaced folders are left for the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens import schema as S
from runlens.functions.predicates import null_safe
from runlens.operators.maintenance import RUN_IDENTITY, dedupe_stored_logs
from runlens.operators.search import with_client_ip
from runlens.session import ensure_utc
from runlens.sources.tables import STORED_DATE, write_log_table

CHANGE_SCHEMA = "folder string, live boolean"
# Two files below this size in one date are merged.
SMALL_FILE_BYTES = 16 * 2**20
REPORT_COLUMNS = [STORED_DATE, "docs_before", "excluded", "duplicates", "docs_after"]


def _folder(file: str) -> str:
    """The folder of a file, written in one way whatever function named the file."""
    return unquote(file).rsplit("/", 1)[0].replace("file:///", "file:/")


def _changes(spark: SparkSession, table: str) -> dict[str, bool]:
    try:
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{table}_changes").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    # A folder that one run added and a later one replaced is gone.
    return {row["folder"]: row["live"] for row in sorted(changes, key=lambda row: not row["live"])}


def live_folders(spark: SparkSession, table: str) -> list[str]:
    """The date folders that make up the table now."""
    changes = _changes(spark, table)
    written = {_folder(file) for file in spark.read.schema(S.RUN_LOG_SCHEMA).parquet(table).inputFiles()}
    return sorted((written - changes.keys()) | {folder for folder, live in changes.items() if live})


def read_live(spark: SparkSession, table: str, extra: str = "", folders: Iterable[str] | None = None) -> DataFrame:
    """The table as it stands, or some of its ``folders``.  ``extra`` declares further columns as DDL."""
    ensure_utc(spark)
    schema = StructType(S.RUN_LOG_SCHEMA.fields + (StructType.fromDDL(extra).fields if extra else []))
    folders = list(live_folders(spark, table) if folders is None else folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_folders(table: str, replaced: list[str], rows: DataFrame) -> None:
    """Puts ``rows`` in the place of the ``replaced`` folders, all at once."""
    spark = rows.sparkSession
    target = f"{table}_upkeep/{uuid.uuid4().hex}"
    write_log_table(rows, target)
    added = {_folder(file) for file in spark.read.schema(S.RUN_LOG_SCHEMA).parquet(target).inputFiles()}
    changes = [(folder, False) for folder in replaced] + [(folder, True) for folder in sorted(added)]
    spark.createDataFrame(changes, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}_changes")


def delete_logs(spark: SparkSession, table: str, predicate: Column, extra: str = "") -> dict[str, int]:
    """Deletes the logs for which ``predicate`` is true; returns how many were deleted and remain.

    Only date folders that hold such logs are rewritten.
    """
    logs = read_live(spark, table, extra)
    hit = null_safe(predicate)
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "/")
    counts = logs.groupBy(folder.alias("folder")).agg(F.count_if(hit).alias("deleted"), F.count_if(~hit).alias("remaining")).collect()
    touched = [_folder(row["folder"]) for row in counts if row["deleted"]]
    if touched:
        replace_folders(table, touched, read_live(spark, table, extra, touched).where(~hit))
    return {name: sum(row[name] for row in counts) for name in ("deleted", "remaining")}


def _scattered(spark: SparkSession, folders: list[str]) -> set[str]:
    """The dates (as named in their folders) whose logs lie in two small files or more."""
    if not folders:
        return set()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
    small = files.where(F.col("length") < SMALL_FILE_BYTES).groupBy(F.regexp_extract("path", f"{STORED_DATE}=([^/]*)/[^/]*$", 1).alias("date"))
    return {row["date"] for row in small.count().where("count > 1").collect()}


def maintain_logs(spark: SparkSession, table: str, excluded: DataFrame, extra: str = "") -> DataFrame:
    """Deletes logs of ``excluded`` clients, drops runs stored twice and merges small files.

    Copies agree on the time they were stored, so each date is judged and
    rewritten by itself, and dates with nothing to do keep their files.  Returns,
    per stored date, the logs before, deleted for their client, dropped as copies
    and left.
    """
    folders = live_folders(spark, table)
    listed = excluded.select(F.col("client_ip").alias("listed_ip")).where("listed_ip is not null").distinct()

    def judged(some: list[str]) -> DataFrame:
        logs = with_client_ip(read_live(spark, table, extra, some), "__ip")
        marked = logs.join(listed, logs["__ip"] == listed["listed_ip"], "left").drop("__ip")
        return marked.withColumn("__excluded", F.col("listed_ip").isNotNull()).drop("listed_ip")

    # Copies combine on each map partition, so even many of them are one row each.
    runs = judged(folders).groupBy(*RUN_IDENTITY, "__excluded").agg(F.count(F.lit(1)).alias("copies"))
    counted = runs.groupBy(F.to_date("stored_time").alias(STORED_DATE)).agg(
        F.sum("copies").alias("docs_before"),
        F.coalesce(F.sum(F.when(F.col("__excluded"), F.col("copies"))), F.lit(0)).alias("excluded"),
        F.count_if(~F.col("__excluded")).alias("docs_after"),
    )
    duplicates = F.col("docs_before") - F.col("excluded") - F.col("docs_after")
    # One row per date.
    report = counted.withColumn("duplicates", duplicates).select(*REPORT_COLUMNS).collect()

    changed = {str(row[STORED_DATE] or "__HIVE_DEFAULT_PARTITION__") for row in report if row["docs_after"] < row["docs_before"]}
    changed |= _scattered(spark, folders)
    replaced = [folder for folder in folders if folder.rsplit("=", 1)[-1] in changed]
    if replaced:
        kept = judged(replaced).where(~F.col("__excluded")).drop("__excluded")
        replace_folders(table, replaced, dedupe_stored_logs(kept))
    return spark.createDataFrame(report, counted.withColumn("duplicates", duplicates).select(*REPORT_COLUMNS).schema)
