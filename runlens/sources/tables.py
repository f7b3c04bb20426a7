"""Reading and writing the run-log tables as Parquet.

Readers always apply the fixed schemas of :mod:`runlens.schema`, so column
pruning and filter pushdown reach the Parquet scan and no schema is
inferred.  Writers never write over a table while reading it: Spark would
erase the destination before the read finishes.
"""

from __future__ import annotations

import os
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens import schema as S
from runlens.functions.predicates import between
from runlens.functions.records import utc_date
from runlens.operators.rules import is_refused
from runlens.session import ensure_utc

STORED_DATE = "stored_date"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_run_logs(spark: SparkSession, path: str, saved: tuple[datetime, datetime] | None = None) -> DataFrame:
    """The stored log table; extra partition columns are dropped.

    ``saved`` keeps the logs stored in that range, both bounds included.  On a
    table partitioned by the date of storing, other dates are not read.
    """
    logs = _read(spark, path, S.RUN_LOG_SCHEMA)
    if saved:
        logs = logs.where(between("stored_time", *saved))
        if STORED_DATE in logs.columns:
            first, last = (utc_date(F.lit(bound)) for bound in saved)
            logs = logs.where(F.col(STORED_DATE).between(first, last))
    return logs.select(*S.RUN_LOG_COLUMNS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic records landed as Parquet."""
    return _read(spark, path, S.MESSAGE_SCHEMA)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Stored classification rules."""
    return _read(spark, path, S.RULE_SCHEMA)


def read_rule_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of the rule table."""
    return _read(spark, path, S.RULE_CHANGE_SCHEMA)


def read_excluded_clients(spark: SparkSession, path: str) -> DataFrame:
    """Client addresses to leave out of searches."""
    return _read(spark, path, S.EXCLUDED_CLIENT_SCHEMA)


def _local_path(path: str) -> str:
    parsed = urlparse(path)
    raw = parsed.path if parsed.scheme in ("", "file") else f"{parsed.scheme}://{parsed.netloc}{parsed.path}"
    return os.path.normpath(raw) if parsed.scheme in ("", "file") else raw.rstrip("/")


def refuse_overlap(source: str, destination: str) -> None:
    """Raise when ``destination`` equals, contains or lies inside ``source``."""
    src, dst = _local_path(source), _local_path(destination)
    if src == dst or src.startswith(dst.rstrip("/") + "/") or dst.startswith(src.rstrip("/") + "/"):
        raise ValueError(f"refusing to write {destination!r} while reading {source!r}")


def with_stored_date(df: DataFrame) -> DataFrame:
    """Adds the partition column: the UTC date of ``stored_time``."""
    return df.withColumn(STORED_DATE, utc_date(F.col("stored_time")))


def write_log_table(df: DataFrame, path: str) -> None:
    """Writes logs partitioned by the UTC date they were stored, in place of what ``path`` holds.

    Rows are gathered by date and sorted by the time they were stored, so a
    date has few files and each covers a short range of times.
    """
    out = with_stored_date(df).hint("rebalance", STORED_DATE).sortWithinPartitions(STORED_DATE, "stored_time")
    out.write.mode("overwrite").partitionBy(STORED_DATE).parquet(path)


def write_rule_table(rules: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Stores rules under the fixed rule schema; returns the refused ones.

    A rule with a clause on a field the log table does not declare is
    refused: it is not written, and comes back to the caller instead.
    """
    shaped = rules.select(*[F.col(f.name).cast(f.dataType) for f in S.RULE_SCHEMA.fields])
    refused = F.coalesce(is_refused(F.col("query")), F.lit(False))
    shaped.where(~refused).write.mode(mode).parquet(path)
    return shaped.where(refused)


def read_log_table(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """Reads a table written by :func:`write_log_table` under its columns.

    ``extra`` declares further columns as DDL, such as ``"client_ip string"``.
    The schema is fixed, so a table that has no rows left can be read too.
    """
    ensure_utc(spark)
    schema = StructType(S.RUN_LOG_SCHEMA.fields + (StructType.fromDDL(extra).fields if extra else []))
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
