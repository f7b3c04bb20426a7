"""Run time quantiles over any span of days, from one small sketch per run file and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.records import utc_date
from runlens.sources.tables import STORED_DATE

# Up to so many values a sketch is exact; beyond, ranks are off by a quarter of a percent.
SKETCH_SIZE = 2000
SUMMARY_SCHEMA = "run_file string, timed_docs bigint, sketch binary, stored_date date, slice string"


def load_run_times(logs: DataFrame, table: str, slice_id: str) -> None:
    """Adds the run times of one slice of logs, such as a day's, to the summary table.

    The table keeps one row per run file, stored date and slice.  Loading a slice
    again replaces its rows, and slices may come in any order; nothing that was
    loaded before is read.
    """
    timed = logs.where(F.col("run_file").isNotNull() & F.col("stored_time").isNotNull() & F.col("run_sec").isNotNull())
    sketched = timed.groupBy("run_file", utc_date(F.col("stored_time")).alias(STORED_DATE)).agg(
        F.count(F.lit(1)).alias("timed_docs"), F.kll_sketch_agg_bigint(F.col("run_sec").cast("bigint"), SKETCH_SIZE).alias("sketch")
    )
    writer = sketched.withColumn("slice", F.lit(slice_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(STORED_DATE, "slice").parquet(table)


def run_time_trend(spark: SparkSession, table: str, quantiles: dict[str, float], days: int = 7) -> DataFrame:
    """Per run file and stored date with runs: timed runs and quantiles of the last ``days`` days.

    Sketches of the days are merged; a busy file has one row per day and slice.
    """
    daily = spark.read.schema(SUMMARY_SCHEMA).parquet(table)
    number = F.unix_date(STORED_DATE)
    span = Window.partitionBy("run_file").orderBy(number).rangeBetween(1 - days, 0)
    merged = daily.select(
        "run_file",
        STORED_DATE,
        F.sum("timed_docs").over(span).alias("timed_docs"),
        F.kll_merge_agg_bigint("sketch").over(span).alias("sketch"),
    ).dropDuplicates(["run_file", STORED_DATE])
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name) for name, q in quantiles.items()]
    return merged.select("run_file", STORED_DATE, "timed_docs", *found)
