"""Bucket aggregations over the stored log table.

All aggregations are plain ``groupBy().agg()`` calls: Spark aggregates each
input partition first and shuffles only one partial row per key and
partition, so a hot run file holding a large share of the rows costs no
more shuffle than any other key.  Top-N cuts use ``orderBy().limit()``,
which Spark runs as a per-partition top-N followed by a final merge, never
a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.predicates import between


def sum_or_zero(col: str | Column, dtype: str = "bigint") -> Column:
    """Sum of the non-null values, 0 when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def in_range(df: DataFrame, field: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``field`` is non-null and within ``[lo, hi]``."""
    return df.where(between(field, lo, hi))


def term_buckets(df: DataFrame, field: str, metrics: dict[str, Column] | None = None) -> DataFrame:
    """One bucket per non-null value of ``field``: ``doc_count`` and metrics.

    Values compare exactly; rows lacking the field form no bucket.
    """
    aggs = [F.count(F.lit(1)).alias("doc_count")]
    aggs += [expr.alias(name) for name, expr in (metrics or {}).items()]
    return df.where(F.col(field).isNotNull()).groupBy(field).agg(*aggs)


def top_buckets(buckets: DataFrame, key: str, size: int = 10, order_by: Sequence[str] = ("doc_count",)) -> DataFrame:
    """The ``size`` buckets with the largest ``order_by`` values, then ``key`` ascending."""
    order = [F.desc(c) for c in order_by] + [F.asc(key)]
    return buckets.orderBy(*order).limit(size)


def rank_files(logs: DataFrame, lo, hi, size: int = 10, order_by: Sequence[str] = ("doc_count",)) -> DataFrame:
    """Run files with the most runs saved in ``[lo, hi]``, with total run seconds.

    ``rank_sum`` is the sum of non-null ``run_sec`` as a double (0.0 when
    there are none).  Ranking is by count unless ``order_by`` says otherwise.
    """
    window = in_range(logs.select("run_file", "stored_time", "run_sec"), "stored_time", lo, hi)
    buckets = term_buckets(window, "run_file", {"rank_sum": sum_or_zero("run_sec", "double")})
    return top_buckets(buckets, "run_file", size, order_by).select("run_file", "doc_count", "rank_sum")


def hit_count(df: DataFrame, where: Column) -> DataFrame:
    """One row, ``total``: the exact number of rows matching ``where``."""
    return df.where(where).agg(F.count(F.lit(1)).alias("total"))


def other_doc_count(df: DataFrame, key: str, size: int = 10) -> DataFrame:
    """Rows of ``df`` in the ``key`` buckets that a top-``size`` cut by count leaves out.

    The count of all rows with a non-null key (a plain global count) minus
    the counts of the top buckets; no global window gathers the buckets in
    one task.
    """
    keyed = df.where(F.col(key).isNotNull())
    top = top_buckets(term_buckets(keyed, key), key, size).select((-F.col("doc_count")).alias("n"))
    every = keyed.agg(F.count(F.lit(1)).alias("n"))
    return every.unionByName(top).agg(sum_or_zero("n").alias("other_doc_count"))


def category_counts(logs: DataFrame) -> DataFrame:
    """Two-level category counts, with the total of each top-level category.

    ``large_doc_count`` counts all rows of the top-level category, including
    rows whose second level is null; pairs with a null part form no row.
    """
    pairs = (
        logs.where(F.col("large_category").isNotNull())
        .groupBy("large_category", "medium_category")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    totals = pairs.withColumn(
        "large_doc_count", F.sum("doc_count").over(Window.partitionBy("large_category"))
    )
    return totals.where(F.col("medium_category").isNotNull()).select(
        "large_category", "medium_category", "doc_count", "large_doc_count"
    )


def hourly_histogram(logs: DataFrame, time_field: str = "stored_time") -> DataFrame:
    """Runs and total run seconds per UTC hour of ``time_field``."""
    return (
        logs.where(F.col(time_field).isNotNull())
        .groupBy(F.date_trunc("hour", time_field).alias("hour"))
        .agg(F.count(F.lit(1)).alias("doc_count"), sum_or_zero("run_sec", "double").alias("run_sec_total"))
    )


def run_sec_stats(logs: DataFrame) -> DataFrame:
    """Per run file: runs, timed runs and min/max/total/mean duration."""
    stats = (
        logs.where(F.col("run_file").isNotNull())
        .groupBy("run_file")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.count("run_sec").alias("timed_docs"),
            F.min("run_sec").alias("min_sec"),
            F.max("run_sec").alias("max_sec"),
            sum_or_zero("run_sec").alias("total_sec"),
        )
    )
    avg = F.when(F.col("timed_docs") > 0, F.col("total_sec").cast("double") / F.col("timed_docs"))
    return stats.withColumn("avg_sec", avg)


def group_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and total run seconds per group; null keys form their own group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("docs"), sum_or_zero("run_sec").alias("run_sec_total")
    )


def distinct_per_group(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Exact number of distinct ``value`` per group.

    Values are made distinct before they are counted, so a hot group is spread
    by its values and each map partition sends a value once.
    """
    pairs = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias(name))


def approx_quantiles_per_group(df: DataFrame, group: str, value: str, quantiles: dict[str, float], accuracy: int = 1000) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value``.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group
    and returns actual values, with rank error at most ``n / accuracy``.
    """
    base = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    aggs = [F.count(F.lit(1)).alias("timed_docs")]
    aggs += [
        F.percentile_approx(value, q, accuracy).alias(name) for name, q in quantiles.items()
    ]
    return base.groupBy(group).agg(*aggs)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` as a group limit applied to every map
    partition before the shuffle, so even a hot group ships at most ``k``
    rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def windowed_ranking(logs: DataFrame, width: str = "10 minutes", size: int = 10) -> DataFrame:
    """The count ranking of run files repeated for every aligned time window.

    Windows are aligned UTC ranges of ``stored_time``, start included and
    end excluded; each keeps its ``size`` busiest files.
    """
    base = logs.where(F.col("stored_time").isNotNull() & F.col("run_file").isNotNull())
    buckets = base.groupBy(F.window("stored_time", width).start.alias("window_start"), "run_file").agg(
        F.count(F.lit(1)).alias("doc_count"), sum_or_zero("run_sec", "double").alias("rank_sum")
    )
    ranked = top_per_group(buckets, ["window_start"], [F.desc("doc_count"), F.asc("run_file")], size)
    return ranked.select("window_start", F.col("rank").cast("int"), "run_file", "doc_count", "rank_sum")
