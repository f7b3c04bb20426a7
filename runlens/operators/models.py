"""Learned checks over the stored log table, fitted with Spark aggregations.

* Runtime anomalies: each run file's usual duration is summarised by quartiles
  fitted in one grouped pass; runs many times shorter or longer are flagged.
* Category suggestions: for logs no rule matches, suggest the category pair
  most often stored for the same run file, else for the same run title,
  else the most common pair overall.

Model tables have one row per run file or title.  They are written before
use, so Spark knows their size in bytes and broadcasts only small ones;
adaptive execution splits a hot run file in the other joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.aggregate import top_per_group
from runlens.session import work_dir


def _saved(model: DataFrame) -> DataFrame:
    """The fitted table, written once under the shared checkpoint folder.

    Scoring reuses it without refitting, and a lost executor reads it back
    instead of recomputing.
    """
    folder = work_dir(model.sparkSession, "model")
    model.write.parquet(folder)
    return model.sparkSession.read.schema(model.schema).parquet(folder)


# ------------------------------------------------------------ run times


def _timed(logs: DataFrame) -> DataFrame:
    """Runs with a file and a duration; a negative one stands for an unknown duration."""
    return logs.where(F.col("run_file").isNotNull() & (F.col("run_sec") >= 0))


def fit_runtime_model(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per run file: timed runs, first quartile, median and third quartile of ``run_sec``."""
    q = F.percentile_approx("run_sec", [0.25, 0.5, 0.75], accuracy)
    return _saved(
        _timed(logs).groupBy("run_file")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select(
            "run_file",
            "runs",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median_sec"),
            F.col("q")[2].alias("q3"),
        )
    )


def score_runtimes(
    logs: DataFrame, model: DataFrame, fence: float = 1.5, min_runs: int = 20, min_spread: float = 0.15, min_sec: float = 3.0
) -> DataFrame:
    """Scores every timed run against its file's model.

    Durations are compared by their logarithm (of seconds plus one), as they
    spread by factors and a duration cannot fall below zero.  ``spread`` is the
    distance of the quartiles there, at least ``min_spread``.  A run is
    anomalous when it lies more than ``fence`` spreads and ``min_sec`` seconds
    outside the quartiles and its file has ``min_runs`` runs.  ``score`` is
    the distance from the median in robust standard deviations.
    """
    runs = _timed(logs).select("log_id", "run_file", "run_sec").join(model, "run_file")
    spread = F.greatest(F.log1p("q3") - F.log1p("q1"), F.lit(min_spread))
    low = F.least(F.expm1(F.log1p("q1") - F.lit(fence) * spread), F.col("q1") - F.lit(min_sec))
    high = F.greatest(F.expm1(F.log1p("q3") + F.lit(fence) * spread), F.col("q3") + F.lit(min_sec))
    return runs.select(
        "log_id",
        "run_file",
        "run_sec",
        F.col("median_sec").alias("expected_sec"),
        low.alias("low_sec"),
        high.alias("high_sec"),
        ((F.log1p("run_sec") - F.log1p("median_sec")) / (spread / F.lit(1.349))).alias("score"),
        ((F.col("runs") >= min_runs) & ((F.col("run_sec") < low) | (F.col("run_sec") > high))).alias("is_anomaly"),
    )


# ------------------------------------------------------------ categories


def _majority(labelled: DataFrame, feature: str) -> DataFrame:
    counts = (
        labelled.where(F.col(feature).isNotNull())
        .groupBy(feature, "large_category", "medium_category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy(feature).agg(F.sum("n").alias("total"))
    best = top_per_group(
        counts, [feature], [F.desc("n"), F.asc("large_category"), F.asc("medium_category")], 1
    ).drop("rank")
    return best.join(totals, feature).select(
        feature,
        F.col("large_category").alias(f"{feature}_large"),
        F.col("medium_category").alias(f"{feature}_medium"),
        F.col("n").alias(f"{feature}_support"),
        (F.col("n") / F.col("total")).alias(f"{feature}_confidence"),
    )


def fit_category_model(labelled_logs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(by run file, by run title, overall) majority category pairs with confidence.

    Trains on logs whose both categories are stored.
    """
    labelled = labelled_logs.where(F.col("large_category").isNotNull() & F.col("medium_category").isNotNull())
    by_file = _saved(_majority(labelled, "run_file"))
    by_title = _saved(_majority(labelled, "run_title"))
    overall = _saved(
        labelled.groupBy("large_category", "medium_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "large_category", "medium_category")
        .limit(1)
        .select(
            F.col("large_category").alias("overall_large"),
            F.col("medium_category").alias("overall_medium"),
        )
    )
    return by_file, by_title, overall


def suggest_categories(logs: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame], min_support: int = 5) -> DataFrame:
    """Suggested categories for ``logs``: by run file, else run title, else overall.

    A run file's (or title's) majority pair is used only when it was seen on
    at least ``min_support`` training logs; thinner evidence backs off to the
    next, coarser level, which keeps sparse features from overfitting.
    """
    by_file, by_title, overall = model
    joined = logs.select("log_id", "run_file", "run_title").join(by_file, "run_file", "left")
    joined = joined.join(by_title, "run_title", "left")
    has_file = F.coalesce(F.col("run_file_support") >= min_support, F.lit(False))
    has_title = F.coalesce(F.col("run_title_support") >= min_support, F.lit(False))
    basis = F.when(has_file, F.lit("run_file")).when(has_title, F.lit("run_title")).otherwise(F.lit("overall"))

    def pick(by_file_col: str, by_title_col: str, overall_col: str) -> Column:
        # The overall pair is a one-row result, attached as a scalar subquery.
        fallback = overall.select(overall_col).scalar()
        return F.when(has_file, F.col(by_file_col)).when(has_title, F.col(by_title_col)).otherwise(fallback)

    return joined.select(
        "log_id",
        "run_file",
        "run_title",
        pick("run_file_large", "run_title_large", "overall_large").alias("suggested_large"),
        pick("run_file_medium", "run_title_medium", "overall_medium").alias("suggested_medium"),
        basis.alias("basis"),
        F.when(has_file, F.col("run_file_confidence"))
        .when(has_title, F.col("run_title_confidence"))
        .alias("confidence"),
    )
