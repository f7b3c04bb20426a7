"""Named model jobs over a folder of run-log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import models
from runlens.operators.rule_learning import held_out_accuracy, learn_rules
from runlens.operators.rules import apply_winner_labels, unmatched_logs, with_winner
from runlens.sources import tables as T


def runtime_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed stored run scored against its run file's usual duration."""
    logs = T.read_run_logs(spark, T.table_path(tables_dir, "run_logs"))
    return models.score_runtimes(logs, models.fit_runtime_model(logs))


def category_suggestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested categories for the stored logs that no rule matches.

    Trained on all stored logs that carry both categories.
    """
    logs = T.read_run_logs(spark, T.table_path(tables_dir, "run_logs"))
    rules = T.read_rules(spark, T.table_path(tables_dir, "log_rules"))
    model = models.fit_category_model(logs)
    return models.suggest_categories(unmatched_logs(logs, rules), model)


def learned_label_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the present label rules come to, as learned rules that never overlap.

    Learned from the stored logs that some rule labels, and numbered behind
    the present rules.  A fifth of the logs, by a checksum of their id, is not
    learned from; each rule tells how many of them it matches and labels the same.
    """
    logs = T.read_run_logs(spark, T.table_path(tables_dir, "run_logs"))
    rules = T.read_rules(spark, T.table_path(tables_dir, "log_rules"))
    won = with_winner(logs.drop("source_doc"), rules).where("winner is not null")
    labelled = apply_winner_labels(won).drop("winner")
    held_out = F.coalesce(F.crc32(F.col("log_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    last = rules.agg(F.max("rule_id")).first()[0] or 0
    return held_out_accuracy(learn_rules(labelled.where(~held_out), last + 1), labelled.where(held_out))
