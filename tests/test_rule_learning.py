"""Learned label rules: accuracy on held-out logs, exact paths, and storage as ordinary rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from runlens.operators.rule_learning import held_out_accuracy, learn_rules
from runlens.operators.rules import label_logs, match_rules
from runlens.plans import models as model_jobs
from runlens.sources import tables as T

LOG_DDL = (
    "log_id long, run_title string, run_file string, run_time timestamp, stored_time timestamp, "
    "collected_time timestamp, run_sec int, large_category string, medium_category string, source_doc string"
)


def _logs(spark, n=20000, noise=0.02):
    """Made-up logs whose categories follow from title, file and seconds, but for some noise; a third share one file."""
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        file = "/hot.sh" if i % 3 == 0 else rnd.choice([None, *(f"/f{k}.sh" for k in range(40))])
        title, sec = rnd.choice([None, "start", "finish", "error"]), rnd.choice([None, *range(0, 400, 7)])
        if title == "error":
            pair = ("incident", "error")
        elif file == "/hot.sh":
            pair = ("batch", "slow") if (sec or 0) > 200 else ("batch", "usual")
        elif file is None or int(file[2:-3]) % 2:
            pair = ("traffic", "view")
        else:
            pair = ("security", "unknown" if sec is None else "login")
        if rnd.random() < noise:
            pair = ("noise", "noise")
        rows.append((i, title, file, None, None, None, sec, *pair, "{}"))
    return spark.createDataFrame(rows, LOG_DDL)


def test_learned_rules_label_held_out_logs_once_stored(spark, scratch_dir):
    logs = _logs(spark)
    train, test = logs.where("log_id % 4 != 0"), logs.where("log_id % 4 = 0")
    rules = learn_rules(train, first_rule_id=100)
    assert T.write_rule_table(rules, f"{scratch_dir}/rules").count() == 0
    stored = T.read_rules(spark, f"{scratch_dir}/rules")
    assert stored.count() == rules.count() > 4 and stored.agg(F.min("rule_id")).first()[0] == 100
    blank = test.withColumns({name: F.lit(None).cast("string") for name in ("large_category", "medium_category")})
    labelled = label_logs(blank, stored).select("log_id", F.struct("large_category", "medium_category").alias("got"))
    both = test.join(labelled, "log_id").where(F.col("got") == F.struct("large_category", "medium_category"))
    assert both.count() >= 0.95 * test.count()
    score = held_out_accuracy(rules, test).agg(F.sum("right_logs"), F.sum("tested_logs")).first()
    assert score[0] == both.count() and score[1] <= test.count()


def test_paths_part_the_logs(spark):
    # Few listed values, so that most files and their nulls are told apart by exclusion only.
    logs = _logs(spark, 2000)
    rules = learn_rules(logs, 1, least_logs=1, least_confidence=0.0, max_values=12)
    hits = match_rules(logs, rules).groupBy("rule_id").count()
    assert {tuple(row) for row in hits.collect()} == {(row["rule_id"], row["logs"]) for row in rules.collect()}
    per_log = match_rules(logs, rules).groupBy("log_id").count()
    assert per_log.where("count > 1").count() == 0 and per_log.count() == 2000


def test_nothing_is_learned_without_categories(spark):
    logs = _logs(spark, 30).withColumn("medium_category", F.lit(None).cast("string"))
    assert learn_rules(logs, 1).count() == 0 == learn_rules(logs.limit(0), 1).count()


def test_learned_rules_label_like_the_present_ones(spark, sf001):
    rules = model_jobs.learned_label_rules(spark, sf001).checkpoint()
    assert rules.columns[-4:] == ["logs", "confidence", "tested_logs", "right_logs"]
    assert rules.where("priority is not null or confidence < 0.8 or right_logs > tested_logs").count() == 0
    right, tested = rules.agg(F.sum("right_logs"), F.sum("tested_logs")).first()
    assert right >= 0.8 * tested > 100
