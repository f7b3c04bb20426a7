"""Models checked by held-out accuracy and planted anomalies; skew-safe operators
checked against direct computations on a table with one very hot run file."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from runlens.operators import models, timeline
from runlens.operators.rules import best_rule, build_rule_index, label_logs, match_rules
from runlens.sources import tables as T

LOG_DDL = (
    "log_id long, run_title string, run_file string, run_time timestamp, stored_time timestamp, "
    "collected_time timestamp, run_sec int, large_category string, medium_category string, source_doc string"
)


def _hot_logs(spark, n=3000, seed=3):
    """Made-up logs: a third of all rows belong to one run file."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2021, 3, 1)
    rows = []
    for i in range(n):
        f = "/hot.sh" if i % 3 == 0 else f"/f{rnd.randrange(40)}.sh"
        t = t0 + dt.timedelta(minutes=rnd.randrange(0, 30 * 24 * 60, 7))
        sec = rnd.randrange(0, 100) if rnd.random() > 0.05 else None
        title = rnd.choice(["start", "finish", "error", None])
        rows.append((i, title, f, t, t + dt.timedelta(seconds=3), t, sec, None, None, "{}"))
    return spark.createDataFrame(rows, LOG_DDL)


def test_run_gaps_match_direct_neighbours_with_a_hot_file(spark):
    logs = _hot_logs(spark)
    got = sorted(tuple(r) for r in timeline.run_gaps(logs, 3 * 3600, bucket="6 hours").collect())
    by_file = {}
    for r in logs.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull()).collect():
        by_file.setdefault(r["run_file"], set()).add(r["run_time"])
    want = []
    for f, times in by_file.items():
        ts = sorted(times)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 3 * 3600:
                want.append((f, a, b, int((b - a).total_seconds())))
    assert got == sorted(want) and want


def test_labelling_a_hot_file_matches_direct_evaluation(spark):
    logs = _hot_logs(spark)
    # Made-up rules: several name the hot file, one names no file at all.
    clause = "struct<any_of: array<string>, lo: string, hi: string, negate: boolean>"
    rules = spark.createDataFrame(
        [
            (1, 5, "batch", "hot", ["/hot.sh"], None, None),
            (2, 1, "incident", "hot_error", ["/hot.sh"], ["error"], None),
            (3, None, "any", "slow", None, None, 90),
            (4, 2, "batch", "other", ["/f1.sh", "/f2.sh"], None, None),
        ],
        "rule_id long, priority int, large_category string, medium_category string, files array<string>, titles array<string>, min_sec int",
    )
    empty = F.lit(None).cast(clause)
    query = F.struct(
        F.when(F.col("titles").isNotNull(), F.struct(F.col("titles").alias("any_of"), F.lit(None).cast("string").alias("lo"), F.lit(None).cast("string").alias("hi"), F.lit(False).alias("negate"))).alias("run_title"),
        F.when(F.col("files").isNotNull(), F.struct(F.col("files").alias("any_of"), F.lit(None).cast("string").alias("lo"), F.lit(None).cast("string").alias("hi"), F.lit(False).alias("negate"))).alias("run_file"),
        *[F.lit(None).cast(clause.replace("string", "timestamp")).alias(n) for n in ("run_time", "stored_time", "collected_time")],
        F.when(F.col("min_sec").isNotNull(), F.struct(F.lit(None).cast("array<int>").alias("any_of"), F.col("min_sec").alias("lo"), F.lit(None).cast("int").alias("hi"), F.lit(None).cast("boolean").alias("negate"))).alias("run_sec"),
        empty.alias("large_category"), empty.alias("medium_category"), empty.alias("client_ip"),
    )
    rules = rules.select("rule_id", "priority", "large_category", "medium_category", query.alias("query"))
    index = build_rule_index(rules)
    got = {r["log_id"]: r["rule_id"] for r in best_rule(logs, index).collect()}
    want = {}
    for r in logs.collect():
        hits = []
        if r["run_file"] == "/hot.sh":
            hits.append((False, 5, 1))
            if r["run_title"] == "error":
                hits.append((False, 1, 2))
        if r["run_sec"] is not None and r["run_sec"] >= 90:
            hits.append((True, 0, 3))
        if r["run_file"] in ("/f1.sh", "/f2.sh"):
            hits.append((False, 2, 4))
        if hits:
            want[r["log_id"]] = min(hits)[2]
    assert got == want
    labelled = label_logs(logs, index)
    assert labelled.count() == logs.count()


def test_runtime_model_flags_planted_outliers(spark):
    rnd = random.Random(5)
    rows, planted = [], set()
    for i in range(4000):
        f = f"/job{i % 8}.sh"
        sec = int(rnd.gauss(100 + 10 * (i % 8), 5))
        if i % 397 == 0:
            sec *= 20
            planted.add(i)
        elif i % 401 == 0:
            sec //= 20
            planted.add(i)
        rows.append((i, None, f, None, None, None, sec, None, None, "{}"))
    logs = spark.createDataFrame(rows, LOG_DDL)
    scored = models.score_runtimes(logs, models.fit_runtime_model(logs))
    flagged = {r["log_id"] for r in scored.where("is_anomaly").collect()}
    assert planted <= flagged
    assert len(flagged - planted) <= 0.01 * len(rows)


def test_category_model_learns_file_categories_on_held_out_logs(spark):
    # Made-up labelled logs: each run file mostly carries its own category pair.
    rnd = random.Random(9)
    pairs = [("batch", "backup"), ("incident", "error"), ("security", "login"), ("traffic", "view")]
    rows = []
    for i in range(6000):
        f = rnd.randrange(60)
        pair = pairs[f % 4] if rnd.random() < 0.8 else rnd.choice(pairs)
        rows.append((i, rnd.choice(["start", "finish"]), f"/f{f}.sh", None, None, None, 1, *pair, "{}"))
    logs = spark.createDataFrame(rows, LOG_DDL)
    train, test = logs.randomSplit([0.8, 0.2], seed=11)
    suggested = models.suggest_categories(test, models.fit_category_model(train))
    joined = suggested.join(test.select("log_id", "large_category", "medium_category"), "log_id")
    correct = joined.where(
        (F.col("suggested_large") == F.col("large_category")) & (F.col("suggested_medium") == F.col("medium_category"))
    ).count()
    top = train.groupBy("large_category", "medium_category").count().orderBy(F.desc("count")).first()
    baseline = test.where(
        (F.col("large_category") == top["large_category"]) & (F.col("medium_category") == top["medium_category"])
    ).count()
    total = test.count()
    assert joined.count() == total
    assert correct / total > 0.75 and correct > 2 * baseline


def test_category_suggestions_cover_every_unmatched_log(spark, sf001):
    from runlens.plans import models as model_jobs

    out = model_jobs.category_suggestion_model(spark, sf001)
    unmatched = T.read_run_logs(spark, T.table_path(sf001, "run_logs")).count() - out.count()
    assert unmatched > 0
    assert out.select("log_id").distinct().count() == out.count()
    assert out.where(F.col("suggested_large").isNull() | F.col("suggested_medium").isNull()).count() == 0
    assert {r[0] for r in out.select("basis").distinct().collect()} <= {"run_file", "run_title", "overall"}
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_rule_index_grows_in_line_with_value_lists(spark, sf0001):
    # One rule of the table, made up to list 2,000 run files.
    rules = T.read_rules(spark, T.table_path(sf0001, "log_rules")).where("query.run_file.any_of is not null").limit(1)
    files = F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.concat(F.lit("/made_up/"), i.cast("string")))
    rules = rules.withColumn("query", F.col("query").withField("run_file.any_of", files).withField("run_file.negate", F.lit(False)).withField("client_ip", F.lit(None)))
    entries = build_rule_index(rules).by_value["run_file"]
    sizes = entries.agg(F.count("*").alias("n"), F.max(F.length(F.to_json("__anchored"))).alias("longest")).first()
    assert sizes["n"] == 2000 and sizes["longest"] < 1000


def test_rule_matches_do_not_depend_on_the_join(spark, sf001):
    logs = T.read_run_logs(spark, T.table_path(sf001, "run_logs"))
    rules = T.read_rules(spark, T.table_path(sf001, "log_rules"))
    want = sorted(tuple(r) for r in match_rules(logs, rules).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(tuple(r) for r in match_rules(logs, rules).collect()) == want and want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_concurrency_matches_a_direct_sweep(spark):
    # Made-up runs: touching ends, hours without a start, the turn of an hour, unknown durations.
    t0 = dt.datetime(2021, 3, 1, 5)
    spans = [(0, 60), (60, 60), (30, 10), (3500, 100), (3600, 3600), (7000, 3 * 3600 + 500), (7200, 1), (90, -1), (95, 0), (99, None)]
    rows = [(i, None, "/a.sh", t0 + dt.timedelta(seconds=s), None, None, n, None, None, "{}") for i, (s, n) in enumerate(spans)]
    busy = {}
    for start, length in spans:
        for second in range(start, start + (length or 0)):
            busy[second] = busy.get(second, 0) + 1
    want = set()
    for hour in {second // 3600 for second in busy}:
        counts = [n for second, n in busy.items() if second // 3600 == hour]
        started = sum(1 for s, n in spans if (n or 0) > 0 and s // 3600 == hour)
        want.add((t0 + dt.timedelta(hours=hour), started, max(counts), float(sum(counts))))
    got = timeline.run_concurrency_by_hour(spark.createDataFrame(rows, LOG_DDL))
    assert got.columns == ["hour", "started", "peak_runs", "busy_sec"]
    assert {tuple(r) for r in got.collect()} == want
