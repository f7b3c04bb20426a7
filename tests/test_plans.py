"""Physical plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import inspect

import pytest

from runlens.plans import batch


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_ranking_pushes_the_window_to_the_scan_and_prunes_columns(spark, sf001):
    plan = formatted(batch.rank_files(spark, sf001))
    assert "GreaterThanOrEqual(stored_time" in plan and "LessThanOrEqual(stored_time" in plan
    assert "ReadSchema: struct<run_file:string,stored_time:timestamp,run_sec:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, sf001):
    assert "In(run_file" in formatted(batch.terms_filter(spark, sf001))
    assert "Or(IsNull(run_title),Not(In(run_title" in formatted(batch.must_not_filter(spark, sf001))


def test_newest_first_search_is_a_top_n_with_a_pushed_cut(spark, sf001):
    plan = formatted(batch.latest_logs(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(run_time" in plan
    assert " Sort " not in plan


def test_per_file_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = formatted(batch.slowest_runs_per_file(spark, sf001))
    partial = plan.index("WindowGroupLimit")
    assert partial < plan.rindex("Exchange")


def test_rule_matching_does_not_shuffle_logs(spark, sf001):
    plan = formatted(batch.label_logs(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    scans = plan.split("Scan parquet")
    log_scan = [s for s in scans if "ReadSchema: struct<log_id:bigint" in s]
    assert log_scan and "source_doc" not in log_scan[0].split("ReadSchema:")[1].split("\n")[0]


def test_decoding_parses_each_payload_once(spark, sf001):
    df = batch.decode_messages(spark, sf001)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [n for n, f in inspect.getmembers(batch, inspect.isfunction) if f.__module__ == batch.__name__ and not n.startswith("_")
     and n not in ("reject_invalid", "delete_rules_by_query", "purge_logs_by_query", "dedupe_stored_logs",
                   "relabel_stored_logs", "export_logs_json", "daily_file_rollup", "rule_versions",
                   "rule_overlap_components")],
)
def test_no_python_functions_in_any_plan(spark, sf001, name):
    plan = formatted(getattr(batch, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan
