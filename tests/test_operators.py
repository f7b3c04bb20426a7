"""Operators whose results SQL cannot state exactly, or whose edge cases matter.

Estimates are checked against exact counts within their stated bounds;
rewrites are checked as round trips; small hand-built tables cover odd rows.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from runlens.functions.predicates import between, must_not, searchable_terms, terms
from runlens.operators import aggregate as agg
from runlens.operators import graph, maintenance, search
from runlens.operators.graph import connected_components
from runlens.plans import batch
from runlens.sources import tables as T
from tests.conftest import data_dir


def _duck(tables: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW run_logs AS SELECT * FROM read_parquet('{tables}/run_logs.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    tables = data_dir(scale)
    exact = dict(_duck(tables, "SELECT run_file, count(DISTINCT run_title) FROM run_logs WHERE run_file IS NOT NULL AND run_title IS NOT NULL GROUP BY 1"))
    got = {r[0]: r[1] for r in batch.approx_distinct_titles_per_file(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact = {d: n for d, n in _duck(tables, "SELECT CAST(timezone('UTC', stored_time) AS DATE), count(DISTINCT run_file) FROM run_logs WHERE stored_time IS NOT NULL AND run_file IS NOT NULL GROUP BY 1")}
    got = {r[0]: r[1] for r in batch.approx_distinct_files_per_day(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_estimates_within_rank_bound(spark, scale):
    tables = data_dir(scale)
    values = {}
    for f, v in _duck(tables, "SELECT run_file, run_sec FROM run_logs WHERE run_file IS NOT NULL AND run_sec IS NOT NULL"):
        values.setdefault(f, []).append(v)
    rows = batch.approx_run_sec_quantiles(spark, tables).collect()
    assert {r["run_file"] for r in rows} == values.keys()
    for r in rows:
        xs = sorted(values[r["run_file"]])
        n = len(xs)
        assert r["timed_docs"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions, "reported value must be an actual value"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_top_files_bounds(spark, sf001):
    exact = _duck(sf001, "SELECT run_file, count(*) c FROM run_logs WHERE run_file IS NOT NULL GROUP BY 1 ORDER BY c DESC, run_file")
    n = sum(c for _, c in exact)
    got = {r[0]: r[1] for r in batch.approx_top_files(spark, sf001).collect()}
    counts = dict(exact)
    assert len(got) == 10
    assert all(abs(got[k] - counts[k]) <= 0.01 * counts[k] for k in got)
    tenth = exact[9][1]
    assert all(f in got for f, c in exact if c > tenth + 0.001 * n)


def test_pages_cover_every_row_once(spark):
    rows = [(i, dt.datetime(2021, 3, 1) + dt.timedelta(minutes=i % 7) if i % 5 else None) for i in range(53)]
    df = spark.createDataFrame(rows, "log_id long, run_time timestamp")
    seen = []
    for p in range(1, 7):
        page = search.page(df, search.newest_first("run_time"), p, 10).collect()
        assert [r["position"] for r in page] == list(range((p - 1) * 10 + 1, min(p * 10, 53) + 1))
        seen += [r["log_id"] for r in page]
    assert sorted(seen) == list(range(53))


def test_newest_handles_nulls_ties_and_size_zero(spark):
    rows = [(1, None), (2, dt.datetime(2021, 3, 2)), (3, dt.datetime(2021, 3, 2)), (4, dt.datetime(2021, 3, 1)), (5, None)]
    df = spark.createDataFrame(rows, "log_id long, run_time timestamp")
    assert [r[0] for r in search.newest(df, "run_time", 3).collect()] == [2, 3, 4]
    assert [r[0] for r in search.newest(df, "run_time", 5).collect()] == [2, 3, 4, 1, 5]
    assert search.newest(df, "run_time", 0).count() == 0
    assert search.search(df, size=0).count() == 0


def test_term_and_exclusion_predicates(spark):
    rows = [(1, "error"), (2, "Error"), (3, " error"), (4, None), (5, "timeout\t"), (6, "timeout")]
    df = spark.createDataFrame(rows, "log_id long, run_title string")
    hit = terms("run_title", ["error", "timeout"])
    kept = {r[0] for r in df.where(must_not(hit)).collect()}
    matched = {r[0] for r in df.where(hit).collect()}
    assert kept == {2, 3, 4, 5} and matched == {1, 6}
    assert df.where(terms("run_title", [])).count() == 0
    with pytest.raises(ValueError):
        terms("run_title", ["x", None])
    assert df.where(must_not(searchable_terms(df, "client_ip", ["127.0.0.1"]))).count() == 6


def test_range_bounds_are_inclusive_at_full_precision(spark):
    lo, hi = dt.datetime(2021, 3, 30, 0, 20, 0), dt.datetime(2021, 3, 30, 0, 29, 59)
    times = [dt.datetime(2021, 3, 30, 0, 19, 59), lo, hi, dt.datetime(2021, 3, 30, 0, 30, 0),
             dt.datetime(2021, 3, 30, 0, 29, 59, 500000), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "log_id long, stored_time timestamp")
    assert sorted(r[0] for r in df.where(between("stored_time", lo, hi)).collect()) == [1, 2]


def test_rank_with_all_null_durations_and_ties(spark):
    # Made-up rows: eleven files with equal counts, one file without durations.
    t = dt.datetime(2021, 3, 30, 0, 25)
    rows = [(f"f{i:02d}", t, None if i == 3 else i) for i in range(11) for _ in range(2)]
    df = spark.createDataFrame(rows, "run_file string, stored_time timestamp, run_sec int")
    out = agg.rank_files(df, dt.datetime(2021, 3, 30, 0, 20), dt.datetime(2021, 3, 30, 0, 29, 59)).collect()
    assert [r["run_file"] for r in out] == [f"f{i:02d}" for i in range(10)]
    assert out[3]["rank_sum"] == 0.0 and out[3]["doc_count"] == 2
    other = agg.other_doc_count(df, "run_file").first()[0]
    assert other == 2


def test_delete_by_query_keeps_schema_and_refuses_own_source(spark, sf001, scratch_dir):
    source = T.table_path(sf001, "log_rules")
    rules = T.read_rules(spark, source)
    dest = os.path.join(scratch_dir, "rules")
    counts = maintenance.delete_by_query(rules, F.lit(True), source, dest).first()
    assert (counts["deleted"], counts["remaining"]) == (rules.count(), 0)
    written = spark.read.parquet(dest)
    assert written.count() == 0 and written.schema == rules.schema
    partial = maintenance.delete_by_query(rules, F.col("priority") >= 3, source, os.path.join(scratch_dir, "r2")).first()
    want_kept = rules.where(F.col("priority").isNull() | (F.col("priority") < 3)).count()
    assert partial["remaining"] == want_kept and partial["deleted"] + want_kept == rules.count()
    for bad in (source, os.path.dirname(source)):
        with pytest.raises(ValueError):
            maintenance.delete_by_query(rules, F.lit(True), source, bad)


def test_purge_counts_add_up(spark, sf001, scratch_dir):
    source = T.table_path(sf001, "run_logs")
    logs = T.read_run_logs(spark, source)
    dest = os.path.join(scratch_dir, "kept")
    counts = maintenance.purge_logs(logs, dt.datetime(2021, 3, 8), source, dest)
    kept = T.read_log_table(spark, dest)
    assert counts["remaining"] == kept.count()
    assert counts["deleted"] + kept.count() == logs.count()
    assert kept.where(F.col("stored_time") < F.lit(dt.datetime(2021, 3, 8))).count() == 0


def test_a_table_purged_of_all_rows_can_be_read(spark, sf0001, scratch_dir):
    source = T.table_path(sf0001, "run_logs")
    logs = T.read_run_logs(spark, source).where("stored_time is not null")
    dest = os.path.join(scratch_dir, "none")
    counts = maintenance.purge_logs(logs, dt.datetime(2030, 1, 1), source, dest)
    assert counts == {"deleted": logs.count(), "remaining": 0}
    assert T.read_log_table(spark, dest).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        T.read_log_table(spark, os.path.join(scratch_dir, "missing")).count()


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(1008)], "src long, dst long")
    found = connected_components(links).agg(F.count("*"), F.max("component")).first()
    assert tuple(found) == (1009, 0)


def test_given_links_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = [(2, 1), (3, 2), (5, 5), (None, 7), (None, None)]
    links = spark.createDataFrame(rows, "src long, dst long").mapInPandas(counted, "src long, dst long")
    found = {tuple(row) for row in connected_components(links).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (5, 5), (7, 7)} and computed.value == len(rows)


def test_links_and_nodes_are_never_broadcast(spark, capsys):
    pairs = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for joined in (graph._link_larger(pairs), graph._link_smaller(pairs), connected_components(pairs, "a", "b")):
        joined.collect()
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_small_groups_of_distinct_values_are_counted_exactly(spark):
    rows = [(g, v % (g % 40 + 1)) for g in range(500) for v in range(60)]
    counts = agg.distinct_per_group(spark.createDataFrame(rows, "g long, v long"), "g", "v", "n")
    assert counts.where("n != g % 40 + 1").count() == 0 and counts.count() == 500


def test_rollup_slices_any_order_and_reload_equal_one_load(spark, sf001, scratch_dir):
    logs = T.read_run_logs(spark, T.table_path(sf001, "run_logs"))
    whole = os.path.join(scratch_dir, "whole")
    maintenance.load_rollup_slice(logs, whole, "all")
    want = sorted(tuple(r) for r in maintenance.read_rollup(spark, whole).collect())

    sliced = os.path.join(scratch_dir, "sliced")
    parts = logs.randomSplit([0.3, 0.3, 0.4], seed=7)
    for sid in (2, 0, 1, 0):  # slice 0 is loaded twice
        maintenance.load_rollup_slice(parts[sid], sliced, f"s{sid}")
    got = sorted(tuple(r) for r in maintenance.read_rollup(spark, sliced).collect())
    assert got == want
    compacted = os.path.join(scratch_dir, "compacted")
    maintenance.compact_rollup(spark, sliced, compacted)
    assert sorted(tuple(r) for r in maintenance.read_rollup(spark, compacted).collect()) == want


def test_export_writes_text_documents(spark, sf001, scratch_dir):
    logs = T.read_run_logs(spark, T.table_path(sf001, "run_logs"))
    docs = maintenance.export_json(logs)
    out = os.path.join(scratch_dir, "docs")
    maintenance.write_json_docs(docs, out)
    assert spark.read.text(out).count() == logs.count()


def test_dedupe_keeps_lowest_id_of_each_copy_group(spark):
    base = ("t", "f", dt.datetime(2021, 3, 1), None, None, 5, None, None)
    rows = [(9, *base, "a"), (4, *base, "b"), (7, *base[:5], 6, None, None, "c"), (8, *base, "d")]
    df = spark.createDataFrame(
        rows,
        "log_id long, run_title string, run_file string, run_time timestamp, stored_time timestamp, "
        "collected_time timestamp, run_sec int, large_category string, medium_category string, source_doc string",
    )
    got = sorted((r["log_id"], r["source_doc"]) for r in maintenance.dedupe_stored_logs(df).collect())
    assert got == [(4, "b"), (7, "c")]
    dup = maintenance.duplicate_runs(df).collect()
    assert [(r["first_log_id"], r["copies"]) for r in dup] == [(4, 3)]


def test_promote_field_reads_undeclared_keys(spark):
    # Made-up stored documents.
    docs = [(1, '{"host": "n1", "pid": 42}'), (2, '{"pid": "x"}'), (3, "[]")]
    df = spark.createDataFrame(docs, "log_id long, source_doc string")
    out = search.promote_field(search.promote_field(df, "host"), "pid", "int").orderBy("log_id").collect()
    assert [(r["host"], r["pid"]) for r in out] == [("n1", 42), (None, None), (None, None)]


def test_include_values_is_an_exact_semi_join(spark):
    from runlens.functions.predicates import include_values

    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, "b"), (5, "a")], "log_id long, run_file string")
    values = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "run_file string")
    assert sorted(r[0] for r in include_values(df, "run_file", values).collect()) == [1, 5]


def test_rule_table_refuses_rules_on_undeclared_fields(spark, sf001, scratch_dir):
    rules = T.read_rules(spark, T.table_path(sf001, "log_rules"))
    dest = os.path.join(scratch_dir, "rules")
    refused = T.write_rule_table(rules, dest)
    stored = T.read_rules(spark, dest)
    assert refused.count() > 0
    assert stored.count() + refused.count() == rules.count()
    assert stored.where(F.col("query.client_ip").isNotNull()).count() == 0
    assert refused.where(F.col("query.client_ip").isNull()).count() == 0


def test_keyset_pages_equal_numbered_pages(spark):
    # Made-up rows with ties and missing times.
    rows = [(i, dt.datetime(2021, 3, 1) + dt.timedelta(minutes=i % 4) if i % 6 else None) for i in range(47)]
    df = spark.createDataFrame(rows, "log_id long, run_time timestamp")
    after, chained = None, []
    for _ in range(6):
        got = search.page_after(df, "run_time", after, 9).collect()
        if not got:
            break
        chained += [r["log_id"] for r in got]
        after = (got[-1]["run_time"], got[-1]["log_id"])
    numbered = []
    for p in range(1, 7):
        numbered += [r["log_id"] for r in search.page(df, search.newest_first("run_time"), p, 9).collect()]
    assert chained == numbered and sorted(chained) == list(range(47))


def test_excluding_search_reads_older_logs_only_when_too_few_are_left(spark, monkeypatch):
    monkeypatch.setattr(search, "MOST_CANDIDATES", 600)
    times = [(i, i // 3 if i % 50 else None) for i in range(2000)]
    logs = spark.createDataFrame(times, "log_id bigint, at int")
    seen = []

    def keep_with(condition):
        def keep(rows):
            seen.append(rows.count())
            return rows.where(condition)

        return keep

    for condition, looks in [("log_id % 2 = 0", 1), ("log_id < 1950", 2), ("log_id < 100", 3), ("log_id in (7, 50)", 3)]:
        seen.clear()
        got = search.newest_kept(logs, "at", keep_with(condition), 2).collect()
        assert got == logs.where(condition).orderBy(*search.newest_first("at")).limit(2).collect()
        assert len(seen) == looks and seen[0] < 40
    assert search.newest_kept(logs, "at", keep_with("true"), 0).count() == 0
