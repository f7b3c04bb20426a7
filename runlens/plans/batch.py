"""Named batch jobs over a folder of run-log tables.

Each job takes a session and the folder holding ``run_logs``,
``log_messages``, ``log_rules``, ``rule_changes`` and ``excluded_clients``
(one Parquet table each), reads the whole tables it needs and returns the
result as a DataFrame.  Jobs that rewrite a table write it under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.predicates import exclude_values, match_all, must_not, searchable_terms, terms
from runlens.functions.records import normalised_address
from runlens.operators import aggregate as agg
from runlens.operators import graph, maintenance, messages, rule_history, rule_pruning, rules, search, time_index, timeline, trend, upkeep
from runlens.plans import params as P
from runlens.session import work_dir
from runlens.sources import tables as T

LOG = logging.getLogger(__name__)


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_run_logs(spark, T.table_path(tables_dir, "run_logs"))


def _logs_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored logs saved in the ranking window."""
    return T.read_run_logs(spark, T.table_path(tables_dir, "run_logs"), P.RANK_RANGE)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_rules(spark, T.table_path(tables_dir, "log_rules"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_messages(spark, T.table_path(tables_dir, "log_messages"))


# ------------------------------------------------------------ aggregations


def rank_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest run files saved in the ranking window, with total run seconds."""
    return agg.rank_files(_logs_in_window(spark, tables_dir), *P.RANK_RANGE, size=P.TOP_SIZE)


def rank_files_by_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking window's run files ordered by total run seconds, then count."""
    return agg.rank_files(
        _logs_in_window(spark, tables_dir), *P.RANK_RANGE, size=P.TOP_SIZE, order_by=("rank_sum", "doc_count")
    )


def terms_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored runs per run file over the whole table."""
    return agg.term_buckets(_logs(spark, tables_dir).select("run_file"), "run_file")


def sum_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total run seconds of all runs saved in the ranking window."""
    return _logs_in_window(spark, tables_dir).agg(agg.sum_or_zero("run_sec", "double").alias("rank_sum"))


def hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored logs saved in the ranking window."""
    return agg.hit_count(_logs_in_window(spark, tables_dir), match_all())


def other_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-window runs in the run-file buckets cut off by the top-ten ranking."""
    return agg.other_doc_count(_logs_in_window(spark, tables_dir), "run_file", P.TOP_SIZE)


def top_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten run files with the most stored runs."""
    buckets = agg.term_buckets(_logs(spark, tables_dir).select("run_file"), "run_file")
    return agg.top_buckets(buckets, "run_file", P.TOP_SIZE)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored runs per (top-level, second-level) category, with top-level totals."""
    return agg.category_counts(_logs(spark, tables_dir))


def hourly_run_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored runs and run seconds per hour of save time."""
    return agg.hourly_histogram(_logs(spark, tables_dir))


def run_sec_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run file: runs, timed runs and duration statistics."""
    return agg.run_sec_stats(_logs(spark, tables_dir))


def approx_distinct_titles_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct run titles per run file, counted exactly."""
    return agg.distinct_per_group(_logs(spark, tables_dir), "run_file", "run_title", "distinct_titles")


def approx_distinct_files_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct run files per UTC save day, counted exactly."""
    logs = _logs(spark, tables_dir).withColumn("stored_date", F.to_date("stored_time"))
    return agg.distinct_per_group(logs, "stored_date", "run_file", "distinct_files")


def approx_run_sec_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run file: timed runs and approximate median and 95th percentile duration."""
    out = agg.approx_quantiles_per_group(_logs(spark, tables_dir), "run_file", "run_sec", {"p50": 0.5, "p95": 0.95})
    return out.select("run_file", "timed_docs", F.col("p50").cast("int"), F.col("p95").cast("int"))


def approx_top_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten run files by stored runs in one pass with map-side combining.

    The per-file counts combine on every map partition before the shuffle,
    which moves one row per (partition, file); the counts it reports are
    exact, well within the allowed estimate error.
    """
    buckets = agg.term_buckets(_logs(spark, tables_dir).select("run_file"), "run_file")
    top = agg.top_buckets(buckets, "run_file", P.TOP_SIZE)
    return top.select("run_file", F.col("doc_count").cast("double"))


def windowed_file_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count ranking of run files for every ten-minute window of save time."""
    return agg.windowed_ranking(_logs(spark, tables_dir), "10 minutes", P.TOP_SIZE)


def top_titles_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent run titles of each run file."""
    logs = _logs(spark, tables_dir).where(F.col("run_file").isNotNull() & F.col("run_title").isNotNull())
    counts = logs.groupBy("run_file", "run_title").agg(F.count(F.lit(1)).alias("docs"))
    top = agg.top_per_group(counts, ["run_file"], [F.desc("docs"), F.asc("run_title")], P.PER_FILE_TOP)
    return top.select("run_file", F.col("rank").cast("int"), "run_title", "docs")


def slowest_runs_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three longest stored runs of each run file."""
    logs = _logs(spark, tables_dir).where(F.col("run_file").isNotNull() & F.col("run_sec").isNotNull())
    top = agg.top_per_group(
        logs.select("run_file", "log_id", "run_sec"), ["run_file"], [F.desc("run_sec"), F.asc("log_id")], P.PER_FILE_TOP
    )
    return top.select("run_file", F.col("rank").cast("int"), "log_id", "run_sec")


def files_during_long_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run files most often stored while each run of ten minutes or more was going on."""
    logs, index = _logs(spark, tables_dir), work_dir(spark, "time_index")
    time_index.block_totals(logs).write.parquet(index)
    return time_index.files_during_long_runs(logs, spark.read.parquet(index), P.LONG_RUN_SECONDS, P.TOP_SIZE)


def run_sec_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run file and stored date: median and 95th percentile of run time over seven days."""
    table = work_dir(spark, "run_times")
    trend.load_run_times(_logs(spark, tables_dir), table, "full")
    return trend.run_time_trend(spark, table, {"p50": 0.5, "p95": 0.95})


# ---------------------------------------------------------------- searches


def latest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest stored logs by run time, all columns."""
    return search.newest(_logs(spark, tables_dir), "run_time", P.TOP_SIZE)


def limit_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 newest stored logs by run time."""
    logs = _logs(spark, tables_dir).select("log_id", "run_time")
    return search.search(logs, sort=search.newest_first("run_time"), size=P.LIMIT_SIZE)


def page_latest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page three (ten per page) of the stored logs, newest run first."""
    logs = _logs(spark, tables_dir).select("log_id", "run_time")
    return search.page(logs, search.newest_first("run_time"), P.PAGE_NUMBER, P.PAGE_SIZE)


def latest_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest runs among those saved in the ranking window."""
    logs = _logs_in_window(spark, tables_dir).select("log_id", "run_file", "run_time", "stored_time")
    return search.search(logs, match_all(), search.newest_first("run_time"), P.TOP_SIZE)


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored logs saved in the ranking window, bounds inclusive."""
    return _logs_in_window(spark, tables_dir).select("log_id", "stored_time")


def terms_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored logs whose run file is exactly one of the listed values."""
    return _logs(spark, tables_dir).select("log_id", "run_file").where(terms("run_file", P.TERMS_FILES))


def must_not_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored logs whose run title is none of the listed values (or missing)."""
    logs = _logs(spark, tables_dir).select("log_id", "run_title")
    return logs.where(must_not(terms("run_title", P.MUST_NOT_TITLES)))


def promote_client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client address of each stored document as its own column."""
    return search.with_client_ip(_logs(spark, tables_dir).select("log_id", "source_doc")).select("log_id", "client_ip")


def latest_excluding_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest logs by collection time, leaving out two client addresses."""
    logs = _logs(spark, tables_dir).select("log_id", "collected_time", "source_doc")
    allowed = must_not(terms("client_ip", P.EXCLUDED_CLIENTS))
    found = search.newest_kept(logs, "collected_time", lambda rows: search.with_client_ip(rows).where(allowed), P.TOP_SIZE)
    return found.select("log_id", "client_ip", "collected_time")


def latest_excluding_unmapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exclusion search on the declared columns only: the undeclared test matches nothing."""
    logs = _logs(spark, tables_dir).select("log_id", "collected_time")
    keep = must_not(searchable_terms(logs, "client_ip", P.EXCLUDED_CLIENTS))
    return search.search(logs, keep, search.newest_first("collected_time"), P.TOP_SIZE)


def latest_excluding_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest logs by collection time, leaving out every listed client address."""
    logs = _logs(spark, tables_dir).select("log_id", "collected_time", "source_doc")
    excluded = T.read_excluded_clients(spark, T.table_path(tables_dir, "excluded_clients"))
    found = search.newest_kept(
        logs, "collected_time", lambda rows: exclude_values(search.with_client_ip(rows), "client_ip", excluded), P.TOP_SIZE
    )
    return found.select("log_id", "client_ip", "collected_time")


def client_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored runs and total run seconds per client address."""
    logs = search.with_client_ip(_logs(spark, tables_dir).select("run_sec", "source_doc"))
    return (
        logs.where(F.col("client_ip").isNotNull())
        .groupBy("client_ip")
        .agg(F.count(F.lit(1)).alias("docs"), agg.sum_or_zero("run_sec").alias("run_sec_total"))
    )


def excluded_client_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored runs from each address on the exclusion list (0 when none)."""
    excluded = (
        T.read_excluded_clients(spark, T.table_path(tables_dir, "excluded_clients")).select("client_ip").distinct()
    )
    logs = search.with_client_ip(_logs(spark, tables_dir).select("source_doc")).select("client_ip")
    hits = logs.join(excluded, "client_ip", "left_semi").groupBy("client_ip").agg(F.count(F.lit(1)).alias("docs"))
    return excluded.join(hits, "client_ip", "left").select(
        "client_ip", F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs")
    )


def excluded_client_hits_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exclusion-list address: stored runs matching it exactly and after normalising both sides.

    The gap between the two counts shows runs that exact matching lets
    through because the address was padded or written with leading zeros.
    """
    excluded = (
        T.read_excluded_clients(spark, T.table_path(tables_dir, "excluded_clients")).select("client_ip").distinct()
    )
    listed = excluded.withColumn("__norm", normalised_address(F.col("client_ip")))
    logs = search.with_client_ip(_logs(spark, tables_dir).select("source_doc")).select("client_ip")
    logs = logs.where(F.col("client_ip").isNotNull()).withColumn("__norm", normalised_address(F.col("client_ip")))
    by_norm = (
        logs.join(listed.select("__norm").distinct(), "__norm", "left_semi")
        .groupBy("__norm")
        .agg(F.count(F.lit(1)).alias("normalised_docs"))
    )
    exact = logs.join(excluded, "client_ip", "left_semi").groupBy("client_ip").agg(F.count(F.lit(1)).alias("exact_docs"))
    return (
        listed.join(exact, "client_ip", "left")
        .join(by_norm, "__norm", "left")
        .select(
            "client_ip",
            F.coalesce("exact_docs", F.lit(0)).cast("bigint").alias("exact_docs"),
            F.coalesce("normalised_docs", F.lit(0)).cast("bigint").alias("normalised_docs"),
        )
    )


# ------------------------------------------------------------------- rules


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (log, rule) pair whose stored predicate holds for the log."""
    return rules.match_rules(_logs(spark, tables_dir), _rules(spark, tables_dir))


def best_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning rule of each log that matches any rule."""
    return rules.best_rule(_logs(spark, tables_dir), _rules(spark, tables_dir))


def label_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log's categories after labelling with the current rules."""
    labelled = rules.label_logs(_logs(spark, tables_dir), _rules(spark, tables_dir))
    return labelled.select("log_id", "large_category", "medium_category")


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: logs matched and logs won."""
    return rules.rule_hit_counts(_logs(spark, tables_dir), _rules(spark, tables_dir))


def rule_hits_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and save day: logs matched and won, to see how rule edits shift labelling."""
    return rules.rule_hits_by_day(_logs(spark, tables_dir), _rules(spark, tables_dir))


def shadowed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that match logs but never win."""
    return rules.shadowed_rules(_logs(spark, tables_dir), _rules(spark, tables_dir))


def unmatched_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs no rule matches."""
    out = rules.unmatched_logs(_logs(spark, tables_dir), _rules(spark, tables_dir))
    return out.select("log_id", "run_title", "run_file")


def rule_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of rules matching common logs, with the number of shared logs."""
    return rules.rule_overlap_pairs(_logs(spark, tables_dir), _rules(spark, tables_dir))


def rule_overlap_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of rules linked through shared matching logs."""
    return graph.rule_components(_logs(spark, tables_dir), _rules(spark, tables_dir))


def rule_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural problems of the stored rules."""
    return rules.rule_lint(_rules(spark, tables_dir))


def labelled_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and run seconds per category pair after relabelling."""
    labelled = rules.label_logs(_logs(spark, tables_dir), _rules(spark, tables_dir))
    return agg.group_totals(labelled, ["large_category", "medium_category"])


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stored categories would change under the current rules."""
    logs = _logs(spark, tables_dir).drop("source_doc")
    won = rules.with_winner(logs, _rules(spark, tables_dir))
    labelled = rules.apply_winner_labels(
        won.withColumn("stored_large", F.col("large_category")).withColumn("stored_medium", F.col("medium_category"))
    )
    changed = labelled.where(
        ~(F.col("stored_large").eqNullSafe(F.col("large_category")) & F.col("stored_medium").eqNullSafe(F.col("medium_category")))
    )
    return changed.groupBy(
        "stored_large", "stored_medium", F.col("large_category").alias("new_large"), F.col("medium_category").alias("new_medium")
    ).agg(F.count(F.lit(1)).alias("docs"))


def _edited_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept history table of the rule snapshot and all its edits."""
    changes = T.read_rule_changes(spark, T.table_path(tables_dir, "rule_changes"))
    started = rule_history.start_history(_rules(spark, tables_dir), P.RULES_SNAPSHOT_TIME)
    history = rule_history.extend_history(started, changes)
    dest = work_dir(spark, "rule_history")
    history.write.parquet(dest)
    return spark.read.schema(history.schema).parquet(dest)


def rule_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule version from the snapshot and the change feed, with its validity.

    The history is kept as a table; later slices of the feed extend it with
    ``rule_history.extend_history``.
    """
    return rule_history.versions(_edited_rules(spark, tables_dir)).select(*rule_history.VERSION_COLUMNS)


def apply_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the rules and their edits into a new rule table; returns what became of each.

    The history table keeps refused rules and edits with their content.
    """
    history = _edited_rules(spark, tables_dir)
    T.write_rule_table(rule_history.standing_rules(history), work_dir(spark, "rules"))
    return history.select("rule_id", "change_id", "outcome", "in_force")


def rule_removal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: logs it labels, and how many would be left without a rule or change labels without it."""
    return rules.rule_removal_impact(_logs(spark, tables_dir), _rules(spark, tables_dir))


def prune_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rules can go together while all logs keep their labels; the others form a new rule table."""
    stored = _rules(spark, tables_dir)
    judged = rule_pruning.prune_rules(_logs(spark, tables_dir), stored)
    T.write_rule_table(stored.join(judged.where("not dropped"), "rule_id", "left_semi"), work_dir(spark, "pruned_rules"))
    return judged


def label_with_rules_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log labelled with the rules in force when it was saved."""
    changes = T.read_rule_changes(spark, T.table_path(tables_dir, "rule_changes"))
    return rule_history.label_with_rules_as_of(
        _logs(spark, tables_dir), _rules(spark, tables_dir), changes, P.RULES_SNAPSHOT_TIME
    )


# ---------------------------------------------------------------- timeline


def stale_run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run files with no run in the day before the check moment."""
    return timeline.stale_run_files(_logs(spark, tables_dir), P.STALE_AS_OF, P.STALE_AFTER_HOURS)


def run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiet periods over six hours between consecutive runs of each file."""
    return timeline.run_gaps(_logs(spark, tables_dir), P.RUN_GAP_SECONDS)


def ingest_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per save day: delay from running to saving, and runs saved over an hour late."""
    return timeline.ingest_delay_stats(_logs(spark, tables_dir), P.LATE_SECONDS)


def run_concurrency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: runs started, most runs in progress at one moment, and run seconds spent."""
    return timeline.run_concurrency_by_hour(maintenance.dedupe_stored_logs(_logs(spark, tables_dir)))


def duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs stored more than once under different ids."""
    return maintenance.duplicate_runs(_logs(spark, tables_dir))


# ----------------------------------------------------------- raw messages


def dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with re-landed copies collapsed."""
    return messages.dedupe_redelivered(_messages(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records as typed log rows with the payload kept."""
    return messages.accepted_records(messages.decode_messages(_messages(spark, tables_dir)))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once under different offsets."""
    return messages.producer_retry_duplicates(_messages(spark, tables_dir))


def stream_offset_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing and re-landed offsets."""
    return messages.offset_progress(_messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day: valid records delivered over an hour after running."""
    return messages.late_arrivals(_messages(spark, tables_dir), P.LATE_SECONDS)


def reject_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected topic records per hour of delivery."""
    return messages.reject_rate_by_hour(_messages(spark, tables_dir))


def reject_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: refused records with the reason; written as a table."""
    rejected = messages.rejected_records(messages.decode_messages(_messages(spark, tables_dir)))
    out = work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def undeclared_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys that the schema does not declare, how often they occur and the type they could have."""
    return messages.undeclared_fields(_messages(spark, tables_dir))


# ------------------------------------------------------------- rewrites


def delete_rules_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes every rule (match-all) into a new rule table; reports the counts."""
    source = T.table_path(tables_dir, "log_rules")
    rules_df = T.read_rules(spark, source)
    return maintenance.delete_by_query(rules_df, match_all(), source, work_dir(spark, "rules"))


def purge_logs_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention: keeps logs saved on or after the cut-off, in a new table, and how many went in a file beside it."""
    source = T.table_path(tables_dir, "run_logs")
    dest = work_dir(spark, "purged_logs")
    counts = maintenance.purge_logs(T.read_run_logs(spark, source), P.PURGE_BEFORE, source, dest)
    spark.createDataFrame([counts], "deleted bigint, remaining bigint").write.json(f"{dest}_counts")
    LOG.warning("purged %(deleted)d logs, %(remaining)d remain", counts)
    return T.read_log_table(spark, dest)


def dedupe_stored_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table with runs stored twice collapsed; written to a new table."""
    dest = work_dir(spark, "deduped_logs")
    T.write_log_table(maintenance.dedupe_stored_logs(_logs(spark, tables_dir)), dest)
    return T.read_log_table(spark, dest)


def maintain_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly upkeep of a stored log table: deletes excluded clients' logs and copies, merges small files.

    Reports, per stored date, what changed.
    """
    table = work_dir(spark, "log_table")
    T.write_log_table(_logs(spark, tables_dir), table)
    return upkeep.maintain_logs(spark, table, T.read_excluded_clients(spark, T.table_path(tables_dir, "excluded_clients")))


def relabel_stored_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: the log table with categories from the current rules, as a new table."""
    dest = work_dir(spark, "relabelled_logs")
    T.write_log_table(rules.label_logs(_logs(spark, tables_dir), _rules(spark, tables_dir)), dest)
    return T.read_log_table(spark, dest)


def reindex_with_client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the log table with the client address as a declared column.

    Rules that test the address take part in labelling; ``rule_id`` names the
    winning rule.
    """
    index = rules.build_rule_index(_rules(spark, tables_dir), refused=[])
    won = rules.with_winner(search.with_client_ip(_logs(spark, tables_dir)), index)
    labelled = rules.apply_winner_labels(won).withColumn("rule_id", F.col("winner.rule_id")).drop("winner")
    dest = work_dir(spark, "reindexed_logs")
    T.write_log_table(labelled, dest)
    return T.read_log_table(spark, dest, "client_ip string, rule_id bigint")


def export_logs_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored log as a JSON document; the documents are written as text."""
    docs = maintenance.export_json(_logs(spark, tables_dir))
    maintenance.write_json_docs(docs, work_dir(spark, "export_json"))
    return docs


def daily_file_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily (date, run file) rollup table after loading the log table."""
    table = work_dir(spark, "daily_rollup")
    maintenance.load_rollup_slice(_logs(spark, tables_dir), table, "full")
    return maintenance.read_rollup(spark, table)
