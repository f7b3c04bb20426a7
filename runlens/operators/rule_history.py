"""Rule versions from the change feed, and labelling with the rules in force.

The rule table is a snapshot at a start time; the change feed holds later
upserts and deletes.  The snapshot's rules are submitted first, then the
edits in ``(change_time, change_id)`` order, identical repeated rows once.
An upsert that tests an undeclared field is refused and does nothing, and so
does a delete of a rule that is absent.  Every other upsert closes the
rule's current version and opens the next; a delete closes the current
version.  A version is in force from ``valid_from`` (included) to
``valid_to`` (excluded), so a change at exactly a log's save time applies to
that log.

The history table keeps every submission with its content, those without an
effect too.  An edit that arrives late therefore finds all it needs, and
edits loaded in any order give one history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.operators.rules import (
    apply_winner_labels,
    build_rule_index,
    is_refused,
    with_matched_rules,
)
from runlens.session import checkpoint_root

VERSION_COLUMNS = ["rule_id", "version", "valid_from", "valid_to", "priority", "large_category", "medium_category"]
SUBMISSION_COLUMNS = [
    "rule_id", "change_id", "change_time", "action", "priority", "large_category", "medium_category", "query",
]


def snapshot_submissions(rules: DataFrame, start: datetime) -> DataFrame:
    """The rules of a snapshot as upserts at ``start``, without a change id."""
    return rules.select(
        "rule_id",
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(start).cast("timestamp").alias("change_time"),
        F.lit("upsert").alias("action"),
        *SUBMISSION_COLUMNS[4:],
    )


def replay_submissions(submissions: DataFrame) -> DataFrame:
    """What became of each submission, and the version that it opened.

    Adds ``outcome`` (``created``, ``updated``, ``deleted``, ``not_found`` or
    ``refused``), ``in_force`` (the submission set a rule that still stands),
    ``is_initial`` (it comes from the snapshot), and ``version``,
    ``valid_from`` and ``valid_to``, null where no version was opened.
    """
    refused = (F.col("action") == "upsert") & is_refused(F.col("query"))
    order = Window.partitionBy("rule_id", "__refused").orderBy(F.col("change_id").isNotNull(), "change_time", "change_id")
    # Refused edits have a group of their own, so the edit before or after
    # one in its group is one that counts.
    placed = (
        submissions.select(*SUBMISSION_COLUMNS)
        .withColumn("__refused", refused)
        .withColumn("__present", F.coalesce(F.lag("action").over(order) == "upsert", F.lit(False)))
        .withColumn("__opens", ~F.col("__refused") & (F.col("action") == "upsert"))
        .withColumn("__next", F.lead("change_time").over(order))
        .withColumn("__last", F.lead("action").over(order).isNull())
        .withColumn("__number", F.count_if("__opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    opens, present = F.col("__opens"), F.col("__present")
    outcome = (
        F.when(F.col("__refused"), "refused")
        .when(opens, F.when(present, "updated").otherwise("created"))
        .otherwise(F.when(present, "deleted").otherwise("not_found"))
    )
    return placed.select(
        *SUBMISSION_COLUMNS,
        outcome.alias("outcome"),
        (opens & F.col("__last")).alias("in_force"),
        F.col("change_id").isNull().alias("is_initial"),
        F.when(opens, F.col("__number")).cast("int").alias("version"),
        F.when(opens, F.col("change_time")).alias("valid_from"),
        F.when(opens, F.col("__next")).alias("valid_to"),
    )


def start_history(rules: DataFrame, start: datetime) -> DataFrame:
    """The history of a snapshot to which no edit was applied yet."""
    return replay_submissions(snapshot_submissions(rules, start))


def extend_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history with further edits merged in, whatever their times.

    Only rules that the edits name are replayed; all others keep their rows.
    Edits loaded before change nothing.
    """
    edits = changes.select(*SUBMISSION_COLUMNS)
    touched = edits.select("rule_id").distinct()
    known = history.join(touched, "rule_id", "left_semi").select(*SUBMISSION_COLUMNS)
    submissions = known.unionByName(edits).dropDuplicates(["rule_id", "change_id"])
    return history.join(touched, "rule_id", "left_anti").unionByName(replay_submissions(submissions))


def versions(history: DataFrame) -> DataFrame:
    """The rows of a history that opened a version."""
    return history.where(F.col("version").isNotNull())


def standing_rules(history: DataFrame) -> DataFrame:
    """The rule table after all submissions of a history, under its own columns."""
    return history.where("in_force").select(*S.RULE_SCHEMA.fieldNames())


def in_force(version: Column, at: Column) -> Column:
    """Whether a rule version is in force at time ``at``; those of the snapshot also are before it."""
    return (version["is_initial"] | (version["valid_from"] <= at)) & (version["valid_to"].isNull() | (at < version["valid_to"]))


def label_with_rules_as_of(logs: DataFrame, rules: DataFrame, changes: DataFrame, start: datetime) -> DataFrame:
    """Labels each log with the rules in force when it was saved.

    A log without a save time uses the snapshot rules with no change
    applied, and so does one saved before the snapshot and all edits.  Output: log_id, winning rule_id (or null), and the winner's
    categories, or the stored ones when no rule matches.
    """
    # The version table is small and feeds several parts of the index, so it
    # is written once to the shared checkpoint folder instead of recomputed.
    checkpoint_root(rules.sparkSession)
    history = extend_history(start_history(rules, start), changes)
    index = build_rule_index(versions(history).checkpoint(), extra=["version", "valid_from", "valid_to", "is_initial"])

    def applies(rule: Column) -> Column:
        saved = F.col("stored_time")
        return F.when(saved.isNull(), rule["is_initial"]).otherwise(in_force(rule, saved))

    matched = with_matched_rules(logs, index, "__matched", when=applies)
    won = matched.withColumn("winner", F.get(F.col("__matched"), 0)).drop("__matched")
    return apply_winner_labels(won).select(
        "log_id", F.col("winner.rule_id").alias("rule_id"), "large_category", "medium_category"
    )
