"""Matching stored logs against stored rules (reverse search) and labelling.

A rule is a typed predicate: one optional clause per field,
``struct<any_of, lo, hi, negate>``.  A clause holds when the field is
non-null, is in ``any_of`` (if given) and lies in ``[lo, hi]`` (each if
given); ``negate`` inverts that result, so a negated clause holds for a null
value.  A rule matches when all its non-null clauses hold, and a rule with
no clause matches every log.  A rule with a clause on an undeclared field
(``client_ip``) is refused and matches nothing.

Plan shape.  Nearly every rule names the run files it applies to, so rules
are indexed by those values: one index row per run file holding the
candidate rules, sorted by precedence.  Each log picks up its candidates by
a hash join on ``run_file`` (Spark broadcasts the index when its size in
bytes is small).  Rules that name no value but a range of times or run seconds
are indexed by it, and a log looks up those whose range holds it; only the few
rules with neither are tested on every log.  Candidates are then tested row by
row with Spark's higher-order functions.  Matching,
choosing the winning rule and labelling are therefore narrow per-row steps:
the log table itself is never shuffled, and a hot run file costs nothing
extra.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.functions.columns import bound, with_computed
from runlens.functions.ranges import holding, range_index


def clause_holds(clause: Column, value: Column) -> Column:
    """Whether one non-null clause holds for ``value``; never null."""
    base = (
        value.isNotNull()
        & F.coalesce(clause["any_of"].isNull() | F.array_contains(clause["any_of"], value), F.lit(False))
        & (clause["lo"].isNull() | (value >= clause["lo"]))
        & (clause["hi"].isNull() | (value <= clause["hi"]))
    )
    base = F.coalesce(base, F.lit(False))
    return F.when(F.coalesce(clause["negate"], F.lit(False)), ~base).otherwise(base)


def rule_matches(query: Column, value_of: Callable[[str], Column], refused: Sequence[str] = S.UNDECLARED_RULE_FIELDS) -> Column:
    """Whether a stored predicate holds for the row whose fields ``value_of`` gives."""
    cond = F.lit(True)
    for name, _ in S.RULE_FIELDS:
        clause = query[name]
        if name in refused:
            cond = cond & clause.isNull()
        else:
            cond = cond & (clause.isNull() | clause_holds(clause, value_of(name)))
    return cond


def is_refused(query: Column, refused: Sequence[str] = S.UNDECLARED_RULE_FIELDS) -> Column:
    """Whether a rule tests an undeclared field; never null."""
    tests = F.lit(False)
    for name in refused:
        tests = tests | query[name].isNotNull()
    return tests


def accepted_rules(rules: DataFrame, refused: Sequence[str] = S.UNDECLARED_RULE_FIELDS) -> DataFrame:
    """Rules that may match logs: those without a clause on an undeclared field."""
    return rules.where(~is_refused(F.col("query"), refused))


def precedence_struct(extra: list[str] | None = None) -> Column:
    """A rule as a struct whose natural order is its precedence.

    Lowest priority first, null priority after every non-null one, then the
    lowest ``rule_id``; ``extra`` columns (such as validity times) ride along.
    """
    cols = [
        F.col("priority").isNull().alias("priority_missing"),
        F.col("priority"),
        F.col("rule_id"),
    ]
    cols += [F.col(c) for c in extra or []]
    cols += [F.col("large_category"), F.col("medium_category"), F.col("query")]
    return F.struct(*cols)


# Exact-value clauses a rule can be indexed by, in order of preference, and then ranges.
ANCHOR_FIELDS = ["run_file", "run_title", "large_category", "medium_category", "client_ip"]
RANGE_FIELDS = ["stored_time", "run_time", "collected_time", "run_sec"]
# Fewer rules on the ranges of a field are tested faster than looked up.
LEAST_INDEXED = 64


@dataclass
class RuleIndex:
    """Candidate rules keyed by one exact-value field each, and rules with no such key."""

    by_value: dict[str, DataFrame]  # field -> (__anchor string, __anchored array<rule struct>)
    others: DataFrame  # one row: struct of ``ranges``, an index per range field, and ``anywhere``, an array<rule struct>
    refused: Sequence[str]


def _usable(clause: Column) -> Column:
    return clause.isNotNull() & ~F.coalesce(clause["negate"], F.lit(False)) & clause["any_of"].isNotNull()


def _anchor(query: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    """(field, values) a rule is limited to, or nulls when it has no such clause.

    A non-negated clause with a value list limits the rule to those values
    of its field; the first such field of ``fields`` keys the rule.  An empty
    list means the rule can match nothing.
    """
    field = F.lit(None).cast("string")
    values = F.lit(None).cast("array<string>")
    for name in reversed(fields):
        clause = query[name]
        field = F.when(_usable(clause), F.lit(name)).otherwise(field)
        values = F.when(
            _usable(clause), F.array_distinct(F.filter(clause["any_of"], lambda v: v.isNotNull()))
        ).otherwise(values)
    return field, values


def _number(name: str, value: Column) -> Column:
    """A value of a range field as a whole number in the same order."""
    return value.cast("bigint") if name == "run_sec" else F.unix_micros(value)


def _range(query: Column) -> Column:
    """The first range that a rule is limited to, as struct(field, lo, hi); null without one."""
    found = []
    for name in RANGE_FIELDS:
        clause = query[name]
        lo = _number(name, F.greatest(clause["lo"], F.array_min(clause["any_of"])))
        hi = _number(name, F.least(clause["hi"], F.array_max(clause["any_of"])))
        limits = clause.isNotNull() & ~F.coalesce(clause["negate"], F.lit(False)) & F.coalesce(lo, hi).isNotNull()
        found.append(F.when(limits, F.struct(F.lit(name).alias("field"), lo.alias("lo"), hi.alias("hi"))))
    return F.coalesce(*found)


def build_rule_index(
    rules: DataFrame, extra: list[str] | None = None, refused: Sequence[str] = S.UNDECLARED_RULE_FIELDS
) -> RuleIndex:
    """Indexes accepted rules for per-row matching.

    ``extra`` names further rule columns to carry (used for rule versions),
    ``refused`` the rule fields that the logs do not declare.  An entry does
    not repeat the value list it is keyed by, because the join has checked it;
    so the index grows in line with the lists.
    """
    fields = [name for name in ANCHOR_FIELDS if name not in refused]
    field, values = _anchor(F.col("query"), fields)
    base = accepted_rules(rules, refused).select(
        precedence_struct(extra).alias("__rule"), field.alias("__field"), values.alias("__anchors")
    )
    by_value = {}
    for name in fields:
        entry = F.col("__rule").withField(f"query.{name}.any_of", F.lit(None).cast("array<string>"))
        by_value[name] = (
            base.where(F.col("__field") == name)
            .select(F.explode("__anchors").alias("__anchor"), entry.alias("__rule"))
            .groupBy("__anchor")
            .agg(F.collect_list("__rule").alias("__anchored"))
        )
    rest = base.where(F.col("__field").isNull()).select(
        F.struct(F.col("__rule").alias("item"), _range(F.col("__rule.query")).alias("range")).alias("__rule")
    )
    listed = rest.agg(F.collect_list("__rule").alias("__rules"))
    fields = F.array(*map(F.lit, RANGE_FIELDS))
    sets = listed.select("__rules", F.transform(fields, lambda name: F.filter("__rules", lambda r: r["range"]["field"] == name)).alias("__sets"))

    def indexed(rules: Column) -> Column:
        ranges = F.transform(rules, lambda r: F.struct(r["range"]["lo"].alias("lo"), r["range"]["hi"].alias("hi"), r["item"].alias("item")))
        return bound(F.filter(ranges, lambda _: F.size(rules) >= LEAST_INDEXED), range_index)

    tested = F.concat(
        F.filter("__rules", lambda r: r["range"].isNull()),
        F.flatten(F.filter("__sets", lambda rules: F.size(rules) < LEAST_INDEXED)),
    )
    anywhere = F.transform(tested, lambda r: r["item"]).alias("anywhere")
    others = sets.select(F.struct(F.transform("__sets", indexed).alias("ranges"), anywhere).alias("__others"))
    return RuleIndex(by_value, others, refused)


def with_matched_rules(
    logs: DataFrame,
    index: RuleIndex,
    name: str = "matched_rules",
    when: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Adds ``name``: the rules matching each log, sorted by precedence, without their predicates.

    ``when(rule)`` is an extra condition a rule must meet for the row (such
    as being in force at the log's save time).  Candidates arrive by joins on
    the indexed fields whose other sides have one row per value, so no log
    row is duplicated, and none moves while Spark broadcasts the index.
    """
    joined = logs
    candidates = []
    for i, (field, entries) in enumerate(index.by_value.items()):
        side = entries.select(F.col("__anchor").alias(f"__anchor{i}"), F.col("__anchored").alias(f"__anchored{i}"))
        joined = joined.join(side, joined[field] == side[f"__anchor{i}"], "left").drop(f"__anchor{i}")
        candidates.append(f"__anchored{i}")
    # The other rules are a one-row result, attached as a scalar subquery: Spark
    # evaluates it once, ships it with the tasks and copies it to no row.
    joined = joined.withColumn("__others", index.others.scalar())

    def test(rule: Column) -> Column:
        cond = rule_matches(rule["query"], F.col, index.refused)
        # The extra condition is usually cheaper and more selective, so it
        # goes first and short-circuits the predicate.
        return when(rule) & cond if when is not None else cond

    numbers = F.array(*[_number(field, F.col(field)) for field in RANGE_FIELDS])

    def matched(others: Column) -> Column:
        keyed = [F.coalesce(F.col(c), F.array()) for c in candidates]
        ranged = F.flatten(F.transform(others["ranges"], lambda index, i: holding(index, F.get(numbers, i))))
        hits = F.filter(F.concat(*keyed, ranged, others["anywhere"]), test)
        return F.sort_array(F.transform(hits, lambda rule: rule.dropFields("query")))

    found = joined.select(*logs.columns, bound(F.col("__others"), matched).alias("__found"))
    # Computed once, so filters and repeated uses downstream do not re-test
    # the candidates.
    return with_computed(found, {name: F.col("__found")}).drop("__found")


def _index_for(rules: DataFrame | RuleIndex) -> RuleIndex:
    return rules if isinstance(rules, RuleIndex) else build_rule_index(rules)


def match_rules(logs: DataFrame, rules: DataFrame | RuleIndex) -> DataFrame:
    """Every (log_id, rule_id) pair whose stored predicate holds for the log."""
    matched = with_matched_rules(logs, _index_for(rules))
    return matched.select("log_id", F.explode("matched_rules").alias("r")).select(
        "log_id", F.col("r.rule_id").alias("rule_id")
    )


def with_winner(logs: DataFrame, rules: DataFrame | RuleIndex, name: str = "winner", when=None) -> DataFrame:
    """Adds ``name``: the matching rule with the best precedence, or null."""
    matched = with_matched_rules(logs, _index_for(rules), "__matched", when)
    return matched.withColumn(name, F.get(F.col("__matched"), 0)).drop("__matched")


def best_rule(logs: DataFrame, rules: DataFrame | RuleIndex) -> DataFrame:
    """One row per log that matches any rule: the winning rule and its priority."""
    won = with_winner(logs, rules)
    return won.where(F.col("winner").isNotNull()).select(
        "log_id", F.col("winner.rule_id").alias("rule_id"), F.col("winner.priority").alias("priority")
    )


def apply_winner_labels(df: DataFrame, winner: str = "winner") -> DataFrame:
    """Replaces the categories by the winner's, when there is one (even null ones)."""
    has = F.col(winner).isNotNull()
    return df.withColumn(
        "large_category", F.when(has, F.col(f"{winner}.large_category")).otherwise(F.col("large_category"))
    ).withColumn(
        "medium_category", F.when(has, F.col(f"{winner}.medium_category")).otherwise(F.col("medium_category"))
    )


def label_logs(logs: DataFrame, rules: DataFrame | RuleIndex) -> DataFrame:
    """The logs with categories from their winning rule; unmatched logs keep theirs.

    Row count and all other columns are unchanged, and labelling twice with
    the same rules gives the same result.
    """
    won = with_winner(logs, rules)
    return apply_winner_labels(won).drop("winner")


def rule_hit_counts(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Per accepted rule: logs it matches and logs for which it wins.

    One pass: each log emits its matched rule ids, the first (best) flagged
    as the win; a grouped count with map-side combining follows.
    """
    index = build_rule_index(rules)
    matched = with_matched_rules(logs.select("log_id", *S.DECLARED_COLUMNS), index)
    hits = (
        matched.select(F.posexplode("matched_rules").alias("pos", "r"))
        .groupBy(F.col("r.rule_id").alias("rule_id"))
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("pos") == 0).alias("wins"))
    )
    ids = accepted_rules(rules).select("rule_id")
    return ids.join(hits, "rule_id", "left").select(
        "rule_id",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
    )


def rule_hits_by_day(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and UTC save day: logs it matches and logs it wins.

    Logs without a save time form no row.  One pass over the logs; the
    grouped count combines on each map partition, so a busy day or a rule
    matching most logs costs no extra shuffle.
    """
    index = build_rule_index(rules)
    saved = logs.where(F.col("stored_time").isNotNull()).select("log_id", *S.DECLARED_COLUMNS)
    matched = with_matched_rules(saved, index)
    return (
        matched.select(F.to_date("stored_time").alias("stored_date"), F.posexplode("matched_rules").alias("pos", "r"))
        .groupBy(F.col("r.rule_id").alias("rule_id"), "stored_date")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("pos") == 0).alias("wins"))
    )


def rule_removal_impact(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Per accepted rule: what deleting it alone would do to the labels of the logs.

    ``wins`` counts the logs it labels, ``orphaned`` those that no other rule
    matches, ``relabelled`` those whose categories would change: to the next
    matching rule's, or back to the stored ones of an orphaned log.
    """
    matched = with_matched_rules(logs.select("log_id", *S.DECLARED_COLUMNS), build_rule_index(rules), "__matched")
    won, after = F.get("__matched", F.lit(0)), F.get("__matched", F.lit(1))
    orphaned = after.isNull()

    def changes(category: str) -> Column:
        return ~won[category].eqNullSafe(F.when(orphaned, F.col(category)).otherwise(after[category]))

    impact = (
        matched.where(won.isNotNull())
        .select(
            won["rule_id"].alias("rule_id"),
            orphaned.alias("orphaned"),
            (changes("large_category") | changes("medium_category")).alias("relabelled"),
        )
        .groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("wins"),
            F.count_if("orphaned").alias("orphaned"),
            F.count_if("relabelled").alias("relabelled"),
        )
    )
    return accepted_rules(rules).select("rule_id").join(impact, "rule_id", "left").na.fill(0)


def shadowed_rules(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that match some logs but never win."""
    counts = rule_hit_counts(logs, rules)
    return counts.where((F.col("matches") > 0) & (F.col("wins") == 0)).select("rule_id", "matches")


def unmatched_logs(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Logs that no accepted rule matches, to find gaps in the rule set."""
    matched = with_matched_rules(logs, build_rule_index(rules), "__matched")
    return matched.where(F.size("__matched") == 0).drop("__matched")


def matched_rule_sets(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct sets of rules matched together by a log, with how many logs share each.

    Logs are reduced to their set of matched rule ids (sorted) and counted
    per distinct set, so later pair work is proportional to the number of
    distinct sets, not to the number of logs.
    """
    matched = with_matched_rules(logs.select("log_id", *S.DECLARED_COLUMNS), build_rule_index(rules))
    ids = F.array_sort(F.transform("matched_rules", lambda r: r["rule_id"]))
    return (
        matched.select(ids.alias("rule_ids"))
        .where(F.size("rule_ids") > 0)
        .groupBy("rule_ids")
        .agg(F.count(F.lit(1)).alias("logs"))
    )


def rule_overlap_pairs(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of distinct rules (rule_a < rule_b) matching common logs, with the count.

    Pairs are expanded from each distinct matched set once and weighted by
    the number of logs sharing that set.
    """
    sets = matched_rule_sets(logs, rules)
    pairs = F.flatten(
        F.transform(
            "rule_ids",
            lambda a, i: F.transform(
                F.slice("rule_ids", i + 2, F.greatest(F.size("rule_ids") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "logs")
        .groupBy(F.col("p.rule_a").alias("rule_a"), F.col("p.rule_b").alias("rule_b"))
        .agg(F.sum("logs").cast("bigint").alias("shared_logs"))
    )


def rule_lint(rules: DataFrame) -> DataFrame:
    """Structural problems of stored rules, one row per (rule_id, problem).

    ``no_clause``, ``empty_any_of``, ``lo_above_hi``, ``undeclared_field`` and
    ``same_predicate`` (another rule has an equal predicate).
    """
    q = F.col("query")
    names = [name for name, _ in S.RULE_FIELDS]
    no_clause = F.lit(True)
    empty_any_of = F.lit(False)
    lo_above_hi = F.lit(False)
    for name in names:
        clause = q[name]
        no_clause = no_clause & clause.isNull()
        empty_any_of = empty_any_of | F.coalesce(clause.isNotNull() & (F.size(clause["any_of"]) == 0), F.lit(False))
        lo_above_hi = lo_above_hi | F.coalesce(clause["lo"] > clause["hi"], F.lit(False))
    dup = (
        rules.groupBy(F.col("query").alias("__query"))
        .agg(F.count(F.lit(1)).alias("__same"))
        .where(F.col("__same") > 1)
    )
    flagged = rules.join(dup, F.col("query").eqNullSafe(F.col("__query")), "left").select(
        "rule_id",
        F.array(
            F.when(no_clause, F.lit("no_clause")),
            F.when(empty_any_of, F.lit("empty_any_of")),
            F.when(lo_above_hi, F.lit("lo_above_hi")),
            F.when(is_refused(q), F.lit("undeclared_field")),
            F.when(F.col("__same").isNotNull(), F.lit("same_predicate")),
        ).alias("problems"),
    )
    return flagged.select("rule_id", F.explode("problems").alias("problem")).where(F.col("problem").isNotNull())
