"""Rules that can all be deleted together without changing the label of any log.

Logs are reduced to the distinct lists of rules that match them.  Rules are judged
from the last in precedence to the first: a rule may go if, wherever it is the
first one left, the next one left gives the label that the log has.  That depends
only on the later rules of the same lists, so all rules whose later rules are
judged are judged at once, and a few passes over the lists do for any number of
rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.operators.rules import accepted_rules, build_rule_index, with_matched_rules
from runlens.session import checkpoint_root

GONE, KEPT, OPEN = "0", "1", "2"
FREE, WAITS, NEEDED = 0, 1, 2


def _match_lists(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (rules, unlabelled): the matching rules by precedence, each with whether it gives the log's
    label, and whether the log's stored categories do."""
    index = build_rule_index(rules, extra=["place"])
    matched = with_matched_rules(logs.select("log_id", *S.DECLARED_COLUMNS), index, "matched").where(F.size("matched") > 0)
    winner = F.get("matched", F.lit(0))

    def same(large: Column, medium: Column) -> Column:
        return winner["large_category"].eqNullSafe(large) & winner["medium_category"].eqNullSafe(medium)

    rated = F.transform("matched", lambda r: F.struct(r["place"].alias("place"), same(r["large_category"], r["medium_category"]).alias("good")))
    return matched.select(rated.alias("rules"), same(F.col("large_category"), F.col("medium_category")).alias("unlabelled")).distinct()


def prune_rules(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule_id, dropped) for every accepted rule, judged again until none can go.

    Labelling with the rules left gives every log the categories that all rules
    give it, and none of them could go as well.  Only one value per rule reaches
    the driver.
    """
    checkpoint_root(logs.sparkSession)
    order = Window.orderBy(F.col("priority").isNull(), "priority", "rule_id")
    placed = accepted_rules(rules).withColumn("place", F.row_number().over(order) - 1).checkpoint()
    lists = _match_lists(logs, placed).checkpoint()
    states = [KEPT] * placed.count()

    def state(rule: Column) -> Column:
        return F.get(F.split(F.lit(",".join(states)), ","), rule["place"])

    while True:
        before = list(states)
        left = lists.select(F.filter("rules", lambda r: state(r) != GONE).alias("rules"), "unlabelled").where(F.size("rules") > 0)
        tops = left.select(F.get("rules", F.lit(0))["place"].alias("place"), F.slice("rules", 2, F.size("rules")).alias("later"), "unlabelled")
        tops = tops.distinct().checkpoint()
        states[:] = [GONE if s == GONE else OPEN for s in states]
        first_left = {row["place"] for row in tops.select("place").distinct().collect()}
        states[:] = [GONE if place not in first_left else s for place, s in enumerate(states)]
        while OPEN in states:
            following = F.get(F.filter("later", lambda r: state(r) != GONE), F.lit(0))
            verdict = (
                F.when(following.isNull(), F.when(F.col("unlabelled"), FREE).otherwise(NEEDED))
                .when(state(following) == OPEN, WAITS)
                .otherwise(F.when(following["good"], FREE).otherwise(NEEDED))
            )
            for place, worst in tops.groupBy("place").agg(F.max(verdict)).collect():
                if states[place] == OPEN and worst != WAITS:
                    states[place] = GONE if worst == FREE else KEPT
        if states == before:
            break
    return placed.select("rule_id", (state(F.struct("place")) == GONE).alias("dropped"))
