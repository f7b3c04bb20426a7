"""Connected components of rules that match common logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.rules import matched_rule_sets
from runlens.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component the smallest node id reachable.

    Alternates two rewrites of the edges until nothing changes: every node links
    its larger neighbours to the smallest one it knows, then its smaller ones.
    Each pair of rewrites about halves the paths, so a long chain needs few
    rounds and there is no limit on them.  Edges are checkpointed to the shared
    folder each round, which keeps the plan short and bounds what a lost
    executor has to compute again.  The given edges are computed once.  Joins
    are by merging: a broadcast would hold edges or nodes whole on the driver.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    pairs = given.where("a <> b")
    before = None
    while (state := _edge_state(pairs)) != before:
        before = state
        pairs = _link_smaller(_link_larger(pairs)).checkpoint()
    stars = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.hint("merge").join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _edge_state(pairs: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).collect()[0])


def _link_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = both.hint("merge").join(smallest, "a").where("b > a")
    return larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.hint("merge").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return others.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct()


def rule_components(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule that matches any log, with the smallest rule id of its cluster.

    Rules matched by a common log are linked.  Every distinct set of rules
    matched together is linked as a star around its smallest id, which
    connects the set exactly as all its pairs would with far fewer edges.
    """
    sets = matched_rule_sets(logs, rules)
    edges = sets.select(F.array_min("rule_ids").alias("src"), F.explode("rule_ids").alias("dst"))
    comps = connected_components(edges)
    return comps.select(F.col("node").alias("rule_id"), "component")
