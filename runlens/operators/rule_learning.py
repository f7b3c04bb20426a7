"""Label rules learned from logs that already carry categories.

A decision tree over run title, run file and run seconds predicts the pair of
categories.  Every path from its root to a leaf is one stored rule, so what was
learned is read, edited and applied like rules written by hand, and no model
has to be kept.  The tree is fitted on one weighted row per distinct
combination of features and categories, however many logs share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens import schema as S
from runlens.operators.rules import with_winner
from runlens.session import work_dir

VALUE_FIELDS = ["run_title", "run_file"]
CATEGORIES = ["large_category", "medium_category"]
# Stands for an unknown number of seconds; below every number the column can hold.
UNKNOWN_SEC = float(-(2**31) - 1)

LEARNED_SCHEMA = T.StructType(
    S.RULE_SCHEMA.fields + [T.StructField("logs", T.LongType()), T.StructField("confidence", T.DoubleType())]
)


def _frequent(counts: DataFrame, columns: list[str], most: int) -> list[Row]:
    """The ``most`` values of ``columns`` with the most logs."""
    totals = counts.dropna(subset=columns).groupBy(*columns).agg(F.sum("n").alias("n"))
    return totals.orderBy(F.desc("n"), *columns).select(*columns).limit(most).collect()


def _place(value: Column, listed: list) -> Column:
    """The place of ``value`` in ``listed``, from 1; 0 for null and all other values."""
    if not listed:
        return F.lit(0.0)
    return F.coalesce(F.array_position(F.array(*map(F.lit, listed)), value), F.lit(0)).cast("double")


def learn_rules(
    labelled_logs: DataFrame,
    first_rule_id: int,
    least_logs: int = 20,
    least_confidence: float = 0.8,
    max_depth: int = 12,
    max_values: int = 255,
    max_labels: int = 100,
) -> DataFrame:
    """Rules under the stored rule columns, with ``logs`` they were learned from and ``confidence``.

    Learns from logs that carry both categories; without any there are no rules.
    ``confidence`` is the share of ``logs`` that carry the rule's categories;
    rules below ``least_confidence`` or ``least_logs`` are left out.  No log
    matches two learned rules.  They have no priority, so every rule with one
    wins over them.  The tree tells apart the ``max_values`` most frequent titles and
    files and treats the others alike; it learns the ``max_labels`` most frequent
    pairs of categories and counts logs with another pair against every rule.
    """
    spark = labelled_logs.sparkSession
    folder = work_dir(spark, "rule_learning")
    labelled_logs.dropna(subset=CATEGORIES).groupBy(*VALUE_FIELDS, "run_sec", *CATEGORIES).agg(
        F.count(F.lit(1)).alias("n")
    ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    labels = [tuple(row) for row in _frequent(counts, CATEGORIES, max_labels)]
    if not labels:
        return spark.createDataFrame([], LEARNED_SCHEMA)
    listed = {field: [row[0] for row in _frequent(counts, [field], max_values)] for field in VALUE_FIELDS}

    pairs = F.array(*[F.struct(*[F.lit(part).alias(name) for part, name in zip(pair, CATEGORIES)]) for pair in labels])
    features = [
        # The tree splits a column by sets of values where its metadata says how many it has.
        _place(F.col(field), values).alias(f"{field}_place", metadata={"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}})
        for field, values in listed.items()
    ]
    features.append(F.coalesce(F.col("run_sec").cast("double"), F.lit(UNKNOWN_SEC)).alias("seconds"))
    # Label 0 gathers the pairs that are not learned.
    label = F.coalesce(F.array_position(pairs, F.struct(*CATEGORIES)), F.lit(0)).cast("double").alias("label")
    rows = counts.select(*features, label, F.col("n").cast("double").alias("weight"))
    names = [f"{field}_place" for field in VALUE_FIELDS] + ["seconds"]
    total = counts.agg(F.sum("n")).first()[0]
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=max(max_values + 1, 32),
        weightCol="weight",
        minWeightFractionPerNode=min(least_logs / total, 0.49),
        seed=1,
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    tree.write().save(f"{folder}/tree")

    # At most 2 ** (max_depth + 1) nodes, whatever the number of logs.
    nodes = {node["id"]: node for node in spark.read.parquet(f"{folder}/tree/data").collect()}
    everything = [frozenset(range(len(listed[field]) + 1)) for field in VALUE_FIELDS]
    learned = []
    for leaf, places, seconds in _leaves(nodes, 0, everything, (-math.inf, math.inf)):
        logs, winner = sum(leaf["impurityStats"]), int(leaf["prediction"])
        confidence = leaf["impurityStats"][winner] / logs if logs else 0.0
        if winner and logs >= least_logs and confidence >= least_confidence:
            query = {field: _value_clause(listed[field], chosen) for field, chosen in zip(VALUE_FIELDS, places)}
            query["run_sec"] = _seconds_clause(*seconds)
            whole = tuple(query.get(name) for name, _ in S.RULE_FIELDS)
            learned.append((first_rule_id + len(learned), None, *labels[winner - 1], whole, int(logs), confidence))
    return spark.createDataFrame(learned, LEARNED_SCHEMA)


def _leaves(nodes: dict[int, Row], at: int, places: list[frozenset], seconds: tuple) -> Iterator[tuple]:
    """(leaf, places of the values it holds for, (above, up to) seconds) of the tree below node ``at``."""
    node = nodes[at]
    if node["leftChild"] < 0:
        yield node, places, seconds
        return
    field, split = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    if field < len(VALUE_FIELDS):
        left = places[field] & frozenset(map(int, split))
        for child, chosen in ((node["leftChild"], left), (node["rightChild"], places[field] - left)):
            yield from _leaves(nodes, child, [*places[:field], chosen, *places[field + 1 :]], seconds)
    else:
        above, up_to = seconds
        yield from _leaves(nodes, node["leftChild"], places, (above, min(up_to, split[0])))
        yield from _leaves(nodes, node["rightChild"], places, (max(above, split[0]), up_to))


def _value_clause(listed: list[str], chosen: frozenset) -> tuple | None:
    """The clause that holds for the values at the places ``chosen``; place 0 is null and every unlisted value."""
    if len(chosen) == len(listed) + 1:
        return None
    named = [value for place, value in enumerate(listed, 1) if (place in chosen) != (0 in chosen)]
    return named, None, None, 0 in chosen


def _seconds_clause(above: float, up_to: float) -> tuple | None:
    """The clause for seconds in (above, up_to]; unknown seconds lie below all others."""
    lo = None if above == -math.inf else math.floor(above) + 1
    hi = None if up_to == math.inf else math.floor(up_to)
    if lo is None and hi is None:
        return None
    if lo is None:
        return None, hi + 1, None, True
    return None, lo, hi, False


def held_out_accuracy(rules: DataFrame, logs: DataFrame) -> DataFrame:
    """``rules`` with ``tested_logs``, the logs with both categories each labels, and how many of these rightly."""
    labelled = with_winner(logs.dropna(subset=CATEGORIES), rules, "learned").where("learned is not null")
    right = F.lit(True)
    for name in CATEGORIES:
        right = right & (F.col(name) == F.col(f"learned.{name}"))
    tested = labelled.groupBy(F.col("learned.rule_id").alias("rule_id")).agg(
        F.count(F.lit(1)).alias("tested_logs"), F.count_if(right).alias("right_logs")
    )
    none = F.lit(0).cast("long")
    return rules.join(tested, "rule_id", "left").select(
        *rules.columns, *[F.coalesce(name, none).alias(name) for name in ("tested_logs", "right_logs")]
    )
