"""Exact token counts of a corpus for every context limit, from a length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.tokens import encode, read_definition
from runlens.session import checkpoint_root

# Suffix sums run within ranges of this many lengths and over the ranges, so no
# task sorts the whole histogram.
RANGE = 1024


def document_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """n_tokens of each document's whole text; a null or empty text has none."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(encode(definition.value, text)) for text in batch["text"]]})

    return docs.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per document length, with what a context limit of that length gives.

    ``lengths`` has n_tokens.  Returns n_tokens, n_docs (of this length),
    n_docs_at_least and tokens_at_least (suffix sums from this length on),
    n_tokens_total, tokens_kept (of all documents, each truncated to this
    length), tokens_cut, and quantile (the share of documents up to this
    length).  An empty table gives no rows.

    For a limit L between two lengths, ``truncated_total`` answers exactly.
    """
    checkpoint_root(lengths.sparkSession)
    # Used twice below; without the checkpoint every text would be encoded twice.
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).checkpoint()
    counts = counts.withColumn("part", F.floor(F.col("n_tokens") / RANGE))
    parts = counts.groupBy("part").agg(
        F.sum("n_docs").alias("part_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("part_tokens")
    )
    later_parts = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    every_part = Window.partitionBy()
    parts = parts.select(
        "part",
        F.coalesce(F.sum("part_docs").over(later_parts), F.lit(0)).alias("docs_later"),
        F.coalesce(F.sum("part_tokens").over(later_parts), F.lit(0)).alias("tokens_later"),
        F.sum("part_docs").over(every_part).alias("all_docs"),
        F.sum("part_tokens").over(every_part).alias("n_tokens_total"),
    )
    from_here = Window.partitionBy("part").orderBy(F.desc("n_tokens"))
    tokens = F.col("n_docs") * F.col("n_tokens")
    sums = (
        counts.withColumn("docs_here", F.sum("n_docs").over(from_here))
        .withColumn("tokens_here", F.sum(tokens).over(from_here))
        .join(parts, "part")
        .withColumn("n_docs_at_least", F.col("docs_here") + F.col("docs_later"))
        .withColumn("tokens_at_least", F.col("tokens_here") + F.col("tokens_later"))
    )
    kept = F.col("n_tokens_total") - F.col("tokens_at_least") + F.col("n_docs_at_least") * F.col("n_tokens")
    return sums.select(
        "n_tokens",
        "n_docs",
        "n_docs_at_least",
        "tokens_at_least",
        "n_tokens_total",
        kept.alias("tokens_kept"),
        (F.col("n_tokens_total") - kept).alias("tokens_cut"),
        ((F.col("all_docs") - F.col("n_docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens (any limit from 0)."""
    longer = histogram.where(F.col("n_tokens") > limit).orderBy("n_tokens").limit(1).collect()
    if longer:
        row = longer[0]
        return row["n_tokens_total"] - row["tokens_at_least"] + row["n_docs_at_least"] * limit
    total = histogram.select("n_tokens_total").limit(1).collect()
    return total[0]["n_tokens_total"] if total else 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; null without documents."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens")).collect()[0][0]
