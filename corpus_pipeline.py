"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), with ``docs`` the documents that the
stage before it kept, and returns a DataFrame.  All but the last return the
columns of ``docs``.  ``run`` writes each stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontaminate, language_id, packing, queries, secrets, simhash
from runlens.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: texts that are null or have no letter."""
    network = language_id.train(docs.where(~queries.held_out()))
    if network is None:  # no labelled text to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_column(network, F.col("text"))
    return docs.where(found["lang_pred"] != language_id.UNDETERMINED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id and text count once.  A document without an id stays
    only if its group has none with an id, and then one of them does.
    """
    # Texts without an id are told apart by a hash, which is above all usual ids.
    key = F.coalesce(F.col("doc_id").cast("long"), F.expr("shiftrightunsigned(xxhash64(text), 2) + shiftleft(1L, 62)"))
    groups = simhash.near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_distance=3)
    first = groups.select("component_id").distinct()
    kept = docs.join(first, key == first["component_id"], "left_semi")
    return kept.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or edited."""
    return decontaminate.drop_leaked(docs, queries.table(spark, tables_dir, "benchmark")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; no document goes."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_path(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed pieces."""
    docs = queries.table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
