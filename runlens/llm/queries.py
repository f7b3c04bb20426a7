"""Ready-made jobs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontaminate, language_id, packing, secrets, simhash, substring_dedup, token_lengths, topk_search
from runlens.llm import tree_encoding, url_rules

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048
URL_RULES = {
    "net/": url_rules.BLOCK,
    "example.net/en/": url_rules.ALLOW,
    "example.com/de/": url_rules.BLOCK,
    "org/fr/": url_rules.ALLOW,
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language, score and whether the document was held out, for every document."""
    docs = table(spark, tables_dir, "documents")
    predicted = language_id.identify_languages(docs, language_id.train(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the alignment score."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because a window of 20 stands earlier, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return topk_search.top_k(table(spark, tables_dir, "embeddings"), k=5, query_every=50, scale=256)


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token totals, quantiles and truncated totals for every context limit."""
    lengths = token_lengths.document_lengths(table(spark, tables_dir, "documents"), tokenizer_path())
    return token_lengths.length_histogram(lengths)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its url; pages whose text was labelled toxic teach what to block."""
    toxic = F.when(F.col("toxic") == 1, url_rules.BLOCK).when(F.col("toxic") == 0, url_rules.ALLOW)
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), toxic.alias("verdict"))
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), labels, URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint over three-word shingles and group of near copies of each document."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known forms and random-looking strings."""
    return secrets.scan_secrets(table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of token ids of each whole text, with digests of the ids and of the text decoded from them."""
    encoded = tree_encoding.encode_texts(table(spark, tables_dir, "documents"), tokenizer_path(RANKS))
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tree_encoding.decoded_text(encoded, tokenizer_path(RANKS)), 256).alias("decoded_sha256"),
    )
