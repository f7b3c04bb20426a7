"""Near-duplicate documents by SimHash fingerprints, matched through anchor points.

The 64 bits are cut into parts so that two fingerprints within the wanted
distance differ by at most one bit in one part.  The words of a Hamming code
are the anchors of a part: each value lies within one bit of one anchor, its
nearest, so a value one bit away lies within two bits of the same anchor.
Every fingerprint is copied to all anchors within two bits, and fingerprints
are compared only with those at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.graph import connected_components
from runlens.session import work_dir

BITS = 64
_HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a whole text, as a signed 64-bit number.

    Words are runs of visible characters after lower-casing A-Z.  A bit is set
    if it is set in over half of the XXH64 values of the word shingles,
    repeats included.  Fewer words than a shingle make one shingle; a text
    without words, or null, has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        octets = hashes[start : start + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch.pop("text")]
            yield batch.assign(fingerprint=np.array(prints, np.int64)).astype({"doc_id": "Int64"})

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInPandas(compute, "doc_id long, fingerprint long")


def _anchors(part: int, width: int) -> str:
    """SQL for the (part, anchor) keys of ``fingerprint`` in one part."""
    order = (width + 1).bit_length() - 1
    length = 2**order - 1
    value = f"(shiftright(fingerprint, {part * width}) & {2**length - 1}L)"
    # Bit i of a Hamming word is checked by the ones in the number i; the checks name the flipped bit.
    checks = [sum(1 << (i - 1) for i in range(1, length + 1) if i >> k & 1) for k in range(order)]
    flipped = " + ".join(f"{2**k} * (bit_count({value} & {mask}L) % 2)" for k, mask in enumerate(checks))
    near = (
        f"transform(filter(sequence(1, {length}), i -> i < (i ^ flipped)),"
        " i -> value ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ flipped) - 1))"
    )
    # Two flips i and j lead to an anchor if i ^ j names the flipped bit; each pair is taken once.
    anchors = f"if(flipped = 0, array(value), concat(array(value ^ shiftleft(1L, flipped - 1)), {near}))"
    return (
        f"transform(array(named_struct('value', {value}, 'flipped', int({flipped}))), "
        f"x -> {anchors.replace('flipped', 'x.flipped').replace('value', 'x.value')})[0]"
    )


def close_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    parts = max_distance // 2 + 1
    keys = [
        fingerprints.select("fingerprint", F.lit(part).alias("part"), F.explode(F.expr(_anchors(part, BITS // parts))))
        for part in range(parts)
    ]
    placed = keys[0]
    for more in keys[1:]:
        placed = placed.unionByName(more)
    placed = placed.withColumnRenamed("col", "anchor")
    a, b = placed.withColumnRenamed("fingerprint", "a"), placed.withColumnRenamed("fingerprint", "b")
    # Spark takes the copies for no larger than the fingerprints they come from, and would send them all to every executor.
    near = a.hint("merge").join(b, ["part", "anchor"]).where((F.col("a") < F.col("b")) & (F.expr("bit_count(a ^ b)") <= max_distance))
    return near.select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reachable over links of at most ``max_distance`` differing bits.
    Copies share a fingerprint and are linked through it, not pair by pair.
    Null and empty texts have fingerprint zero and are linked like any other; a
    null doc_id is kept and never names a component.  An empty table gives no
    rows; further columns are ignored.  No table with a row for each document or
    fingerprint is broadcast, so the driver's memory does not grow with ``docs``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    with_fingerprints(docs, shingle_words).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = connected_components(close_fingerprints(distinct, max_distance), "a", "b")
    labelled = distinct.hint("merge").join(links, distinct["fingerprint"] == links["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.hint("merge").join(smallest, "component").select("fingerprint", "component_id")
    return prints.hint("merge").join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
