"""Exact top-k inner products with Fagin's threshold algorithm, block by block.

Each block of vectors keeps one sorted list per dimension.  A search reads all
lists from their ends inwards, scores what it meets, and stops as soon as the
values reached so far cannot add up to the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import work_dir

BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 512
# Entries read from each end of each list before the bound is checked again; then the rest.
DEPTHS = (2, 16, 128)
# Vectors are dealt to blocks by the signs of so many leading components, so that a
# block's lists span little and far blocks end at the first check.
SIGNS = 12
EXACT_DOUBLE = 2**53


class SortedBlock:
    """Vectors with smaller ids first, and their values sorted in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def _product(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(self.sorted[[0, -1]]).max(initial=0))
        if largest * queries.shape[1] < EXACT_DOUBLE:
            return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
        return queries @ vectors.T

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, vec_ids, scores) with the k best of this block that reach the query's floor.

        Ties go to the smaller id.  ``floors`` are scores that k vectors are
        known to reach, so lower ones cannot be among the k best.
        """
        n = len(self.ids)
        seen = np.zeros(n, bool)
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        kth = floors.copy()
        active = np.arange(len(queries))
        for depth in (0, *DEPTHS, n):
            depth = min(depth, n)
            new = np.zeros(n, bool)
            new[self.lists[:depth]] = new[self.lists[n - depth :]] = True
            fresh = np.flatnonzero(new & ~seen)
            seen |= new
            if len(fresh):
                scores = self._product(queries[active], self.vectors[fresh])
                for row, query in enumerate(active):
                    self._keep(best, query, query_ids[query], fresh, scores[row], k, kth)
            if seen.all():
                break
            # No vector still unseen exceeds these values, in the direction of the query's sign.
            highest, lowest = self.sorted[n - 1 - depth], self.sorted[depth]
            wanted = queries[active]
            bound = self._product(np.maximum(wanted, 0), highest[None])[:, 0]
            bound += self._product(np.minimum(wanted, 0), lowest[None])[:, 0]
            active = active[bound >= kth[active]]
            if not len(active):
                break
        for query, (members, scores) in best.items():
            yield query, self.ids[members], scores

    def _keep(self, best: dict, query: int, own_id: int, fresh: np.ndarray, scores: np.ndarray, k: int, kth) -> None:
        good = np.flatnonzero((scores >= kth[query]) & (self.ids[fresh] != own_id))
        if not len(good):
            return
        members, values = fresh[good], scores[good]
        if query in best:
            members = np.concatenate([best[query][0], members])
            values = np.concatenate([best[query][1], values])
        top = np.lexsort((members, -values))[:k]
        best[query] = members[top], values[top]
        if len(top) == k:
            kth[query] = max(kth[query], values[top[-1]])


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) for each component; rows with a null or non-finite one go."""
    component = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(component, lambda x: F.floor(x * scale).cast("long"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole & (F.size("embedding") > 0)
    return vectors.where(usable).select(F.col("vec_id").cast("long"), scaled.alias("vector"))


def _matrix(packed: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(packed, np.int64).reshape(-1, dimensions)


def top_k(vectors: DataFrame, k: int = 5, query_every: int = 50, scale: int = 256) -> DataFrame:
    """The k best other vectors for every vector whose id is divisible by ``query_every``.

    ``vectors`` has vec_id and embedding.  Components count as
    floor(``scale`` * x) and the score is their inner product.  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id.  Vectors that
    are null, empty or hold a null or non-finite component take no part, and
    only vectors of one length are compared.  Rows that repeat a vec_id are
    candidates of their own; further columns are ignored.
    """
    spark = vectors.sparkSession
    signs = F.transform(F.slice("vector", 1, SIGNS), lambda x: F.when(x < 0, "0").otherwise("1"))
    near = scaled_vectors(vectors, scale).withColumn("near", F.array_join(signs, ""))
    dealt = near.withColumn("dimensions", F.size("vector")).repartitionByRange("dimensions", "near", "vec_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks, each with its queries and the k-th best score they reach in it."""
        for batch in batches:
            for dimensions, group in batch.groupby("dimensions"):
                for start in range(0, len(group), BLOCK_ROWS):
                    rows = group.iloc[start : start + BLOCK_ROWS]
                    ids, matrix = rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy())
                    asked = ids % query_every == 0
                    floors = np.full(asked.sum(), np.iinfo(np.int64).min)
                    for query, _, scores in SortedBlock(ids, matrix).search(ids[asked], matrix[asked], k, floors.copy()):
                        if len(scores) == k:
                            floors[query] = scores[-1]
                    yield pd.DataFrame(
                        {
                            "dimensions": [dimensions],
                            "ids": [ids.tobytes()],
                            "vectors": [matrix.tobytes()],
                            "query_ids": [ids[asked].tobytes()],
                            "queries": [matrix[asked].tobytes()],
                            "floors": [floors.tobytes()],
                        }
                    )

    folder = work_dir(spark, "topk")
    packed = "dimensions int, ids binary, vectors binary, query_ids binary, queries binary, floors binary"
    dealt.sortWithinPartitions("dimensions", "near").mapInPandas(pack, packed).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    # Each block meets every group of queries once: blocks are copied to the groups and joined by group.
    asked = blocks.where(F.length("query_ids") > 0).select("dimensions", "query_ids", "queries", "floors")
    n_queries = asked.agg(F.sum(F.length("query_ids") / 8)).collect()[0][0] or 0
    groups = max(1, int(n_queries // QUERIES_AT_ONCE))
    grouped = (
        asked.withColumn("query_group", F.pmod(F.xxhash64("query_ids"), F.lit(groups)))
        .groupBy("dimensions", "query_group")
        .agg(F.collect_list(F.struct("query_ids", "queries", "floors")).alias("asked"))
    )
    copies = blocks.select("dimensions", "ids", "vectors", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"))
    met = copies.withColumn("query_group", F.col("g").cast("long")).join(grouped, ["dimensions", "query_group"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = SortedBlock(np.frombuffer(row.ids, np.int64), _matrix(row.vectors, row.dimensions))
                query_ids, floors = (
                    np.concatenate([np.frombuffer(a[name], np.int64) for a in row.asked]) for name in ("query_ids", "floors")
                )
                queries = np.concatenate([_matrix(a["queries"], row.dimensions) for a in row.asked])
                for query, ids, scores in block.search(query_ids, queries, k, floors):
                    yield pd.DataFrame({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    spread = met.repartition(F.xxhash64("ids"), "query_group").select("dimensions", "ids", "vectors", "asked")
    found = spread.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
