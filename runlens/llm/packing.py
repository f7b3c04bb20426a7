"""Best-two-fit packing of documents into training sequences.

The packing is decided on a histogram of piece lengths, which has at most
``capacity`` rows at any corpus size.  Documents are then dealt to the planned
places in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.tokens import encode, read_definition
from runlens.session import work_dir

SEPARATOR_ID = 0
# Pieces of one length are numbered in this many groups, so a length that a
# third of all documents share is not numbered by one task.
NUMBERING_GROUPS = 256

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, numbering_group int"
PACKED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Encode each document, end it with id 0, and cut those longer than ``capacity``.

    All pieces of a cut document are full but the first, which takes the rest.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(definition.value, text), SEPARATOR_ID).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    crc = zlib.crc32(ids[start:end].tobytes())
                    rows.append((doc_id, piece, start, end - start, crc, (crc + piece + len(rows)) % NUMBERING_GROUPS))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "numbering_group"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECE_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Plan sequences for ``counts`` pieces of each length.

    A sequence is filled greedily with the longest pieces that still fit.  Then
    its smallest piece makes way for two unpacked ones if these fill the gap it
    leaves more tightly.  The finished pattern is repeated while pieces last,
    so the plan's size depends on the lengths and not on the documents.

    One row per pattern and length: the pieces of ``length`` numbered from
    ``first_piece`` go to the sequences from ``first_sequence`` on,
    ``per_sequence`` to each, from ``offset`` in it.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    dealt = np.zeros(capacity + 1, np.int64)
    lengths = np.arange(capacity + 1)
    rows, sequence = [], 0
    while left.any():
        used: dict[int, int] = {}
        free = left.copy()
        gap = capacity
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            longest = int(fitting[-1])
            take = min(gap // longest, int(free[longest]))
            used[longest] = take
            free[longest] -= take
            gap -= take * longest
        smallest = min(used)
        if gap and smallest + gap > 1:
            room = gap + smallest
            # The longest unpacked length up to each length; 0 where there is none.
            longest_to = np.maximum.accumulate(np.where(free[: room + 1] > 0, lengths[: room + 1], 0))
            one = np.flatnonzero(free[:room])
            other = longest_to[np.minimum(room - one, one)]
            # Two of one length need two pieces; else the next shorter length serves.
            single = (other == one) & (free[one] < 2)
            other[single] = longest_to[one[single] - 1]
            total = np.where(other > 0, one + other, 0)
            if total.size and total.max() > smallest:
                best = int(total.argmax())
                used[smallest] -= 1
                for length in (int(one[best]), int(other[best])):
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        repeats = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            rows.append((length, int(dealt[length]), sequence, n, offset))
            dealt[length] += n * repeats
            left[length] -= n * repeats
            offset += n * length
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first_piece", "first_sequence", "per_sequence", "offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A null or empty text is a document of one id, the
    separator.  Repeated rows and rows with a null doc_id are packed like any
    other; an empty table gives no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")
    cut_pieces(docs, tokenizer_path, capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    groups = pieces.groupBy("length", "numbering_group").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first_piece"])
    spread = 2**40  # above any number of pieces of one length
    keys = plan["length"].to_numpy(np.int64) * spread + plan["first_piece"].to_numpy(np.int64)
    plan_columns = [plan[c].to_numpy(np.int64) for c in ("first_piece", "first_sequence", "per_sequence", "offset")]

    before = Window.partitionBy("length").orderBy("numbering_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "numbering_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "numbering_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(starts, ["length", "numbering_group"])
    numbered = numbered.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(np.int64), batch.pop("number").to_numpy(np.int64)
            row = np.searchsorted(keys, length * spread + number, "right") - 1
            first_piece, first_sequence, per_sequence, offset = (column[row] for column in plan_columns)
            nth = number - first_piece
            batch["sequence_id"] = first_sequence + nth // per_sequence
            batch["offset"] = offset + nth % per_sequence * length
            yield batch

    return numbered.mapInPandas(place, PACKED_SCHEMA)
