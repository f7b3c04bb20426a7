"""Removal of passages that already stand earlier in the corpus.

A window of consecutive words is repeated if the same words start earlier.  The
smallest word n-gram of a window is its anchor, so equal windows share one.
Neighbouring windows with one anchor form a stretch; stretches whose anchor
occurs more than once are dealt by anchor to shards.  Each shard builds a
compressed FM-index of its stretches, and streaming them through it backwards
gives the earliest occurrence of every window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.fm_index import FMIndex
from runlens.session import work_dir

ANCHOR_WORDS = 6
SHARD_WORDS = 500_000
# Stretches of an anchor with more occurrences are cut into single windows and dealt by
# their whole text, so a phrase that very many documents share fills no shard alone.
MANY = 20_000
NO_ID = 2**63 - 1
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, unchanged."""
    return (text or "").encode().split()


def anchor_runs(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """(anchor, first window, number of windows, repeats itself) of each stretch of windows with one anchor.

    A stretch repeats itself if an n-gram comes back within it; only then can two
    of its own windows be equal.
    """
    import xxhash

    if len(words) < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(ANCHOR_WORDS, window)
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        grams = (grams ^ hashes[i : i + len(grams)]) * _MULTIPLIER
        grams ^= grams >> np.uint64(31)
    span, n_windows = window - size + 1, len(words) - window + 1
    smallest = grams[:n_windows].copy()
    back = np.zeros(len(grams) + 1, np.int64)
    for i in range(1, span):
        np.minimum(smallest, grams[i : i + n_windows], out=smallest)
    # The next window may begin just behind one anchor and end with the same: that is ``span`` further.
    for i in range(1, span + 1):
        back[i + 1 :] |= grams[i:] == grams[:-i]
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    windows = np.diff(np.append(first, n_windows))
    back = back.cumsum()
    # 48 bits: equal anchors only make candidates, and shorter ones cost less to shuffle.
    anchors = (smallest[first] >> np.uint64(16)).astype(np.int64)
    return anchors, first, windows, back[first + windows + span - 1] > back[first]


def _repeated_stretches(documents: DataFrame, window: int) -> DataFrame:
    """Per document, its stretches whose anchor occurs more than once in the corpus."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [anchor_runs(split_words(text), window) for text in batch["text"]]
            sizes = [len(run[0]) for run in runs]
            anchors, first, windows, again = (np.concatenate(column) for column in zip(*runs, strict=True))
            owner = {name: np.repeat(batch[name].to_numpy(np.int64), sizes) for name in ("order_id", "text_key")}
            yield pd.DataFrame({"anchor": anchors, **owner, "first": first, "windows": windows, "times": 1 + again})

    folder = work_dir(documents.sparkSession, "anchors")
    schema = "anchor long, order_id long, text_key int, first int, windows int, times int"
    documents.mapInPandas(find, schema).write.parquet(folder)
    anchors = documents.sparkSession.read.parquet(folder)
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    run = F.struct("anchor", "first", "windows", (F.col("n") > MANY).alias("many"))
    return anchors.join(repeated, "anchor").groupBy("order_id", "text_key").agg(F.collect_list(run).alias("runs"))


def _dealt_stretches(documents: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """Stretches with their words and the key that deals them to shards.

    Of equal stretches in a batch only the earliest keeps its words: the others
    are repeated as a whole, and the shard only passes them on.  Other texts with
    the same doc_id and place keep theirs, since only the shard can tell.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            earliest: dict[tuple[int, bytes], tuple] = {}
            repeats, same_place = [], set()
            columns = (batch[name] for name in ("order_id", "text_key", "text", "anchors", "firsts", "n_windows", "many"))
            for order_id, text_key, text, *runs in zip(*columns, strict=True):
                words = split_words(text)
                for anchor, first, windows, many in zip(*(run.tolist() for run in runs), strict=True):
                    for start, count in ((first + i, 1) for i in range(windows)) if many else ((first, windows),):
                        content = b" ".join(words[start : start + count + window - 1])
                        key = anchor if not many else int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "big", signed=True)
                        place = (order_id, start, text_key, count)
                        known = earliest.setdefault((key, content), place)
                        if place[:2] < known[:2]:
                            earliest[key, content], place = place, known
                        if place[:2] != earliest[key, content][:2]:
                            repeats.append((hash(place), *place, None))
                        elif place[2] != earliest[key, content][2]:
                            same_place.add((key, *place, content))
            rows = [(key, *place, content) for (key, content), place in earliest.items()] + list(same_place)
            yield pd.DataFrame(rows + repeats, columns=["key", "order_id", "first", "text_key", "windows", "words"])

    columns = stretches.select(
        "order_id",
        "text_key",
        F.col("runs.anchor").alias("anchors"),
        F.col("runs.first").alias("firsts"),
        F.col("runs.windows").alias("n_windows"),
        F.col("runs.many").alias("many"),
    )
    schema = "key long, order_id long, first int, text_key int, windows int, words binary"
    return documents.join(columns, ["order_id", "text_key"]).mapInPandas(cut, schema)


def repeated_windows(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """(order_id, text_key, first, windows) of the runs of repeated windows in a shard's stretches."""
    whole = shard["words"].isna()
    done = [shard[whole]]
    rows = shard[~whole].sort_values(["order_id", "first", "text_key"], kind="stable")
    copies = rows.duplicated(["key", "words"])
    if copies.any():
        # Copies of a stretch are repeated as a whole, unless they are the same place in a row with the same doc_id.
        # That row's text may be another, which then needs its own search.
        places = rows.groupby(["key", "words"], sort=False)[["order_id", "first"]].transform("first")
        moved = (places["order_id"] != rows["order_id"]) | (places["first"] != rows["first"])
        done.append(rows[copies & moved])
        rows = rows[~(copies & moved) & ~rows.duplicated(["key", "words", "order_id", "first", "text_key"])]
    out = ["order_id", "text_key", "first", "windows"]
    if len(rows):
        number: dict[bytes, int] = {}
        texts = [[number.setdefault(w, len(number) + 1) for w in words.split()] + [0] for words in rows["words"]]
        text = np.fromiter((n for words in texts for n in words), np.int64)
        ends = np.cumsum([len(words) for words in texts]) - 1
        lengths = np.array([len(words) - 1 for words in texts])
        at, earliest = FMIndex(text, window).earliest_matches(ends, lengths, text)
        order_id, first = rows["order_id"].to_numpy(np.int64), rows["first"].to_numpy(np.int64)

        def place(position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            stretch = np.searchsorted(ends, position)
            return stretch, first[stretch] + position - (ends - lengths)[stretch]

        (stretch, start), (other, other_start) = place(at), place(earliest)
        repeated = (earliest < at) & ((order_id[stretch] != order_id[other]) | (start != other_start))
        stretch, start = stretch[repeated], start[repeated]
        order = np.lexsort((start, stretch))
        stretch, start = stretch[order], start[order]
        if len(start):
            new = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (np.diff(stretch) != 0)]))
            owner = rows.iloc[stretch[new]][["order_id", "text_key"]]
            done.append(owner.assign(first=start[new], windows=np.diff(np.append(new, len(start)))))
    return pd.concat([part[out] for part in done], ignore_index=True)


def _n_words(rows: pd.DataFrame) -> int:
    return sum(words.count(b" ") + 1 for words in rows["words"] if words is not None)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by key, joined to shards of about SHARD_WORDS that keep each key whole."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += _n_words(batch)
        if size >= SHARD_WORDS:
            rows = pd.concat(held, ignore_index=True)
            open_key = rows["key"] == rows["key"].iloc[-1]
            if not open_key.all():
                yield rows[~open_key]
                rows = rows[open_key]
            held, size = [rows], _n_words(rows)
    if held:
        yield pd.concat(held, ignore_index=True)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word that a repeated window covers, in every row of ``docs`` (doc_id, text).

    A window is repeated if its words also start earlier: in a smaller doc_id, or
    earlier in the same document.  Returns doc_id, n_words, n_removed and
    kept_text, the kept words joined by single spaces.  Null and empty texts have no words; a
    null doc_id comes after all others; rows that repeat a doc_id count as one
    document, so equal rows get equal results.  Further columns are ignored.
    """
    documents = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("order_id"),
        F.hash(F.col("text").cast("string")).alias("text_key"),
        F.col("text").cast("string").alias("text"),
    )
    dealt = _dealt_stretches(documents, _repeated_stretches(documents, window), window)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _shards(batches):
            yield repeated_windows(shard, window)

    found = (
        dealt.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(search, "order_id long, text_key int, first int, windows int")
        .groupBy("order_id", "text_key")
        .agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
        .select("order_id", "text_key", F.col("runs.first").alias("firsts"), F.col("runs.windows").alias("n_windows"))
    )

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for order_id, text, firsts, windows in zip(
                batch["order_id"], batch["text"], batch["firsts"], batch["n_windows"], strict=True
            ):
                words = split_words(text)
                kept = words
                if firsts is not None:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, firsts, 1)
                    np.add.at(edges, firsts + windows + window - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(edges[:-1].cumsum() == 0)]
                rows.append((order_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["order_id", "n_words", "n_removed", "kept_text"])

    kept = documents.join(found, ["order_id", "text_key"], "left").mapInPandas(
        keep, "order_id long, n_words long, n_removed long, kept_text string"
    )
    return kept.select(F.nullif("order_id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text")
