"""Documents that hold test items, verbatim or edited.

Word n-grams are the seeds that lead from a passage of a document to the items
it may copy; Smith-Waterman alignment of the words then scores each passage.
Every n-gram of an item is a seed, since edits may leave any of them, and seeds
are so short that every copy within the score limit keeps some.  Items are taken in blocks of bounded size, which every
task holds in memory, so no document leaves its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII signs other than letters and digits part words, like white space.
PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Longest seed; items take shorter ones where edits may leave no run of so many words.
SEED_WORDS = 4
# Words of test items that a task holds at once; more items take more passes over the documents.
WORDS_PER_BLOCK = 2_000_000
# What a copy with every fifth word replaced reaches.
LEAST_SCORE = 0.6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(PARTING).split()


def least_matches(n_words: int, least_score: float) -> int:
    """What the alignment of an item of ``n_words`` must score; a word more or less costs one."""
    return min(max(math.ceil(least_score * n_words - 1e-9), 1), n_words)


def seed_length(n_words: int, edits: int) -> int:
    """Words in a seed: no more than the longest run that ``edits`` are sure to leave of an item."""
    return min(SEED_WORDS, 1 + (n_words - 1) // (edits + 1))


class ItemBlock:
    """A block of test items with an index from word n-grams to the items that hold them."""

    def __init__(self, items: list[tuple[int, str]], least_score: float = LEAST_SCORE):
        items = [(item_id, words) for item_id, text in items if (words := _words(text))]
        self.ids = [item_id for item_id, _ in items]
        self.number = {word: i + 1 for i, word in enumerate(sorted({w for _, words in items for w in words}))}
        self.words = [self.numbers(words) for _, words in items]
        self.edits = [len(words) - least_matches(len(words), least_score) for words in self.words]
        lengths = [seed_length(len(words), edits) for words, edits in zip(self.words, self.edits, strict=True)]
        # Seeds that a copy keeps at least: each run of unchanged words has ``length - 1`` fewer seeds than words.
        self.least_seeds = np.array(
            [
                min(len(words) - edits, len(words) - (length - 1) * (edits + 1))
                for words, edits, length in zip(self.words, self.edits, lengths, strict=True)
            ],
            np.int64,
        )
        self.seed_lengths = sorted(set(lengths))
        grams = [self.grams(words, n) for words, n in zip(self.words, lengths, strict=True)]
        sizes = [len(keys) for keys in grams]
        self.keys, at = np.unique(np.concatenate([np.empty(0, np.uint64), *grams]), return_inverse=True)
        # Per item the index in ``keys`` of each of its n-grams; per key the items that hold it.
        self.seeds = np.split(at, np.cumsum(sizes)[:-1]) if sizes else []
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(at, kind="stable")]
        self.n_owners = np.bincount(at, minlength=len(self.keys))
        self.first_owner = np.cumsum(self.n_owners) - self.n_owners

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number; 0 for words that no item has."""
        return np.fromiter(map(self.number.get, words, repeat(0)), np.uint64, len(words))

    @staticmethod
    def grams(words: np.ndarray, n: int) -> np.ndarray:
        """One key per run of ``n`` words."""
        if len(words) < n:
            return np.empty(0, np.uint64)
        keys = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            keys = (keys ^ words[i : len(words) - n + 1 + i]) * _MULTIPLIER
            keys ^= keys >> np.uint64(29)
        return keys

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index in ``keys``, position) of each n-gram of ``words`` that an item holds, in order."""
        found, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n in self.seed_lengths:
            grams = self.grams(words, n)
            key = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
            at = np.flatnonzero(self.keys[key] == grams)
            found.append(key[at])
            places.append(at)
        key, at = np.concatenate(found), np.concatenate(places)
        order = np.argsort(key, kind="stable")
        return key[order], at[order]

    def sharing(self, keys: np.ndarray) -> np.ndarray:
        """The items of which the distinct ``keys`` are as many seeds as a copy keeps at least."""
        sizes = self.n_owners[keys]
        at = np.arange(sizes.sum()) + np.repeat(self.first_owner[keys] - np.cumsum(sizes) + sizes, sizes)
        items, seeds = np.unique(self.owners[at], return_counts=True)
        return items[seeds >= self.least_seeds[items]]


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Best Smith-Waterman local alignment: 1 for a match, -1 for a replaced, added or missing word."""
    places = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        step = np.where(passage == word, 1, -1)
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + step)
        # A run of added words costs one each: a running maximum of the score plus the place.
        row = np.maximum(np.maximum.accumulate(new + places) - places, 0)
        best = max(best, int(row.max()))
    return best


def find_leaks(
    docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """(doc_id, item_id, score) of each document and test item it holds, score at least ``least_score``.

    ``docs`` has doc_id and text, ``items`` item_id and text.  The score is that
    of the best alignment over the item's words, so 1 is a whole copy.  Words are
    compared in lower case and without punctuation.  Null, empty and wordless
    texts match nothing; repeated rows each get their rows; an empty table on
    either side gives none; further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    leaks = None
    for block in _blocks(items, least_score, words_per_block):
        found = _block_leaks(texts, block, least_score)
        leaks = found if leaks is None else leaks.unionByName(found)
    return leaks


def _blocks(items: DataFrame, least_score: float, words_per_block: int) -> Iterator[ItemBlock]:
    """The items in blocks of about ``words_per_block``; at least one block, which may be empty."""
    tests = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    n_words = tests.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    blocks = n_words // (4 * words_per_block) + 1
    for block in range(blocks):
        chosen = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        yield ItemBlock([tuple(row) for row in chosen.collect()], least_score)


def _block_leaks(texts: DataFrame, block: ItemBlock, least_score: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                rows += [(doc_id, items.ids[i], s) for i, s in _scores(text, items) if s >= least_score]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    return texts.mapInPandas(align, "doc_id long, item_id long, score double")


def _scores(text: str, items: ItemBlock) -> Iterator[tuple[int, float]]:
    """(item, best score) for every item of which the document may hold a copy."""
    if not items.ids:
        return
    words = items.numbers(_words(text))
    keys, at = items.hits(words)
    for item in items.sharing(np.unique(keys)).tolist():
        target, edits = items.words[item], items.edits[item]
        # Seeds by where a copy that holds them would start; the item's length is added to keep that positive.
        seeds = np.zeros(len(words) + len(target) + 1, np.int64)
        spans = zip(*(np.searchsorted(keys, items.seeds[item], side).tolist() for side in ("left", "right")), strict=True)
        for place, (first, end) in enumerate(spans):
            seeds[at[first:end] - place + len(target)] += 1
        # Added and missing words move the start by at most ``edits``, so a copy's seeds stand that close together.
        total = np.pad(seeds.cumsum(), (1, edits), "edge")
        enough = (seeds > 0) & (total[edits + 1 :] - total[: len(seeds)] >= items.least_seeds[item])
        best, done = 0, None
        for start in (np.flatnonzero(enough) - len(target)).tolist():
            # What one passage covers is aligned once.
            if done is None or start > done + edits:
                passage = words[max(0, start - edits) : start + len(target) + 2 * edits]
                best, done = max(best, alignment_score(target, passage)), start
        yield item, best / len(target)


def drop_leaked(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows whose text holds a test item, whatever their doc_id."""
    for block in _blocks(items, least_score, WORDS_PER_BLOCK):
        docs = docs.where(~_holds_item(docs, block, least_score))
    return docs


def _holds_item(docs: DataFrame, block: ItemBlock, least_score: float) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        items = shared.value
        return pd.Series([bool(t) and any(s >= least_score for _, s in _scores(t, items)) for t in texts], dtype=bool)

    return holds(F.col("text").cast("string"))
