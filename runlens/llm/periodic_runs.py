"""Runs in the words of each text: stretches that repeat with a fixed period.

The sorter groups the suffixes of a text from the greatest down.  It needs no
full suffix order: once a suffix's group is processed, the length of what the
group's suffixes share is that of the longest Lyndon word that starts there.
Every run consists of copies of such a word under one of the two orders of the
alphabet, so copies that follow each other, extended on both sides as far as the
words agree, are all runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of the stretches whose repetition shows where runs can lie, and how often texts are cut by them.
CUT_WORDS = 3
CUTS = 3

RUN_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """(length, group) for each place: that of the longest Lyndon word starting there, and one number per word.

    Suffixes start in one group per symbol.  Groups are taken from the greatest
    down; each suffix of the group then lengthens the nearest suffix before it
    that is still to come, which moves to a new group right above its old one.
    """
    n = len(symbols)
    first: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        first.setdefault(symbol, []).append(place)
    members = [first[symbol] for symbol in sorted(first)]
    size = [1] * len(members)
    below = list(range(-1, len(members) - 1))  # per group the next lower one
    above = list(range(1, len(members) + 1))
    group = [0] * n
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    # Places still to come, as a linked list; -1 stands before the first.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    current = top = len(members) - 1
    above[top] = -1
    while current >= 0:
        nearest = []
        for place in members[current]:
            if group[place] == current:
                before, after = left[place], right[place]
                left[after], right[before] = before, after
                nearest.append(before)
        moves: dict[tuple[int, int], list[int]] = {}
        for place, copies in groupby(nearest):
            if place >= 0:
                moves.setdefault((-sum(1 for _ in copies), group[place]), []).append(place)
        for copies, old in sorted(moves) if len(moves) > 1 else moves:
            new, over = len(members), above[old]
            places = moves[copies, old]
            members.append(places)
            size.append(size[old] - copies * size[current])
            below.append(old)
            above.append(over)
            above[old] = new
            if over >= 0:
                below[over] = new
            for place in places:
                group[place] = new
        members[current] = []
        current = below[current]
    return [size[g] for g in group], group


def _agreeing(symbols: np.ndarray, a: int, b: int, step: int) -> int:
    """How many symbols from ``a`` and from ``b`` (a < b) on agree, going by ``step`` (1 or -1)."""
    limit = len(symbols) - b if step > 0 else a + 1
    done, block = 0, 16
    while done < limit:
        block = min(2 * block, limit - done)
        start, end = (done, done + block) if step > 0 else (-done - block + 1, -done + 1)
        differ = np.flatnonzero(symbols[a + start : a + end] != symbols[b + start : b + end])
        if differ.size:
            return done + int(differ[0] if step > 0 else block - 1 - differ[-1])
        done += block
    return done


def find_runs(symbols: np.ndarray, least_length: int, least_exponent: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of ``symbols`` with at least so many symbols and periods (2 or more)."""
    runs = set()
    places = np.arange(len(symbols))
    for order in (symbols, symbols.max(initial=0) - symbols):
        lengths, groups = (np.array(x, np.int64) for x in lyndon_groups(order.tolist()))
        # Whether the same Lyndon word stands right before and right behind.
        behind = places + lengths
        follows = np.zeros(len(symbols), bool)
        repeats = np.flatnonzero(behind < len(symbols))
        repeats = repeats[groups[behind[repeats]] == groups[repeats]]
        follows[behind[repeats]] = True
        # A run of e periods holds its word e - 1 times in full at least.
        heads = np.flatnonzero(~follows) if least_exponent < 3 else repeats[~follows[repeats]]
        for head in heads.tolist():
            period = int(lengths[head])
            if head + period >= len(symbols):
                continue
            before = _agreeing(symbols, head - 1, head - 1 + period, -1) if head else 0
            length = before + period + _agreeing(symbols, head, head + period, 1)
            if length >= max(least_length, least_exponent * period):
                runs.add((head - before, length, period))
    return runs


def _stretches(symbols: np.ndarray, least_length: int, least_exponent: int, cuts: int = CUTS) -> Iterator[tuple[int, int]]:
    """(start, end) of the parts of ``symbols`` outside which no run can lie.

    In a run, each stretch of a few words comes back every period.  Where a
    stretch is too rare for that, the text is cut; runs stay whole.
    """
    grams = len(symbols) - CUT_WORDS + 1
    periods = range(1, CUT_WORDS + 1)
    copies = min((max(least_length, least_exponent * q) - CUT_WORDS + 1) // q for q in periods)
    if not cuts or copies < 2 or grams < 1:
        yield 0, len(symbols)
        return
    base = int(symbols.max()) + 1
    keys = symbols[:grams].copy()
    for i in range(1, CUT_WORDS):
        # Renumbered each time, so that keys of long texts stay within 64 bits.
        keys = np.unique(keys, return_inverse=True)[1] * base + symbols[i : grams + i]
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    frequent = np.concatenate([[False], n[at] >= copies, [False]])
    starts, ends = np.flatnonzero(np.diff(frequent.astype(np.int8))).reshape(-1, 2).T
    for start, end in zip(starts.tolist(), (ends + CUT_WORDS - 1).tolist(), strict=True):
        if end - start == len(symbols):
            yield start, end
        elif end - start >= least_length:
            for a, b in _stretches(symbols[start:end], least_length, least_exponent, cuts - 1):
                yield start + a, start + b


def text_runs(words: list[bytes], least_length: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """All runs of a list of words, by start and period."""
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    symbols = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = set()
    for start, end in _stretches(symbols, least_length, least_exponent):
        if end - start >= least_length:
            found = find_runs(np.unique(symbols[start:end], return_inverse=True)[1], least_length, least_exponent)
            runs |= {(start + at, length, period) for at, length, period in found}
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that lie in a run behind its first period."""
    if not runs:
        return words
    covered = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        covered[start + period] += 1
        covered[start + length] -= 1
    return [words[i] for i in np.flatnonzero(covered.cumsum()[:-1] == 0).tolist()]


def with_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed_text) of each row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space and are compared as
    they are.  A run is a stretch with a smallest period, of at least
    ``least_length`` words and ``least_exponent`` periods (2 or more), that no
    neighbouring word extends; ``runs`` lists their start (word number), length
    and period, by start and period.  ``collapsed_text`` keeps the first period
    of each run, joined by single spaces.  Null and wordless texts have no runs
    and an empty collapsed text; repeated rows and rows with a null doc_id each
    get a row; an empty table gives none; further columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                words = (text or "").encode().split()
                runs = text_runs(words, least_length, least_exponent)
                found = [{"start": at, "length": length, "period": period} for at, length, period in runs]
                rows.append((found, b" ".join(collapse(words, runs)).decode()))
            yield batch.astype({"doc_id": "Int64"}).assign(
                runs=[found for found, _ in rows], collapsed_text=[kept for _, kept in rows]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(search, RUN_SCHEMA)
