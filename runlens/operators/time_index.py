"""Run files ranked over any number of time ranges, from totals of whole time blocks.

The index keeps, for each run file, the runs stored in every block of one second,
of eight seconds, of 64 and so on.  A range of any length is made up of a few
blocks of each size, so ranking it reads totals instead of logs, and ranges that
overlap share them.  The totals of further logs can simply be added.

Ranges of up to about an hour are ranked where the totals around them are, so only
their busiest files leave a task; there may be as many such ranges as logs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.aggregate import sum_or_zero, top_per_group

FACTOR = 8
# The longest blocks cover about three days; longer ranges take several.
LEVELS = 7
# Ranges shorter than a block of this level are ranked together with those that start in the same block.
SHORT_LEVEL = 4


def _blocks(second: Column, level: int, up: bool = False) -> Column:
    """The block of a level that ``second`` lies in, or the first that starts at it or later."""
    place = second / F.lit(FACTOR**level)
    return (F.ceil(place) if up else F.floor(place)).cast("bigint")


def block_totals(logs: DataFrame) -> DataFrame:
    """(level, block, run_file, doc_count, run_sec_total) of the stored logs, for blocks of every size.

    Logs are stored on whole seconds.  They combine on each map partition first,
    and a table sorted by that time has few blocks in each.
    """
    second = F.unix_seconds("stored_time")
    places = F.array(*[F.struct(F.lit(level).alias("level"), _blocks(second, level).alias("block")) for level in range(LEVELS)])
    stored = logs.where(F.col("stored_time").isNotNull() & F.col("run_file").isNotNull())
    return (
        stored.select("run_file", "run_sec", F.inline(places))
        .groupBy("level", "block", "run_file")
        .agg(F.count(F.lit(1)).alias("doc_count"), sum_or_zero("run_sec").alias("run_sec_total"))
    )


def _cover(first: Column, end: Column) -> Column:
    """The blocks that make up the seconds from ``first`` up to but without ``end``."""

    def run(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))

    levels = []
    for level in range(LEVELS):
        a, b = _blocks(first, level, up=True), _blocks(end, level)
        blocks = run(a, b)
        if level + 1 < LEVELS:
            # Longer blocks take the middle where they fit.
            above, below = _blocks(first, level + 1, up=True), _blocks(end, level + 1)
            edges = F.concat(run(a, above * FACTOR), run(below * FACTOR, b))
            blocks = F.when(above < below, edges).otherwise(blocks)
        levels.append(F.arrays_zip(F.array_repeat(F.lit(level), F.size(blocks)).alias("level"), blocks.alias("block")))
    return F.concat(*levels)


def _rank_nearby(size: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Ranks the ranges of one stretch of time by the totals per second around it."""

    def rank(ranges: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if ranges.empty or totals.empty:
            return pd.DataFrame()
        totals = totals.sort_values("block")
        files, names = pd.factorize(totals["run_file"], sort=True)
        width, second = len(names), totals["block"].to_numpy()
        values = [totals[name].to_numpy(np.float64) for name in ("doc_count", "run_sec_total")]
        # Running totals of all files, noted down once in as many rows as there are files.
        notes = len(files) // width + 1
        cells = np.arange(len(files)) // width * width + files
        running = []
        for value in values:
            sums = np.bincount(cells, value, notes * width).reshape(notes, width).cumsum(axis=0)
            running.append(np.vstack([np.zeros(width), sums[:-1]]))

        def before(row: int, which: int) -> np.ndarray:
            note = row // width
            rest = slice(note * width, row)
            return running[which][note] + np.bincount(files[rest], values[which][rest], width)

        starts = np.searchsorted(second, ranges["first"].to_numpy(), "left")
        ends = np.searchsorted(second, ranges["last"].to_numpy(), "right")
        found = []
        for place, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            if start >= end:
                continue
            counts = before(end, 0) - before(start, 0)
            order = np.arange(width) - counts * width  # by count, then by name
            best = np.argpartition(order, size)[:size] if size < width else np.arange(width)
            best = best[np.argsort(order[best])]
            best = best[counts[best] > 0]
            seconds = before(end, 1)[best] - before(start, 1)[best]
            found.append((np.full(len(best), place), best, counts[best], seconds, np.arange(1, len(best) + 1)))
        if not found:
            return pd.DataFrame()
        place, best, counts, seconds, ranks = map(np.concatenate, zip(*found, strict=True))
        ranked = ranges[["first", "last"]].iloc[place].reset_index(drop=True)
        return ranked.assign(run_file=names[best], doc_count=counts.astype(np.int64), rank_sum=seconds, rank=ranks.astype(np.int32))

    return rank


def rank_ranges(totals: DataFrame, ranges: DataFrame, size: int = 10) -> DataFrame:
    """The busiest run files of each of ``ranges`` (first, last: seconds since 1970, both included).

    Returns first, last, rank (from 1), run_file, doc_count and rank_sum, ordered
    as ``rank_files`` does.  Equal ranges count once; a range without stored runs
    gives no row.
    """
    wanted = ranges.select("first", "last").distinct()
    is_short = F.col("last") - F.col("first") < FACTOR**SHORT_LEVEL

    # A short range ends in the block that it starts in or in the next one.
    home = _blocks(F.col("block"), SHORT_LEVEL)
    nearby = totals.where("level = 0").select("block", "run_file", "doc_count", "run_sec_total", F.explode(F.array(home, home - 1)).alias("home"))
    short = wanted.where(is_short).withColumn("home", _blocks(F.col("first"), SHORT_LEVEL))
    schema = "first bigint, last bigint, run_file string, doc_count bigint, rank_sum double, rank int"
    ranked = short.groupBy("home").cogroup(nearby.groupBy("home")).applyInPandas(_rank_nearby(size), schema)

    parts = wanted.where(~is_short).select("first", "last", F.inline(_cover(F.col("first"), F.col("last") + 1)))
    buckets = (
        parts.join(totals, ["level", "block"])
        .groupBy("first", "last", "run_file")
        .agg(F.sum("doc_count").alias("doc_count"), F.sum("run_sec_total").cast("double").alias("rank_sum"))
    )
    return ranked.unionByName(top_per_group(buckets, ["first", "last"], [F.desc("doc_count"), F.asc("run_file")], size))


def files_during_long_runs(logs: DataFrame, totals: DataFrame, least_seconds: int, size: int = 10) -> DataFrame:
    """For each run of ``least_seconds`` or more, the run files with most runs stored while it ran."""
    first = F.unix_seconds("run_time")
    long_runs = logs.where(F.col("run_time").isNotNull() & (F.col("run_sec") >= least_seconds))
    long_runs = long_runs.select("log_id", first.alias("first"), (first + F.col("run_sec")).alias("last"))
    ranked = rank_ranges(totals, long_runs, size)
    return long_runs.join(ranked, ["first", "last"]).select("log_id", "rank", "run_file", "doc_count", "rank_sum")
