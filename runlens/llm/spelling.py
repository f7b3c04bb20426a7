"""Groups of spelling variants: rare words that are one letter away from far more frequent ones.

Words one edit apart are found by pivotal bigrams.  Each word picks two bigrams
that do not overlap, so one edit leaves one of them as it is, at most one place
further.  The rarest bigrams of a word are its prefix, and pivots are picked from
it.  Of two words one edit apart, the one whose prefix ends with the rarer bigram
has a pivot in the other's prefix; so every pair meets without comparing all words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import checkpoint_root

WORD = "[A-Za-zÀ-ÿ]+"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
GRAM = 2
# How one edit moves a bigram and changes the word's length: replaced, one letter more, one less.
SHIFTS = ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))
GRAM_SCHEMA = "word string, length int, gram string, place int, pivot boolean"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over the whole texts of ``docs``: runs of Latin letters, A-Z in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = re.compile(WORD).findall
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch["text"]:
                seen.update(find(text or ""))
            if seen:
                yield pd.DataFrame({"word": [word.translate(LOWER) for word in seen], "n": list(seen.values())})

    found = docs.select(F.col("text").cast("string")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(places: list[int], costs: list[int], wanted: int = 2) -> list[int]:
    """The ``wanted`` of ``places`` (ascending) that do not overlap and cost least together.

    Dynamic programming over the places: the best choice of k grams up to a place
    either leaves out the gram there or adds it to the best k - 1 that end before it.
    """
    none = (0, ())
    best: list[list[tuple[int, tuple[int, ...]] | None]] = [[none] * (len(places) + 1)]
    for _ in range(wanted):
        row: list[tuple[int, tuple[int, ...]] | None] = [None]
        for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
            clear = i
            while clear and places[clear - 1] > place - GRAM:
                clear -= 1
            before = best[-1][clear]
            taken = before and (before[0] + cost, (*before[1], place))
            row.append(min(filter(None, (row[-1], taken)), default=None))
        best.append(row)
    return list(best[-1][-1][1])


def prefix_grams(word: str, frequency: dict[str, int]) -> list[tuple[str, int, bool]]:
    """(bigram, place, whether it is a pivot) for the rarest bigrams of a word of four letters or more."""
    grams = [word[i : i + GRAM] for i in range(len(word) - GRAM + 1)]
    ranks = [(frequency[gram], gram) for gram in grams]
    # One edit changes two bigrams at most.  All that tie with the last one count.
    last = sorted(ranks)[GRAM]
    places = [i for i, rank in enumerate(ranks) if rank <= last]
    pivots = choose_pivots(places, [ranks[i][0] for i in places])
    return [(grams[i], i, i in pivots) for i in places]


def close_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of ``words`` one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has distinct words of at least four Latin letters.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - GRAM + 1), lambda i: F.substring("word", i, F.lit(GRAM)))
    # Two of at most 90 letters: a few thousand rows at any number of words.
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    frequency = words.sparkSession.sparkContext.broadcast({row["gram"]: row["count"] for row in counted})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, len(w), *gram) for w in batch["word"] for gram in prefix_grams(w, frequency.value)]
            yield pd.DataFrame(rows, columns=["word", "length", "gram", "place", "pivot"])

    checkpoint_root(words.sparkSession)
    placed = words.select("word").mapInPandas(place, GRAM_SCHEMA).checkpoint()
    moved = F.array(*[F.struct((F.col("place") + p).alias("place"), (F.col("length") + n).alias("length")) for p, n in SHIFTS])
    pivots = placed.where("pivot").select(F.col("word").alias("near"), "gram", F.inline(moved))
    keys = ["gram", "place", "length", "half"]
    met = _with_halves(placed, "word").join(_with_halves(pivots, "near"), keys).where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return met.select(F.inline(both)).distinct()


def _with_halves(grams: DataFrame, word: str) -> DataFrame:
    """Each gram once with the first and once with the last half of its word; one edit leaves either as it is.

    ``length`` is that of the word whose prefix is met; the other may be one letter shorter.
    """
    half = F.floor((F.col("length") - 1) / 2).cast("int")
    first, last = F.concat(F.left(F.col(word), half), F.lit("*")), F.concat(F.lit("*"), F.right(F.col(word), half))
    return grams.select("*", F.explode(F.array(first, last)).alias("half"))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of ``docs`` (text) with the word it is a variant of.

    Words have at least ``least_letters`` (4 or more) letters and ``least_count``
    occurrences.  Words one edit apart are near.  A word's ``form`` is its most
    frequent near word (ties: the first in code point order), if that occurs at
    least ``ratio`` (2 or more) times as often; ``root`` follows the forms to the
    last.

    Returns word, form (or null), root (the word itself without a form), n,
    n_near and form_n (or null).  Null texts have no words; each repeated row
    counts; an empty table gives no rows; further columns are ignored.
    """
    if least_letters < 2 * GRAM or ratio < 2:
        raise ValueError("words need four letters or more, and forms must be more frequent")
    checkpoint_root(docs.sparkSession)
    counts = word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint()
    near_n = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The smallest pair of negated count and word is the most frequent near word.
    best = (
        close_words(counts)
        .join(near_n, "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    )
    form_n = -F.col("best.minus")
    known = F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n")))
    formed = counts.join(best, "word", "left").withColumn("known", known).checkpoint()
    return formed.join(_roots(formed), "word", "left").select(
        "word",
        "known.form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "known.form_n",
    )


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of the words with a form.  Each round doubles the steps looked ahead."""
    roots = formed.where("known is not null").select("word", F.col("known.form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", "next", "root").checkpoint()
        if ahead.where("next is not null").isEmpty():
            return roots
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))
