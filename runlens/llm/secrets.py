"""Secrets in texts: known forms, and strings that look random.

Long strings of an encoding's letters go through a battery of randomness tests.
A string is cleared as ordinary only if the battery rejects randomness; a
false-discovery control over the whole corpus, kept apart by string length,
bounds the share of random strings among the cleared ones.  What is left counts
as secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "random")

LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The letters most frequent in European prose; random strings hold them no more often than others.
FREQUENT = "EARINOSTL"
# Each encoding's alphabet in three classes, over which random strings spread in proportion.
ENCODINGS = {
    "hex": ("01234", "56789", "abcdef"),
    "HEX": ("01234", "56789", "ABCDEF"),
    "base32": ("234567", FREQUENT, "".join(c for c in UPPER if c not in FREQUENT)),
    "BASE36": (DIGITS, FREQUENT, "".join(c for c in UPPER if c not in FREQUENT)),
    "base36": (DIGITS, FREQUENT.lower(), "".join(c for c in LOWER if c.upper() not in FREQUENT)),
    "base64": (DIGITS + "+/-_", UPPER, LOWER),
}
LENGTH_BANDS = (20, 28, 40, 64)
# P-values are counted on a logarithmic grid, whose upper edges stand for them.
GRID_STEPS, GRID_END = 20, 20 * 20


@lru_cache(maxsize=None)
def _alphabet(encoding: str) -> tuple[dict[str, int], dict[str, int], np.ndarray]:
    classes = ENCODINGS[encoding]
    order = {letter: i for i, letter in enumerate(sorted("".join(classes)))}
    return order, {c: k for k, letters in enumerate(classes) for c in letters}, np.array([len(c) for c in classes])


def infer_encoding(string: str) -> str | None:
    """The smallest alphabet that holds the string; None for plain words, which encode nothing."""
    letters = string.replace("-", "").replace("_", "").replace("/", "").replace("+", "")
    if letters.isdigit() or letters.isalpha() and (letters[1:].islower() or letters.isupper()):
        return None
    return next((name for name in ENCODINGS if all(c in _alphabet(name)[0] for c in string)), None)


def randomness(string: str, encoding: str) -> float:
    """P-value of the battery under "each letter is drawn at random from the encoding".

    Chi-squared uniformity over the alphabet's classes, Wald-Wolfowitz runs about
    the middle letter, and the correlation of neighbours; the smallest of the
    three p-values counts, times three.
    """
    order, classes, sizes = _alphabet(encoding)
    n = len(string)
    seen = np.bincount([classes[c] for c in string], minlength=3)
    expected = n * sizes / sizes.sum()
    uniformity = math.exp(-float(((seen - expected) ** 2 / expected).sum()) / 2)  # two degrees of freedom

    values = np.array([order[c] for c in string], float)
    high = values >= len(order) / 2
    ones = int(high.sum())
    runs = 0.0
    if 0 < ones < n:
        mean = 2 * ones * (n - ones) / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        changes = 1 + int((high[1:] != high[:-1]).sum())
        runs = math.erfc(max(abs(changes - mean) - 0.5, 0) / spread / math.sqrt(2))

    centred = values - values.mean()
    power = float((centred**2).sum())
    correlation = 0.0
    if power:
        serial = (float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)
        correlation = math.erfc(abs(serial) / math.sqrt(2))
    return min(1.0, 3 * min(uniformity, runs, correlation))


def _candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length band, grid cell of the p-value) of each encoded-looking long string."""
    for match in LONG_STRING.finditer(text):
        if encoding := infer_encoding(match[0]):
            p = randomness(match[0], encoding)
            cell = min(GRID_END, int(-math.log10(max(p, 1e-300)) * GRID_STEPS))
            yield match.start(), match.end(), sum(len(match[0]) >= least for least in LENGTH_BANDS), cell


def cleared_from(docs: DataFrame, false_share: float = 0.01) -> dict[int, int]:
    """Per length band, the grid cell from which strings are cleared as ordinary.

    Benjamini-Hochberg over all encoded-looking strings of ``docs``: among the
    cleared strings of a band at most ``false_share`` are expected to be random.
    The strings are counted by Spark; at most 5 x 401 counts reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [c[2:] for text in batch["text"] if text for c in _candidates(text)]
            yield pd.DataFrame(found, columns=["band", "cell"]).astype("int32")

    cells = docs.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "band int, cell int")
    counts = np.zeros((len(LENGTH_BANDS) + 1, GRID_END + 1))
    for band, cell, n in cells.groupBy("band", "cell").agg(F.count("*")).collect():
        counts[band, cell] = n
    edges = 10.0 ** (-np.arange(GRID_END + 1) / GRID_STEPS)
    limits = {}
    for band, row in enumerate(counts):
        at_most = row[::-1].cumsum()[::-1]  # strings with a p-value up to the cell's upper edge
        passing = np.flatnonzero((edges * row.sum() <= false_share * at_most) & (at_most > 0))
        limits[band] = int(passing.min()) if passing.size else GRID_END + 1
    return limits


def find_spans(text: str | None, cleared: dict[int, int]) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every secret, in order; ends are exclusive.

    Random-looking strings that overlap a known form are part of that form.
    """
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(spans)
    for start, end, band, cell in _candidates(text):
        if cell < cleared[band] and not any(start < e and s < end for s, _, e in known):
            spans.append((start, 3, end))
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the secrets of its whole text.

    Returns doc_id; n_assign, n_access and n_hex, the counts of each known form;
    base_sha256, the digest of their spans; and spans, all spans written as
    kind:start:end in code points.  A null or empty text has none.  Repeated
    rows each get their own row; further columns are ignored.
    """
    cleared = cleared_from(docs, false_share)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(text, cleared) for text in batch.pop("text")]
            for kind, name in enumerate(KINDS[:3]):
                batch[f"n_{name}"] = np.array([sum(s[1] == kind for s in spans) for spans in found], np.int64)
            known = [_written([s for s in spans if s[1] < 3]) for spans in found]
            batch["base_sha256"] = [hashlib.sha256(text.encode()).hexdigest() for text in known]
            batch["spans"] = [_written(spans) for spans in found]
            yield batch.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact_secrets(docs: DataFrame, false_share: float = 0.01, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns and null texts stay."""
    cleared = cleared_from(docs, false_share)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _masked(text, find_spans(text, cleared), mask), na_action="ignore")

    return docs.withColumn("text", redact(F.col("text").cast("string")))


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
