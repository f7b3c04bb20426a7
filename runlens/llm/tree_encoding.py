"""Byte-level BPE ids of whole texts, joined up a tree of halves.

Ids form a monoid: those of two texts can be joined into those of the whole.
Only tokens near the joint may change, so a window around it is encoded again and
grows until the tokens outside are proven to stay.  No long part is ever encoded
at once, so neither endless words nor endless white space are a limit.

A token boundary at the edge of the window stays

* where the split pattern starts a new piece whatever surrounds it: behind a
  letter, digit or visible character that is followed by none of its kind; or
* inside a piece of one kind of character, if the two tokens that meet there are
  what their bytes encode to: tokens are those of a piece if all neighbours are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import tiktoken

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts of up to so many characters are encoded at once.
LEAF = 1024
# Tokens on each side of a joint that are encoded again at first.
WINDOW = 2
# Bytes that surely hold three whole characters.
CONTEXT = 12
_NEW_PIECE = regex.compile(r"\p{L}\P{L}|\p{N}\P{N}|\P{White_Space}\p{White_Space}")
# A piece such as ``'re`` ends within three characters of its sign, so these six lie in one piece.
_SAME_PIECE = regex.compile(r"\p{L}{6}|\p{N}{6}|\p{White_Space}{6}|[^\p{L}\p{N}\p{White_Space}]{6}")


class TreeEncoder:
    """Encodes and decodes with an ``encoding`` that splits texts by ``PRE_TOKENS``."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self._bytes = {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens written in it are ordinary text."""
        if len(text) <= LEAF:
            return self._encoding.encode_ordinary(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a text from its ids."""
        if len(ids) <= LEAF:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two texts in a row, from the ids of each.  Extends ``left``."""
        done, size = 0, WINDOW
        while done < len(right):
            end, stays = self._boundary(right, done + size, 1)
            self._append(left, right[done:end])
            if stays or self._may_meet(left[-1], right[end]):
                left += right[end:]
                break
            done, size = end, min(2 * size, LEAF)
        return left

    def _append(self, left: list[int], new: list[int]) -> None:
        """Encode the text of ``new`` again, with as much of the end of ``left`` as it may change."""
        size = WINDOW
        while True:
            start, stays = self._boundary(left, len(left) - size, -1)
            ids = self._encoding.encode_ordinary(self.decode(left[start:] + new).decode())
            if stays or self._may_meet(left[start - 1], ids[0]):
                left[start:] = ids
                return
            size = 2 * (len(left) - start)

    def _boundary(self, ids: list[int], at: int, step: int) -> tuple[int, bool]:
        """The first boundary from ``at`` on, by ``step``, that can stay, and whether it does for sure."""
        while 0 < at < len(ids):
            behind = self._context(ids, at, 1)
            if behind[0] & 0xC0 != 0x80:  # not within a character
                before = self._context(ids, at - 1, -1).decode(errors="ignore")[-3:]
                after = behind.decode(errors="ignore")[:3]
                if _NEW_PIECE.fullmatch(before[-1:] + after[:1]):
                    return at, True
                if _SAME_PIECE.fullmatch(before + after):
                    return at, False
            at += step
        return min(max(at, 0), len(ids)), True

    def _context(self, ids: list[int], at: int, step: int) -> bytes:
        """The bytes next to a boundary: of the token ``at`` and, going by ``step``, of as many as needed."""
        near = self._bytes[ids[at]]
        while len(near) < CONTEXT and 0 <= (at := at + step) < len(ids):
            more = self._bytes[ids[at]]
            near = near + more if step > 0 else more + near
        return near[:CONTEXT] if step > 0 else near[-CONTEXT:]

    def _may_meet(self, a: int, b: int) -> bool:
        """Whether two tokens in a row are what their bytes encode to."""
        return self._encoding._encode_single_piece(self._bytes[a] + self._bytes[b]) == [a, b]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TreeEncoder:
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return TreeEncoder(tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=tokens, special_tokens={}))


def read_ranks(path: str) -> bytes:
    """The content of a file with one token (in base64) and its rank a line; Spark sends it to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (doc_id, text), the ids as little-endian unsigned 32-bit numbers.

    A null or empty text has no ids.  Repeated rows and rows with a null doc_id
    each get a row; an empty table gives none; further columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            ids = [np.array(encoder.encode(text or ""), "<u4").tobytes() for text in batch.pop("text")]
            yield batch.astype({"doc_id": "Int64"}).assign(ids=ids)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInPandas(encode, "doc_id long, ids binary")


def decoded_text(encoded: DataFrame, ranks_path: str) -> Column:
    """The bytes of each text of ``encoded``, from its column ``ids``; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoder = _encoder(ranks.value)
        return ids.map(lambda x: None if x is None else encoder.decode(np.frombuffer(x, "<u4").tolist()))

    return decode("ids")
