"""Encoding of whole texts with a byte-level BPE tokenizer file.

The file is the JSON form that the ``tokenizers`` library reads.  Tasks encode
with ``tiktoken``, which gives the same ids from the same vocabulary several
times faster; the tests compare both.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

from runlens.llm.tree_encoding import PRE_TOKENS, TreeEncoder

# The library cannot split very long white space, so longer texts are encoded in parts.
LONGEST_AT_ONCE = 100_000


def read_definition(path: str) -> str:
    """The content of a tokenizer file; Spark sends it to the tasks, which need no path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _encoding(definition: str):
    import tiktoken

    content = json.loads(definition)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {
        bytes(letters[letter] for letter in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("corpus", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _tree_encoder(definition: str) -> TreeEncoder:
    return TreeEncoder(_encoding(definition))


def encode(definition: str, text: str | None) -> np.ndarray:
    """The ids of a whole text (null: none); special tokens written in the text keep their ids."""
    if not text:
        return np.empty(0, np.uint32)
    encoding = _encoding(definition)
    if len(text) <= LONGEST_AT_ONCE:
        return encoding.encode_to_numpy(text, allowed_special="all")
    tree, ids = _tree_encoder(definition), []
    special = encoding.special_tokens_set
    for part in re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]:
        ids += [encoding.encode_single_token(part)] if part in special else tree.encode(part)
    return np.array(ids, np.uint32)
