"""Periodic runs, tree encoding and spelling variants against direct computations on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from runlens.llm import periodic_runs, queries, spelling, tree_encoding
from runlens.llm.tokens import encode, read_definition

SCHEMA = "doc_id long, text string, runs string, word string, n int"
ODD_TEXTS = [None, "", " \n ", "one", "été　ça b\x1cb", "Straße ÀÉÿ ×÷ x" * 40]


def rows_of(texts: list) -> list[tuple]:
    return [(i, text, "a", "b", 1) for i, text in enumerate(texts)]


# ------------------------------------------------------------------- runs


def all_runs(words: list, least_length: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, kept under its smallest."""
    found = {}
    for period in range(1, len(words) // least_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_length, least_exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(rng: random.Random) -> list[bytes]:
    n, letters = rng.randrange(60), rng.choice([1, 2, 3, 9])
    words = [b"%d" % rng.randrange(letters) for _ in range(n)]
    start = rng.randrange(n + 1)
    period = 1 + rng.randrange(max(1, (n - start) // 3))
    return [words[i if i < start else start + (i - start) % period] for i in range(n)]


@pytest.mark.parametrize(("least_length", "least_exponent"), [(6, 4), (1, 2), (5, 3)])
def test_runs_equal_those_found_by_trying_all_periods(least_length, least_exponent):
    rng = random.Random(least_length)
    for _ in range(800):
        words = periodic_words(rng)
        want = sorted(all_runs(words, least_length, least_exponent), key=lambda run: (run[0], run[2]))
        assert periodic_runs.text_runs(words, least_length, least_exponent) == want


def test_very_long_periodic_texts_take_one_pass():
    assert periodic_runs.text_runs([b"a"] * 300_000, 6, 4) == [(0, 300_000, 1)]
    words = [b"%d" % (i % 70_000) for i in range(300_000)]
    assert periodic_runs.text_runs(words, 6, 4) == [(0, 300_000, 70_000)]


def test_collapsed_texts_keep_the_first_period(spark):
    texts = [*ODD_TEXTS, "x " + "a b c " * 5 + "y", "a " * 7, "a " * 5]
    docs = spark.createDataFrame([*rows_of(texts), (None, "b " * 6, None, None, None), rows_of(texts)[-2]], SCHEMA)
    found = periodic_runs.with_runs(docs).collect()
    assert len(found) == len(texts) + 2
    kept = {row["doc_id"]: (row["collapsed_text"], [tuple(run) for run in row["runs"]]) for row in found}
    assert kept[6] == ("x a b c y", [(1, 15, 3)]) and kept[7] == ("a", [(0, 7, 1)]) and kept[None] == ("b", [(0, 6, 1)])
    assert kept[8] == ("a a a a a", []) and kept[0] == ("", []) and kept[4] == ("été　ça b\x1cb", [])
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


# --------------------------------------------------------------- encoding


def odd_strings(rng: random.Random, n: int) -> list[str]:
    kinds = ["abcdef", "lrestvmd's", "' \n\t.", "=-_'!", "0123456789", "éüßñç", "日本語漢字", "🙂👍é̂", "　\xa0 \r\n", "x", " ", "\n"]
    parts = ["the", " quick", "don't", "we're", "they'll", "<|endoftext|>"]
    texts = []
    for _ in range(n):
        pieces = []
        for _ in range(rng.randrange(1, 6)):
            kind = rng.choice(kinds)
            pieces += [rng.choice(parts), rng.choice(kind) * rng.randrange(50), "".join(rng.choices(kind, k=rng.randrange(40)))]
        texts.append("".join(rng.sample(pieces, 3)))
    return texts


@pytest.mark.parametrize("leaf", [1, 3, 8, 40])
def test_joined_ids_equal_those_of_the_whole_text(monkeypatch, leaf):
    monkeypatch.setattr(tree_encoding, "LEAF", leaf)
    encoder = tree_encoding._encoder(tree_encoding.read_ranks(queries.tokenizer_path(queries.RANKS)))
    for text in odd_strings(random.Random(leaf), 1500):
        ids = encoder.encode(text)
        assert ids == encoder._encoding.encode_ordinary(text), text
        assert encoder.decode(ids) == text.encode()


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 3_000_000 + "b", "ab <|endoftext|> " * 9000 + " " * 200_000, "é" * 200_001])
def test_endless_pieces_get_the_ids_of_the_tokenizers_library(text):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.array_equal(encode(read_definition(path), text), want)


def test_encoded_rows_decode_to_their_texts(spark):
    path = queries.tokenizer_path(queries.RANKS)
    texts = [*ODD_TEXTS, "long words " * 3000]
    docs = spark.createDataFrame([*rows_of(texts), (None, "no id", None, None, None), (0, None, "a", "b", 1)], SCHEMA)
    encoded = tree_encoding.encode_texts(docs, path)
    decoded = encoded.select("doc_id", tree_encoding.decoded_text(encoded, path).alias("text")).collect()
    want = [(row["doc_id"], (row["text"] or "").encode()) for row in docs.collect()]
    assert Counter((row["doc_id"], bytes(row["text"])) for row in decoded) == Counter(want)
    assert tree_encoding.encode_texts(docs.limit(0), path).count() == 0


# --------------------------------------------------------------- spelling


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(short == long[:i] + long[i + 1 :] for i in range(len(long)))


def test_close_words_are_all_pairs_one_edit_apart(spark):
    rng = random.Random(8)
    words = sorted({"".join(rng.choices("abÿ", k=rng.randrange(4, 8))) for _ in range(400)} | {"aaaa", "aaaaa", "aaaaaa"})
    found = spelling.close_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert Counter(map(tuple, found)) == Counter((a, b) for a in words for b in words if one_edit(a, b))


def test_variants_follow_their_forms_to_the_most_frequent_word(spark):
    # Made-up words and misspellings.
    counts = {"harbour": 300, "Harbor": 60, "harbo": 9, "harbar": 12, "harbur": 60, "lonely": 5, "lonelY": 1, "rarest": 4, "Éclair": 30, "éclair": 6}
    texts = [" ".join([word] * n) for word, n in counts.items()]
    docs = spark.createDataFrame([*rows_of([*texts, *ODD_TEXTS]), (None, "lonely", None, None, None)], SCHEMA)
    got = {row["word"]: tuple(row)[1:] for row in spelling.spelling_variants(docs).collect()}
    assert got.pop("xstraße") and set(got) == {"harbour", "harbor", "harbar", "harbur", "lonely", "Éclair", "éclair"}
    assert got["harbor"] == ("harbour", "harbour", 60, 3, 300)
    assert got["harbar"] == ("harbor", "harbour", 12, 2, 60)
    assert got["harbour"] == (None, "harbour", 300, 2, None) and got["lonely"] == (None, "lonely", 7, 0, None)
    assert got["éclair"] == ("Éclair", "Éclair", 6, 1, 30)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    assert re.fullmatch(spelling.WORD, "Éclair")
