"""Operators on documents against direct computations on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest

from runlens.llm import decontaminate, language_id, packing, queries, secrets, simhash, substring_dedup, token_lengths
from runlens.llm.tokens import encode, read_definition

SCHEMA = "doc_id long, text string, lang string, score double, length int"
# Made-up texts: empty, blank, one word, very long, non-Latin and with signs that tokenizers treat apart.
ODD_TEXTS = [None, "", " \n ", "one", "x" * 30_000, "été  ça\u3000 über\n\n <|endoftext|>a", "1 2 3 4", "don't  stop\x1c now"]


def rows_of(texts: list) -> list[tuple]:
    return [(i, text, "en", 0.5, 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def word_texts() -> list:
    """Made-up texts that share passages, some of them periodic."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    shared = [rng.choices(words, k=40) for _ in range(4)]
    texts = [" ".join(rng.choices(words, k=15) + rng.choice(shared) + rng.choices(words, k=9)) for _ in range(25)]
    return [*texts, texts[3], "a b c d e " * 20, " ".join([f"r{i}" for i in range(15)] * 3), " ".join(rng.choices(words, k=200) * 2), *ODD_TEXTS]


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    reference, definition = Tokenizer.from_file(path), read_definition(path)
    for text in ODD_TEXTS[1:]:
        assert encode(definition, text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(spark, word_texts):
    capacity = 64
    docs = spark.createDataFrame([*rows_of(word_texts), (None, "no id", None, None, None), (0, word_texts[0], None, None, 2)], SCHEMA)
    packed = packing.pack_documents(docs, queries.tokenizer_path(), capacity).toPandas()
    definition = read_definition(queries.tokenizer_path())
    total = sum(len(encode(definition, row["text"])) + 1 for row in docs.collect())
    assert packed["length"].sum() == total and packed["length"].max() <= capacity
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= capacity
    assert packed["sequence_id"].nunique() <= -(-total // capacity) + 2
    long_doc = packed[packed["doc_id"] == word_texts.index("x" * 30_000)].sort_values("piece")
    assert (long_doc["length"].iloc[1:] == capacity).all()
    assert packing.pack_documents(docs.limit(0), queries.tokenizer_path()).count() == 0


def test_plan_replaces_the_smallest_piece_by_a_tighter_pair():
    plan = packing.plan_sequences({60: 1, 30: 1, 25: 1, 14: 1}, 100)
    first = plan[plan["first_sequence"] == 0]
    assert sorted(first["length"]) == [14, 25, 60]


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 7, 5000, 2049]
    histogram = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).cache()
    for limit in (0, 1, 3, 5, 7, 2048, 9999):
        assert token_lengths.truncated_total(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(histogram, 0.5) == 3
    assert histogram.agg({"n_docs": "sum"}).collect()[0][0] == len(lengths)
    docs = spark.createDataFrame(rows_of(ODD_TEXTS), SCHEMA)
    assert token_lengths.document_lengths(docs, queries.tokenizer_path()).count() == len(ODD_TEXTS)


def test_repeated_passages_equal_brute_force(spark, word_texts):
    docs = spark.createDataFrame([*rows_of(word_texts), (0, word_texts[0], None, None, None)], SCHEMA)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substring_dedup.remove_repeats(docs).collect()}
    first: dict = {}
    for doc_id, text in enumerate(word_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            if first.setdefault(tuple(words[start : start + 20]), (doc_id, start)) != (doc_id, start):
                covered[start : start + 20] = [True] * 20
        kept = [word for word, gone in zip(words, covered, strict=True) if not gone]
        assert got[doc_id] == (len(words), len(words) - len(kept), " ".join(kept))


@pytest.mark.parametrize("period", [1, 14, 15, 16])
def test_lines_repeated_in_one_document_alone_are_removed(spark, period):
    line = [f"w{i}" for i in range(period)]
    docs = spark.createDataFrame(rows_of([" ".join(line * (45 // period + 1))]), SCHEMA)
    row = substring_dedup.remove_repeats(docs).collect()[0]
    assert row["kept_text"] == " ".join(line) and row["n_removed"] == row["n_words"] - period


def test_texts_that_share_an_id_each_lose_their_repeats(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    texts = [(1, f"first {passage}"), (5, f"{passage} b"), (5, f"{passage} c"), (None, f"{passage} d"), (None, f"{passage} e")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    for order in (docs, docs.where("doc_id is null or doc_id = 5").unionByName(docs.where("doc_id = 1"))):
        kept = sorted(row["kept_text"] for row in substring_dedup.remove_repeats(order).collect())
        assert kept == ["b", "c", "d", "e", f"first {passage}"]


def test_a_phrase_in_very_many_stretches_is_dealt_by_window(spark, word_texts, monkeypatch):
    docs = spark.createDataFrame(rows_of(word_texts), SCHEMA)
    plain = sorted(map(tuple, substring_dedup.remove_repeats(docs).collect()))
    monkeypatch.setattr(substring_dedup, "MANY", 2)
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).collect())) == plain


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63, 30)}
    for value in list(prints):
        for _ in range(8):
            bits = rng.choice(63, rng.integers(1, 6), replace=False)
            prints.add(value ^ int(sum(1 << int(b) for b in bits)))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance in (1, 3, 5):
        want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
        assert {tuple(row) for row in simhash.close_fingerprints(frame, distance).collect()} == want


def test_anchor_copies_are_never_broadcast(spark, capsys):
    simhash.close_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_and_their_groups_are_never_broadcast(spark, capsys):
    groups = simhash.near_duplicate_groups(spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, None)], "doc_id long, text string"))
    assert len(groups.collect()) == 3
    groups.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copy_groups_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "A b c d", "", 0.0, 0), (3, "a  B c\td", "", 0.0, 0), (9, None, "", 0.0, 0), (8, "", "", 0.0, 0)], SCHEMA)
    groups = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in simhash.near_duplicate_groups(docs).collect()}
    assert groups[5] == groups[3] and groups[3][1] == 3
    assert groups[9] == groups[8] == ("0" * 16, 8)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_edited_copies_of_test_items_are_found(spark):
    rng = random.Random(1)
    item = [f"q{i}" for i in range(30)]
    edited = [*item[:9], "new", *item[10:20], *item[21:]]
    other = rng.choices([f"z{i}" for i in range(50)], k=200)
    texts = [" ".join(other + item), " ".join(edited + other), " ".join(other), " ".join(item[:5] + other), None, ""]
    items = spark.createDataFrame([(1, " ".join(item).upper(), "x"), (2, None, "x"), (3, "...", "x")], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    leaks = {row["doc_id"]: row["score"] for row in decontaminate.find_leaks(docs, items).collect()}
    assert set(leaks) == {0, 1} and leaks[0] == 1 and leaks[1] == pytest.approx((28 - 2) / 30)
    small_blocks = decontaminate.find_leaks(docs, items, words_per_block=5)
    assert {row["doc_id"]: row["score"] for row in small_blocks.collect()} == leaks
    assert {row["doc_id"] for row in decontaminate.drop_leaked(docs, items).collect()} == {2, 3, 4, 5}


def test_copies_of_test_items_that_keep_few_seeds_are_found(spark):
    # Made-up words; another document holds the whole item.
    item = [f"q{i}" for i in range(30)]
    edited = [f"new{i}" if i in (6, 14, 22) else word for i, word in enumerate(item)]
    docs = spark.createDataFrame(rows_of([" ".join(edited), " ".join(item), "q1 q2 q3"]), SCHEMA)
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    leaks = {row["doc_id"]: row["score"] for row in decontaminate.find_leaks(docs, items).collect()}
    assert leaks == {0: pytest.approx(0.8), 1: 1}


def test_every_copy_within_the_score_limit_is_found():
    # Made-up words; copies with every fifth word replaced, and with random edits, against alignment of the whole text.
    rng = random.Random(6)
    sizes = [*range(1, 30), 40, 59]
    items = [rng.choices([f"q{i}" for i in range(25)], k=size) for size in sizes]
    block = decontaminate.ItemBlock([(i, " ".join(words)) for i, words in enumerate(items)])
    fifth = [[f"new{i}" if i % 5 == 4 else word for i, word in enumerate(words)] for words in items]
    texts = [*fifth, *(rng.choices(words, k=300) for words in items[-3:])]
    for words in items * 12:
        share = rng.random() / 2
        edits = [rng.choice(["", "new", f"{word} new"]) if rng.random() < share else word for word in words]
        texts.append(rng.choices(items[-1], k=rng.randrange(90)) + " ".join(edits).split() + ["end"] * rng.randrange(9))
    found = 0
    for words in texts:
        scores = dict(decontaminate._scores(" ".join(words), block))
        numbers = block.numbers([word.encode() for word in words])
        for item, target in enumerate(block.words):
            want = decontaminate.alignment_score(target, numbers) / len(target)
            if want >= decontaminate.LEAST_SCORE:
                found += 1
                assert scores[item] == want
    assert found > len(texts) / 2
    assert dict(decontaminate._scores(" ".join(fifth[-2]), block))[len(items) - 2] >= decontaminate.LEAST_SCORE


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(4)
    for _ in range(20):
        a, b = rng.integers(0, 4, 12), rng.integers(0, 4, 17)
        table = np.zeros((13, 18), int)
        for i in range(12):
            for j in range(17):
                step = 1 if a[i] == b[j] else -1
                table[i + 1, j + 1] = max(0, table[i, j] + step, table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontaminate.alignment_score(a, b) == table.max()


def test_known_and_random_secrets(spark):
    # Credentials made up for this test.
    key, random_key = "AKIA" + "Q7" * 8, "".join(random.Random(8).choices(string.ascii_letters + string.digits + "+/", k=40))
    text = f"é Password = 'abcdefghijkl1' {key} {'0a1b' * 5} {random_key} token:short"
    prose = "internationalisation-of-the-2021-edition getUserNameFromTheDatabase2 " * 3
    docs = spark.createDataFrame(rows_of([text, prose, None, "", text]), SCHEMA)
    found = {row["doc_id"]: row for row in secrets.scan_secrets(docs).collect()}
    first = found[0]
    assert (first["n_assign"], first["n_access"], first["n_hex"]) == (1, 1, 1)
    spans = [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in first["spans"].split(","))]
    assert spans == [("assign", "Password = 'abcdefghijkl1"), ("access", key), ("hex", "0a1b" * 5), ("random", random_key)]
    assert first["base_sha256"] == hashlib.sha256(first["spans"].rsplit(",", 1)[0].encode()).hexdigest()
    assert [found[i]["spans"] for i in (1, 2, 3)] == ["", "", ""]
    masked = {row["doc_id"]: row["text"] for row in secrets.redact_secrets(docs).collect()}
    assert masked[0] == "é [SECRET]' [SECRET] [SECRET] [SECRET] token:short" and masked[1] == prose and masked[2] is None


def test_random_keys_behind_an_equals_sign_are_secrets(spark):
    # Credentials made up for this test.
    key = "".join(random.Random(9).choices(string.ascii_letters + string.digits + "+/", k=40))
    forms = ["PRIVATE_KEY=", "AWS_SECRET_ACCESS_KEY=", "auth=", "https://host/file?sig="]
    docs = spark.createDataFrame(rows_of([f"a {name}{key} z" for name in forms]), SCHEMA)
    masked = {row["doc_id"]: row["text"] for row in secrets.redact_secrets(docs).collect()}
    assert masked == {i: f"a {name}[SECRET] z" for i, name in enumerate(forms)}


def test_randomness_p_values_are_level():
    rng = random.Random(3)
    values = np.array([secrets.randomness("".join(rng.choices("0123456789abcdef", k=40)), "hex") for _ in range(2000)])
    assert (values < 0.05).mean() < 0.06 and (values < 0.3).mean() > 0.15


def test_languages_of_documents_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    network = language_id.train(docs.where(~queries.held_out()))
    found = language_id.identify_languages(docs.where(queries.held_out()), network).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = language_id.identify_languages(spark.createDataFrame(rows_of(ODD_TEXTS), SCHEMA), network).collect()
    assert [row["doc_id"] for row in odd if row["lang_pred"] == "und"] == [0, 1, 2, 6]
    assert language_id.train(docs.limit(0)) is None


def test_network_gradients_match_differences():
    network = language_id.ByteNetwork(["a", "b"])
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    text, valid = language_id._windows([b"abcab", b"hgfedcba" * 8, b"zz"])
    label = np.array([0, 1, 1])
    _, grads = network.gradients(text, valid, label)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-3, -2e-3):
            network.weights[name][at] += step
            losses.append(network.gradients(text, valid, label)[0])
        network.weights[name][at] += 1e-3
        assert grad[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-3)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, os.fspath(sf0001))
    kept, all_ids = {r[0] for r in packed.select("doc_id").collect()}, {r[0] for r in docs.select("doc_id").collect()}
    assert kept < all_ids and len(kept) > 0.8 * len(all_ids)


def test_pipeline_keeps_texts_with_letters_where_no_language_is_known(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, os.fspath(sf0001))
    assert {row["doc_id"] for row in kept.collect()} == {3, 4, 5, 7}


def test_pipeline_judges_documents_without_an_id_by_their_text(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    item = queries.table(spark, os.fspath(sf0001), "benchmark").first()["text"]
    # Made-up texts: copies that differ in case only, one of them with an id.
    texts = [(None, "A lone text"), (None, "a lone TEXT"), (None, "one with AN id"), (7, "One with an id"), (None, f"x {item}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, os.fspath(sf0001))
    assert sorted(row["text"].lower()[:5] for row in kept.collect()) == sorted(["a lon", "one w", f"x {item}".lower()[:5]])
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, os.fspath(sf0001))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(texts[:4], key=str)
