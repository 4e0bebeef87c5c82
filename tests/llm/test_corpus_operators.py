"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows hold nulls, empty and long texts, repeated rows and columns whose names clash with
those that the operators use themselves.
"""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatline.llm import (byte_bpe, class_lm, decontaminate, jaccard_join, license_scan,
                          quality_rules, suffix_dedup, text_stats, token_counts, token_store, warc)
from beatline.llm.common import shared_folder
from beatline.llm.pieces import PieceEncoder

SCHEMA = "doc_id long, text string, n long, token string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 300)
    near = [*long[:150], "changed", *long[151:]]
    return {1: " ".join(long), 2: " ".join(near), 3: " ".join(long), 4: None, 5: "", 6: "two words",
            7: " ".join([*prose(2, 60), *long[40:120], *prose(3, 60)]), 8: "Two  Words", 9: "a" * 400,
            10: "é" * 20_000 + " MIT License. gnu general public license"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 7, "x") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tree_of_halves_encodes_like_the_library():
    bpe = byte_bpe.ByteBpe(tokenizer(byte_bpe.RANKS_FILE), leaf_chars=7)
    rng = random.Random(0)
    for _ in range(2000):
        text = "".join(rng.choice("ab'sdl reXY12 \n\t  .,!é中文字́\x1c\xa0") for _ in range(rng.randint(0, 80)))
        ids = bpe.encode(text)
        assert ids == bpe.library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_whole_texts(name):
    pieces = PieceEncoder(tokenizer(name))
    rng = random.Random(0)
    parts = [*"ab'sdl reXY12 \n\t  .,!é中文", "<|endoftext|>", "'LL", "<|endof", "  ", " word."]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        ids = pieces.tokenizer.encode(text, add_special_tokens=False).ids
        assert pieces.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_round_trip_of_ids(docs, texts):
    path = tokenizer(byte_bpe.RANKS_FILE)
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in rows} == {
        k: (t or "").encode() for k, t in texts.items()}


def test_one_pass_codes_like_two(docs):
    path = tokenizer(byte_bpe.RANKS_FILE)
    two = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    one = byte_bpe.encode_and_decode(docs, path)
    assert one.columns == two.columns
    assert sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))


def test_token_cache_is_used_again(spark, docs, empty, texts):
    path, cache = tokenizer(token_counts.TOKENIZER_FILE), shared_folder(spark, "cache")
    assert token_counts.count_tokens(empty, path, cache).count() == 0
    first = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, cache).collect()}
    held = spark.read.parquet(cache).count()
    again = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, cache).collect()}
    assert first == again and held == len({t or "" for t in texts.values()})
    assert spark.read.parquet(cache).count() == held


def test_token_store_keeps_order_and_reaches_single_documents(spark, docs, empty, texts):
    path, folder = tokenizer(token_store.TOKENIZER_FILE), shared_folder(spark, "tokens")
    token_store.write_tokens(docs.union(spark.createDataFrame([(None, "no id", 1, "")], SCHEMA)), folder, path)
    rows = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *sorted(texts)]
    encode, start = PieceEncoder(path).encode, 0
    for row in rows:
        assert row["start"] == start
        assert bytes(row["ids"]) == encode(texts[row["doc_id"]] or "" if row["doc_id"] else "no id") + bytes(4)
        start += len(row["ids"]) // 4
    other = shared_folder(spark, "tokens")
    token_store.write_tokens(empty, other, path)
    assert token_store.read_tokens(spark, other).count() == 0


def test_archives_are_the_same_each_time(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.test/", "same"), (2, "http://b.test/", "same"), (3, None, None), (None, "u", "same"),
         (5, "http://c.test/", "x" * 5000), (5, "http://c.test/", "x" * 5000)], "page_id long, url string, html string")
    listed = []
    for _ in range(2):
        folder = shared_folder(spark, "warc")
        files = warc.write_warc(pages, folder, shard_bytes=4000, file_bytes=300)
        listed.append(sorted(map(tuple, files.collect())))
        rows = warc.read_warc(spark, folder).collect()
    assert listed[0] == listed[1] and len(listed[0]) > 1
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows)
    assert found == [(0, "response", None, 4), (1, "revisit", 2, 4), (2, "response", None, 4),
                     (3, "response", None, 0), (5, "response", None, 5000), (5, "response", None, 5000)]


def test_decision_list_finds_a_planted_rule():
    rng = np.random.default_rng(0)
    table = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (table["a"] > 0.7) & (table["b"] <= 0.4)
    rules = quality_rules.learn(table, bad)
    hit = np.any([quality_rules.covers(r, table) for r in rules], axis=0)
    assert (hit == bad).mean() > 0.97
    assert quality_rules.learn(table, np.zeros(3000, bool)) == []


def test_license_spans(docs, empty):
    rows = license_scan.license_spans(docs).where("label is not null").collect()
    assert {(r["doc_id"], r["label"], r["start"]) for r in rows} == {(10, "mit", 1), (10, "gpl", 3)}
    assert license_scan.license_spans(empty).count() == 0


def test_repeated_bytes_are_cut(docs, empty, texts):
    seen, want = set(), {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[key] = bytes(b for b, g in zip(data, gone) if not g)
    rows = suffix_dedup.without_repeats(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == want
    assert suffix_dedup.without_repeats(empty).count() == 0


def test_a_document_delivered_twice_is_one_document(spark):
    one, two, three = (" ".join(prose(seed, 60)) for seed in (20, 21, 22))
    rows = [(1, one), (1, one), (2, two + one), (2, two + one), (3, three + two[:150] + "."), (3, one[:200] + three),
            (3, one[:200] + three), *[(None, f"{i} " + " ".join(prose(100 + i, 30))) for i in range(300)]]
    kept = [(r["doc_id"], r["text"], bytes(r["kept"]).decode()) for r in suffix_dedup.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()]
    assert sorted(k for d, _, k in kept if d == 1) == [one, one]
    assert [k for d, _, k in kept if d == 2] == [two, two]
    assert all(t == k for d, t, k in kept if d is None) and len(kept) == len(rows)
    # The texts of one id repeat each other, in the order of their hashes.
    third = {t: k for d, t, k in kept if d == 3}
    assert sorted(map(len, third.values())) in (
        sorted([len(three) + 1, 0]), sorted([1, len(three)]))


def test_different_runs_have_different_hashes():
    texts = np.random.default_rng(1).integers(97, 123, (150_000, 100), dtype=np.uint8)
    runs = suffix_dedup.runs_of(list(texts), 100)
    assert len(runs) == len(texts) and runs["rest"].is_unique


def test_similar_documents_form_groups(docs, empty):
    rows = jaccard_join.similar_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 6, 9: 9, 10: 10}
    assert jaccard_join.similar_groups(empty).count() == 0


def test_large_families_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    rng, base = random.Random(4), prose(5, 200)
    texts = []
    for _ in range(60):
        words = base[:rng.randint(120, 200)]
        words[rng.randrange(len(words))] = "other"
        texts.append(words)
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    rows = jaccard_join.similar_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_items_are_found_inside_documents(spark, docs, texts):
    item = " ".join(texts[1].split()[50:80]).upper().replace(" ", ", ")
    items = spark.createDataFrame([(1, item), (2, "not in there at all, this one"), (3, None), (None, item)],
                                  "item_id long, text string")
    rows = decontaminate.contained_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in rows} == {
        (1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0), (7, 1, 1.0)}


def test_pipeline_cleans_documents_without_an_id_of_their_own(spark, tmp_path):
    copy, leak, other = (" ".join(prose(seed, 80)) for seed in (30, 31, 32))
    rows = [(None, copy), (None, copy), (8, copy), (5, copy), (None, leak), (7, leak), (7, other), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(repr, left.collect())) == sorted(map(repr, docs.where(
        F.col("text").isin(other, "a b") | (F.col("doc_id") == 5) | ((F.col("text") == leak) & (F.col("doc_id") == 7))
    ).collect()))
    items = spark.createDataFrame([(1, " ".join(leak.split()[20:50]))], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted([copy] * 4 + [other, "a b"])


def test_classes_predict_held_out_text_better_than_single_words(spark, empty):
    rng = random.Random(5)
    left, right = prose(8, 60), prose(9, 60)  # words of two kinds that take turns
    rows = [(i, " ".join(w for _ in range(40) for w in (rng.choice(left), rng.choice(right)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc long, text string")
    model = class_lm.train(docs.where("doc < 100"), classes=4)
    new = class_lm.score(docs.where("doc >= 100"), model).agg(F.sum("base_score"), F.sum("score")).first()
    assert new[1] > 0.9 * new[0]
    blank = class_lm.train(empty)
    assert class_lm.score(docs, blank).where("n_known > 0").count() == 0


def test_all_but_rare_words_are_clustered_by_their_neighbours(spark):
    rng = random.Random(6)
    # Two kinds of words with one ending take turns; most are far from the commonest.
    left, right = ([f"{kind}{i}xx" for i in range(1500)] for kind in "pq")
    rows = [(" ".join(w for _ in range(50) for w in (rng.choice(left), rng.choice(right))),) for _ in range(1200)]
    model = class_lm.train(spark.createDataFrame(rows, "text string"), classes=4)
    kinds = []
    for kind in (left, right):
        ids, ending, _ = next(class_lm.words([" ".join(kind)]))
        kinds.append(set(model.label[model.units.of(ids, ending)].tolist()))
    assert len(model.units.ids) == 3000 and not kinds[0] & kinds[1]


def test_similar_sets_share_a_first_group():
    """Random sets, many of them right at the limit; and texts with one passage in common seldom do."""
    rng = np.random.default_rng(1)
    new = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    for percent in (80, 100, 85):
        levels = jaccard_join.size_levels(percent)
        share = lambda *sets: len(np.intersect1d(*(jaccard_join.first_groups(s, percent, levels) for s in sets))) > 0
        similar = 0
        for size in rng.integers(1, 600, 1500):
            one = np.unique(new(size))
            kept = rng.permutation(one)[rng.integers(0, size * (100 - percent) // 100 + 1):]
            two = np.unique(np.concatenate([kept, new(rng.integers(0, size * (100 - percent) // percent + 1))]))
            common = len(np.intersect1d(one, two))
            if common and 100 * common >= percent * (len(one) + len(two) - common):
                similar += 1
                assert share(one, two)
        assert similar > 500
    passage = new(40)
    ties = sum(share(*(np.unique(np.concatenate([passage, new(200)])) for _ in range(2))) for _ in range(200))
    assert ties < 20


def test_long_texts_count_repeated_words_alike():
    rng = random.Random(2)
    for n in (3, 4, 50, 400):
        words = [rng.choice([b"a", b"b", b"c", b"d", b"e%d" % (i % 97)]) for i in range(n)]
        assert text_stats.repeated_in_long(words) == text_stats.text_counts(b" ".join(words).decode())[4]


def test_a_second_longer_text_under_a_key_keeps_the_links_of_the_first(spark):
    text, other = " ".join(prose(1, 60)), " ".join(prose(2, 900))
    docs = spark.createDataFrame([(5, text), (5, other), (3, text), (4, other), (9, "alone in the world today")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 9: 9}
