"""Fill-in-the-middle texts, Merkle proofs and SentencePiece ids against plain versions.

The rows are made up for the tests: nulls, empty and long texts, repeated rows, and columns
whose names clash with those that the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from beatline.llm import fill_in_middle, merkle, sentence_pieces

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, tree string, at long, proof string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = ["", None, "one line", "a\nb\n\nc", "\n", "ends\n", "has <S> inside\nit", "é中\n" * 40, "x" * 50_000,
             "  two  spaces\t<s> \x00 𝒳", "".join(rng.choice("ab \n") for _ in range(3000))]
    many = [(i, texts[i % len(texts)], "web", rng.choice(["en", "en", "en", "fr", None]), i % 9 or None, "t", 1, "p")
            for i in range(60)]
    return [*many, *many[:3], (None, "no id", None, "", None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def base(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def same(df, want: list[tuple]) -> bool:
    return sorted(repr(tuple(r)) for r in df.collect()) == sorted(map(repr, want))


def rearranged(doc_id, text) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, sha(text), sha(text)
    form, output = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 50
                    else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return doc_id, len(lines), form, len(prefix), len(middle), sha(output), sha(text)


def test_rearranged_documents_equal_plain_python(spark, rows, base):
    assert same(fill_in_middle.rearranged_documents(spark, base), [rearranged(r[0], r[1]) for r in rows])


def test_other_marks_and_rates(docs):
    marks = ("[pre|", "[suf|", "[mid|")
    out = fill_in_middle.fill_in_middle(docs, percent=40, suffix_first_percent=0, marks=marks, out="at")
    assert out.columns == docs.columns
    form, text = F.col("at")["form"], F.coalesce("text", F.lit(""))
    assert {r[0] for r in out.select(form).distinct().collect()} == {"plain", "psm"}
    assert out.where(fill_in_middle.restored(F.col("at")["output"], form, marks) != text).isEmpty()
    for bad in (("<P>", "", "<M>"), ("aba", "x", "y"), ("ab", "bc", "x")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, marks=bad)


def leaf(row: tuple, more: int = 0) -> str:
    doc_id, text, source, lang, n_chars = row[:5]
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], fanout: int) -> tuple[str | None, list[list[tuple]]]:
    """Root, and for each leaf the nodes before and after it in each run on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % fanout
            path.append((nodes[first:i], nodes[i + 1:first + fanout]))
        at = [i // fanout for i in at]
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return (nodes or [None])[0], paths


def manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[3], []).append(row)
    trees = [tree([leaf(r) for r in group], fanout) for group in groups.values()]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    found = []
    for group, (subroot, paths), top in zip(groups.values(), trees, tops):
        for row, path in zip(group, paths):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf(row, int(tampered))
            for before, after in path + top:
                node = sha(*before, node, *after)
            siblings = sha(*(x for before, after in path + top for x in before + after))
            found.append((row[0], leaf(row), subroot, root, siblings, node, node == root))
    return found


def test_verified_documents_equal_plain_python(spark, rows, base):
    want = manifest(rows)
    assert {r[-1] for r in want} == {True, False}
    assert same(merkle.verified_documents(spark, base), want)


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 2)])
def test_blocks_of_any_size_give_the_same_tree(docs, rows, fanout, levels):
    leaves = docs.withColumn("digest", merkle.row_digest(["doc_id", "source", "lang", "n_chars", "text"]))
    proven = merkle.prove(leaves, "digest", "lang", "doc_id", fanout, levels)
    assert proven.columns == [*leaves.columns[:-2], "digest", "proof"]
    assert proven.where(merkle.folded(F.col("digest"), F.col("proof.siblings")) != F.col("proof.root")).isEmpty()
    assert same(proven.select("doc_id", "digest", "proof.subroot", "proof.root"), [r[:4] for r in manifest(rows, fanout)])


def test_places_in_the_log():
    for fanout in (2, 3):
        for n in range(1, 40):
            tall = merkle.height(n, fanout) + 1
            log = merkle.postorder([str(i) for i in range(n)], fanout, tall)
            assert [log[merkle.place(0, i, n, fanout)] for i in range(n)] == [str(i) for i in range(n)]
            places = [merkle.place(level, i, n, fanout) for level in range(tall + 1)
                      for i in range(-(-n // fanout ** level))]
            assert sorted(places) == list(range(len(log)))


@pytest.fixture(scope="module")
def pieces():
    return sentence_pieces.PieceBpe(os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))


def test_ids_equal_the_library(pieces):
    rng = random.Random(0)
    parts = [*"ab'sdl reXY12 \n\t  .,!é中文字́\x1c\xa0\x00", "▁", "  ", " " * 18, "𝒳", "the ", "ing", "<s>", " ation", "====", "http://"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert pieces.encode(text).tolist() == pieces.library.encode(text)


def test_last_pieces_of_prefixes_equal_merging(pieces):
    """Also where no stretch is cut: each prefix ends with the piece that merging leaves last."""
    text = "▁unbelievably▁▁▁▁aaaaaaa▁中文字x"
    assert pieces.last_pieces(text) == [pieces.merged(text[:i + 1])[-1] for i in range(len(text))]


def test_encoded_documents_equal_the_library(spark, rows, base, pieces):
    want = []
    for doc_id, text, *_ in rows:
        ids = pieces.library.encode(text or "")
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(pieces.library.decode(ids))))
    assert same(sentence_pieces.encoded_documents(spark, base), want)


def test_two_steps_code_like_one(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    two = sentence_pieces.decode(sentence_pieces.encode(docs, path, ids="at"), path, ids="at", out="tree")
    one = sentence_pieces.encode_and_decode(docs, path, ids="at", out="tree")
    assert two.columns == one.columns == docs.columns
    assert same(one, [tuple(r) for r in two.collect()])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    assert fill_in_middle.fill_in_middle(empty).isEmpty()
    assert merkle.prove(empty, "source", "lang", "doc_id").isEmpty()
    assert sentence_pieces.encode_and_decode(empty, path).isEmpty()
