"""Byte pairs joined up a tree against the library's ids of the whole text. All texts are made up for the tests."""

import hashlib
import os
import random

import pytest

from starmart.llm import byte_pairs

PARTS = ["word", "Größe", " ", "  ", "\n", "\t", " ", " ", "\x1c", "'", "'re", "'ll", "7", "42", "...", "!?", "_", "日本語", "🙂", "é", "<|endoftext|>", "\r\n"]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    odd = ["", " ", "a", "x" * 5_000, " " * 5_000, "word " * 3_000, "\n " * 900]
    return odd + ["".join(pick.choices(PARTS, k=pick.randrange(200))) for _ in range(300)]


@pytest.mark.parametrize("leaf", [1, 2, 7, 50])
def test_ids_do_not_depend_on_where_texts_are_halved(path, texts, leaf):
    pairs = byte_pairs.BytePairTree(byte_pairs.read_ranks(path), leaf)
    for text in texts:
        ids = pairs.encode(text)
        assert ids == pairs.library.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_joining_is_associative(path, texts):
    pairs = byte_pairs.tree(path)
    for a, b, c in zip(texts[7:], texts[8:], texts[9:]):
        a, b, c = map(pairs.encoded, (a, b, c))
        assert pairs.join(pairs.join(a, b), c) == pairs.join(a, pairs.join(b, c))
        assert pairs.join(a, pairs.encoded("")) == a == pairs.join(pairs.encoded(""), a)


def test_every_row_is_encoded(spark, path, texts):
    library = byte_pairs.tree(path).library
    rows = [(i, t, "k") for i, t in enumerate([None, *texts])] + [(5, "again", "k"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    want = sorted(((i, len(x), sha(" ".join(map(str, x)).encode()), sha(b)) for i, x, b in want), key=str)
    assert sorted(map(tuple, byte_pairs.encode_and_decode(docs, path).collect()), key=str) == want
    assert byte_pairs.encode_and_decode(docs.limit(0), path).count() == 0
