"""Byte-level BPE ids of whole texts, built up a binary tree of their halves.

Encoded stretches of text form a monoid: two neighbours are joined by encoding anew only a window around the
place where they meet. The window grows on both sides until it ends where a token starts whatever stands around
it. No match of the split pattern holds a space behind another character, so a match starts at every space
that follows a letter or digit; the tokens before and behind such places cannot change any more.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import byte_chunks
from starmart.sources.tables import read_table

#: Splits a text into the parts that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A letter or digit before a space: a match of the pattern starts behind it, in every context.
SETTLED = re.compile(r"\w(?=[ \n])")
#: Characters that are encoded at once, and the first reach of a window.
LEAF, REACH = 2_000, 32


@dataclass(frozen=True)
class Encoded:
    """A stretch of text and its ids."""

    text: str
    ids: list[int]


class BytePairTree:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF) -> None:
        import tiktoken

        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {i: token for token, i in ranks.items()}
        self.sizes = {i: len(token) for token, i in ranks.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        return self.encoded(text).ids

    def encoded(self, text: str) -> Encoded:
        if len(text) <= self.leaf:
            return Encoded(text, self.library.encode_ordinary(text))
        half = len(text) // 2
        return self.join(self.encoded(text[:half]), self.encoded(text[half:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts in a row. Associative; the empty text is neutral."""
        start, end = self._last_settled(left.text), self._first_settled(right.text)
        before = len(left.ids) - self._count(reversed(left.ids), left.text[start:])
        behind = self._count(right.ids, right.text[:end])
        window = self.library.encode_ordinary(left.text[start:] + right.text[:end])
        return Encoded(left.text + right.text, left.ids[:before] + window + right.ids[behind:])

    @staticmethod
    def _last_settled(text: str) -> int:
        """The last place in ``text`` where a token surely starts, or 0."""
        reach = REACH
        while reach < 2 * len(text):
            tail = max(len(text) - reach, 0)
            found = [m.end() for m in SETTLED.finditer(text, tail)]
            if found:
                return found[-1]
            reach *= 2
        return 0

    @staticmethod
    def _first_settled(text: str) -> int:
        """The first such place, or the end of ``text``."""
        found = SETTLED.search(text)
        return found.end() if found else len(text)

    def _count(self, ids, text: str) -> int:
        """How many of ``ids``, taken in turn, make up ``text``."""
        size, n = len(text.encode()), 0
        for i in ids:
            if size <= 0:
                break
            size -= self.sizes[i]
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``: those of both halves in a row."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def tree(path: str, made: dict = {}) -> BytePairTree:
    """The encoder of a ranks file, made once per Python process."""
    if path not in made:
        made[path] = BytePairTree(read_ranks(path))
    return made[path]


def with_token_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids): the token ids of every text; null texts count as empty and have none.

    ``ranks_path`` is a file that Spark's driver can read; Spark ships it to the executors. A text is held
    whole by one task, as its row is; nothing else grows with its length.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = tree(SparkFiles.get(name))
        for batch in byte_chunks(batches, "text", 1_000_000):
            ids = [pairs.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, ids array<int>")


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number and hash of each text's ids (decimal, joined by spaces), and the hash of the bytes that they decode to."""
    name = ranks_path.rsplit("/", 1)[-1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = tree(SparkFiles.get(name))
        sha = lambda b: hashlib.sha256(b).hexdigest()
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([sha(" ".join(map(str, x)).encode()) for x in ids], pa.string()),
                 pa.array([sha(pairs.decode(x)) for x in ids], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return with_token_ids(docs, ranks_path).mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents through the 50,000 byte pairs in ``tokenizer_dir`` (default: the variable TOKENIZER_DIR) and back."""
    import os

    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return encode_and_decode(read_table(spark, folder, "documents"), path)
