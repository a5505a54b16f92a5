"""Pack tokenised documents into training sequences together with similar documents.

Documents are dealt to shards by topic: each joins the nearest of as many centres, which are
learnt from a sample of weighted terms. Each shard is one inverted index
with BM25 weights, whose document frequencies come from the whole corpus. A document opens
a sequence, the index returns its nearest documents that are not used yet, and these fill
the sequence. The last one is cut where the sequence ends and opens the next.

What remains at the end of a shard is cut into sequences whose lengths are powers of two,
which need no padding, so no sequence does.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import WordHasher, byte_chunks, utf8
from starmart.session import run_path
from starmart.sources.parquet import stage
from starmart.sources.tables import read_table

LENGTH, END = 4096, 2
#: Ids that a shard holds on average.
SHARD_IDS = 4_000_000
#: Dimensions of a document's topic vector, and sampled documents per shard and in all at least.
DIMENSIONS, PER_SHARD, SAMPLED = 128, 64, 4096
#: Distinct parts of words whose ids a task remembers, words that are encoded in one row, the special token between them, and how such tokens start.
REMEMBERED, ROW, BETWEEN, SPECIAL = 400_000, 1_000, "<|startoftext|>", "<|"
#: Characters of plain words, the kinds of their ASCII characters (0: none), and the endings that are cut off.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
LETTER, DIGIT, OTHER = 1, 2, 3
KINDS = np.array([0 if not 33 <= b <= 126 else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else OTHER for b in range(256)], np.uint8)
ENDINGS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class WordTokenizer:
    """Ids of a tokenizer that never joins text across a space, with each distinct part of a word encoded once.

    Words of ASCII characters and the letters from \u00c0 to \u00ff are put in lower case and cut into runs of letters, digits and other
    characters as the tokenizer does it, but for all texts at once; its model encodes each new part. Other words, and those that may hold a
    special token, go through the whole tokenizer. The ids of all known parts lie in one array, from which texts are put together.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        self.between = self.library.token_to_id(BETWEEN)
        self.plain = Tokenizer(self.library.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.library.get_vocab_size(), bool)
        self.last[[i for token, i in self.library.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.large_string()), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, parts: pa.Array) -> np.ndarray:
        """Remember the ids of new ``parts``, which are encoded in long rows, and return their places.

        The last id of a plain part is one that ends a part. Rows of other words have a special token between them.
        """
        names = parts.to_numpy(zero_copy_only=False).tolist()
        plain = np.array([bool(PLAIN.fullmatch(p)) and SPECIAL not in p for p in names], bool)
        order, known = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)], len(self.parts)
        sizes, ids = [np.zeros(0, np.int64)], [self.ids]
        for kind, encode in ((plain, self.encode_plain), (~plain, self.encode_whole)):
            chosen = [names[i] for i in np.flatnonzero(kind)]
            for i in range(0, len(chosen), ROW):
                size, found = encode(chosen[i: i + ROW])
                sizes.append(size)
                ids.append(found)
        sizes = np.concatenate(sizes)
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
        self.sizes = np.r_[self.sizes, sizes]
        self.parts = pa.concat_arrays([self.parts, parts.take(pa.array(order))])
        self.ids = np.concatenate(ids)
        places = np.zeros(len(order), np.int64)
        places[order] = np.arange(known, len(self.parts))
        return places

    def encode_plain(self, row: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each part has, and all ids."""
        ids = np.array(self.plain.encode_batch_fast([" ".join(row)])[0].ids, np.uint32)
        return np.diff(np.r_[-1, np.flatnonzero(self.last[ids])]), ids

    def encode_whole(self, row: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.library.encode_batch_fast([BETWEEN.join(row)], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(ids == self.between)
        if len(cuts) == len(row) - 1:
            return np.diff(np.r_[-1, cuts, len(ids)]) - 1, np.delete(ids, cuts)
        # The special token itself is in a word.
        apart = [e.ids for e in self.library.encode_batch_fast(row, add_special_tokens=False)]
        return np.array([len(x) for x in apart]), np.fromiter(chain.from_iterable(apart), np.uint32)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text and ``END``. Null texts count as empty."""
        parts, rows = word_parts(*utf8(texts))
        parts = parts.dictionary_encode()
        if len(self.parts) > REMEMBERED:
            self.forget()
        places = pc.fill_null(pc.index_in(parts.dictionary, value_set=self.parts), -1).to_numpy().astype(np.int64)
        new = places < 0
        places[new] = self.learn(parts.dictionary.filter(pa.array(new)))
        part = places[parts.indices.to_numpy()]
        sizes = self.sizes[part]
        ends = np.r_[0, np.cumsum(sizes)]
        flat = self.ids[np.repeat(self.starts[part] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = ends[rows]
        return [np.append(flat[a:b], np.uint32(END)) for a, b in zip(offsets, offsets[1:])]


def word_parts(raw: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """What a tokenizer encodes apart, for texts given by their bytes and row offsets, and n + 1 offsets of the rows into it.

    Plain words are in lower case and cut into endings such as ``'s``, runs of letters, single digits and runs of other characters. Words
    with other characters than ``PLAIN`` has, or with the start of a special token, stay as they are.
    """
    first, inside = WordHasher.starts(raw, at)
    if not len(first):
        return pa.array([], pa.large_string()), np.zeros(len(at), np.int64)
    word = np.zeros(len(raw) + 1, bool)
    word[first] = True
    after = np.where(word[1:], np.uint8(0), np.r_[raw[1:], np.uint8(0)])
    kind = KINDS[raw]
    accented = (raw == 0xC3) & (after != 0x97) & (after != 0xB7)  # not the signs for times and divided by
    second = np.r_[False, accented[:-1]]
    odd = inside & ((kind == 0) & ~accented & ~second | (raw == ord("<")) & (after == ord("|")))
    plain = np.ones(len(raw), bool)
    sizes = np.diff(np.r_[first, len(raw)])
    if odd.any():
        plain[first[0]:] = np.repeat(~np.logical_or.reduceat(odd, first), sizes)
    lower = raw + np.where(plain & ((raw >= 65) & (raw <= 90) | second & (raw < 0x9F)), np.uint8(32), np.uint8(0))

    kind[accented | second] = LETTER
    word = word[:-1]
    start = word | plain & inside & (np.r_[True, kind[1:] != kind[:-1]] | (kind == DIGIT))
    # An ending counts where its apostrophe opens a run; letters behind it are a run of their own.
    for i in np.flatnonzero(start & plain & (lower == ord("'"))):
        for ending in ENDINGS:
            end = i + len(ending)
            if lower[i:end].tobytes() == ending and not word[i + 1: end].any():
                start[i + 1: end] = False
                if end < len(raw) and inside[end]:
                    start[end] = True
                break
    begins = np.flatnonzero(start)
    data = lower[inside]
    offsets = np.r_[np.cumsum(inside)[begins] - 1, len(data)].astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return parts, np.searchsorted(begins, at)


def tokenizer(path: str, made: dict = {}) -> WordTokenizer:
    """The tokenizer of a file, made once per Python process."""
    if path not in made:
        made[path] = WordTokenizer(path)
    return made[path]


def tokenised(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, key, size, ids): ids as little-endian 32-bit numbers."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(SparkFiles.get(name))
        for batch in byte_chunks(batches, "text", 2_000_000):
            ids = encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], names=["doc_id", "key", "size", "ids"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text")
    return keyed.mapInArrow(rows, "doc_id long, key long, size long, ids binary")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b, "<u4") for b in batch.column("ids").to_pylist()]


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches, cut where the shard changes, with its number."""
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)] if len(shard) else []
        for a, b in zip(edges, edges[1:]):
            yield int(shard[a]), batch.slice(a, b - a)


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each id occurs. The result is as long as the vocabulary."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in _ids(batch):
                if len(ids) and ids.max() >= len(counts):
                    counts = np.r_[counts, np.zeros(int(ids.max()) + 1 - len(counts), np.int64)]
                counts[ids] += 1  # once per different id
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], names=["id", "n"])

    found = tokens.select("ids").mapInArrow(rows, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    out[found["id"]] = found["n"]
    return out


@lru_cache(1)
def _projection(terms: int) -> np.ndarray:
    return np.random.default_rng(1).standard_normal((terms, DIMENSIONS), np.float32)


def topic_vectors(docs: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Each document's weighted terms, projected to a few dimensions and scaled to length 1."""
    projection = _projection(len(idf))
    out = np.zeros((len(docs), DIMENSIONS), np.float32)
    for i, ids in enumerate(docs):
        terms, counts = np.unique(ids, return_counts=True)
        out[i] = (idf[terms] * counts / (counts + 1.2)).astype(np.float32) @ projection[terms]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class Topics:
    """Centres of topics. Each topic has ``parts`` shards, numbered from ``first``."""

    centres: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    def shards(self, vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
        topic = nearest_centres(vectors, self.centres)
        return self.first[topic] + keys % self.parts[topic]


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = [(vectors[i: i + 1000] @ centres.T).argmax(1) for i in range(0, len(vectors), 1000)]
    return np.concatenate([np.zeros(0, np.int64), *blocks])


def learn_topics(vectors: np.ndarray, sizes: np.ndarray, shards: int) -> Topics:
    """Centres of ``shards`` topics by spherical k-means. A topic that fills several shards is dealt to them by key."""
    centres = vectors[np.random.default_rng(2).permutation(len(vectors))[:shards]]
    for _ in range(10):
        topic = nearest_centres(vectors, centres)
        order = np.argsort(topic, kind="stable")
        used, starts = np.unique(topic[order], return_index=True)
        centres = np.add.reduceat(vectors[order], starts)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    filled = np.bincount(nearest_centres(vectors, centres), sizes, len(centres)) / sizes.sum()
    parts = np.maximum(np.round(filled * shards), 1).astype(np.int64)
    return Topics(centres, np.cumsum(parts) - parts, parts)


def dealt_by_topic(tokens: DataFrame, idf: np.ndarray, count: int, shards: int) -> DataFrame:
    """(shard, key, doc_id, ids): all documents with the number of their shard."""
    if shards == 1:
        return tokens.select(F.lit(0).cast("long").alias("shard"), "key", "doc_id", "ids")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.array([v.tobytes() for v in topic_vectors(_ids(batch), idf)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("size"), vectors], names=["key", "size", "vector"])

    every = max(1, count // max(SAMPLED, PER_SHARD * shards))
    found = tokens.where(F.pmod("key", F.lit(every)) == 0).select("key", "size", "ids").mapInArrow(sample, "key long, size long, vector binary")
    rows = sorted((r["key"], r["size"], bytes(r["vector"])) for r in found.collect())
    if not rows:
        return tokens.select(F.pmod("key", F.lit(shards)).alias("shard"), "key", "doc_id", "ids")
    vectors = np.frombuffer(b"".join(r[2] for r in rows), np.float32).reshape(-1, DIMENSIONS)
    topics = learn_topics(vectors, np.array([r[1] for r in rows], np.int64), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = topics.shards(topic_vectors(_ids(batch), idf), batch.column("key").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), *batch.columns], names=["shard", "key", "doc_id", "ids"])

    return tokens.select("key", "doc_id", "ids").mapInArrow(deal, "shard long, key long, doc_id long, ids binary")


class Index:
    """BM25 inverted index of a shard, which returns each document only once."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float) -> None:
        pairs = [np.unique(d, return_counts=True) for d in docs]
        sizes = np.array([len(t) for t, _ in pairs])
        self.terms, counts = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
        del pairs
        self.ends = np.r_[0, np.cumsum(sizes)]
        owner = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        length = (np.array([len(d) for d in docs]) / mean).astype(np.float32)[owner]
        weights = (idf.astype(np.float32)[self.terms] * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * length))).astype(np.float32)
        order = np.argsort(self.terms, kind="stable")
        self.owner, self.weights = owner[order], weights[order]
        self.first = np.searchsorted(self.terms[order], np.arange(len(idf) + 1))
        # Terms of more than an eighth of the documents are rows of a matrix, which is faster than long lists.
        common = np.flatnonzero(np.diff(self.first) > len(docs) / 8)
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(docs)), np.float32)
        for i, t in enumerate(common):
            part = slice(self.first[t], self.first[t + 1])
            self.common[i, self.owner[part]] = self.weights[part]
        self.free = np.ones(len(docs), bool)

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for all terms of ``doc``."""
        terms = self.terms[self.ends[doc]: self.ends[doc + 1]]
        rows = self.row[terms]
        asked = np.zeros(len(self.common), np.float32)
        asked[rows[rows >= 0]] = 1
        out = asked @ self.common
        parts = [slice(self.first[t], self.first[t + 1]) for t in terms[rows < 0]]
        if parts:
            out = out + np.bincount(np.concatenate([self.owner[p] for p in parts]), np.concatenate([self.weights[p] for p in parts]), len(out))
        return out

    def nearest(self, doc: int) -> Iterator[int]:
        """Unused documents by falling score for the terms of ``doc``."""
        scores, most = self.scores(doc), 64
        while len(free := np.flatnonzero(self.free)):
            if len(free) > most:
                free = np.sort(free[np.argpartition(-scores[free], most)[:most]])
            for other in free[np.argsort(-scores[free], kind="stable")]:
                self.free[other] = False
                yield int(other)
            most *= 8


def order_by_similarity(docs: list[np.ndarray], idf: np.ndarray, mean: float, length: int) -> Iterator[int]:
    """All documents, so that those which share a sequence of ``length`` ids are near its first one."""
    index = Index(docs, idf, mean)
    seed, room = None, length
    for _ in docs:
        if seed is None:
            seed = int(np.argmax(index.free))
            index.free[seed] = False
            found, near = seed, index.nearest(seed)
        else:
            found = next(near)
        yield found
        room -= len(docs[found])
        if room <= 0:
            room = length - (-room % length)
            near = index.nearest(found)


def pack(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Cut all documents into pieces and deal these to sequences of ``length`` ids without padding.

    Each document is its ids and an end mark; null texts count as empty and are the mark alone. One row per
    piece: doc_id, start (ids of the document before it), length, ids_crc32, doc_tokens (ids of
    the document), sequence_id and offset (ids of the sequence before it). All sequences are full, but for at most
    twelve per shard, whose lengths are smaller powers of two. ``length`` must be a power of two.
    """
    tokens = stage(tokenised(docs, tokenizer_path), run_path(docs.sparkSession, "packing_tokens"))
    df = document_frequencies(tokens)
    total, count = tokens.agg(F.sum("size"), F.count("*")).first()
    idf, mean = np.log(1 + (count - df + 0.5) / (df + 0.5)), (total or 1) / max(count, 1)
    shards = max(1, (total or 0) // SHARD_IDS)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # pieces of the open sequence: doc_id, start, ids, doc_tokens
        filled = 0
        out: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, size in pieces:
                out.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), size, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 7
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in schema.split(", ")])

        for _, parts in groupby(_by_shard(batches), lambda x: x[0]):
            ids, names = [], []
            for _, part in parts:
                ids += _ids(part)
                names += part.column("doc_id").to_pylist()
            for d in order_by_similarity(ids, idf, mean, length):
                at = 0
                while at < len(ids[d]):
                    take = min(length - filled, len(ids[d]) - at)
                    held.append((names[d], at, ids[d][at: at + take], len(ids[d])))
                    at, filled = at + take, filled + take
                    if filled == length:
                        close(held)
                        held, filled = [], 0
            yield flush()
        while filled:
            room = 1 << (filled.bit_length() - 1)
            filled -= room
            now = []
            while room:
                doc, start, ids, size = held.pop(0)
                now.append((doc, start, ids[:room], size))
                if len(ids) > room:
                    held.insert(0, (doc, start + room, ids[room:], size))
                room -= min(room, len(ids))
            close(now)
        yield flush()

    dealt = dealt_by_topic(tokens, idf, count, shards)
    return (dealt.repartition(shards, "shard").sortWithinPartitions("shard", "key")
            .select("shard", "doc_id", "ids").mapInArrow(rows, schema))


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The word tokenizer in ``tokenizer_dir``, by default the folder that the variable TOKENIZER_DIR names."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 4096 ids."""
    return pack(read_table(spark, folder, "documents"), word_tokenizer_path())
