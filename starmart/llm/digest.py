"""Fingerprint texts by their improbable byte windows, and compare the fingerprints.

Each window of 32 bytes gets a class by its entropy, and classes are ranked by how rare
they are in the whole corpus. A window that is the rarest among its neighbours often enough
is a feature. Features are entered into Bloom filters of 2048 bits, up to 160 in each;
the chain of filters is the fingerprint. Two fingerprints are alike when
more bits of their filters agree than chance explains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import WordHasher, byte_chunks, constants, mix, utf8
from starmart.sources.tables import read_table

WINDOW, BITS, PER_FILTER, HASHES = 32, 2048, 160, 5
#: A feature is the rarest of 64 neighbouring windows in at least so many of the neighbourhoods that hold it.
#: At the edges of a text, neighbourhoods hold only its own windows.
NEIGHBOURS, POPULAR = 64, 16
CLASSES = 1001
#: Windows below this class, such as runs of one character, say nothing about a text.
DULL = 100
K = np.arange(WINDOW + 1)
#: What one more occurrence adds to the sum of n log n over a window's bytes, in units of 2^-20.
GAIN = np.zeros(WINDOW + 1, np.int64)
GAIN[1:] = np.round(2**20 * np.diff(K * np.log2(np.maximum(K, 1)))).astype(np.int64)
LETTERS = constants(256, 21)


def entropy_classes(raw: np.ndarray) -> np.ndarray:
    """Class from 0 to 1000 of the window that starts at each position."""
    n = len(raw) - WINDOW + 1
    ahead, behind = np.ones(len(raw), np.uint8), np.ones(len(raw), np.uint8)
    for lag in range(1, WINDOW):
        same = (raw[lag:] == raw[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    first = int(GAIN[: WINDOW + 1].cumsum()[np.bincount(raw[:WINDOW])].sum())
    sums = np.r_[0, np.cumsum(GAIN[behind[WINDOW:]] - GAIN[ahead[: n - 1]])] + first
    most = int(WINDOW * np.log2(WINDOW) * 2**20)
    return ((most - sums) * 1000 // most).clip(0, 1000)


def owners(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text in which each window starts, and whether it also ends there."""
    n = at[-1] - WINDOW + 1
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    return text, np.arange(n) + WINDOW <= at[text + 1]


def features(raw: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, in order, and the text that each belongs to."""
    texts = np.arange(len(at) - 1)
    hasher = features.hasher
    hasher.grow(len(raw) + 1)
    total = np.r_[np.uint64(0), np.cumsum(LETTERS[raw] * hasher.powers[: len(raw)], dtype=np.uint64)]
    found, owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(raw) >= WINDOW:
        text, inside = owners(at)
        classes = entropy_classes(raw)
        rank = np.where(inside & (classes >= DULL), ranks[classes], CLASSES)
        # Empty places before and behind each text keep the windows of others out of its neighbourhoods.
        place = np.arange(len(rank)) + NEIGHBOURS * (text + 1)
        least = np.full(len(rank) + NEIGHBOURS * len(at), CLASSES, np.int64)
        least[place] = rank
        least = (least << 32) + np.arange(len(least))
        for step in (1, 2, 4, 8, 16, 32):
            least = np.minimum(least[:-step], least[step:])
        wins = np.bincount(least & 0xFFFFFFFF, minlength=len(rank) + NEIGHBOURS * len(at))[place]
        found = np.flatnonzero((wins >= POPULAR) & (rank < CLASSES))
        owner = text[found]
    hashes = mix((total[found + WINDOW] - total[found]) * hasher.inverses[found])
    bare = np.setdiff1d(texts[np.diff(at) > 0], owner)
    whole = mix((total[at[bare + 1]] - total[at[bare]]) * hasher.inverses[at[bare]] + np.uint64(1))
    hashes, owner = np.r_[hashes, whole], np.r_[owner, bare]
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


features.hasher = WordHasher()


def filters(raw: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's chain of Bloom filters, one row of bytes per filter. An empty text has none."""
    hashes, owner = features(raw, at, ranks)
    counts = np.bincount(owner, minlength=len(at) - 1)
    chains = -(-counts // PER_FILTER)
    first = np.r_[0, np.cumsum(chains)]
    place = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(counts)][:-1], counts)
    base = (first[owner] + place // PER_FILTER) * BITS
    bits = np.zeros(first[-1] * BITS, bool)
    for j in range(HASHES):
        bits[base + ((hashes >> np.uint64(11 * j)) & np.uint64(BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits).reshape(-1, BITS // 8)
    return [packed[a:b] for a, b in zip(first[:-1], first[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: how far the bits of two chains agree beyond chance. Two empty chains are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    if len(a) == len(b) and np.array_equal(a, b):
        return 1.0
    size_a, size_b = np.bitwise_count(a).sum(1, dtype=np.int64), np.bitwise_count(b).sum(1, dtype=np.int64)
    best = np.zeros(len(a))
    for i in range(len(a)):
        both = np.bitwise_count(a[i] & b).sum(1, dtype=np.int64)
        share = size_b / BITS
        # The best of several filters agrees by chance in more bits than one does on average.
        chance = size_a[i] * share + np.sqrt(2 * np.log(len(b)) * size_a[i] * share * (1 - share))
        best[i] = ((both - chance) / np.maximum(np.minimum(size_a[i], size_b) - chance, 1)).max()
    return float(np.clip(np.average(best, weights=size_a), 0, 1))


def class_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy class over all windows of all texts, the rarest first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, np.int64)
        for batch in byte_chunks(batches, "text", 500_000):
            raw, at = utf8(batch.column("text"))
            if len(raw) >= WINDOW:
                counts += np.bincount(entropy_classes(raw)[owners(at)[1]], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(counts)], names=["class", "n"])

    counts = np.zeros(CLASSES, np.int64)
    for kind, n in docs.select("text").mapInArrow(rows, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        counts[kind] = n
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.lexsort((np.arange(CLASSES), counts))] = np.arange(CLASSES)
    return ranks


def in_order_with_next(docs: DataFrame, per_part: int = 2000) -> DataFrame:
    """(part, extra, id, doc_id, text): rows by falling id in each part, then the first row of the part that follows.

    Ids are dealt to parts by quantiles of all ids. The row after the last one is the first one.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), F.col("doc_id").cast("long"), "text")
    parts = max(1, keyed.count() // per_part)
    cuts = keyed.agg(F.percentile_approx(F.col("id").cast("double"), [i / parts for i in range(1, parts)] or [0.5])).first()[0] or [0.0]
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(
        keyed.withColumn("place", F.col("id").cast("double"))).drop("place")
    heads = dealt.groupBy("part").agg(F.max("id").alias("id")).orderBy(F.desc("part")).collect()
    before = [(heads[i - 1]["part"], row["id"]) for i, row in enumerate(heads)]
    spark = docs.sparkSession
    follow = F.broadcast(spark.createDataFrame(before, "part double, id long"))
    extra = keyed.join(follow, "id").select("id", "doc_id", "text", "part", F.lit(True).alias("extra"))
    rows = dealt.withColumn("extra", F.lit(False)).unionByName(extra)
    return rows.repartition(parts, "part").sortWithinPartitions("part", "extra", F.desc("id"), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Fingerprint every text and a version of it whose second half comes from the next document.

    The next document is the one with the next smaller doc_id; after the last comes the
    first. Null texts count as empty, null ids come last, and texts that share an id are ordered by
    hash. ``near_edited`` and ``near_next`` say how alike the text's fingerprint is to that of
    its edited version and of the next document.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def block(rows: list[tuple]) -> pa.RecordBatch:
        """All but the last of ``rows``, each compared with the row behind it."""
        texts = [r[3] or "" for r in rows]
        edited = [s[: len(s) - len(s) // 2] + t[: len(s) // 2] for s, t in zip(texts, texts[1:])]
        own, new = (filters(*utf8(pa.array(x, pa.large_string())), ranks) for x in (texts, edited))
        use = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
        text = lambda chain: base64.b64encode(chain.tobytes()).decode()
        return pa.RecordBatch.from_pylist([{
            "doc_id": rows[i][2], "n_chars": len(texts[i]), "edited_sha256": hashlib.sha256(edited[i].encode()).hexdigest(),
            "fingerprint": text(own[i]), "edited_fingerprint": text(new[i]),
            "near_edited": likeness(own[i], new[i]), "near_next": likeness(own[i], own[i + 1])} for i in use], schema=arrow)

    arrow = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in byte_chunks(batches, "text", 500_000):
            rows = last + list(zip(*[batch.column(c).to_pylist() for c in ("part", "extra", "doc_id", "text")]))
            if len(rows) > 1:
                yield block(rows)
            last = rows[-1:]

    return in_order_with_next(docs).select("part", "extra", "doc_id", "text").mapInArrow(run, schema)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced versions, and how alike they are."""
    docs = read_table(spark, folder, "documents")
    return compare_with_edits(docs, class_ranks(docs))
