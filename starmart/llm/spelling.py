"""Groups spelling variants: words one edit apart, the rarer of which is taken for a misspelling of the other.

Two words are one edit apart if their common prefix and common suffix together reach the longer one's length less
one. Only words that agree outside one third of their length are compared: an edit lies in one third, so every pair
meets, while a group stays small however large the vocabulary is. Groups are laid out as padded matrices of
code points and compared row block against row block. A group of more than ``TILE`` words is cut into parts, and each
pair of parts is compared by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import run_path
from starmart.sources.parquet import stage

#: Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 3
#: Words of one group that are compared by one task, and matrix cells that are compared at once.
TILE, CELLS = 1_000, 4_000_000


def frequent_words(docs: DataFrame, length: int = 6, times: int = 5) -> DataFrame:
    """(word, n): runs of letters in all texts, in lower case (A-Z only), with at least ``length`` letters and ``times`` occurrences."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _keys(words: DataFrame) -> DataFrame:
    """Each word once for each third of its length in which another word, as long or one letter longer or shorter, may differ.

    ``size`` is the longer word's length, ``start`` and ``end`` bound the third. The key holds the letters outside it.
    """
    third = lambda part: F.floor(F.col("size") * part / PARTS).cast("int")
    before = F.expr("substring(word, 1, start)")
    behind = F.expr("substring(word, length(word) - size + end + 1, length(word))")
    return (
        words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"))
        .select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
        .select("size", third(F.col("part")).alias("start"), third(F.col("part") + 1).alias("end"), "word", "n")
        .where("start < end")
        .withColumn("key", F.xxhash64("size", "start", "end", before, behind))
    )


def _tiles(words: DataFrame) -> DataFrame:
    """Keyed words whose key others share, once for each pair of parts (tile) of their group that they belong to."""
    keyed = stage(_keys(words), run_path(words.sparkSession, "spelling_keys"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / TILE).cast("int")
    grouped = keyed.join(shared, "key").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    return (
        grouped.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .withColumn("tile", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
        .select("size", "key", "tile", "start", "end", "own", (F.col("own") == F.col("other")).alias("whole"), "word", "n")
    )


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of ``words`` padded behind, the same padded in front, and lengths."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max())
    front = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    shift = np.arange(width) - (width - lengths)[:, None]
    return front, np.where(shift >= 0, np.take_along_axis(front, np.maximum(shift, 0), 1), 0), lengths


def one_edit_apart(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of different ``words`` in the same group that are one edit apart: both positions, and where the edit is.

    ``group`` numbers the groups; the words of a group are adjacent.
    """
    front, back, lengths = _matrices(words)
    found, step, rows = [np.zeros((3, 0), np.int64)], 1, np.arange(len(words))
    while len(rows := rows[rows < len(words) - step]) and len(rows := rows[group[rows] == group[rows + step]]):
        for a in np.array_split(rows, -(-rows.size * front.shape[1] // CELLS)):
            b = a + step
            prefix = np.logical_and.accumulate(front[a] == front[b], 1).sum(1)
            suffix = np.logical_and.accumulate((back[a] == back[b])[:, ::-1], 1).sum(1)
            longer = np.maximum(lengths[a], lengths[b])
            near = (prefix + suffix >= longer - 1) & (prefix < longer) & (abs(lengths[a] - lengths[b]) <= 1)
            found.append(np.stack([a, b, prefix])[:, near])
        step += 1
    return tuple(np.concatenate(found, 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair, once, from rows sorted by size, key and tile. Holds a batch and a tile."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if not held:
            continue
        key, tile = held["key"].to_numpy(), held["tile"].to_numpy()
        first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])])
        # The last tile may go on in the next batch. Tiles are compared together as long as their matrix stays small.
        ends = np.r_[first[1:], held.num_rows] if batch is None else first[1:]
        block = np.cumsum(held["size"].to_numpy(), dtype=np.int64)[ends - 1] // CELLS
        cuts = [0, *ends[np.flatnonzero(np.diff(block, append=-1))]]
        for start, end in zip(cuts, cuts[1:]):
            yield _near(held.slice(start, end - start), np.searchsorted(first, np.arange(start, end), "right"))
        held = held.slice(cuts[-1])


def _near(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    column = {name: rows[name].to_numpy() for name in ("size", "start", "end", "own", "whole", "n")}
    words = rows["word"].to_pylist()
    a, b, at = one_edit_apart(words, group)
    # A pair can share several keys and tiles; it counts where the key's third holds the edit and the tile is its parts' own.
    longer = np.array([len(w) for w in words])
    once = (np.maximum(longer[a], longer[b]) == column["size"][a]) & (column["start"][a] <= at) & (at < column["end"][a])
    once &= column["whole"][a] | (column["own"][a] != column["own"][b])
    a, b = np.r_[a[once], b[once]], np.r_[b[once], a[once]]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in a], pa.string()), pa.array([words[i] for i in b], pa.string()), pa.array(column["n"][b], pa.int64())],
        names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of ``words`` (word, n) one inserted, deleted or replaced code point apart."""
    tiles = _tiles(words).repartition("key", "tile").sortWithinPartitions("size", "key", "tile")
    return tiles.mapInArrow(_compare, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of each word of ``words`` (word, n; distinct words): (word, form, root, n, n_near, form_n).

    A word's form is its most frequent near word, the first in code-point order among equals, if that is at
    least ``times`` as frequent as the word itself; else null. Its root is the last form reached by following forms.
    Frequencies rise with each step, so this ends, after a number of steps that grows with the logarithm of the
    largest frequency.
    """
    spark = words.sparkSession
    words = stage(words.select("word", F.col("n").cast("long").alias("n")).where("word is not null"), run_path(spark, "spelling_words"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    forms = stage(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), run_path(spark, "spelling_forms"))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), run_path(spark, "spelling_roots"))
        roots = step.select("word", "root")
        if step.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual form of each frequent word in all texts of ``docs``. Null texts have no words."""
    return spelling_forms(frequent_words(docs))
