"""Remove passages that several documents share, sentence by sentence.

From each sentence on, and up to each sentence, the shortest run of sentences that has ``PASSAGE`` words, or
that has three sentences, is hashed. A run that occurs more than once keeps its first occurrence, by document id and
position; sentences that any later occurrence covers are removed. A sentence of more than ``SENTENCE`` words is cut into
pieces; runs also start at each of these, and may end there. It is cut before words that have the least hash of ``NEARBY`` neighbours, so
that the same words are cut alike wherever they stand.

Any 50 words that two texts share hold a run that is hashed in both: sentences that only partly belong to them
take up at most ``SENTENCE`` words at either end. A single common sentence of fewer words, such as a
greeting, is no passage and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import WordHasher, byte_chunks, mix, utf8
from starmart.session import run_path
from starmart.sources.parquet import stage
from starmart.sources.tables import read_table

#: Words that a run has at least, words of a sentence that is not cut, and neighbours (a power of two) of which one starts a piece.
PASSAGE, SENTENCE, NEARBY = 18, 16, 8
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".!?"]] = True


def sentence_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Index of each sentence's first word.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a line break.
    """
    first, word = WordHasher.starts(raw, at)
    if not len(first):
        return first
    breaks = np.cumsum(raw == 10)
    last = np.flatnonzero(word & ~np.r_[word[1:], False] | word & np.isin(np.arange(1, len(raw) + 1), at))
    new = np.ones(len(first), bool)
    new[1:] = ENDS[raw[last[:-1]]] | (breaks[first[1:]] > breaks[first[:-1]])
    rows = np.searchsorted(first, at)
    new[rows[:-1][rows[:-1] < len(first)]] = True
    return np.flatnonzero(new)


def piece_starts(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First words of all sentences and of the pieces of long ones, given the words' hashes and the sentences' first words."""
    sizes = np.diff(np.r_[starts, len(words)])
    n = len(words) - NEARBY + 1
    if n < 1 or not (sizes > SENTENCE).any():
        return starts
    following = mix(words + np.r_[words[1:], words[:1]] * np.uint64(3))
    least = (following & np.uint64(0xFFFFFFFF00000000)) + np.arange(len(words), dtype=np.uint64)
    step = 1
    while step < NEARBY:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    # A piece depends on the words of its sentence only.
    left = np.repeat(np.where(sizes > SENTENCE, starts + sizes, 0), sizes)[:n] - np.arange(n)
    chosen = (least[left > NEARBY] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.union1d(starts, chosen)


def passages(hasher: WordHasher, raw: np.ndarray, at: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of every hashed run, by position, and n + 1 offsets of the rows into them."""
    words, rows = hasher(raw, at)
    hasher.grow(len(words))
    total = np.r_[np.uint64(0), np.cumsum(words * hasher.powers[: len(words)], dtype=np.uint64)]
    sentences = np.r_[sentence_starts(raw, at), len(words)]
    borders = np.r_[piece_starts(words, sentences[:-1]), len(words)]
    row_start, row_end = np.repeat(rows[:-1], np.diff(rows)), np.repeat(rows[1:], np.diff(rows))
    never = len(words) + PASSAGE

    # From each border on: to the first border behind enough words or sentences.
    start = borders[:-1]
    behind = np.searchsorted(borders, start + PASSAGE)
    enough = np.where(behind < len(borders), borders[np.minimum(behind, len(borders) - 1)], never)
    place = np.searchsorted(sentences, start)
    third = np.where((sentences[place] == start) & (place + run < len(sentences)), sentences[np.minimum(place + run, len(sentences) - 1)], never)
    end = np.minimum(enough, third)
    fits = end <= row_end[start]
    first, last = start[fits], end[fits]

    # Up to each sentence's end: from the last border before enough words or sentences.
    end = sentences[1:]
    before = np.searchsorted(borders, end - PASSAGE, "right") - 1
    enough = np.where(before >= 0, borders[np.maximum(before, 0)], -1)
    place = np.arange(1, len(sentences))
    third = np.where(place >= run, sentences[np.maximum(place - run, 0)], -1)
    start = np.maximum(enough, third)
    fits = start >= row_start[end - 1]
    a, b = np.r_[first, start[fits]], np.r_[last, end[fits]]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b = a[new], b[new]
    return a, b, mix((total[b] - total[a]) * hasher.inverses[a]), np.searchsorted(a, rows)


def _place() -> list[Column]:
    """A document's place in the order of ids, nulls last, and a number that tells texts with one id apart."""
    text = F.xxhash64("doc_id", "text")
    last = F.lit(2**63 - 1) - F.pmod(text, F.lit(2**40))
    return [F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), text.bitwiseAND(F.lit(2**31 - 1)).cast("int").alias("part")]


def _spans(docs: DataFrame, run: int) -> DataFrame:
    """(doc, part, again, spans, at): each document's different hashed passages and their positions, and whether one occurs again in it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in byte_chunks(batches, "text", 500_000):
            _, _, hashes, ends = passages(hasher, *utf8(batch.column("text")), run)
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            order = np.lexsort((hashes, row))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
            first = np.sort(order[new])
            counts = np.bincount(row[first], minlength=batch.num_rows)
            offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
            listed = lambda values: pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("part"), pa.array(counts < np.diff(ends)),
                 listed(hashes[first].view(np.int64)), listed((first - ends[row[first]]).astype(np.int32))],
                names=["doc", "part", "again", "spans", "at"])

    return docs.select(*_place(), "text").mapInArrow(rows, "doc long, part int, again boolean, spans array<long>, at array<int>")


def _cutter(run: int):
    """A function of text and the positions of its passages that occurred in an earlier document."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        hasher, out = WordHasher(), texts.copy()
        for i in np.flatnonzero((spans.notna() & texts.notna()).to_numpy()):
            data = texts.iloc[i].encode()
            raw, at = np.frombuffer(data, np.uint8), np.array([0, len(data)])
            starts, ends, hashes, _ = passages(hasher, raw, at, run)
            earlier = np.zeros(len(starts), bool)
            earlier[[k for k in spans.iloc[i] if k >= 0]] = True
            _, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            before = index[inverse]
            later = earlier[before] | (before < np.arange(len(starts)))
            # Where a passage overlaps its own first occurrence, as in "ha ha ha", the common words stay.
            starts = np.where(earlier[before], starts, np.maximum(starts, ends[before]))
            first, _ = WordHasher.starts(raw, at)
            change = np.zeros(len(first) + 1, np.int64)
            np.add.at(change, starts[later], 1)
            np.add.at(change, ends[later], -1)
            stays = np.repeat(np.cumsum(change[:-1]) == 0, np.diff(np.r_[first, len(data)]))
            out.iloc[i] = (data[: first[0]] + raw[first[0]:][stays].tobytes()).decode()
        return out

    return cut


def without_repeated_passages(docs: DataFrame, run: int = 3) -> DataFrame:
    """``docs`` with every repeated passage left only where it occurs first.

    Passages are runs of ``run`` sentences, or of fewer that have ``PASSAGE`` words; any 50 shared words hold one. Sentences
    that are shared in part stay. All rows and columns stay; ``text`` loses the repeated sentences with the white space
    after them, and may become empty. A removed word is covered by at least one passage that
    occurred before, by doc_id (null ids last) and then position. Different texts with one id count as one document:
    what only they share stays. Words are compared with A-Z as a-z and any ASCII white space between them. Null texts stay null.
    """
    table = stage(_spans(docs, run), run_path(docs.sparkSession, "sentence_spans"))
    # Counting needs no more than hash and document of each passage; only what repeats is sought again by position.
    repeated = (table.select("doc", F.explode("spans").alias("span")).groupBy("span")
                .agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").select("span", "first"))
    spans = table.select("doc", "part", F.explode(F.arrays_zip("spans", "at")).alias("s")).select("doc", "part", F.col("s.spans").alias("span"), "s.at")
    later = spans.join(repeated, "span").where("doc > first").select("doc", "part", "at")
    later = later.unionByName(table.where("again").select("doc", "part", F.lit(-1).alias("at")))
    later = later.groupBy("doc", "part").agg(F.collect_set("at").alias("spans"))
    rows = docs.select(*_place(), F.struct("*").alias("row")).join(later, ["doc", "part"], "left")
    text = _cutter(run)(F.col("row.text"), F.col("spans"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages of three sentences, or of 50 words, kept only where they occur first."""
    return without_repeated_passages(read_table(spark, folder, "documents"))
