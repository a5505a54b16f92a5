"""Vectorised views of text columns for functions that run on Arrow batches.

A text column arrives as one UTF-8 buffer with row offsets, so words can be
found and hashed for thousands of rows at once without creating Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
STEP = 0x9E3779B97F4A7C15
#: Bytes 9 to 13 and 32 separate words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit values."""
    x = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(STEP) + np.uint64(seed)
    return mix(mix(x)) | np.uint64(1)


def byte_chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slice batches so each slice holds about ``size`` bytes of ``column``, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and n + 1 row offsets into them. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


class WordHasher:
    """64-bit hashes of whitespace-separated words, with A-Z read as a-z."""

    def __init__(self) -> None:
        self.letters = constants(256, 7)
        self.letters[65:91] = self.letters[97:123]
        self.letters[SPACE] = 0
        self.base = 0xD1342543DE82EF95
        self.inverse = pow(self.base, -1, 2**64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.powers) < n:
            with np.errstate(over="ignore"):
                self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, self.base, np.uint64)], dtype=np.uint64)
                self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, self.inverse, np.uint64)], dtype=np.uint64)

    def __call__(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and n + 1 offsets of the rows into the words."""
        first, _ = self.starts(raw, at)
        rows = np.searchsorted(first, at)
        if not len(first):
            return np.zeros(0, np.uint64), rows
        self.grow(len(raw))
        sums = np.add.reduceat(self.letters[raw] * self.powers[: len(raw)], first)
        return mix(sums * self.inverses[first]), rows

    @staticmethod
    def starts(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start, and whether each byte belongs to a word."""
        word = ~SPACE[raw]
        start = word.copy()
        start[1:] &= ~word[:-1]
        inner = at[:-1][at[:-1] < len(raw)]
        start[inner] = word[inner]
        return np.flatnonzero(start), word


def shingles(words: np.ndarray, rows: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct runs of ``k`` words, hashed; a shorter row is one run."""
    if len(words) >= k:
        weights = constants(k, 99)
        runs = mix(sum(words[j: len(words) - k + 1 + j] * weights[j] for j in range(k)))
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= k:
            yield np.unique(runs[a: b - k + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * constants(int(b - a), 1000 + int(b - a)), keepdims=True, dtype=np.uint64))
        else:
            yield np.zeros(0, np.uint64)
