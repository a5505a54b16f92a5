"""Find credentials in texts, by fixed patterns and by formats learnt from what they match.

The fixed patterns give labelled credentials. Grammar inference turns a sample of each kind into a
probabilistic automaton: their prefix tree is built over character classes, and states
are merged as long as their continuations are statistically compatible. One more automaton is
learnt from ordinary long words. A string is reported too, although no pattern names it, if it is about as
likely under the format of a kind as that kind's own strings are, and likelier than as an ordinary word.
Only formats that occur with a label somewhere in the texts can be learnt.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import byte_chunks
from starmart.sources.tables import read_table

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
WORD = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "format"]

#: Class of each character that a credential may hold, and how many characters share the class.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/_.=-"]
CLASS_OF = np.zeros(128, np.int8)
for _i, _letters in enumerate(CLASSES):
    CLASS_OF[[ord(c) for c in _letters]] = _i
WITHIN = np.log([len(c) for c in CLASSES])


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of what the fixed patterns match, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_words(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, word) of every long run of credential characters that touches none of ``spans``."""
    found = [(m.start(), m.end(), m[0]) for m in WORD.finditer(text)]
    return [w for w in found if not any(s[0] < w[1] and w[0] < s[2] for s in spans)] if spans else found


@dataclass
class Automaton:
    """Next state and log-probability by state and character class; the last column is the end of the string."""

    move: np.ndarray
    cost: np.ndarray

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Mean log-probability per character of each word, all words stepping together."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        codes = CLASS_OF[np.frombuffer("".join(words).encode(), np.uint8)]
        first = np.r_[0, np.cumsum(sizes)][:-1][order]
        total, state, live = np.zeros(len(words)), np.zeros(len(words), np.int64), len(words)
        ordered = sizes[order]
        for step in range(ordered[0] if live else 0):
            live = int(np.searchsorted(-ordered, -step, side="left"))
            c = codes[first[:live] + step]
            total[:live] += self.cost[state[:live], c] - WITHIN[c]
            state[:live] = self.move[state[:live], c]
        total += self.cost[state, -1]
        out = np.empty(len(words))
        out[order] = total / (ordered + 1)
        return out


def infer(words: list[str], alpha: float = 0.05) -> Automaton:
    """Merge compatible states of the words' prefix tree, from the root outwards."""
    k = len(CLASSES)
    child: list[dict[int, int]] = [{}]
    count, ends, taken = [0], [0], [{}]
    for word in words:
        at = 0
        count[0] += 1
        for c in CLASS_OF[np.frombuffer(word.encode(), np.uint8)].tolist():
            taken[at][c] = taken[at].get(c, 0) + 1
            if c not in child[at]:
                child[at][c] = len(child)
                child.append({}), count.append(0), ends.append(0), taken.append({})
            at = child[at][c]
            count[at] += 1
        ends[at] += 1
    slack = np.sqrt(0.5 * np.log(2 / alpha))

    def differ(x: int, n: int, y: int, m: int) -> bool:
        return n > 0 and m > 0 and abs(x / n - y / m) > slack * (n**-0.5 + m**-0.5)

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if differ(ends[a], count[a], ends[b], count[b]):
                return False
            for c in taken[a].keys() | taken[b].keys():
                if differ(taken[a].get(c, 0), count[a], taken[b].get(c, 0), count[b]):
                    return False
                if c in child[a] and c in child[b] and count[child[b][c]] > 5:
                    todo.append((child[a][c], child[b][c]))
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            count[a] += count[b]
            ends[a] += ends[b]
            for c, n in taken[b].items():
                taken[a][c] = taken[a].get(c, 0) + n
            for c, below in child[b].items():
                if c in child[a]:
                    todo.append((child[a][c], below))
                else:
                    child[a][c] = below

    kept, at = [0], 0
    while at < len(kept):
        for c in sorted(child[kept[at]]):
            state = child[kept[at]][c]
            if state in kept:
                continue
            match = next((a for a in kept if compatible(a, state)), None)
            if match is None:
                kept.append(state)
            else:
                child[kept[at]][c] = match
                fold(match, state)
        at += 1
    place = {s: i for i, s in enumerate(kept)}
    move = np.zeros((len(kept), k), np.int64)
    cost = np.zeros((len(kept), k + 1))
    for s, i in place.items():
        for c in range(k):
            move[i, c] = place.get(child[s].get(c, 0), 0)
            cost[i, c] = taken[s].get(c, 0) + 0.1
        cost[i, k] = ends[s] + 0.1
    return Automaton(move, np.log(cost / cost.sum(1, keepdims=True)))


@dataclass
class Format:
    """What the credentials of one kind look like, and how likely they usually are."""

    automaton: Automaton
    usual: float
    slack: float
    shortest: int

    def fits(self, words: list[str], ordinary: np.ndarray, margin: float) -> np.ndarray:
        """Which words are long enough, as likely as the kind's own strings, and by ``margin`` likelier than as ``ordinary`` words."""
        score, sizes = self.automaton.log_likelihood(words), np.array([len(w) for w in words])
        return (sizes >= self.shortest) & (score >= self.usual - self.slack / np.sqrt(sizes)) & (score - ordinary > margin)


def learn_format(words: list[str]) -> Format:
    """Learn from four fifths of ``words`` and measure on the rest how far their likelihood varies.

    A mean over more characters varies less, so deviations are scaled by the root of the length. Up to a tenth of the
    strings may be of another format without widening the range.
    """
    automaton, tried = infer([w for i, w in enumerate(words) if i % 5]), words[::5]
    score = automaton.log_likelihood(tried)
    usual = float(np.median(score))
    off = np.abs(score - usual) * np.sqrt([len(w) for w in tried])
    return Format(automaton, usual, max(1.5, 2 * float(np.quantile(off, 0.9))), min(map(len, words)))


def learn_formats(docs: DataFrame, per_kind: int = 400, least: int = 20) -> tuple[list[Format], Automaton] | None:
    """Formats of the kinds of credentials, and the automaton of ordinary long words.

    Each is learnt from at most ``per_kind`` distinct strings of up to 200 characters, those with the smallest hashes
    in all texts. A kind with fewer than ``least`` strings has no format. None if no kind has one or
    the texts hold no other long word.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[str, str]]] = {}
        for batch in byte_chunks(batches, "text"):
            seen: dict[int, set[str]] = {}
            for text in batch.column("text").to_pylist():
                spans = known_spans(text or "")
                for s in spans:
                    seen.setdefault(s[1], set()).add(s[3])
                seen.setdefault(3, set()).update(w[2] for w in other_words(text or "", spans))
            for kind, words in seen.items():
                marked = {(hashlib.md5(w.encode()).hexdigest(), w) for w in words if len(w) <= 200}
                best[kind] = sorted(marked.union(best.get(kind, [])))[:per_kind]
        rows = [(kind, mark, w) for kind, words in best.items() for mark, w in words]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.string(), pa.string()])],
                                         names=["kind", "mark", "word"])

    found = docs.select("text").mapInArrow(rows, "kind long, mark string, word string").distinct()
    words: dict[int, list[str]] = {kind: [] for kind in range(4)}
    place = F.row_number().over(Window.partitionBy("kind").orderBy("mark", "word"))
    for row in found.withColumn("place", place).where(F.col("place") <= per_kind).orderBy("kind", "place").collect():
        words[row["kind"]].append(row["word"])
    ordinary = words.pop(3)
    formats = [learn_format(w) for w in words.values() if len(w) >= least]
    return (formats, infer(ordinary)) if formats and ordinary else None


def find_secrets(docs: DataFrame, formats: tuple[list[Format], Automaton] | None, margin: float = 0.3) -> DataFrame:
    """One row per document with the number of pattern matches of each kind and all spans.

    ``spans`` lists kind:start:end by start and then kind, in code points with the end exclusive.
    base_sha256 is the hash of that list without learnt spans. A learnt span is a run of 12 or more
    credential characters, apart from all matches, that fits the format of a kind and whose mean log-likelihood
    per character there is higher by ``margin`` than as an ordinary word. Null texts count as empty.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    types = [pa.int64()] * 4 + [pa.string()] * 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_chunks(batches, "text"):
            out, words = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                spans = known_spans(text or "")
                out.append([s[:3] for s in spans])
                words += [(i, *w) for w in other_words(text or "", spans)] if formats else []
            base = [list(s) for s in out]
            if words:
                texts = [w[3] for w in words]
                ordinary = formats[1].log_likelihood(texts)
                for j in np.flatnonzero(np.any([f.fits(texts, ordinary, margin) for f in formats[0]], axis=0)):
                    out[words[j][0]].append((words[j][1], 3, words[j][2]))
            line = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
            count = lambda kind: [sum(s[1] == kind for s in spans) for spans in base]
            columns = [batch.column("doc_id"), count(0), count(1), count(2),
                       [hashlib.sha256(line(s).encode()).hexdigest() for s in base], [line(s) for s in out]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, by patterns and by formats learnt from all documents."""
    docs = read_table(spark, folder, "documents")
    return find_secrets(docs, learn_formats(docs))
