"""Find insults with a subsequence string kernel, also when characters are inserted.

Texts are read as short overlapping windows. Two windows are similar when they
share subsequences of three characters, where one other character may stand between
neighbours at a discount. A support vector machine on a few hundred
landmark windows (Nyström approximation) tells insulting windows from others, and
a text is as toxic as its worst window.

Labels mark whole texts, not the insult in them. Training therefore starts from the
character runs that are most typical of toxic texts, and then alternates between
fitting the machine and choosing each text's worst window by it.

The kernel is a plain sum over subsequences, so the fitted machine collapses into one
weight per subsequence. Scoring looks these up for every position of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import byte_chunks, utf8
from starmart.sources.tables import read_table

#: Positions of the second and third character after the first, and the discount for gaps.
OFFSETS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (2, 4, 0.4)]
#: Subsequences start in so many neighbouring positions of a window.
WIDTH = 8
#: Code of the space after a text's end; it has no weight.
PAD = 31
SYMBOL = 28
CODES = np.full(256, SYMBOL, np.uint16)
CODES[97:123] = CODES[65:91] = np.arange(26)
CODES[[9, 10, 11, 12, 13, 32]] = 26
CODES[48:58] = 27
CODES[128:192] = 29
CODES[192:] = 30


@dataclass
class ToxicityModel:
    """Weight of each subsequence, and the slope and offset that turn a window's sum into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def padded(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character codes with a gap after each text, and where texts start in them.

    A single symbol between two letters is left out, as in ``i.d.l.e``.
    """
    gap = WIDTH + 5
    codes = CODES[raw]
    letter, use = codes < 26, np.ones(len(raw), bool)
    use[1:-1] = ~((codes[1:-1] == SYMBOL) & letter[:-2] & letter[2:])
    raw, at = raw[use], np.r_[0, np.cumsum(use)][at]
    start = at + gap * np.arange(len(at))
    codes = np.full(start[-1] + gap, PAD, np.uint16)
    codes[np.arange(len(raw)) + np.repeat(gap * np.arange(len(at) - 1), np.diff(at))] = CODES[raw]
    return codes, start


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each kind of gap: the subsequence that starts at each position, and its discount."""
    n = len(codes) - 5
    for b, c, discount in OFFSETS:
        yield (codes[:n] << 10) | (codes[b: n + b] << 5) | codes[c: n + c], discount


def worst_windows(codes: np.ndarray, start: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest window sum, and where that window starts."""
    sums = np.zeros(len(codes) - 4)
    for key, discount in subsequences(codes):
        sums[1:] += weights[key] * discount
    total = np.cumsum(sums)
    windows = total[WIDTH:] - total[:-WIDTH]
    best = np.maximum.reduceat(windows, start[:-1])
    return best, windows


def _landmark_counts(codes: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Discounted subsequence counts of the windows that start at ``where``."""
    out = np.zeros((len(where), 1 << 15), np.float32)
    for key, discount in subsequences(codes):
        for j in range(WIDTH):
            np.add.at(out, (np.arange(len(where)), key[where + j]), discount)
    cube = out.reshape(-1, 32, 32, 32)
    cube[:, PAD] = cube[:, :, PAD] = cube[:, :, :, PAD] = 0
    return out


def _kernel(codes: np.ndarray, where: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Kernel between the windows that start at ``where`` and the landmarks."""
    by_key = np.ascontiguousarray(marks.T)
    out = np.zeros((len(where), len(marks)), np.float32)
    for key, discount in subsequences(codes):
        for j in range(WIDTH):
            out += by_key[key[where + j]] * np.float32(discount)
    return out


def _five_runs(codes: np.ndarray) -> np.ndarray:
    """The five characters that start at each position, as one number below 2^25."""
    n = len(codes) - 5
    runs = np.zeros(n, np.int32)
    for j in range(5):
        runs <<= 5
        runs |= codes[j: n + j]
    return runs


def _first_choice(codes: np.ndarray, start: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Windows of the toxic texts around the run of five characters most typical of such texts."""
    counts = np.zeros((2, 1 << 25), np.int16)
    for i, label in enumerate(toxic):
        counts[int(label), np.unique(_five_runs(codes[start[i]: start[i + 1]]))] += 1
    chosen = []
    for i in np.flatnonzero(toxic):
        runs = _five_runs(codes[start[i]: start[i + 1]])
        good, other = counts[1, runs].astype(np.float64), counts[0, runs]
        typical = np.log((good + 0.1) / (other + 1.0)) * (good >= 3)
        j = int(np.argmax(typical))
        if typical[j] > 1:
            chosen.append(max(start[i], start[i] + j - 1))
    return np.array(chosen, np.int64)


def _worst_places(codes: np.ndarray, start: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest window sum, and the position of that window."""
    best, top = np.zeros(len(start) - 1), np.zeros(len(start) - 1, np.int64)
    for i in range(len(best)):
        _, windows = worst_windows(codes[start[i]: start[i + 1] + WIDTH + 5], np.array([0, 1]), weights)
        j = int(np.argmax(windows[: start[i + 1] - start[i]]))
        best[i], top[i] = windows[j], start[i] + j
    return best, top


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve((a * c[:, None]).T @ a + np.eye(len(w)), (a * c[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(texts: pa.Array, toxic: np.ndarray, landmarks: int = 300, rounds: int = 5, seed: int = 1) -> ToxicityModel:
    """Train on labelled texts. Without both labels among them, every text gets the share of toxic ones."""
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    plain = ToxicityModel(np.zeros(1 << 15, np.float32), 0.0, float(np.log((share + 0.01) / (1.01 - share))))
    codes, start = padded(*utf8(texts))
    toxic = toxic.astype(bool)
    bad = _first_choice(codes, start, toxic) if toxic.any() and not toxic.all() else np.zeros(0, np.int64)
    if not len(bad):
        return plain
    rng = np.random.default_rng(seed)
    clean = np.flatnonzero(~toxic & (np.diff(start) > WIDTH + 5))
    if not len(clean):
        return plain
    good = rng.integers(start[clean], start[clean + 1] - WIDTH - 5)
    for step in range(rounds):
        base = np.r_[rng.permutation(bad)[: landmarks // 2], rng.permutation(good)[: landmarks // 2]]
        marks = _landmark_counts(codes, base)
        values, vectors = np.linalg.eigh(marks @ marks.T)
        use = values > values[-1] * 1e-6
        project = vectors[:, use] / np.sqrt(values[use])
        x = np.concatenate([_kernel(codes, bad, marks), _kernel(codes, good, marks)]) @ project
        y = np.r_[np.ones(len(bad)), -np.ones(len(good))]
        w = _machine(x, y, np.where(y > 0, len(y) / len(bad), len(y) / len(good)) * 0.5)
        weights = ((project @ w[:-1]) @ marks).astype(np.float32)
        best, top = _worst_places(codes, start, weights)
        if step < rounds - 1:
            bad = top[toxic & (best + w[-1] > -0.5)]
            good = np.unique(np.r_[good, top[clean]])
            if not len(bad):
                return plain
    slope, offset = _logistic(best, toxic)
    return ToxicityModel(weights, slope, offset)


def _logistic(s: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a probability curve over the scores, with smoothed targets."""
    target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, w = np.c_[s, np.ones(len(s))], np.array([1.0, -float(np.median(s))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p))
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, training: Column | None = None,
          toxic_texts: int = 1500, clean_texts: int = 2500, longest: int = 20_000) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored), and ``training``
    says which of its rows may be used. The sample holds at most ``toxic_texts`` and
    ``clean_texts`` documents with the smallest id hashes, none over ``longest`` characters.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)")
    usable = usable.where(training) if training is not None else usable
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = (usable.where("toxic = 1").orderBy(order).limit(toxic_texts)
              .union(usable.where("toxic = 0").orderBy(order).limit(clean_texts)))
    texts = (docs.select("doc_id", "text").where(F.length("text").between(1, longest))
             .join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    rows = texts.orderBy(F.xxhash64("doc_id")).select("text", "toxic").toArrow()
    return fit(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy())


def _scores(model: ToxicityModel, batch: pa.RecordBatch) -> np.ndarray:
    codes, start = padded(*utf8(batch.column("text")))
    return model.probability(worst_windows(codes, start, model.weights)[0])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null and empty texts get the score of a text without insults."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_chunks(batches, "text", 1_000_000):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``threshold``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_chunks(batches, "text", 1_000_000):
            yield batch.filter(pa.array(_scores(model, batch) < threshold))

    return docs.mapInArrow(rows, docs.schema)


def score_held_out(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a model that never saw the labels of a third of them.

    held_out marks that third: documents whose id, as text, has a CRC-32 that leaves 1 when divided by 3.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = toxicity_scores(docs, learn(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
