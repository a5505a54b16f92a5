"""Nearest neighbours through learnt partitions.

A sample's neighbour graph is cut into parts of equal size with few neighbours apart. A
small neural network learns to tell from a vector in which parts its neighbours lie. All vectors are
stored in their likeliest part; a query looks through its likeliest parts and compares the
vectors there exactly. How many parts that takes is measured on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import run_path
from starmart.sources.parquet import stage
from starmart.sources.tables import read_table

#: Vectors of one part that are compared at a time, and queries.
BLOCK, QUERIES = 20_000, 5_000


@dataclass
class Router:
    """Two-layer network that scores the parts for a vector, and how many of the best to search."""

    layers: list[np.ndarray]
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(x @ a + b, 0) @ c + d


def balanced_parts(near: np.ndarray, start: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Deal the nodes of a neighbour graph to ``parts`` groups of equal size, most neighbours together."""
    n = len(near)
    part = np.empty(n, np.int64)
    part[np.argsort(start, kind="stable")] = np.arange(n) * parts // n
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        votes[np.arange(n), part] += 0.5
        room = np.full(parts, -(-n // parts))
        new = np.full(n, -1)
        order = np.argsort(-votes.max(1), kind="stable")
        ranked = np.argsort(-votes, axis=1, kind="stable")
        for i in order:
            for p in ranked[i]:
                if room[p]:
                    new[i], room[p] = p, room[p] - 1
                    break
        if (new == part).all():
            break
        part = new
    return part


def _nearest(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    distance = (y * y).sum(1) - 2 * x @ y.T
    return np.argpartition(distance, min(k, len(y) - 1), axis=1)[:, :k]


def fit_router(x: np.ndarray, parts: int = 16, k: int = 10, recall: float = 0.97, seed: int = 1) -> Router:
    """Learn the parts from a sample, and search as many as give ``recall`` of its held-out neighbours."""
    rng = np.random.default_rng(seed)
    parts = max(1, min(parts, len(x) // 50))
    if parts == 1:
        return Router([np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    test, train = x[: len(x) // 8], x[len(x) // 8:]
    near = _nearest(train, train, k + 1)
    part = balanced_parts(near, train @ np.linalg.svd(train - train.mean(0), full_matrices=False)[2][0], parts)
    target = np.zeros((len(train), parts))
    np.add.at(target, (np.repeat(np.arange(len(train)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    width = 64
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], width)), np.zeros(width), rng.normal(0, 0.1, (width, parts)), np.zeros(parts)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, 801):
        rows = rng.integers(0, len(train), 512)
        hidden = np.maximum(train[rows] @ layers[0] + layers[1], 0)
        out = hidden @ layers[2] + layers[3]
        p = np.exp(out - out.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
        back = (error @ layers[2].T) * (hidden > 0)
        for i, g in enumerate([train[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            layers[i] = layers[i] - 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    router = Router(layers, parts)
    home = router.scores(train).argmax(1)
    order = np.argsort(-router.scores(test), axis=1)
    rank = np.argsort(order, axis=1)
    needed = rank[np.arange(len(test))[:, None], home[_nearest(test, train, k)]]
    router.probes = next((m for m in range(1, parts) if (needed < m).mean() >= recall), parts)
    return router


def usable(vector: str) -> Column:
    """Whether the vector has only finite components and is not zero."""
    return F.expr(f"{vector} is not null and size({vector}) > 0 and exists({vector}, x -> x != 0) and forall({vector}, "
                  "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _routed(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """``vectors`` (id, v) with the ``probes`` likeliest parts of each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("v").to_pylist(), np.float64)
            best = np.argsort(-router.scores(x), axis=1, kind="stable")[:, :probes] if len(x) else np.zeros((0, 1), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(best.tolist(), pa.list_(pa.int64()))],
                                             names=["id", "v", "parts"])

    return vectors.mapInArrow(rows, "id long, v array<double>, parts array<long>")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, sample: int = 4096) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` (vec_id, embedding) where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision; ties go to the smaller
    vec_id. Left out are rows without an id, null and zero vectors, those with null or non-finite components, and those
    of another length than most. Rows with equal id and vector count once, and rows that
    share a query's id are not its neighbours. The network is fitted on at most ``sample`` distinct vectors.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"), queries.alias("asks"))
    size = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("v") == size["n"]).dropDuplicates(["id", "v"])
    order = F.xxhash64("v")
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    members = good.select("id", "v").withColumn("n", first).where(F.col("n") <= k + 1).select("id", "v", "n")
    members = stage(members, run_path(spark, "neighbour_members"))
    fitted = members.where("n = 1").orderBy(order, "id").limit(sample).select("v").toArrow()
    router = fit_router(np.array(fitted.column("v").to_pylist(), np.float64))
    stored = stage(_routed(members.select("id", "v"), router, 1).withColumn("part", F.col("parts")[0]), run_path(spark, "neighbour_index"))
    asked = stage(_routed(good.where("asks").select("id", "v"), router, router.probes).withColumn("part", F.explode("parts")),
                  run_path(spark, "neighbour_queries"))
    # Parts and their counts are as many as the network's outputs.
    blocks = F.broadcast(stored.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    shares = F.broadcast(asked.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).alias("shares")))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = (asked.join(blocks, "part").join(shares, "part").withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
            .withColumn("block", every("blocks")).select("part", "block", "share", "id", "v"))
    right = (stored.join(blocks, "part").join(shares, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("share", every("shares")).select("part", "block", "share", "id", "v"))

    def compare(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(stored):
            ids, y = stored["id"].to_numpy(), np.stack(stored["v"].to_numpy()).astype(np.float64)
            squares = (y * y).sum(1)
            for start in range(0, len(queries), 200):
                part = queries.iloc[start: start + 200]
                x = np.stack(part["v"].to_numpy()).astype(np.float64)
                near = squares - 2 * x @ y.T
                limit = np.partition(near, min(k, len(y) - 1), axis=1)[:, min(k, len(y) - 1)]
                for i, (q, bound) in enumerate(zip(part["id"], limit)):
                    found = np.flatnonzero((near[i] <= bound + 1e-9 * (1 + abs(bound))) & (ids != q))
                    score = np.sqrt(((y[found] - x[i]) ** 2).sum(1))
                    best = np.lexsort((ids[found], score))[:k]
                    out.append(pd.DataFrame({"query_id": q, "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["part", "block", "share"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank)
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for each one whose id is divisible by 100."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
