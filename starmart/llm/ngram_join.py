"""Find documents whose sets of word n-grams overlap strongly, without missing a link.

The join is a sparse matrix product: rows are documents, columns are hashed
n-grams, and the product of the matrix with its transpose counts the n-grams
that two documents share. Only pairs that can still reach the wanted Jaccard
similarity are multiplied out:

1. Documents with the same set form one class, which is one row of the matrix.
2. A partner may lack at most ``allowed(n)`` of a document's n n-grams. A class
   with more than that many columns of its own has no partner. Columns below a
   fixed hash value are enough to see this for most classes.
3. For the rest, the ``allowed(n) + 1`` rarest columns must meet every partner.
   Each such column is a block; rows are first compared with a few pivots of
   their block.
4. Blocks that the pivots left in several components are multiplied in tiles, which
   count the overlaps of their rows and keep pairs whose count reaches the bound.
   A family of texts that are all slightly too different to be linked costs the square
   of its size here, in counting only: no row is made for a pair below the bound.

Columns are 64-bit hashes; different n-grams of one document pair get the same
hash with a chance of about one in 10^13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import STEP, WordHasher, byte_chunks, mix, shingles, utf8
from starmart.operators.components import connected
from starmart.session import run_path
from starmart.sources.parquet import stage
from starmart.sources.tables import read_table

#: A quarter of all hash values; n-grams below it are compared first.
LOW = np.uint64(1 << 62)
#: Up to so many class ids (8 bytes each) are sent to every executor to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Members of a block with which all others are compared first.
PIVOTS = 8
#: Cells (8 bytes each) on each side of a tile of the matrix product; one longer text may exceed it.
TILE = 100_000


def row_key() -> Column:
    """Tells rows apart; only repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64))


def incidence(docs: DataFrame, words: int, low_only: bool) -> DataFrame:
    """(doc_id, key, node, n, columns): each document's row key, class, set size and hashed n-grams."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in byte_chunks(batches, "text", 500_000):
            sets = list(shingles(*hasher(*utf8(batch.column("text"))), words))
            sizes = np.array([len(s) for s in sets])
            sums = np.array([[np.sum(s, dtype=np.uint64), np.bitwise_xor.reduce(s)] for s in sets], np.uint64)
            node = mix(mix(sums[:, 0]) + sums[:, 1] + sizes.astype(np.uint64) * np.uint64(STEP)).view(np.int64)
            if low_only:
                sets = [s[: np.searchsorted(s, LOW)] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(node, mask=sizes == 0), pa.array(sizes), _lists(sets)],
                names=["doc_id", "key", "node", "n", "columns"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", row_key().alias("key"))
    return texts.mapInArrow(rows, "doc_id long, key long, node long, n long, columns array<long>")


def allowed(n: str, percent: int) -> Column:
    """How many of ``n`` n-grams a partner may lack: its overlap is at least ``percent`` % of them."""
    return F.expr(f"{n} - cast(ceil({percent} * {n} / 100BD) as long)")


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose Jaccard similarity is ``percent`` % or more."""
    a = sets.select(F.col("node").alias("a"), F.col("columns").alias("left"))
    b = sets.select(F.col("node").alias("b"), F.col("columns").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("both"))
            .where(f"100 * shared >= {percent} * (both - shared)").select("a", "b"))


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """(column, node, n, c): the rarest columns of each class, by which every partner is met.

    Columns are in one order for all classes, by frequency. c counts a class's columns from this one on that
    others have too: the most that it can share with a partner whom it first meets here.
    """
    cells = sets.select("node", "n", F.explode("columns").alias("column"))
    common = cells.groupBy("column").count().where("count > 1")
    rows = (cells.join(common, "column").groupBy("node", "n")
            .agg(F.sort_array(F.collect_list(F.struct("count", "column"))).alias("shared")))
    own = F.col("n") - F.size("shared")
    rows = rows.withColumn("take", (allowed("n", percent) + 1 - own).cast("int")).where("take > 0")
    return rows.select("node", "n", F.size("shared").alias("all"), F.posexplode(F.slice("shared", F.lit(1), F.col("take"))).alias("pos", "cell")).select(
        F.col("cell.column").alias("column"), "node", "n", (F.col("all") - F.col("pos")).alias("c"))


def _tile(percent: int):
    """Multiply one tile of the matrix: its left rows with its right rows, which may be the same."""

    def multiply(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        node, root, left, right = (tile[c].to_numpy().copy() for c in ("node", "root", "left", "right"))
        lists = tile["columns"].combine_chunks()
        cells, n = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(np.r_[0, n])
        owner = np.repeat(np.arange(len(n)), n)
        theirs = right[owner]
        order = np.argsort(cells[theirs], kind="stable")
        columns, owners = cells[theirs][order], owner[theirs][order]
        found: list[np.ndarray] = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(left):
            mine = cells[ends[i]: ends[i + 1]]
            first = np.searchsorted(columns, mine)
            many = np.searchsorted(columns, mine, "right") - first
            at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            shared = np.bincount(owners[at], minlength=len(n))
            near = np.flatnonzero((100 * shared >= percent * (n[i] + n - shared)) & (root != root[i]))
            # One link to each component is enough to join it; from then on it counts as the same one.
            others, first = np.unique(root[near], return_index=True)
            near = near[first]
            root[np.isin(root, others)] = root[i]
            found.append(np.stack([np.full(len(near), node[i]), node[near]], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return multiply


def _products(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes that meet in a block of ``placed`` and have different roots.

    Blocks with the same first member are multiplied together, as they mostly hold the same classes. Rows outside the
    first member's component are multiplied with all rows. The work is cut into tiles of about ``TILE`` cells a side.
    """
    mixed = placed.groupBy("column").agg(
        F.min_by(F.struct(F.col("node").alias("family"), F.col("root").alias("main")), F.xxhash64("node")).alias("first"),
        F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("column", "first.*")
    members = placed.join(mixed, "column").select("family", "main", "node", "root", "n").distinct()
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / TILE).alias("parts"))
    tiles = (members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("stray", F.expr("root != main"))
             .withColumn("tile", F.explode(F.expr("""array_distinct(concat(
                 transform(sequence(0L, parts - 1), i -> struct(i as x, part as y)),
                 if(stray, transform(sequence(0L, parts - 1), i -> struct(part as x, i as y)), array())))"""))))
    rows = tiles.join(sets.select("node", "columns"), "node").select(
        "family", "tile", "node", "root", F.expr("stray and part = tile.x").alias("left"), F.expr("part = tile.y").alias("right"), "columns")
    return rows.groupBy("family", "tile").applyInArrow(_tile(percent), "a long, b long")


def links(docs: DataFrame, table: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links between classes of ``table`` that join every pair of similar classes.

    Rows of one block that are already in one component are not compared again.
    """
    spark = docs.sparkSession
    keep = lambda df, name: stage(df, run_path(spark, f"ngram_join_{name}"))
    cells = table.where("node is not null").select("node", F.explode("columns").alias("column"))
    alone = (cells.groupBy("column").agg(F.min("node").alias("node"), F.max("node").alias("other"))
             .where("node = other").groupBy("node").agg(F.count("*").alias("alone")))
    classes = table.where("node is not null").groupBy("node", "n").agg(F.min("doc_id").alias("doc_id"))
    open_rows = keep(classes.join(alone, "node", "left")
                     .where(F.coalesce("alone", F.lit(0)) <= allowed("n", percent)).select("node", "doc_id"), "open")
    ids = open_rows.select(F.col("doc_id").alias("id")).distinct()
    ids = F.broadcast(ids) if open_rows.count() <= BROADCAST_IDS else ids
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = incidence(texts, words, low_only=False).join(open_rows.select("node"), "node", "left_semi")
    sets = keep(sets.dropDuplicates(["node"]).select("node", "n", "columns"), "sets")
    blocks = keep(_blocks(sets, percent), "blocks")

    # Where two classes first meet, no more than the smaller count of remaining columns can overlap.
    near = f"100 * least(c, d) >= {percent} * (n + m - least(c, d))"
    pivots = blocks.groupBy("column").agg(F.array_distinct(F.array(*[
        F.min_by(F.struct(F.col("node").alias("a"), F.col("n").alias("m"), F.col("c").alias("d")), F.xxhash64("node", F.lit(k))) for k in range(PIVOTS)
    ])).alias("pivots"))
    first = (blocks.join(pivots, "column").select("node", "n", "c", F.explode("pivots").alias("p"))
             .select(F.col("p.a").alias("a"), F.col("node").alias("b"), "n", "c", F.col("p.m").alias("m"), F.col("p.d").alias("d"))
             .where(f"a != b and {near}").select("a", "b").distinct())
    linked = keep(_overlaps(first, sets, percent), "links")

    placed = keep(blocks.join(connected(linked), "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    return keep(linked.union(_products(placed, sets, percent)), "all_links")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, key, n, node, root): root is the same for all documents of a group."""
    table = stage(incidence(docs, words, low_only=True), run_path(docs.sparkSession, "ngram_join_rows"))
    roots = connected(links(docs, table, words, percent))
    return (table.select("doc_id", "key", "n", "node").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are separated by ASCII white space and compared with A-Z as a-z. A text
    with fewer than ``words`` words has them as its one n-gram. Returns one row per row
    of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached by links. Null, empty and blank texts have no n-grams and are linked
    with nothing. Repeated ids are separate documents; a group in which every id is
    null has a null component_id.
    """
    rows = _grouped(docs, words, percent)
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` that remain when each group of similar documents keeps its smallest doc_id.

    All columns are returned as they are. Every document without words stays. Of rows
    that share a group's smallest id, the one with the smallest row key stays; a null
    id comes last.
    """
    rows = _grouped(docs, words, percent).where("root is not null")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = rows.groupBy("root").agg(first.alias("first")).select(F.col("first.key").alias("key"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(~wordless).select(row_key().alias("key"), F.struct("*").alias("row"))
    return (keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
            .unionByName(docs.where(wordless)))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return ngram_components(read_table(spark, folder, "documents"), words=4, percent=85)
