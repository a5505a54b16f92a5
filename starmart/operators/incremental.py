"""Batch-by-batch appends that end equal to a full build.

Each batch's rows are turned into table rows; a row is appended only when
the loaded table lacks it (all columns compared, nulls equal), tagged with
the batch that appended it. Loaded batches are recorded, so a replayed or
resumed batch appends nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.parquet import read_if_there

LOADED = "_loaded_batches"


def first_batch_rows(rows: DataFrame, columns: list[str], batch: str) -> DataFrame:
    """Distinct rows over ``columns``, each with the smallest batch producing it."""
    return rows.groupBy(*columns).agg(F.min(batch).alias(batch)).select(batch, *columns)


def anti_join_null_safe(new: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``new`` with no row of ``existing`` equal on ``columns`` (nulls equal)."""
    e = existing.select(*[F.col(c).alias(f"__e_{c}") for c in columns])
    cond = reduce(and_, [new[c].eqNullSafe(e[f"__e_{c}"]) for c in columns])
    return new.join(e, cond, "left_anti")


ROW_HASH = "row_hash"


def row_hash(columns: list[str]):
    """64-bit hash of the row's values, nulls included (null and '' differ)."""
    return F.xxhash64(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in columns])


def unseen(new: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``new`` (with ``row_hash``) that ``existing`` (with ``row_hash``) lacks.

    Only hashes of the existing table are shuffled: rows whose hash is not
    there are new outright, and the few rows whose hash is there are checked
    column by column against the existing rows with those hashes.
    """
    hashes = new.select(ROW_HASH).distinct()
    seen = existing.select(ROW_HASH).join(hashes, ROW_HASH, "left_semi").distinct()
    fresh = new.join(seen, ROW_HASH, "left_anti")
    maybe = new.join(seen, ROW_HASH, "left_semi")
    matches = existing.join(seen, ROW_HASH, "left_semi")
    return fresh.unionByName(anti_join_null_safe(maybe, matches, columns))


def append_batches(
    spark: SparkSession,
    root: str,
    feed: DataFrame,
    to_rows,
    columns: list[str],
    batch: str = "lote",
    batch_values: list | None = None,
) -> DataFrame:
    """Append the rows of the feed's not-yet-loaded batches to the table below ``root``.

    ``to_rows`` turns feed rows (with the batch column) into table rows with
    the batch column. With ``batch_values`` only those batches are loaded;
    by default every pending batch is loaded in one pass, which appends
    exactly what loading them one at a time in ascending order appends: each
    row goes in with the smallest pending batch producing it. The table is
    appended before the batches are recorded, so a run stopped in between
    is repaired by the next run's anti-join.
    """
    table, log = f"{root}/table.parquet", f"{root}/{LOADED}"
    pending = feed if batch_values is None else feed.where(F.col(batch).isin(batch_values))
    loaded = read_if_there(spark, log)
    if loaded is not None:
        pending = pending.join(loaded, batch, "left_anti")
    # One row per batch: bounded by the number of weekly loads.
    batches = [r[batch] for r in pending.select(batch).distinct().collect()]
    if batches:
        new = first_batch_rows(to_rows(pending), columns, batch).withColumn(ROW_HASH, row_hash(columns))
        existing = read_if_there(spark, table)
        if existing is not None:
            new = unseen(new, existing, columns)
        new.write.mode("append").parquet(table)
        spark.createDataFrame([(b,) for b in batches], f"{batch} int").write.mode("append").parquet(log)
    return spark.read.parquet(table).drop(ROW_HASH)


def batch_series(appended: DataFrame, batches: DataFrame, key: str, batch: str = "lote") -> DataFrame:
    """Per batch: rows and distinct ``key`` values first added, with running totals.

    The per-batch counts have one row per batch, so the running sums are a
    window over a table bounded by the number of batches.
    """
    rows = appended.groupBy(batch).agg(F.count(F.lit(1)).alias("appended_rows"))
    firsts = appended.groupBy(key).agg(F.min(batch).alias(batch)).groupBy(batch).agg(
        F.count(F.lit(1)).alias("new_patients")
    )
    per = batches.select(batch).distinct().join(rows, batch, "left").join(firsts, batch, "left").fillna(
        0, ["appended_rows", "new_patients"]
    )
    w = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        batch,
        F.col("appended_rows").cast("bigint").alias("appended_rows"),
        F.sum("appended_rows").over(w).cast("bigint").alias("cumulative_rows"),
        F.col("new_patients").cast("bigint").alias("new_patients"),
        F.sum("new_patients").over(w).cast("bigint").alias("cumulative_patients"),
    )
