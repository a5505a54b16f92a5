"""Keep all six star tables current from weekly batches.

Each load writes the new rows of its batches into a folder of its own, and one log
entry then adds all of them. A load that stops before that is invisible and runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.immunization import BATCH, STAR
from starmart.operators.clean import filter_not_null, staging
from starmart.operators.incremental import ROW_HASH, first_batch_rows, row_hash, unseen
from starmart.plans import inputs
from starmart.plans.quality_jobs import fatal_columns, fatal_null
from starmart.session import new_run_id, progress_root
from starmart.sources.parquet import LOG, make_current, read_if_there, stage, write_parquet


def loads(spark: SparkSession, root: str) -> list[str]:
    """Folders of the finished loads below ``root``: one for each run that had new batches."""
    log = read_if_there(spark, f"{root}/{LOG}")
    return [] if log is None else [r["folder"] for r in log.select("folder").collect()]


def load_batches(spark: SparkSession, root: str, feed: DataFrame, allowed: list[str]) -> None:
    """Append what the feed's new batches add to the six tables below ``root``.

    Rows with a null that would stop a load are set aside first. A row that several new
    batches hold goes in with the first of them, as if they were loaded one by one.
    """
    done = loads(spark, root)
    if done:
        feed = feed.join(spark.read.parquet(*[f"{f}/batches" for f in done]), BATCH, "left_anti")
    run = f"{root}/runs/{new_run_id()}"
    batches = stage(feed.groupBy(BATCH).agg(F.count_if(fatal_null()).alias("quarantined_rows")), f"{run}/batches")
    if batches.isEmpty():
        return
    write_parquet(feed.where(fatal_null()).withColumn("null_columns", fatal_columns(allowed)), f"{run}/quarantine")
    staged = stage(staging(feed.where(~fatal_null()), [*allowed, BATCH], STAR.fills), f"{run}/staging")
    for spec in STAR.tables:
        rows = filter_not_null(staged, spec.required) if spec.required else staged
        rows = rows.select(BATCH, *[F.col(s).alias(t) for t, s in spec.columns])
        new = first_batch_rows(rows, spec.targets, BATCH).withColumn(ROW_HASH, row_hash(spec.targets))
        if done:
            new = unseen(new, spark.read.parquet(*[f"{f}/{spec.name}" for f in done]), spec.targets)
        write_parquet(new, f"{run}/{spec.name}")
    make_current(spark, root, run, [t.name for t in STAR.tables])


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows set aside, and rows appended to each table."""
    done = loads(spark, root)
    names = [t.name for t in STAR.tables]
    if not done:
        return spark.createDataFrame([], f"{BATCH} int, quarantined_rows long, " + ", ".join(f"{n} long" for n in names))
    read = lambda name: spark.read.parquet(*[f"{f}/{name}" for f in done])
    added = reduce(DataFrame.unionByName, [read(n).groupBy(BATCH).count().withColumn("name", F.lit(n)) for n in names])
    added = added.groupBy(BATCH).agg(*[F.sum(F.when(F.col("name") == n, F.col("count"))).alias(n) for n in names])
    return read("batches").join(added, BATCH, "left").fillna(0, names)


def weekly_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed's batches that are not in the star yet; the report covers all batches."""
    root = progress_root(spark, "weekly_star", folder)
    load_batches(spark, root, inputs.feed(spark, folder), inputs.allowlist(spark, folder))
    return load_report(spark, root)
