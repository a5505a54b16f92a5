"""Parquet sinks: plain overwrite, staged copies and all-or-nothing publishing.

A published star is a set of tables that readers must see together. Each
publication writes its tables into a folder of its own and then appends one
row to a small publication log; readers resolve the latest logged folder.
A run that stops before its log row is written is invisible, and running it
again publishes one consistent set. Spark commits each append as one job, so
a log row is either there or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_publications"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write Parquet; by default into a new path only, so nothing existing is replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` once at a new ``path`` and continue from the stored copy.

    The copy cuts the lineage: later steps read Parquet instead of
    re-parsing the raw input.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, root: str, run_folder: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None) -> str:
    """Write ``tables`` below ``run_folder`` and make them the current set.

    ``partition_by`` names partition columns per table.
    """
    partition_by = partition_by or {}
    for name, df in tables.items():
        write_parquet(df, f"{run_folder}/{name}.parquet", partition_by=partition_by.get(name))
    return make_current(spark, root, run_folder, list(tables))


def make_current(spark: SparkSession, root: str, run_folder: str, tables: list[str]) -> str:
    """Log tables that are already written below ``run_folder`` as the current set."""
    entry = spark.createDataFrame(
        [(run_folder, dt.datetime.now(dt.timezone.utc), sorted(tables))],
        "folder string, published_at timestamp, tables array<string>",
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")
    return run_folder


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path. Every other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest publication below ``root``, or None."""
    log = read_if_there(spark, f"{root}/{LOG}")
    if log is None:
        return None
    row = log.orderBy(F.col("published_at").desc(), F.col("folder").desc()).select("folder").first()
    return row["folder"] if row else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    folder = current_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing published below {root}")
    return spark.read.parquet(f"{folder}/{table}.parquet")


def upsert(spark: SparkSession, root: str, incoming: DataFrame, reduce_rows) -> DataFrame:
    """Merge ``incoming`` into the current-state table below ``root``.

    ``reduce_rows`` turns the union of the current state and the incoming
    rows into the new state (one row per key). The new state is written as
    a new version and made current with one log entry, so readers never see
    a half-written state.
    """
    import uuid

    folder = current_folder(spark, root)
    rows = incoming if folder is None else spark.read.parquet(f"{folder}/state.parquet").unionByName(incoming)
    version = f"{root}/versions/{uuid.uuid4().hex}"
    publish(spark, root, version, {"state": reduce_rows(rows)})
    return spark.read.parquet(f"{version}/state.parquet")
