"""Read the input tables of a dataset folder and the allowlist manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, sep: str = ";", header: bool = True, **options) -> DataFrame:
    """Read delimited text by its header; every column is a nullable string.

    No schema is given: an explicit CSV schema binds by position, and feeds
    carry extra or reordered columns, so columns are read by header name and
    projected afterwards.
    """
    return spark.read.options(sep=sep, header=header, **options).csv(path)


def manifest_columns(manifest: DataFrame, column: str = "coluna") -> list[str]:
    """Allowlisted column names, in the order the manifest's rows are read.

    The manifest is configuration (one row per allowed column), so it is
    collected. Callers that need a fixed column order impose it themselves.
    """
    return [r[0] for r in manifest.select(column).collect()]


def read_manifest(spark: SparkSession, folder: str) -> list[str]:
    return manifest_columns(read_table(spark, folder, "column_manifest"))


def manifest_from_json(spark: SparkSession, path: str) -> list[str]:
    """Allowlisted names from a JSON object that maps each column to its description.

    Only the keys are used; Spark reads the object as one row whose columns
    are the keys.
    """
    return spark.read.option("multiLine", True).json(path).columns
