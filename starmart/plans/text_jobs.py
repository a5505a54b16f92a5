"""Jobs over landed text files: parsing, bad lines, header drift and the
full load from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import inputs
from starmart.plans.star_jobs import full_refresh
from starmart.session import progress_root, run_path
from starmart.sources.csv_text import bad_lines, drift, parse
from starmart.sources.parquet import stage
from starmart.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def csv_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text read by each file's own header into the allowlisted columns."""
    return parse(_lines(spark, folder), inputs.allowlist(spark, folder))


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines whose field count differs from the header's, written to a quarantine table."""
    return stage(bad_lines(_lines(spark, folder)), f"{run_path(spark, 'text_quarantine')}/bad_lines.parquet")


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return drift(_lines(spark, folder), inputs.allowlist(spark, folder))


def full_refresh_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The gated full load with the parsed text files in place of the feed table."""
    allowed = inputs.allowlist(spark, folder)
    parsed = parse(_lines(spark, folder), allowed).drop("arquivo", "linha")
    return full_refresh(spark, parsed, allowed, progress_root(spark, "star_from_text", folder)).report
