"""Generated patient ids for rows without a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.ids import fill_random_id, fill_stable_id
from starmart.immunization import RECORD_ID
from starmart.plans import inputs
from starmart.session import run_path
from starmart.sources.parquet import stage


def with_random_ids(staged: DataFrame, column: str = "paciente_id") -> DataFrame:
    return staged.withColumn(column, fill_random_id(column))


def patient_id_fill_random(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with fresh random ids, stored once so every table built from
    it sees the same ids (random values are drawn again on recomputation)."""
    filled = with_random_ids(inputs.staged(spark, folder))
    return stage(filled, f"{run_path(spark, 'patient_ids')}/staging.parquet")


def patient_id_fill_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Ids derived from the record id: every run gives the same values."""
    feed = inputs.feed(spark, folder)
    return feed.select(RECORD_ID, fill_stable_id("paciente_id", RECORD_ID).alias("paciente_id"))


