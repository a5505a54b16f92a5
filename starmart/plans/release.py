"""A patient table for public use, in which nobody stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_date
from starmart.functions.text import canonical
from starmart.plans.history import patient_history
from starmart.session import run_path
from starmart.sources.parquet import stage, write_parquet

UNKNOWN = "N/A"
#: The column that each round after the first makes coarser, and its new value.
COARSER = [
    ("birth", f"if(birth = '{UNKNOWN}', birth, left(birth, 4))"),
    ("city", "cast(null as string)"),
    ("birth", f"if(birth = '{UNKNOWN}', birth, left(birth, 3) || '0s')"),
]


def coarsened_groups(periods: DataFrame, root: str, smallest: int = 5) -> DataFrame:
    """Groups of at least ``smallest`` patients with equal values: (birth, gender, state, city, patients).

    Each patient counts with the last description in ``periods``. Groups that are large enough are released with
    their exact values; the others go on with the birth year only, then without the city, then with the decade.
    The groups are stored in ``root``/released, and the number of patients still too few at the end
    in ``root``/withheld. Patients are counted once; later rounds only add up groups.
    """
    born = F.coalesce(F.date_format(to_date("birthdate"), "yyyy-MM-dd"), F.lit(UNKNOWN))
    left = periods.where("valid_to is null").select(
        born.alias("birth"), *[F.upper(canonical(c)).alias(c) for c in ("gender", "state", "city")], F.lit(1).cast("long").alias("patients"))
    released = []
    for i, change in enumerate([None, *COARSER]):
        if change:
            left = left.withColumn(change[0], F.expr(change[1]))
        groups = left.groupBy("birth", "gender", "state", "city").agg(F.sum("patients").alias("patients"))
        groups = stage(groups, f"{root}/rounds/{i}")
        released.append(groups.where(F.col("patients") >= smallest))
        left = groups.where(F.col("patients") < smallest)
    write_parquet(left.agg(F.coalesce(F.sum("patients"), F.lit(0)).alias("patients")), f"{root}/withheld")
    return stage(reduce(DataFrame.unionByName, released), f"{root}/released")


def public_patient_release(spark: SparkSession, folder: str) -> DataFrame:
    """The patients of the feed's current records, released in groups."""
    return coarsened_groups(patient_history(spark, folder), run_path(spark, "patient_release"))
