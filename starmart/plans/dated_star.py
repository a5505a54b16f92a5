"""The star with dated dimensions: each dose meets the one description of its ids that held on its day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.convert import to_date
from starmart.immunization import PATIENT_ID, RECEIVED_AT, RECORD_ID, STAR
from starmart.operators.as_of import as_of_join
from starmart.operators.clean import staging
from starmart.operators.star import build_table
from starmart.plans import inputs
from starmart.plans.activity import DOSE_DATE
from starmart.plans.current_jobs import current
from starmart.session import new_run_id, progress_root
from starmart.sources.parquet import make_current, stage, write_parquet
from starmart.spec import TableSpec

#: Ids that stand for a missing one.
MISSING = {"patient": ["", "null"], "category": ["0"]}


def description_periods(records: DataFrame, table: TableSpec) -> DataFrame:
    """(id, the table's other columns, valid_from, valid_to): each id's description over time; the last period is open.

    Each column keeps its latest value that is not null, by dose date, receipt and record id; before
    the first it has the staging fill. ``records`` has ``dose_date``.
    """
    source = dict(table.columns)
    about = [name for name in source if name != "id"]
    rows = records.where(F.col(source["id"]).isNotNull() & ~F.col(source["id"]).isin(MISSING.get(table.name, [])))
    order = F.struct(RECEIVED_AT, RECORD_ID)
    latest = lambda c: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))
    if table.required:
        # A person has few doses: dealt by person once, they need no shuffle for the steps below.
        rows = rows.select(*dict.fromkeys(source.values()), "dose_date", RECEIVED_AT, RECORD_ID).repartition(source["id"])
    # At most one row per id and day from here on, so an id that many doses share is not hot.
    days = rows.groupBy(F.col(source["id"]).alias("id"), "dose_date").agg(*[latest(source[c]).alias(c) for c in about])
    in_order = Window.partitionBy("id").orderBy("dose_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.select("id", "dose_date", F.struct(*[
        F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.lit(STAR.fills.get(source[c]))).alias(c) for c in about]).alias("about"))
    starts = filled.withColumn("before", F.lag("about").over(in_order)).where("before is null or not (before <=> about)")
    return starts.select("id", "about.*", F.col("dose_date").alias("valid_from"), F.lead("dose_date").over(in_order).alias("valid_to"))


def publish_dated(records: DataFrame, allowed: list[str], root: str) -> DataFrame:
    """Publish the five dimensions by period below ``root`` and return the fact with the descriptions of each row's day.

    Every fact row with a usable date appears once. Records whose dose date does not convert go to ``set_aside``.
    """
    spark, run = records.sparkSession, f"{root}/runs/{new_run_id()}"
    held = stage(records.select(*dict.fromkeys([*allowed, RECORD_ID, RECEIVED_AT])).withColumn("dose_date", to_date(DOSE_DATE)), f"{run}/records")
    write_parquet(held.where("dose_date is null").drop("dose_date"), f"{run}/set_aside")
    dated = held.where("dose_date is not null")
    fact = build_table(staging(dated.where(F.col(PATIENT_ID).isNotNull()), allowed, STAR.fills), STAR.fact)
    # Stored once, since each dimension asks it for the days of its ids.
    columns, fact = fact.columns, stage(fact, f"{run}/fact").withColumn("day", to_date("jab_date"))
    periods = {key.dimension: stage(description_periods(dated, STAR.table(key.dimension)), f"{run}/{key.dimension}.parquet") for key in STAR.foreign_keys}
    make_current(spark, root, run, list(periods))

    def described(rows: DataFrame, key) -> DataFrame:
        # Periods follow on one another, so the one that holds on a day is the last that began.
        known = periods[key.dimension].withColumnsRenamed({"id": key.fact_column, "valid_from": "day"}).drop("valid_to")
        return as_of_join(rows, known, key.fact_column, "day").withColumnRenamed("known", f"of_{key.dimension}")

    joined = reduce(described, STAR.foreign_keys, fact)
    return joined.select(*columns, *[F.col(f"of_{k.dimension}.{c}").alias(f"{k.dimension}_{c}")
                                     for k in STAR.foreign_keys for c, _ in STAR.table(k.dimension).columns if c != "id"])


def dated_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every dose once, with the descriptions known on its day."""
    return publish_dated(current(spark, folder), inputs.allowlist(spark, folder), progress_root(spark, "dated_star", folder))
