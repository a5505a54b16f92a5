"""Figures for steering a campaign: coverage, waiting for second doses, and doses not yet reported.

Records whose dose date cannot be right are written to a side table, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.convert import to_int, utc_date
from starmart.functions.text import canonical, upper_trim
from starmart.immunization import FIRST_DOSE, RECEIVED_AT, RECORD_ID, SECOND_DOSE, SINGLE_DOSE
from starmart.operators.clean import present_id
from starmart.plans import inputs
from starmart.plans.activity import age_band, dated
from starmart.plans.current_jobs import current
from starmart.session import run_path
from starmart.sources.parquet import stage, write_parquet
from starmart.sources.tables import read_table


def completed_share(records: DataFrame, residents: DataFrame) -> DataFrame:
    """Patients with a completed primary schedule among the residents of each state and age band.

    A patient counts once, where the earliest completing dose found them. States and
    bands that only one side has are kept.
    """
    doses = dated(records.where(present_id("paciente_id"))).where(canonical("vacina_descricao_dose").isin(SECOND_DOSE, SINGLE_DOSE))
    place = F.struct(upper_trim("paciente_endereco_uf").alias("state"), age_band(to_int("paciente_idade")).alias("age_band"))
    done = doses.groupBy("paciente_id").agg(F.min_by(place, F.struct("dose_date", RECORD_ID)).alias("at"))
    done = done.groupBy("at.state", "at.age_band").agg(F.count("*").alias("completed")).withColumn("residents", F.lit(None).cast("long"))
    living = residents.groupBy(upper_trim("uf").alias("state"), F.col("faixa_etaria").alias("age_band")).agg(F.sum("residentes").alias("residents"))
    both = done.unionByName(living.withColumn("completed", F.lit(0).cast("long"))).groupBy("state", "age_band").agg(
        F.sum("residents").alias("residents"), F.sum("completed").alias("completed"))
    return both.withColumn("completed_share", F.when(F.col("residents") != 0, F.col("completed") / F.col("residents")))


def completed_share_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Completed schedules against the census."""
    return completed_share(current(spark, folder), read_table(spark, folder, "census_residents"))


def _split_by_date(rows: DataFrame, wrong_date, root: str) -> DataFrame:
    """``rows`` but for those with a wrong date, which go to ``root``/set_aside."""
    held = stage(rows.withColumn("wrong_date", wrong_date), f"{root}/rows")
    write_parquet(held.where("wrong_date").drop("wrong_date"), f"{root}/set_aside")
    return held.where("not wrong_date").drop("wrong_date")


def return_curve(records: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Kaplan-Meier curve of second doses per vaccine, by days since the first dose.

    Patients who have not returned are followed until the feed's last receipt.
    """
    ends = feed.agg(F.min(RECEIVED_AT).alias("first"), F.max(RECEIVED_AT).alias("last")).first()
    opened, closed = (utc_date(F.lit(t).cast("timestamp")) for t in ends)
    rows = dated(records.where(present_id("paciente_id"))).select(
        RECORD_ID, RECEIVED_AT, "paciente_id", "vacina_codigo", "dose_date", canonical("vacina_descricao_dose").alias("label"))
    rows = _split_by_date(rows, (F.col("dose_date") < opened) | (F.col("dose_date") > utc_date(RECEIVED_AT)), root)
    first = F.when(F.col("label") == FIRST_DOSE, F.struct("dose_date", RECORD_ID, "vacina_codigo"))
    seconds = F.collect_set(F.when(F.col("label") == SECOND_DOSE, F.col("dose_date")))
    people = rows.groupBy("paciente_id").agg(F.min(first).alias("entry"), seconds.alias("seconds")).where("entry is not null")
    back = F.array_min(F.filter("seconds", lambda d: d > F.col("entry.dose_date")))
    waits = people.select(F.col("entry.vacina_codigo").alias("vacina_codigo"), back.isNotNull().alias("back"),
                          F.datediff(F.coalesce(back, closed), "entry.dose_date").alias("days"))
    daily = waits.groupBy("vacina_codigo", "days").agg(F.count("*").alias("people"), F.count_if("back").alias("returned"))
    # One row per vaccine and day from here on.
    later = Window.partitionBy("vacina_codigo").orderBy(F.desc("days"))
    until = Window.partitionBy("vacina_codigo").orderBy("days")
    risk = daily.withColumn("at_risk", F.sum("people").over(later)).where("returned > 0")
    return risk.select("vacina_codigo", "days", "at_risk", "returned",
                       (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(until)).alias("return_share"))


def second_dose_return_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How soon patients come back for their second dose."""
    return return_curve(current(spark, folder), inputs.feed(spark, folder), run_path(spark, "return_curve"))


def monday(date) -> Column:
    return F.trunc(date, "week")


def reported_doses(records: DataFrame, feed: DataFrame, root: str, keep: list[str] | None = None) -> DataFrame:
    """(record id, dose_date, ``keep``, received): doses given since the week of the feed's first receipt and before their own; others go to ``root``/set_aside."""
    opened = monday(utc_date(F.lit(feed.agg(F.min(RECEIVED_AT)).first()[0]).cast("timestamp")))
    receipt = feed.groupBy(RECORD_ID).agg(utc_date(F.min(RECEIVED_AT)).alias("received"))
    rows = dated(records).select(RECORD_ID, "dose_date", *(keep or [])).join(receipt, RECORD_ID)
    return _split_by_date(rows, (F.col("dose_date") < opened) | (F.col("dose_date") > F.col("received")), root)


def nowcast(records: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Reported doses per week and how many to expect once all reports are in (chain ladder)."""
    weeks = lambda a, b: F.floor(F.datediff(a, b) / 7).cast("int")
    closed = monday(utc_date(F.lit(feed.agg(F.max(RECEIVED_AT)).first()[0]).cast("timestamp")))
    rows = reported_doses(records, feed, root)
    counts = rows.groupBy(monday("dose_date").alias("week_start"), weeks(monday("received"), monday("dose_date")).alias("k")).agg(F.count("*").alias("n"))
    # One row per dose week and delay from here on.
    counts = stage(counts, f"{root}/counts")
    dose_weeks = counts.groupBy("week_start").agg(F.sum("n").alias("reported")).withColumn("known", weeks(closed, "week_start"))
    grid = dose_weeks.select("week_start", F.explode(F.sequence(F.lit(0), "known")).alias("k")).join(counts, ["week_start", "k"], "left")
    by_delay = Window.partitionBy("week_start").orderBy("k")
    grid = grid.withColumn("so_far", F.sum(F.coalesce("n", F.lit(0))).over(by_delay))
    grid = grid.withColumn("before", F.lag("so_far").over(by_delay)).where("k > 0")
    factors = grid.groupBy("k").agg(F.sum("so_far").alias("now"), F.sum("before").alias("before"))
    factors = factors.select("k", F.when(F.col("before") == 0, 1.0).otherwise(F.col("now") / F.col("before")).alias("factor"))
    rest = factors.select((F.col("k") - 1).alias("known"), F.product("factor").over(Window.orderBy(F.desc("k"))).alias("rest"))
    return dose_weeks.join(rest, "known", "left").select(
        "week_start", "reported", (F.col("reported") * F.coalesce("rest", F.lit(1.0))).alias("expected"))


def weekly_doses_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Doses per week, with those still to be reported."""
    return nowcast(current(spark, folder), inputs.feed(spark, folder), run_path(spark, "nowcast"))


def week_range_patients(doses: DataFrame, root: str) -> DataFrame:
    """Estimated number of different patients for each range of weeks that both have ``doses`` (paciente_id, dose_date).

    One mergeable summary per week (a HyperLogLog sketch of 16,384 registers, standard error under 1 %) is stored below ``root``;
    ranges only merge these. Ranges with the same first week are one running merge, so each takes one step.
    """
    weekly = doses.groupBy(monday("dose_date").alias("week")).agg(F.hll_sketch_agg("paciente_id", 14).alias("patients"))
    weekly = stage(weekly, f"{root}/weekly_patients")
    # One row per week from here on.
    later = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = weekly.withColumn("earlier", F.collect_list("week").over(later)).select("week", "patients", F.explode("earlier").alias("from_week"))
    running = Window.partitionBy("from_week").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.select("from_week", F.col("week").alias("to_week"), F.hll_sketch_estimate(F.hll_union_agg("patients").over(running)).cast("double").alias("patients_estimate"))


def patients_by_week_range(spark: SparkSession, folder: str) -> DataFrame:
    """How many different people were vaccinated in any range of weeks."""
    root = run_path(spark, "week_patients")
    doses = reported_doses(current(spark, folder), inputs.feed(spark, folder), root, ["paciente_id"]).where(present_id("paciente_id"))
    return week_range_patients(doses, root)
