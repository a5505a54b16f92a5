"""What changed in dose records and patient descriptions over time, and how far patients stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import canonical
from starmart.immunization import BATCH, BOOSTERS, FIRST_DOSE, RECEIVED_AT, RECORD_ID, SECOND_DOSE, SINGLE_DOSE, STAR
from starmart.operators.clean import present_id, staging
from starmart.operators.current import latest_versions
from starmart.plans import inputs
from starmart.plans.activity import dated
from starmart.plans.current_jobs import current

PATIENT = STAR.table("patient")


def changed_values(feed: DataFrame, allowed: list[str]) -> DataFrame:
    """One row per value that a later delivery of a record changed.

    Rows of one record and receipt time are reduced to the one that the merge
    of corrections would keep. Each remaining version is compared with the one
    before it, so a value that changes and changes back gives two rows.
    """
    versions = latest_versions(feed, [RECORD_ID, RECEIVED_AT], [*allowed, BATCH])
    values = F.struct(*allowed)
    before = F.lag(values).over(Window.partitionBy(RECORD_ID).orderBy(RECEIVED_AT))
    pairs = versions.select(RECORD_ID, RECEIVED_AT, values.alias("new"), before.alias("old")).where("old is not null")
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in allowed
    ])
    return (pairs.select(RECORD_ID, RECEIVED_AT, F.explode(changes).alias("change")).select(RECORD_ID, RECEIVED_AT, "change.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every corrected value, to explain why published figures moved."""
    return changed_values(inputs.feed(spark, folder), inputs.allowlist(spark, folder))


def description_periods(records: DataFrame, allowed: list[str]) -> DataFrame:
    """Dated history of each patient's description, so that a dose meets exactly one.

    The description of a day comes from the row received last (ties: greatest
    record id). Successive dates with the same description form one period, which
    is open until the next one starts. A patient has at most one row per date
    before the windows, so no patient is hot.
    """
    rows = dated(staging(records.where(present_id("paciente_id")), [*allowed, RECORD_ID, RECEIVED_AT], STAR.fills))
    about = F.struct(*[F.col(s).alias(t) for t, s in PATIENT.columns if t != "id"])
    days = rows.groupBy(F.col("paciente_id").alias("id"), "dose_date").agg(F.max_by(about, F.struct(RECEIVED_AT, RECORD_ID)).alias("about"))
    in_order = Window.partitionBy("id").orderBy("dose_date")
    starts = days.withColumn("before", F.lag("about").over(in_order)).where("before is null or not (before <=> about)")
    return starts.select("id", "about.*", F.col("dose_date").alias("valid_from"), F.lead("dose_date").over(in_order).alias("valid_to"))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of all patients' descriptions, from current records."""
    return description_periods(current(spark, folder), inputs.allowlist(spark, folder))


def anonymity_profile(patients: DataFrame) -> DataFrame:
    """How many patients share their birth date, sex and residence with how many.

    Spelling variants of a value are equal. A patient with several profiles counts
    under the rarest. A ``group_size`` of 1 means that the patient stands alone.
    """
    parts = ["birthdate", "gender", "state", "city"]
    rows = patients.where(present_id("id")).select("id", *parts).distinct()
    rows = rows.select("id", *[F.upper(canonical(c)).alias(c) for c in parts]).distinct()
    sizes = rows.groupBy(*[F.col(c).alias(f"of_{c}") for c in parts]).agg(F.count("*").alias("size"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in parts]
    smallest = rows.join(sizes, same).groupBy("id").agg(F.min("size").alias("group_size"))
    return smallest.groupBy("group_size").agg(F.count("*").alias("patients"))


def patient_anonymity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the patient table can be released: sizes of the groups its patients hide in."""
    return anonymity_profile(inputs.table(spark, folder, "patient"))


#: Doses given on one day are taken in this order; each has a letter in a patient's sequence.
DOSES = dict(zip((FIRST_DOSE, SINGLE_DOSE, SECOND_DOSE, *BOOSTERS), "1S2AB"))
#: Accepts the longest beginning of a sequence that follows a schedule: first, second, boosters; or single, boosters.
SCHEDULE = "^(1(2(AB?)?)?|S(AB?)?)?"


def schedule_breaks(records: DataFrame) -> DataFrame:
    """Patients whose doses leave the vaccination schedule, and the first dose that does: (paciente_id, step, dose_date, previous_label, dose_label).

    Doses of one patient, day and label are one dose. Labels outside the schedule are wrong wherever they stand.
    """
    doses = dated(records.where(present_id("paciente_id"))).select("paciente_id", "dose_date", canonical("vacina_descricao_dose").alias("label")).distinct()
    letter = F.coalesce(*[F.when(F.col("label") == dose, F.lit(x)) for dose, x in DOSES.items()], F.lit("?"))
    place = F.coalesce(*[F.when(F.col("label") == dose, F.lit(i)) for i, dose in enumerate(DOSES)],
                       F.when(F.col("label").isNotNull(), F.lit(len(DOSES))), F.lit(len(DOSES) + 1))
    people = doses.groupBy("paciente_id").agg(F.array_sort(F.collect_list(F.struct("dose_date", place.alias("place"), "label", letter.alias("letter")))).alias("doses"))
    right = F.length(F.regexp_extract(F.array_join("doses.letter", ""), SCHEDULE, 0))
    wrong = people.withColumn("step", right + 1).where("step <= size(doses)")
    at = lambda i: F.try_element_at("doses", i)
    return wrong.select("paciente_id", "step", at(F.col("step"))["dose_date"].alias("dose_date"),
                        F.when(F.col("step") > 1, F.col("doses")[F.col("step") - 2]["label"]).alias("previous_label"), at(F.col("step"))["label"].alias("dose_label"))


def dose_order_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The first wrong step of every patient whose current records leave the schedule."""
    return schedule_breaks(current(spark, folder))
