"""Notices of overdue second doses, given while the feed arrives."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, utc_date
from starmart.functions.text import canonical
from starmart.immunization import FIRST_DOSE, PATIENT_ID, RECEIVED_AT, SECOND_DOSE
from starmart.operators.clean import present_id
from starmart.session import progress_root
from starmart.streaming.jobs import file_stream, written
from starmart.streaming.periods import timely

DAY_MS = 86_400_000


#: Patients are dealt to so many groups. Running streams keep their patients by group, so this number must stay.
GROUPS = 1024
#: What is kept of each patient: receipt (microseconds) and day of receipt of the first dose, its date, day of the first second dose, whether told.
KEPT = {"received": "double", "arrived": "double", "first": "double", "second": "double", "told": "boolean"}


def overdue(feed: DataFrame, wait: int = 84) -> DataFrame:
    """Patients of a stream without a second dose by the end of their notice date: (paciente_id, first_dose_date, notice_date).

    The notice date is ``wait`` days after the first dose, or the day of its receipt if that is later. The receipt
    day (UTC) is the stream's clock: when it moves past a notice date, the patient's time runs out. Rows of the latest
    day may come in any order and any number of micro-batches; rows of an earlier day that arrive after it are too
    late for a timer and are left out. The state keeps one small row per patient, so that nobody gets two notices.
    Patients are handled by the group, whose timer is that of its next notice.
    """
    label, day = canonical("vacina_descricao_dose"), utc_date(RECEIVED_AT)
    first = F.when((label == FIRST_DOSE) & timely(), F.unix_date(to_date("vacina_dataaplicacao")))
    doses = feed.select(
        F.when(present_id(PATIENT_ID), F.col(PATIENT_ID)).alias(PATIENT_ID),
        F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400).alias("clock"),
        F.when(first.isNotNull(), F.unix_micros(RECEIVED_AT)).cast("double").alias("received"),
        F.when(first.isNotNull(), F.unix_date(day)).cast("double").alias("arrived"),
        first.cast("double").alias("first"),
        F.when(label == SECOND_DOSE, F.unix_date(day)).cast("double").alias("second"))
    doses = doses.withColumn("group", F.pmod(F.xxhash64(PATIENT_ID), F.lit(GROUPS)))

    def step(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(dict(zip([PATIENT_ID, *KEPT], state.get if state.exists else [[] for _ in range(len(KEPT) + 1)])))
        known = known.astype({c: "bool" if t == "boolean" else "float64" for c, t in KEPT.items()})
        if not state.hasTimedOut:
            rows = pd.concat([known, *[batch[[PATIENT_ID, "received", "arrived", "first", "second"]].assign(told=False) for batch in batches]])
            # The first dose is the one received first; its three values are missing together.
            known = rows.sort_values(["received", "first"]).groupby(PATIENT_ID, sort=False).agg(
                {"received": "first", "arrived": "first", "first": "first", "second": "min", "told": "max"}).reset_index()
        notice = (known["first"] + wait).clip(lower=known["arrived"])
        waiting = known["first"].notna() & ~known["told"] & ~(known["second"] <= notice)
        # The watermark is a millisecond before the latest day; it passes this moment when the next day starts.
        runs_out = (notice + 1) * DAY_MS - 2
        due = waiting & (runs_out < state.getCurrentWatermarkMs())
        known["told"] |= due
        state.update(tuple(known[c].tolist() for c in (PATIENT_ID, *KEPT)))
        if (waiting & ~due).any():
            state.setTimeoutTimestamp(int(runs_out[waiting & ~due].min()))
        if due.any():
            yield pd.DataFrame({PATIENT_ID: known[PATIENT_ID], "first": known["first"], "notice": notice})[due].astype({"first": "int32", "notice": "int32"})

    # Every row moves the clock, also those that are no use otherwise. A condition on the clock itself is not applied before the watermark.
    useful = F.col(PATIENT_ID).isNotNull() & (F.col("first").isNotNull() | F.col("second").isNotNull())
    doses = doses.withWatermark("clock", "1 millisecond").where(F.when(useful, F.col("clock")) == F.col("clock"))
    kept = ", ".join([f"{PATIENT_ID} array<string>", *[f"{c} array<{t}>" for c, t in KEPT.items()]])
    due = doses.groupBy("group").applyInPandasWithState(
        step, f"{PATIENT_ID} string, first int, notice int", kept, "append", "EventTimeTimeout")
    return due.select(PATIENT_ID, F.date_from_unix_date("first").alias("first_dose_date"), F.date_from_unix_date("notice").alias("notice_date"))


def run_notices(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Append new notices to ``root``/notices. Timers and progress are in the checkpoint, so a restart neither loses nor repeats one."""
    notices = overdue(source)
    writer = notices.writeStream.format("parquet").option("path", f"{root}/notices").option("checkpointLocation", f"{root}/_checkpoint")
    writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()
    return written(spark, notices, f"{root}/notices")


def overdue_second_dose_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice that the feed has given rise to so far."""
    return run_notices(spark, file_stream(spark, folder, "dose_feed"), progress_root(spark, "overdue_notices", folder))
