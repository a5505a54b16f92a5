"""Both dose reports kept current batch by batch, with every line that moves.

A report line counts combinations of a distinct fact row with distinct rows of its dimensions. Each of these factors
is a step function of the batch: it rises when the first current record with these values arrives and falls when
the last one is superseded. A product of step functions changes, at each batch, by the sum of the products of the
factors' steps whose latest step is that batch. So all changes come from joining small tables of steps,
and the steps of a run come from the records that its batches bring and the stored state that these touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.immunization import BATCH, PATIENT_ID, RECEIVED_AT, RECORD_ID, STAR
from starmart.operators.clean import staging
from starmart.operators.current import latest_versions
from starmart.plans import inputs
from starmart.session import new_run_id, progress_root
from starmart.sources.parquet import current_folder, make_current, stage, write_parquet
from starmart.spec import TableSpec

#: Report name, its first axis, and the labels of both axes' totals.
REPORTS = (("institution_vaccine_report", "site", "# Total Institution"), ("supplier_vaccine_report", "supplier", "# Total Supplier"))
ALL_VACCINES = "# Total Vaccines"
CHANGES = [BATCH, "report_name", "label", "vaccine", "old_total", "new_total"]


def replaced_versions(pending: DataFrame, before: DataFrame | None, allowed: list[str]) -> DataFrame:
    """(record id, at, new, old, last): each time that a batch changes a record's current version.

    ``old`` is null at first, and ``last`` marks a record's latest change. Rows are dealt by record once, for all steps.
    """
    order = [RECEIVED_AT, *allowed]
    dealt = pending.select(RECORD_ID, BATCH, *order).repartition(RECORD_ID)
    rows = latest_versions(dealt, [RECORD_ID, BATCH], order).withColumn("arrived", F.col(BATCH))
    if before is not None:
        touched = before.join(pending.select(RECORD_ID).distinct(), RECORD_ID, "left_semi")
        rows = rows.unionByName(touched.withColumn("arrived", F.lit(None).cast("int")))
    version = F.struct(*order, BATCH)
    in_order = Window.partitionBy(RECORD_ID).orderBy(F.col("arrived").asc_nulls_first())
    best = rows.select(RECORD_ID, "arrived", F.max(version).over(in_order).alias("new"))
    changes = best.withColumn("old", F.lag("new").over(in_order))
    changes = changes.where("arrived is not null and (old is null or old <> new)")
    return changes.withColumn("last", F.lead("arrived").over(in_order).isNull()).withColumnRenamed("arrived", "at")


def steps(values: DataFrame, stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """When each value appears (1) and disappears (-1): (value, at, step); and how many records have it in the end: (value, n).

    ``values`` (value, at, change) says how many records gain or lose a value with a batch; ``stored`` (value, n) is the state before.
    """
    changes = values.groupBy("value", "at").agg(F.sum("change").alias("change")).where("change != 0")
    if stored is None:
        known = changes
    else:
        known = changes.unionByName(stored.select("value", F.lit(None).cast("int").alias("at"), F.col("n").alias("change"))
                                    .join(changes.select("value").distinct(), "value", "left_semi"))
    now = F.sum("change").over(Window.partitionBy("value").orderBy(F.col("at").asc_nulls_first()))
    moved = known.withColumn("now", now).withColumn("step", (F.col("now") > 0).cast("int") - (F.col("now") - F.col("change") > 0).cast("int"))
    counts = changes.select("value", F.col("change").alias("n"))
    counts = counts if stored is None else counts.unionByName(stored)
    return moved.where("at is not null and step != 0").select("value", "at", "step"), counts.groupBy("value").agg(F.sum("n").alias("n")).where("n != 0")


def _totals(lines: DataFrame, first: str, total: str) -> DataFrame:
    """Changes of one report's lines with its subtotals, by batch."""
    sets = [["at", first, "name"], ["at", first], ["at", "name"], ["at"]]
    label = lambda c, text: F.when(F.grouping(c) == 1, text).otherwise(F.col(c))
    return lines.groupingSets([[F.col(c) for c in s] for s in sets], "at", first, "name").agg(
        label(first, total).alias("label"), label("name", ALL_VACCINES).alias("vaccine"), F.sum("change").alias("change")
    ).where("change != 0").select("at", "label", "vaccine", "change")


def follow_reports(feed: DataFrame, allowed: list[str], root: str) -> DataFrame:
    """Bring both reports below ``root`` up to date with the feed's new batches; returns all changed lines so far.

    The state (current records, values in use, changes, and the reports as they stand after each batch) becomes
    current with one log entry, so a run that stops leaves no trace and a replayed batch changes nothing. New batches
    must follow the stored ones.
    """
    spark, run = feed.sparkSession, f"{root}/runs/{new_run_id()}"
    folder = current_folder(spark, root)
    stored = lambda name: spark.read.parquet(f"{folder}/{name}.parquet") if folder else None
    last = stored("batches").agg(F.max(BATCH)).first()[0] if folder else None
    pending = feed if last is None else feed.where(F.col(BATCH) > last)
    if pending.isEmpty():
        return stored("changes").select(*CHANGES) if folder else _no_changes(spark)
    records = stored("records")
    replaced = stage(replaced_versions(pending, records, allowed), f"{run}/replaced")
    gained = replaced.select("at", F.lit(1).alias("change"), RECORD_ID, "new.*").unionByName(
        replaced.where("old is not null").select("at", F.lit(-1).alias("change"), RECORD_ID, "old.*"))
    rows = staging(gained, [*allowed, "at", "change"], STAR.fills)

    def follow(table: TableSpec) -> DataFrame:
        """All steps of a table's rows; those of earlier runs come without a batch."""
        kept = rows.where(F.col(PATIENT_ID).isNotNull()) if table is STAR.fact else rows
        value = F.struct(*[F.col(source).alias(name) for name, source in table.columns])
        moved, counts = steps(kept.select(value.alias("value"), "at", "change"), stored(f"{table.name}_in_use"))
        write_parquet(counts, f"{run}/{table.name}_in_use.parquet")
        new = stage(moved, f"{run}/{table.name}_steps")
        return new.select("value.*", "at", "step")

    def factor(table: TableSpec, keys: list[str], names: dict[str, str]) -> DataFrame:
        """Steps summed over the rows of ``table`` that agree in ``keys``, under new ``names``."""
        moved = follow(table)
        earlier = stored(f"{table.name}_factor")
        part = moved.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
        part = part if earlier is None else part.unionByName(earlier)
        part = stage(part.where("step != 0"), f"{run}/{table.name}_all")
        # The next run needs only where this one ends.
        ends = part.groupBy(*keys).agg(F.sum("step").alias("step")).where("step != 0").withColumn("at", F.lit(None).cast("int"))
        write_parquet(ends, f"{run}/{table.name}_factor.parquet")
        return part.withColumnsRenamed(names)

    doses = factor(STAR.fact, ["health_institution_id", "vaccines_id"], {"at": "dose_at", "step": "doses"})
    sites = factor(STAR.table("health_institution"), ["id", "name"], {"id": "health_institution_id", "name": "site", "at": "site_at", "step": "sites"})
    vaccines = factor(STAR.table("vaccines"), ["id", "name", "supplier"], {"id": "vaccines_id", "at": "vaccine_at", "step": "vaccines"})
    by_vaccine = doses.groupBy("vaccines_id", "dose_at").agg(F.sum("doses").alias("doses"))
    lines = {
        "site": doses.join(sites, "health_institution_id").join(vaccines, "vaccines_id").select(
            "site", "name", F.greatest("dose_at", "site_at", "vaccine_at").alias("at"), (F.col("doses") * F.col("sites") * F.col("vaccines")).alias("change")),
        "supplier": by_vaccine.join(vaccines, "vaccines_id").select(
            "supplier", "name", F.greatest("dose_at", "vaccine_at").alias("at"), (F.col("doses") * F.col("vaccines")).alias("change")),
    }
    moved = reduce(DataFrame.unionByName, [
        _totals(lines[first].where("at is not null"), first, total).withColumn("report_name", F.lit(name)) for name, first, total in REPORTS])
    line = ["report_name", "label", "vaccine"]
    changes, earlier = moved, stored("changes")
    if earlier is not None:
        totals = earlier.groupBy(*line).agg(F.max_by("new_total", BATCH).alias("change")).withColumn("at", F.lit(None).cast("int"))
        changes = moved.unionByName(totals)
    now = F.sum("change").over(Window.partitionBy(*line).orderBy(F.col("at").asc_nulls_first()))
    changes = changes.withColumn("new_total", now).where("at is not null").select(
        F.col("at").alias(BATCH), *line, (F.col("new_total") - F.col("change")).alias("old_total"), "new_total")
    changes = stage(changes if earlier is None else changes.unionByName(earlier), f"{run}/changes.parquet")

    current = replaced.where("last").select(RECORD_ID, "new.*")
    if records is not None:
        current = current.unionByName(records.join(replaced.select(RECORD_ID).distinct(), RECORD_ID, "left_anti"))
    batches = pending.select(BATCH).distinct()
    batches = stage(batches if last is None else batches.unionByName(stored("batches")), f"{run}/batches.parquet")
    until = F.lead(BATCH).over(Window.partitionBy(*line).orderBy(BATCH))
    held = changes.withColumn("until", until).withColumnRenamed(BATCH, "since")
    reports = held.join(batches, (F.col(BATCH) >= F.col("since")) & (F.col("until").isNull() | (F.col(BATCH) < F.col("until"))))
    write_parquet(current, f"{run}/records.parquet")
    write_parquet(reports.where("new_total != 0").select(BATCH, *line, F.col("new_total").alias("total")), f"{run}/reports.parquet", partition_by=[BATCH])
    make_current(spark, root, run, ["records", "changes", "reports", "batches"])
    return changes.select(*CHANGES)


def _no_changes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], f"{BATCH} int, report_name string, label string, vaccine string, old_total long, new_total long")


def report_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every report line that a batch moved, corrections included."""
    return follow_reports(inputs.feed(spark, folder), inputs.allowlist(spark, folder), progress_root(spark, "report_changes", folder))
