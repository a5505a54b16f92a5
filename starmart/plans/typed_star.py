"""The star in its declared types, published as one set, and the reports that read it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import convert, fails
from starmart.immunization import STAR
from starmart.operators.clean import staging
from starmart.operators.conform import declared_types
from starmart.plans import inputs
from starmart.plans.reports import institution_vaccine_counts, supplier_vaccine_counts
from starmart.session import new_run_id, progress_root
from starmart.sources.parquet import current_folder, make_current, stage, write_parquet
from starmart.sources.tables import read_table
from starmart.sources.views import query_views


def publish_typed(spark: SparkSession, staged: DataFrame, declared: dict[str, list[dict]], root: str) -> DataFrame:
    """Build, check and publish the six typed tables below ``root``; one row per table.

    A staging row is set aside whole when a value that it would feed is null or does
    not convert; it goes to ``set_aside`` with the offending columns. The tables become
    current together, and only when none is empty and every fact key finds its row.
    """
    run = f"{root}/runs/{new_run_id()}"

    def offending(table: str):
        bad = [F.when(F.col(c["coluna_origem"]).isNull() | fails(c["coluna_origem"], c["tipo"]), F.lit(c["coluna_origem"])) for c in declared[table]]
        required = STAR.table(table).required
        found = F.array_compact(F.array(*bad))
        return F.when(F.col(required).isNotNull(), found).otherwise(F.array().cast("array<string>")) if required else found

    checked = staged.withColumn("offending", F.struct(*[offending(t).alias(t) for t in declared]))
    checked = stage(checked.withColumn("columns", F.array_distinct(F.concat(*[F.col(f"offending.{t}") for t in declared]))), f"{run}/checked")
    write_parquet(checked.where("size(columns) > 0").drop("offending").withColumnRenamed("columns", "offending_columns"), f"{run}/set_aside")
    rejected = checked.agg(*[F.count_if(F.size(f"offending.{t}") > 0).alias(t) for t in declared]).first()
    good = checked.where("size(columns) = 0")
    tables = {}
    for name, columns in declared.items():
        required = STAR.table(name).required
        rows = good.where(F.col(required).isNotNull()) if required else good
        rows = rows.select(*[convert(c["coluna_origem"], c["tipo"]).alias(c["coluna"]) for c in columns]).distinct()
        rows = rows.select(*[F.col(c["coluna"]).alias(c["coluna"], metadata={"comment": c["descricao"]}) for c in columns])
        tables[name] = stage(rows, f"{run}/{name}.parquet")
    report = [(name, n := df.count(), rejected[name], n > 0) for name, df in tables.items()]
    fact = tables[STAR.fact.name]
    for key in STAR.foreign_keys:
        ids = tables[key.dimension].select(F.col(key.dimension_column).alias(key.fact_column))
        if not fact.join(ids, key.fact_column, "left_anti").isEmpty():
            raise RuntimeError(f"{key.fact_column} has values without a row in {key.dimension}")
    if all(passed for *_, passed in report):
        make_current(spark, root, run, list(tables))
    return spark.createDataFrame(report, "table_name string, row_count long, rejected_rows long, passed boolean")


def _root(spark: SparkSession, folder: str) -> str:
    return progress_root(spark, "typed_star", folder)


def typed_star_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load of the feed in declared types."""
    columns = read_table(spark, folder, "declared_columns")
    staged = staging(inputs.feed(spark, folder), inputs.allowlist(spark, folder), STAR.fills)
    return publish_typed(spark, staged, {t.name: declared_types(columns, t.name) for t in STAR.tables}, _root(spark, folder))


def stored_star(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The six stored tables of the typed star by name, published first if there are none yet; None if its load fails."""
    if current_folder(spark, _root(spark, folder)) is None:
        typed_star_publish(spark, folder)
    stored = current_folder(spark, _root(spark, folder))
    return {t.name: spark.read.parquet(f"{stored}/{t.name}.parquet") for t in STAR.tables} if stored else None


def query_star(spark: SparkSession, folder: str, sql: str) -> DataFrame | None:
    """The answer to a SQL query over the stored star's tables, which it names as they are published."""
    tables = stored_star(spark, folder)
    return query_views(spark, tables, sql) if tables else None


# The second spelling of the single dose holds its accent as a character of its own.
PROGRESS_SQL = """
WITH doses AS (SELECT * FROM immunization WHERE patient_id NOT IN ('', 'null')),
completed AS (
  SELECT DISTINCT patient_id AS person FROM doses
  WHERE regexp_replace(vaccines_dose, '^\\\\s+|\\\\s+$', '') IN ('2ª Dose', 'Dose Única', 'Dose U\u0301nica')),
members AS (
  SELECT DISTINCT c.name AS category, g.name AS population_group, d.patient_id
  FROM (SELECT DISTINCT patient_id, category_id, population_group_id FROM doses) d
  JOIN category c ON c.id = d.category_id JOIN population_group g ON g.id = d.population_group_id)
SELECT category, population_group, count(*) AS patients, count(person) AS completed, count(person) / count(*) AS completed_share
FROM members LEFT JOIN completed ON patient_id = person
GROUP BY category, population_group"""


def priority_group_progress(spark: SparkSession, folder: str) -> DataFrame:
    """People per priority category and population group, and how many of them have completed their schedule."""
    found = query_star(spark, folder, PROGRESS_SQL)
    return spark.createDataFrame([], "category string, population_group string, patients long, completed long, completed_share double") if found is None else found


def published_star_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both dose reports from the stored typed star, which is published first if there is none yet."""
    tables = stored_star(spark, folder)
    if tables is None:
        return spark.createDataFrame([], "report_name string, label string, vaccine string, total long")
    fact, sites, vaccines = (tables[t] for t in ("immunization", "health_institution", "vaccines"))
    reports = {"institution_vaccine_report": ("Institution", institution_vaccine_counts(fact, sites, vaccines)),
               "supplier_vaccine_report": ("Supplier", supplier_vaccine_counts(fact, vaccines))}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("report_name"), F.col(label).alias("label"), F.col("Vaccine").alias("vaccine"), F.col("TOTAL").alias("total"))
        for name, (label, rows) in reports.items()])
