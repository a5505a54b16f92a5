"""Weekly incremental loads of the fact and the patient dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.immunization import BATCH, STAR
from starmart.operators.clean import staging
from starmart.operators.incremental import append_batches, batch_series
from starmart.plans import inputs
from starmart.session import progress_root
from starmart.spec import TableSpec


def _rows_of(spec: TableSpec, allowed: list[str]):
    def to_rows(feed: DataFrame) -> DataFrame:
        staged = staging(feed.select(*allowed, BATCH), allowed + [BATCH], STAR.fills)
        if spec.required:
            staged = staged.where(F.col(spec.required).isNotNull())
        return staged.select(F.col(BATCH), *[F.col(s).alias(t) for t, s in spec.columns])

    return to_rows


def incremental_load(spark: SparkSession, root: str, feed: DataFrame, allowed: list[str], table: str,
                     batch_values: list | None = None) -> DataFrame:
    """Append the feed's pending batches to the incremental ``table`` below ``root``."""
    spec = STAR.table(table)
    return append_batches(spark, root, feed, _rows_of(spec, allowed), spec.targets, BATCH, batch_values)


def incremental_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's new batches to its fact table; every row of the table with its batch."""
    out = incremental_load(
        spark, progress_root(spark, "incremental_fact", folder), inputs.feed(spark, folder), inputs.allowlist(spark, folder),
        "immunization",
    )
    return out.select(BATCH, *STAR.fact.targets)


def incremental_patient_append(spark: SparkSession, folder: str) -> DataFrame:
    spec = STAR.table("patient")
    out = incremental_load(
        spark, progress_root(spark, "incremental_patient", folder), inputs.feed(spark, folder), inputs.allowlist(spark, folder),
        "patient",
    )
    return out.select(BATCH, *spec.targets)


def weekly_incremental_series(spark: SparkSession, folder: str) -> DataFrame:
    """After each batch: fact rows and patients added, and running totals."""
    feed = inputs.feed(spark, folder)
    appended = incremental_fact_append(spark, folder)
    return batch_series(appended, feed.select(BATCH), "patient_id", BATCH)


_FACT_COLS = "patient_id, health_institution_id, category_id, population_group_id, vaccines_id, vaccines_dose, jab_date"
_STAGED_LOTE = inputs.STAGING_SQL.replace("vacina_descricao_dose\n  FROM dose_feed", "vacina_descricao_dose, lote\n  FROM dose_feed")
INCREMENTAL_FACT_APPEND_SQL = f"""WITH {_STAGED_LOTE}
SELECT min(lote) AS lote, paciente_id AS patient_id, estabelecimento_valor AS health_institution_id,
  vacina_categoria_codigo AS category_id, vacina_grupoatendimento_codigo AS population_group_id,
  vacina_codigo AS vaccines_id, vacina_descricao_dose AS vaccines_dose, vacina_dataaplicacao AS jab_date
FROM staging WHERE paciente_id IS NOT NULL GROUP BY ALL"""
INCREMENTAL_PATIENT_APPEND_SQL = f"""WITH {_STAGED_LOTE}
SELECT min(lote) AS lote, paciente_id AS id, paciente_idade AS age, paciente_datanascimento AS birthdate,
  paciente_enumsexobiologico AS gender, paciente_endereco_nmpais AS country, paciente_endereco_uf AS state,
  paciente_endereco_nmmunicipio AS city
FROM staging WHERE paciente_id IS NOT NULL GROUP BY ALL"""
WEEKLY_INCREMENTAL_SERIES_SQL = f"""WITH a AS ({INCREMENTAL_FACT_APPEND_SQL}),
l AS (SELECT DISTINCT lote FROM dose_feed),
r AS (SELECT lote, count(*) AS n FROM a GROUP BY 1),
p AS (SELECT lote, count(*) AS n FROM (SELECT patient_id, min(lote) AS lote FROM a GROUP BY 1) GROUP BY 1),
s AS (SELECT l.lote, coalesce(r.n, 0) AS appended_rows, coalesce(p.n, 0) AS new_patients
  FROM l LEFT JOIN r USING (lote) LEFT JOIN p USING (lote))
SELECT lote, appended_rows, CAST(sum(appended_rows) OVER (ORDER BY lote) AS BIGINT) AS cumulative_rows,
  new_patients, CAST(sum(new_patients) OVER (ORDER BY lote) AS BIGINT) AS cumulative_patients FROM s"""
