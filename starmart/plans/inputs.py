"""Shared inputs of the jobs: the feed, its staging and its star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.immunization import STAR, in_source_order
from starmart.operators.clean import staging
from starmart.operators.star import build_star, build_table
from starmart.session import run_path
from starmart.sources.parquet import stage
from starmart.sources.tables import read_manifest, read_table


def allowlist(spark: SparkSession, folder: str) -> list[str]:
    """Allowlisted columns from the manifest table, in source order.

    The manifest's row order is not relied on: its rows may come in any
    order, and the source order of the model decides.
    """
    return in_source_order(read_manifest(spark, folder))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dose_feed")


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staging as a plan over the feed (not stored)."""
    return staging(feed(spark, folder), allowlist(spark, folder), STAR.fills)


def star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return build_star(staged(spark, folder), STAR)


def stored_star(spark: SparkSession, folder: str, job: str) -> dict[str, DataFrame]:
    """The star stored once for a ``job`` that reads its tables several times."""
    root = run_path(spark, job)
    copy = stage(staged(spark, folder), f"{root}/staging.parquet")
    return {name: stage(df, f"{root}/{name}.parquet") for name, df in build_star(copy, STAR).items()}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build_table(staged(spark, folder), STAR.table(name))


# DuckDB statement of staging over the ``dose_feed`` view: the allowlisted
# columns in feed order, with the fixed fills. Reference SQL of the jobs
# builds on it as a common table expression.
STAGING_SQL = """
staging AS (
  SELECT paciente_id, paciente_idade, paciente_datanascimento,
         coalesce(paciente_enumsexobiologico, 'N/A') AS paciente_enumsexobiologico,
         coalesce(paciente_endereco_nmpais, 'N/A') AS paciente_endereco_nmpais,
         coalesce(paciente_endereco_uf, 'N/A') AS paciente_endereco_uf,
         coalesce(paciente_endereco_nmmunicipio, 'N/A') AS paciente_endereco_nmmunicipio,
         estabelecimento_valor, estabelecimento_razaosocial,
         coalesce(estalecimento_nofantasia, 'N/A') AS estalecimento_nofantasia,
         estabelecimento_uf, estabelecimento_municipio_nome,
         coalesce(vacina_categoria_codigo, '0') AS vacina_categoria_codigo,
         coalesce(vacina_categoria_nome, 'N/A') AS vacina_categoria_nome,
         vacina_grupoatendimento_codigo,
         coalesce(vacina_grupoatendimento_nome, 'N/A') AS vacina_grupoatendimento_nome,
         vacina_fabricante_nome, vacina_codigo, vacina_nome, vacina_dataaplicacao, vacina_descricao_dose
  FROM dose_feed
)"""

STAR_SQL = STAGING_SQL + """,
vaccines AS (
  SELECT DISTINCT vacina_codigo AS id, vacina_nome AS name, vacina_fabricante_nome AS supplier FROM staging
),
health_institution AS (
  SELECT DISTINCT estabelecimento_valor AS id, estalecimento_nofantasia AS name,
         estabelecimento_razaosocial AS organization, estabelecimento_uf AS state,
         estabelecimento_municipio_nome AS city
  FROM staging
),
category AS (
  SELECT DISTINCT vacina_categoria_codigo AS id, vacina_categoria_nome AS name FROM staging
),
population_group AS (
  SELECT DISTINCT vacina_grupoatendimento_codigo AS id, vacina_grupoatendimento_nome AS name FROM staging
),
patient AS (
  SELECT DISTINCT paciente_id AS id, paciente_idade AS age, paciente_datanascimento AS birthdate,
         paciente_enumsexobiologico AS gender, paciente_endereco_nmpais AS country,
         paciente_endereco_uf AS state, paciente_endereco_nmmunicipio AS city
  FROM staging WHERE paciente_id IS NOT NULL
),
immunization AS (
  SELECT DISTINCT paciente_id AS patient_id, estabelecimento_valor AS health_institution_id,
         vacina_categoria_codigo AS category_id, vacina_grupoatendimento_codigo AS population_group_id,
         vacina_codigo AS vaccines_id, vacina_descricao_dose AS vaccines_dose, vacina_dataaplicacao AS jab_date
  FROM staging WHERE paciente_id IS NOT NULL
)"""


def sql_trim(x: str) -> str:
    """DuckDB: surrounding white space removed."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_int(x: str) -> str:
    """DuckDB statement of the strict int conversion."""
    t = sql_trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def sql_date(x: str) -> str:
    """DuckDB statement of the strict date conversion."""
    return (
        f"(CASE WHEN regexp_matches({x}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?$') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def sql_canon(x: str) -> str:
    """DuckDB: trimmed, NFC-normalised text."""
    return f"nfc_normalize({sql_trim(x)})"


def sql_present_id(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '' AND {x} <> 'null')"
