"""Cheap summaries of the whole feed: approximate distinct patients,
quartiles of age, the busiest sites and a reproducible sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_int
from starmart.operators.approx import approx_distinct, approx_quartiles, bernoulli_sample, heavy_hitters
from starmart.operators.clean import present_id
from starmart.plans import inputs
from starmart.plans.current_jobs import current

SAMPLE_SEED = 20210118
SAMPLE_COLUMNS = [
    "documento_id", "paciente_id", "estabelecimento_uf", "vacina_codigo", "vacina_dataaplicacao", "lote", "recebido_em",
]


def approx_patients_by_state(spark: SparkSession, folder: str) -> DataFrame:
    rows = current(spark, folder).where(present_id("paciente_id"))
    return approx_distinct(rows, "estabelecimento_uf", F.col("paciente_id")).withColumnRenamed(
        "estimate", "patients_estimate"
    )


def approx_age_quartiles_by_vaccine(spark: SparkSession, folder: str) -> DataFrame:
    rows = current(spark, folder).withColumn("__age", to_int("paciente_idade"))
    rows = rows.where(F.col("__age").between(0, 130))
    return approx_quartiles(rows, "vacina_nome", F.col("__age"))


def approx_busiest_sites(spark: SparkSession, folder: str) -> DataFrame:
    hh = heavy_hitters(current(spark, folder).select("estabelecimento_valor"), "estabelecimento_valor", 0.01)
    return hh.withColumnRenamed("estimate", "doses_estimate")


def feed_sample_by_state(spark: SparkSession, folder: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """One percent of the raw feed, drawn independently within every site state."""
    place = {"__file": F.col("_metadata.file_name"), "__row": F.col("_metadata.row_index")}
    feed = inputs.feed(spark, folder).withColumns(place).select(*SAMPLE_COLUMNS, *place)
    return bernoulli_sample(feed, "estabelecimento_uf", 0.01, seed, row=list(place)).select(*SAMPLE_COLUMNS)
