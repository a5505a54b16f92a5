"""Current dose records: each record's latest received version.

Corrections arrive as the same ``documento_id`` in a later batch. The
current-state table keeps, per record id, the row with the latest receipt
time; rows received at the same instant are ranked by their allowlisted
columns as text (nulls lowest), so the result never depends on order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.immunization import BATCH, RECEIVED_AT, RECORD_ID, STAR, in_source_order
from starmart.operators.clean import staging
from starmart.operators.current import latest_versions
from starmart.operators.star import build_table
from starmart.plans import inputs
from starmart.session import new_run_id, progress_root
from starmart.sources.parquet import current_folder, publish


def current_records(feed: DataFrame, allowed: list[str]) -> DataFrame:
    """Latest version of every record, with its batch and receipt time.

    Ties on receipt time compare the allowlisted columns in the order of
    ``allowed`` (the jobs pass the source order).
    """
    order = [RECEIVED_AT, *allowed, BATCH]
    # Few records have a second version, so rows are dealt by record first and sorted only once.
    out = latest_versions(feed.select(RECORD_ID, *order).repartition(RECORD_ID), RECORD_ID, order)
    return out.select(RECORD_ID, *in_source_order(allowed), BATCH, RECEIVED_AT)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current records of the feed in ``folder``, as a plan."""
    return current_records(inputs.feed(spark, folder), inputs.allowlist(spark, folder))


def merge_batches(spark: SparkSession, root: str, feed: DataFrame, allowed: list[str]) -> DataFrame:
    """Merge the feed's not-yet-merged batches into the current-state table.

    The table below ``root`` is versioned: each merge writes a new version
    together with the list of all batches in it, and one log entry makes both
    current. Those batches are skipped later, so a replay merges nothing, and a
    merge that stops part-way leaves no trace and runs again. Merging several pending batches in one pass
    equals merging them one at a time, because the latest-version rule is
    associative, commutative and idempotent.
    """
    folder = current_folder(spark, root)
    state = spark.read.parquet(f"{folder}/current.parquet") if folder else None
    pending, batches = feed, feed.select(BATCH).distinct()
    if folder:
        merged = spark.read.parquet(f"{folder}/batches.parquet")
        pending, batches = feed.join(merged, BATCH, "left_anti"), batches.union(merged).distinct()
    if pending.isEmpty():
        return state if state is not None else current_records(feed.limit(0), allowed)
    incoming = current_records(pending, allowed)
    result = incoming if state is None else current_records(state.unionByName(incoming), allowed)
    version = f"{root}/versions/{new_run_id()}"
    publish(spark, root, version, {"current": result, "batches": batches})
    return spark.read.parquet(f"{version}/current.parquet")


def merge_dose_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's new batches into its current-state table."""
    return merge_batches(
        spark, progress_root(spark, "current_records", folder), inputs.feed(spark, folder), inputs.allowlist(spark, folder)
    )


# Manifest order of the allowlisted columns, for reference SQL.
ALLOWED_SQL = """paciente_id, paciente_idade, paciente_datanascimento, paciente_enumsexobiologico,
paciente_endereco_nmpais, paciente_endereco_uf, paciente_endereco_nmmunicipio, estabelecimento_valor,
estabelecimento_razaosocial, estalecimento_nofantasia, estabelecimento_uf, estabelecimento_municipio_nome,
vacina_categoria_codigo, vacina_categoria_nome, vacina_grupoatendimento_codigo, vacina_grupoatendimento_nome,
vacina_fabricante_nome, vacina_codigo, vacina_nome, vacina_dataaplicacao, vacina_descricao_dose"""

_DESC = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in ALLOWED_SQL.replace("\n", " ").split(","))

# DuckDB: the current records as a common table expression named ``current_rows``.
CURRENT_SQL = f"""
current_rows AS (
  SELECT documento_id, {ALLOWED_SQL}, lote, recebido_em FROM (
    SELECT *, row_number() OVER (
      PARTITION BY documento_id ORDER BY recebido_em DESC, {_DESC}, lote DESC) AS rn
    FROM dose_feed) WHERE rn = 1
)"""

MERGE_DOSE_CORRECTIONS_SQL = "WITH " + CURRENT_SQL + " SELECT * FROM current_rows"


def fact_from_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The immunization fact built from current records only.

    Superseded versions of corrected records no longer produce fact rows.
    """
    allowed = inputs.allowlist(spark, folder)
    staged = staging(current(spark, folder).select(*allowed), allowed, STAR.fills)
    return build_table(staged, STAR.fact)


FACT_FROM_CURRENT_RECORDS_SQL = (
    "WITH " + CURRENT_SQL + ", "
    + inputs.STAR_SQL.replace("FROM dose_feed", "FROM current_rows", 1)
    + " SELECT * FROM immunization"
)


def read_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest merged current-state table below ``root``.

    Analytics over current records can read this instead of deriving the
    latest versions from the raw feed on every run.
    """
    folder = current_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no current-state table below {root}")
    return spark.read.parquet(f"{folder}/current.parquet")
