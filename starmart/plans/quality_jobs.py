"""Checks on the feed and the star: profiles, duplicate ids, orphans,
reconciliation, fan-out, per-batch gates, quarantine and declared types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, to_int, utc_date
from starmart.immunization import BATCH, RECEIVED_AT, RECORD_ID, STAR
from starmart.operators import dependencies
from starmart.operators.clean import any_null, filter_any_null, staging
from starmart.operators.conform import column_stats, conform, declared_types, rejects
from starmart.operators.cube import count_by, join_weighted
from starmart.operators.quality import duplicate_keys, orphan_keys, profile
from starmart.operators.star import build_star
from starmart.plans import inputs
from starmart.plans.current_jobs import current
from starmart.plans.inputs import STAR_SQL, sql_date, sql_int
from starmart.plans.star_jobs import full_refresh
from starmart.session import run_path
from starmart.sources.parquet import write_parquet
from starmart.sources.tables import read_table
from starmart.spec import StarSpec


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile(inputs.feed(spark, folder))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which staged columns of current records determine which others, to choose and check the keys of the star's dimensions."""
    records = staging(current(spark, folder), inputs.allowlist(spark, folder), STAR.fills)
    return dependencies.column_dependencies(records, run_path(spark, "column_dependencies"))


def duplicate_dimension_ids(spark: SparkSession, folder: str) -> DataFrame:
    s = inputs.stored_star(spark, folder, "duplicate_dimension_ids")
    return reduce(DataFrame.unionByName, [duplicate_keys(s[d.name], "id", d.name) for d in STAR.dimensions])


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = inputs.stored_star(spark, folder, "orphan_fact_keys")
    fact = s["immunization"]
    return reduce(
        DataFrame.unionByName,
        [orphan_keys(fact, fk.fact_column, s[fk.dimension], fk.dimension_column) for fk in STAR.foreign_keys],
    )


def reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows accounted for as no-patient, collapsed or fact rows."""
    fact_rows = fact.agg(F.count(F.lit(1))).scalar()
    return staged.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("paciente_id").isNull()).alias("no_patient_rows"),
    ).select(
        "source_rows",
        "no_patient_rows",
        (F.col("source_rows") - F.col("no_patient_rows")).alias("candidate_rows"),
        (F.col("source_rows") - F.col("no_patient_rows") - fact_rows).alias("collapsed_rows"),
        fact_rows.alias("fact_rows"),
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    staged = inputs.staged(spark, folder)
    return reconciliation(staged, build_star(staged, STAR)["immunization"])


def rows_with_any_null(spark: SparkSession, folder: str) -> DataFrame:
    fact = inputs.table(spark, folder, "immunization")
    return filter_any_null(fact, fact.columns)


def fanout(star: dict[str, DataFrame]) -> DataFrame:
    """Grand totals of both reports against the fact row count.

    A grand total is the weighted join total, the empty grouping set of
    the report's cube, computed without expanding the other sets.
    """
    fact = star["immunization"]
    fact_rows = fact.agg(F.count(F.lit(1))).scalar()
    w = count_by(fact, ["health_institution_id", "vaccines_id"])
    inst = join_weighted(w, star["health_institution"], "health_institution_id", "id", {})
    inst = join_weighted(inst, star["vaccines"], "vaccines_id", "id", {})
    sup = join_weighted(count_by(fact, ["vaccines_id"]), star["vaccines"], "vaccines_id", "id", {})
    totals = [
        inst.agg(F.coalesce(F.sum("__weight"), F.lit(0)).alias("grand_total")).select(
            F.lit("institution_vaccine_report").alias("report_name"), "grand_total"
        ),
        sup.agg(F.coalesce(F.sum("__weight"), F.lit(0)).alias("grand_total")).select(
            F.lit("supplier_vaccine_report").alias("report_name"), "grand_total"
        ),
    ]
    return reduce(DataFrame.unionByName, totals).select(
        "report_name",
        F.col("grand_total").cast("bigint").alias("grand_total"),
        fact_rows.alias("fact_rows"),
        (F.col("grand_total") - fact_rows).cast("bigint").alias("excess"),
    )


def fanout_inflation(spark: SparkSession, folder: str) -> DataFrame:
    return fanout(inputs.star(spark, folder))


def fatal_null(star: StarSpec = STAR) -> F.Column:
    """True on feed rows whose nulls would stop the load."""
    required = F.col("paciente_id").isNotNull() & any_null(list(star.fatal_with_required))
    return any_null(list(star.always_fatal)) | required


def fatal_columns(allowed: list[str], star: StarSpec = STAR) -> F.Column:
    """The fatal null columns of a row, in manifest order."""
    has_id = F.col("paciente_id").isNotNull()
    parts = []
    for c in allowed:
        if c in star.always_fatal:
            parts.append(F.when(F.col(c).isNull(), F.lit(c)))
        elif c in star.fatal_with_required:
            parts.append(F.when(has_id & F.col(c).isNull(), F.lit(c)))
    return F.array_compact(F.array(*parts))


def batch_gates(feed: DataFrame) -> DataFrame:
    return feed.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fatal_null()).alias("fatal_null_rows")
    ).withColumn("passed", F.col("fatal_null_rows") == 0)


def batch_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    return batch_gates(inputs.feed(spark, folder))


def quarantine_and_load(spark: SparkSession, feed: DataFrame, allowed: list[str], root: str):
    """Set aside rows with fatal nulls, then load the star from the rest.

    The quarantined rows are written to their own table first; the rest go
    through the gated full load. Returns the quarantine and the load result.
    """
    held = feed.where(fatal_null()).withColumn("null_columns", fatal_columns(allowed))
    write_parquet(held, f"{root}/quarantine.parquet")
    result = full_refresh(spark, feed.where(~fatal_null()), allowed, f"{root}/star")
    return spark.read.parquet(f"{root}/quarantine.parquet"), result


def fatal_null_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    quarantine, _ = quarantine_and_load(
        spark, inputs.feed(spark, folder), inputs.allowlist(spark, folder), run_path(spark, "quarantine")
    )
    return quarantine.select(RECORD_ID, BATCH, "null_columns")


def late_arrivals(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per batch: rows, dated rows, rows received more than a week after the dose, max lag."""
    d = to_date("vacina_dataaplicacao")
    lag = F.datediff(utc_date(RECEIVED_AT), d)
    return feed.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("dated_rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def late_arrivals_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(inputs.feed(spark, folder))


def completed_years(birth: F.Column, on: F.Column) -> F.Column:
    """Whole years from ``birth`` to ``on``; a 29 February birthday is
    reached on 1 March in other years."""
    leap_birthday = (F.month(birth) == 2) & (F.dayofmonth(birth) == 29)
    y = F.year(on)
    leap_year = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    bm = F.when(leap_birthday & ~leap_year, 3).otherwise(F.month(birth))
    bd = F.when(leap_birthday & ~leap_year, 1).otherwise(F.dayofmonth(birth))
    before = (F.month(on) < bm) | ((F.month(on) == bm) & (F.dayofmonth(on) < bd))
    return (y - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def age_mismatches(feed: DataFrame) -> DataFrame:
    age = to_int("paciente_idade")
    birth, dose = to_date("paciente_datanascimento"), to_date("vacina_dataaplicacao")
    d = feed.where(F.col("paciente_id").isNotNull()).select(
        RECORD_ID, "paciente_id", "paciente_idade", age.alias("__age"),
        completed_years(birth, dose).alias("computed_age"),
    )
    d = d.where(F.col("__age").isNotNull() & F.col("computed_age").isNotNull())
    return d.where(F.col("__age") != F.col("computed_age")).drop("__age")


def age_birthdate_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return age_mismatches(inputs.feed(spark, folder))


def _declared(spark: SparkSession, folder: str, table: str) -> list[dict]:
    return declared_types(read_table(spark, folder, "declared_columns"), table)


def conform_fact_types(spark: SparkSession, folder: str) -> DataFrame:
    """The fact cast to its declared types; rejected rows are written apart."""
    fact = inputs.table(spark, folder, "immunization")
    cols = _declared(spark, folder, "immunization")
    write_parquet(rejects(fact, cols), f"{run_path(spark, 'cast_rejects')}/immunization.parquet")
    return conform(fact, cols)


def cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejects(inputs.table(spark, folder, "immunization"), _declared(spark, folder, "immunization"))


def conform_patient_types(spark: SparkSession, folder: str) -> DataFrame:
    return conform(inputs.table(spark, folder, "patient"), _declared(spark, folder, "patient"))


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared star column with its description, nulls and cast failures."""
    declared = read_table(spark, folder, "declared_columns")
    s = inputs.stored_star(spark, folder, "column_catalog")
    stats = reduce(
        DataFrame.unionByName,
        [column_stats(s[t.name], t.name, declared_types(declared, t.name)) for t in STAR.tables],
    )
    d = declared.select(
        F.col("tabela").alias("table_name"),
        F.col("coluna").alias("column_name"),
        F.col("posicao").alias("position"),
        F.col("tipo").alias("declared_type"),
        F.col("coluna_origem").alias("source_column"),
        F.col("descricao").alias("description"),
    ).distinct()
    return d.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "position", "declared_type", "source_column", "description",
        "rows", "null_count", "cast_failures",
    )


# Reference SQL (DuckDB) for the checks above.

FEED_COLUMNS = [
    "documento_id", "paciente_id", "paciente_idade", "paciente_datanascimento", "paciente_enumsexobiologico",
    "paciente_endereco_nmpais", "paciente_endereco_uf", "paciente_endereco_nmmunicipio",
    "estabelecimento_valor", "estabelecimento_razaosocial", "estalecimento_nofantasia", "estabelecimento_uf",
    "estabelecimento_municipio_nome", "vacina_categoria_codigo", "vacina_categoria_nome",
    "vacina_grupoatendimento_codigo", "vacina_grupoatendimento_nome", "vacina_fabricante_nome",
    "vacina_codigo", "vacina_nome", "vacina_dataaplicacao", "vacina_descricao_dose", "sistema_origem",
    "vacina_lote", "observacao", "lote", "recebido_em",
]
MANIFEST_ORDER = FEED_COLUMNS[1:22]

FEED_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM dose_feed)) AS d FROM dose_feed) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM dose_feed WHERE {c} IS NULL) AS null_count, "
        "n AS row_count, n - d AS repeated_rows FROM t"
        for c in FEED_COLUMNS
    )
)

_DIMS = ["vaccines", "health_institution", "category", "population_group", "patient"]
DUPLICATE_DIMENSION_IDS_SQL = "WITH " + STAR_SQL + " " + " UNION ALL ".join(
    f"SELECT '{d}' AS table_name, id, count(*) AS row_count FROM {d} GROUP BY id HAVING count(*) > 1" for d in _DIMS
)

_FKS = [("patient_id", "patient"), ("health_institution_id", "health_institution"), ("category_id", "category"),
        ("population_group_id", "population_group"), ("vaccines_id", "vaccines")]
ORPHAN_FACT_KEYS_SQL = "WITH " + STAR_SQL + " " + " UNION ALL ".join(
    f"SELECT '{fk}' AS fk_column, {fk} AS key_value, count(*) AS fact_rows FROM immunization f "
    f"WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.id = f.{fk}) GROUP BY {fk}"
    for fk, d in _FKS
)

LOAD_RECONCILIATION_SQL = "WITH " + STAR_SQL + """
SELECT count(*) AS source_rows, count(*) FILTER (WHERE paciente_id IS NULL) AS no_patient_rows,
  count(*) - count(*) FILTER (WHERE paciente_id IS NULL) AS candidate_rows,
  count(*) - count(*) FILTER (WHERE paciente_id IS NULL) - (SELECT count(*) FROM immunization) AS collapsed_rows,
  (SELECT count(*) FROM immunization) AS fact_rows
FROM staging"""

ROWS_WITH_ANY_NULL_SQL = "WITH " + STAR_SQL + """
SELECT * FROM immunization WHERE patient_id IS NULL OR health_institution_id IS NULL OR category_id IS NULL
  OR population_group_id IS NULL OR vaccines_id IS NULL OR vaccines_dose IS NULL OR jab_date IS NULL"""

FANOUT_INFLATION_SQL = "WITH " + STAR_SQL + """,
g AS (
  SELECT 'institution_vaccine_report' AS report_name, count(*) AS grand_total FROM immunization f
    JOIN health_institution h ON f.health_institution_id = h.id JOIN vaccines v ON f.vaccines_id = v.id
  UNION ALL
  SELECT 'supplier_vaccine_report', count(*) FROM immunization f JOIN vaccines v ON f.vaccines_id = v.id)
SELECT report_name, grand_total, (SELECT count(*) FROM immunization) AS fact_rows,
  grand_total - (SELECT count(*) FROM immunization) AS excess FROM g"""

_ALWAYS = list(STAR.always_fatal)
_WITH_ID = list(STAR.fatal_with_required)
_FATAL_SQL = "(" + " OR ".join(f"{c} IS NULL" for c in _ALWAYS) + " OR (paciente_id IS NOT NULL AND (" + " OR ".join(
    f"{c} IS NULL" for c in _WITH_ID) + ")))"

BATCH_GATE_REPORT_SQL = f"""SELECT lote, count(*) AS rows, count(*) FILTER (WHERE {_FATAL_SQL}) AS fatal_null_rows,
  count(*) FILTER (WHERE {_FATAL_SQL}) = 0 AS passed FROM dose_feed GROUP BY lote"""

_NULL_LIST = ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" if c in _ALWAYS
    else f"CASE WHEN paciente_id IS NOT NULL AND {c} IS NULL THEN '{c}' END"
    for c in MANIFEST_ORDER if c in _ALWAYS or c in _WITH_ID
)
FATAL_NULL_QUARANTINE_SQL = f"""SELECT documento_id, lote, list_filter([{_NULL_LIST}], lambda x: x IS NOT NULL) AS null_columns
FROM dose_feed WHERE {_FATAL_SQL}"""

_DOSE = sql_date("vacina_dataaplicacao")
LATE_ARRIVALS_BY_BATCH_SQL = f"""WITH d AS (SELECT lote, {_DOSE} AS dd,
  CAST(CAST(timezone('UTC', recebido_em) AS DATE) - {_DOSE} AS INTEGER) AS lag FROM dose_feed)
SELECT lote, count(*) AS rows, count(dd) AS dated_rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
  max(lag) AS max_lag_days FROM d GROUP BY lote"""

_B = sql_date("paciente_datanascimento")
AGE_BIRTHDATE_MISMATCH_SQL = f"""WITH d AS (
  SELECT documento_id, paciente_id, paciente_idade, {sql_int('paciente_idade')} AS age, {_B} AS b, {_DOSE} AS o
  FROM dose_feed WHERE paciente_id IS NOT NULL),
e AS (SELECT *, CASE WHEN month(b) = 2 AND day(b) = 29 AND NOT ((year(o) % 4 = 0 AND year(o) % 100 <> 0)
    OR year(o) % 400 = 0) THEN 3 ELSE month(b) END AS bm,
  CASE WHEN month(b) = 2 AND day(b) = 29 AND NOT ((year(o) % 4 = 0 AND year(o) % 100 <> 0)
    OR year(o) % 400 = 0) THEN 1 ELSE day(b) END AS bd FROM d WHERE age IS NOT NULL AND b IS NOT NULL AND o IS NOT NULL),
f AS (SELECT *, CAST(year(o) - year(b) - CASE WHEN month(o) < bm OR (month(o) = bm AND day(o) < bd) THEN 1 ELSE 0 END
  AS INTEGER) AS computed_age FROM e)
SELECT documento_id, paciente_id, paciente_idade, computed_age FROM f WHERE age <> computed_age"""

_FACT_TYPES = [("patient_id", "string"), ("health_institution_id", "int"), ("category_id", "int"),
               ("population_group_id", "string"), ("vaccines_id", "int"), ("vaccines_dose", "string"),
               ("jab_date", "date")]
_PATIENT_TYPES = [("id", "string"), ("age", "int"), ("birthdate", "date"), ("gender", "string"),
                  ("country", "string"), ("state", "string"), ("city", "string")]


def _sql_convert(c: str, t: str) -> str:
    return sql_int(c) if t == "int" else sql_date(c) if t == "date" else c


def _sql_fails(c: str, t: str) -> str:
    return "FALSE" if t == "string" else f"({c} IS NOT NULL AND {_sql_convert(c, t)} IS NULL)"


def _sql_conform(table: str, types) -> str:
    bad = " OR ".join(_sql_fails(c, t) for c, t in types)
    sel = ", ".join(f"{_sql_convert(c, t)} AS {c}" for c, t in types)
    return f"WITH {STAR_SQL} SELECT DISTINCT {sel} FROM {table} WHERE NOT ({bad})"


CONFORM_FACT_TYPES_SQL = _sql_conform("immunization", _FACT_TYPES)
CONFORM_PATIENT_TYPES_SQL = _sql_conform("patient", _PATIENT_TYPES)
CAST_REJECTS_SQL = (
    f"WITH {STAR_SQL} SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {_sql_fails(c, t)} THEN '{c}' END" for c, t in _FACT_TYPES)
    + "], lambda x: x IS NOT NULL) AS failed_columns FROM immunization WHERE "
    + " OR ".join(_sql_fails(c, t) for c, t in _FACT_TYPES)
)

_TABLE_TYPES = {
    "vaccines": [("id", "int"), ("name", "string"), ("supplier", "string")],
    "health_institution": [("id", "int"), ("name", "string"), ("organization", "string"), ("state", "string"),
                           ("city", "string")],
    "category": [("id", "int"), ("name", "string")],
    "population_group": [("id", "string"), ("name", "string")],
    "patient": _PATIENT_TYPES,
    "immunization": _FACT_TYPES,
}
COLUMN_CATALOG_SQL = (
    f"WITH {STAR_SQL}, stats AS ("
    + " UNION ALL ".join(
        f"SELECT '{tb}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) "
        f"AS null_count, count(*) FILTER (WHERE {_sql_fails(c, t)}) AS cast_failures FROM {tb}"
        for tb, types in _TABLE_TYPES.items() for c, t in types
    )
    + """), d AS (SELECT DISTINCT tabela AS table_name, coluna AS column_name, posicao AS position,
  tipo AS declared_type, coluna_origem AS source_column, descricao AS description FROM declared_columns)
SELECT d.*, rows, null_count, cast_failures FROM d LEFT JOIN stats USING (table_name, column_name)"""
)
