"""Bed-occupancy search responses: flattening, saved searches, quarantine,
current records per hit and occupancy joined with dose activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, utc_date
from starmart.operators.current import latest_versions
from starmart.operators.matching import capped, keys_only, match, match_all, match_words
from starmart.plans.activity import site_counts
from starmart.plans.current_jobs import CURRENT_SQL, current
from starmart.session import progress_root, run_path
from starmart.sources.parquet import stage, upsert
from starmart.sources.search import HIT_COLUMNS, PAYLOAD, flatten, hits, quarantine
from starmart.sources.tables import read_table

STATE = ("estadoSigla", "MA")
CITY = ("municipio", "PINHEIRO")
SEARCH_SIZE = 10_000


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_responses")


def flatten_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return flatten(_responses(spark, folder))


def search_state_match(spark: SparkSession, folder: str) -> DataFrame:
    return match(flatten_search_responses(spark, folder), *STATE)


def search_state_city_match(spark: SparkSession, folder: str) -> DataFrame:
    return match_all(flatten_search_responses(spark, folder), [STATE, CITY])


def search_match_keys_only(spark: SparkSession, folder: str) -> DataFrame:
    return keys_only(search_state_city_match(spark, folder), ["resposta_id", "hit_id"])


def search_token_match(spark: SparkSession, folder: str) -> DataFrame:
    return match_words(flatten_search_responses(spark, folder), "municipio", "pinheiro")


def search_capped_matches(spark: SparkSession, folder: str) -> DataFrame:
    return capped(search_state_match(spark, folder), SEARCH_SIZE, ["hit_id", "resposta_id"])


def search_response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Responses without usable hits, written apart from the flattened hits."""
    return stage(quarantine(_responses(spark, folder)), f"{run_path(spark, 'search_quarantine')}/responses.parquet")


def latest_hits(responses: DataFrame) -> DataFrame:
    """Per hit id, the payload from the latest fetch (larger response id on ties).

    One response can return a hit id twice with different counts; the
    greatest payload (fields compared in order, nulls lowest) is kept, so the
    result never depends on arrival order.
    """
    h = hits(responses, keep=["buscado_em"]).where(F.col("has_source")).drop("has_source")
    out = latest_versions(h, "hit_id", ["buscado_em", "resposta_id"], carry=PAYLOAD)
    return out.select("hit_id", "resposta_id", "buscado_em", *PAYLOAD)


def latest_bed_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the responses' hits into a current-state table keyed by hit id."""
    root = progress_root(spark, "bed_occupancy", folder)
    return upsert(spark, root, latest_hits(_responses(spark, folder)), latest_hits_merge)


def latest_hits_merge(rows: DataFrame) -> DataFrame:
    """Reduce current-state rows and incoming rows to one per hit id."""
    out = latest_versions(rows, "hit_id", ["buscado_em", "resposta_id"], carry=PAYLOAD)
    return out.select("hit_id", "resposta_id", "buscado_em", *PAYLOAD)


def active(latest: DataFrame) -> DataFrame:
    return latest.where(~F.coalesce(F.col("excluido"), F.lit(False)))


def occupancy(latest: DataFrame, by: list[str] | None = None) -> DataFrame:
    """ICU beds, occupied beds and occupancy rate per state (and ``by`` columns)."""
    by = by or []
    a = active(latest)
    both = F.col("leitosUti").isNotNull() & F.col("ocupadosUti").isNotNull()
    g = a.groupBy("estadoSigla", *by).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("leitosUti").alias("uti_beds"),
        F.sum("ocupadosUti").alias("uti_occupied"),
        F.sum(F.when(both, F.col("ocupadosUti"))).alias("__num"),
        F.sum(F.when(both, F.col("leitosUti"))).alias("__den"),
    )
    rate = F.when(F.col("__den") != 0, F.col("__num") / F.col("__den"))
    return g.select("estadoSigla", *by, "records", "uti_beds", "uti_occupied", rate.cast("double").alias("uti_rate"))


def occupancy_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy(latest_hits(_responses(spark, folder)))


def occupancy_and_doses(occ: DataFrame, records: DataFrame) -> DataFrame:
    """Per state code from either side: current doses (0 if none) and ICU rate."""
    o = occ.where(F.col("estadoSigla").isNotNull()).select(F.col("estadoSigla").alias("state"), "uti_rate")
    d = (
        records.where(F.col("estabelecimento_uf").isNotNull())
        .groupBy(F.col("estabelecimento_uf").alias("state"))
        .agg(F.count(F.lit(1)).alias("doses"))
    )
    j = d.join(o, "state", "full_outer")
    return j.select("state", F.coalesce("doses", F.lit(0)).cast("bigint").alias("doses"), "uti_rate")


def occupancy_vs_doses_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy_and_doses(occupancy_by_state(spark, folder), current(spark, folder))


def site_occupancy(latest: DataFrame, sites: DataFrame) -> DataFrame:
    per = active(latest).groupBy("cnes").agg(
        F.count(F.lit(1)).alias("records"), F.sum("ocupadosUti").alias("uti_occupied")
    )
    j = per.join(sites, per["cnes"] == sites["estabelecimento_valor"], "inner")
    return j.select(F.col("cnes").alias("site_id"), "records", "uti_occupied", "doses", "patients")


def site_occupancy_and_doses(spark: SparkSession, folder: str) -> DataFrame:
    return site_occupancy(latest_hits(_responses(spark, folder)), site_counts(current(spark, folder)))


def _sql_count(path: str) -> str:
    v = f"(h.hit->'_source'->>'{path}')"
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN CAST({v} AS BIGINT) END AS {path}"


_SQL_PAYLOAD = ",\n  ".join(
    [f"h.hit->'_source'->>'{f}' AS {f}" for f in ["estadoSigla", "municipio", "cnes", "nomeEstabelecimento"]]
    + [_sql_count(f) for f in ["leitosClinicos", "leitosUti", "ocupadosClinicos", "ocupadosUti", "altas", "obitos"]]
    + [
        "h.hit->'_source'->>'notificadoEm' AS notificadoEm",
        "CASE (h.hit->'_source'->>'excluido') WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS excluido",
        "CASE WHEN (h.hit->'_source'->'origem') IS NULL OR json_type(h.hit->'_source'->'origem') <> 'OBJECT' THEN NULL"
        " ELSE struct_pack(sistema := h.hit->'_source'->'origem'->>'sistema',"
        " versao := h.hit->'_source'->'origem'->>'versao') END AS origem",
    ]
)

# DuckDB: every hit of every valid body, as ``flat`` (with buscado_em and has_source).
HITS_SQL = f"""
valid AS (SELECT resposta_id, buscado_em, corpo FROM search_responses WHERE json_valid(corpo)
  AND json_type(corpo, '$.hits.hits') = 'ARRAY'),
h AS (SELECT resposta_id, buscado_em, unnest(CAST(json_extract(corpo, '$.hits.hits') AS JSON[])) AS hit FROM valid),
flat AS (SELECT resposta_id, buscado_em, h.hit->>'_id' AS hit_id,
  ((h.hit->'_source') IS NOT NULL AND json_type(h.hit->'_source') = 'OBJECT') AS has_source,
  {_SQL_PAYLOAD} FROM h)"""

_COLS = ", ".join(HIT_COLUMNS)
FLATTEN_SEARCH_RESPONSES_SQL = f"WITH {HITS_SQL} SELECT {_COLS} FROM flat"
SEARCH_STATE_MATCH_SQL = f"WITH {HITS_SQL} SELECT {_COLS} FROM flat WHERE estadoSigla = 'MA'"
SEARCH_STATE_CITY_MATCH_SQL = (
    f"WITH {HITS_SQL} SELECT {_COLS} FROM flat WHERE estadoSigla = 'MA' AND municipio = 'PINHEIRO'"
)
SEARCH_MATCH_KEYS_ONLY_SQL = (
    f"WITH {HITS_SQL} SELECT resposta_id, hit_id FROM flat WHERE estadoSigla = 'MA' AND municipio = 'PINHEIRO'"
)
SEARCH_TOKEN_MATCH_SQL = f"""WITH {HITS_SQL} SELECT {_COLS} FROM flat
WHERE list_contains(regexp_split_to_array(lower(regexp_replace(municipio, '^\\s+|\\s+$', '', 'g')), '\\s+'), 'pinheiro')"""
SEARCH_CAPPED_MATCHES_SQL = f"""WITH {HITS_SQL} SELECT {_COLS} FROM flat WHERE estadoSigla = 'MA'
ORDER BY hit_id, resposta_id LIMIT 10000"""
SEARCH_RESPONSE_QUARANTINE_SQL = """SELECT DISTINCT resposta_id, status_http,
  CASE WHEN NOT json_valid(corpo) THEN 'unparsable'
       WHEN json_extract(corpo, '$.error') IS NOT NULL OR status_http <> 200 THEN 'error'
       WHEN json_type(corpo, '$.hits.hits') IS DISTINCT FROM 'ARRAY' THEN 'no_hits' END AS reason
FROM search_responses
WHERE NOT json_valid(corpo) OR json_extract(corpo, '$.error') IS NOT NULL OR status_http <> 200
  OR json_type(corpo, '$.hits.hits') IS DISTINCT FROM 'ARRAY'"""

_LATEST = f"""{HITS_SQL},
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hit_id
  ORDER BY buscado_em DESC, resposta_id DESC, {", ".join(p + " DESC NULLS LAST" for p in PAYLOAD)}) AS rn
  FROM flat WHERE has_source) WHERE rn = 1),
occ AS (SELECT estadoSigla, count(*) AS records, CAST(sum(leitosUti) AS BIGINT) AS uti_beds,
  CAST(sum(ocupadosUti) AS BIGINT) AS uti_occupied,
  CAST(sum(ocupadosUti) FILTER (WHERE leitosUti IS NOT NULL AND ocupadosUti IS NOT NULL) AS DOUBLE)
  / nullif(sum(leitosUti) FILTER (WHERE leitosUti IS NOT NULL AND ocupadosUti IS NOT NULL), 0) AS uti_rate
  FROM latest WHERE excluido IS NOT TRUE GROUP BY estadoSigla)"""
LATEST_BED_OCCUPANCY_SQL = f"""WITH {_LATEST} SELECT hit_id, resposta_id, buscado_em,
  {", ".join(PAYLOAD)} FROM latest"""
OCCUPANCY_BY_STATE_SQL = f"WITH {_LATEST} SELECT * FROM occ"
OCCUPANCY_VS_DOSES_BY_STATE_SQL = f"""WITH {_LATEST}, {CURRENT_SQL},
d AS (SELECT estabelecimento_uf AS state, count(*) AS doses FROM current_rows WHERE estabelecimento_uf IS NOT NULL
  GROUP BY 1)
SELECT coalesce(d.state, o.estadoSigla) AS state, coalesce(d.doses, 0) AS doses, o.uti_rate
FROM d FULL OUTER JOIN (SELECT * FROM occ WHERE estadoSigla IS NOT NULL) o ON d.state = o.estadoSigla"""
SITE_OCCUPANCY_AND_DOSES_SQL = f"""WITH {_LATEST}, {CURRENT_SQL},
s AS (SELECT estabelecimento_valor, count(*) AS doses, count(DISTINCT CASE WHEN paciente_id IS NOT NULL
  AND paciente_id <> '' AND paciente_id <> 'null' THEN paciente_id END) AS patients FROM current_rows GROUP BY 1),
o AS (SELECT cnes, count(*) AS records, CAST(sum(ocupadosUti) AS BIGINT) AS uti_occupied FROM latest
  WHERE excluido IS NOT TRUE GROUP BY 1)
SELECT cnes AS site_id, records, uti_occupied, doses, patients FROM o JOIN s ON o.cnes = s.estabelecimento_valor"""



def weekly_occupancy(responses: DataFrame) -> DataFrame:
    """ICU occupancy per state and fetch week, from each hit's latest fetch in that week.

    A hit fetched several times in one week counts once, with the payload
    ``latest_hits`` would pick within that week; excluded records are left out.
    """
    h = hits(responses, keep=["buscado_em"]).where(F.col("has_source")).drop("has_source")
    h = h.withColumn("week_start", F.trunc(utc_date("buscado_em"), "week"))
    per = latest_versions(h, ["hit_id", "week_start"], ["buscado_em", "resposta_id"], carry=PAYLOAD)
    return occupancy(per, ["week_start"])


def weekly_occupancy_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_occupancy(_responses(spark, folder))


WEEKLY_OCCUPANCY_BY_STATE_SQL = f"""WITH {HITS_SQL},
w AS (SELECT *, CAST(date_trunc('week', CAST(timezone('UTC', buscado_em) AS DATE)) AS DATE) AS week_start
  FROM flat WHERE has_source),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hit_id, week_start
  ORDER BY buscado_em DESC, resposta_id DESC, {", ".join(p + " DESC NULLS LAST" for p in PAYLOAD)}) AS rn FROM w)
  WHERE rn = 1)
SELECT estadoSigla, week_start, count(*) AS records, CAST(sum(leitosUti) AS BIGINT) AS uti_beds,
  CAST(sum(ocupadosUti) AS BIGINT) AS uti_occupied,
  CAST(sum(ocupadosUti) FILTER (WHERE leitosUti IS NOT NULL AND ocupadosUti IS NOT NULL) AS DOUBLE)
  / nullif(sum(leitosUti) FILTER (WHERE leitosUti IS NOT NULL AND ocupadosUti IS NOT NULL), 0) AS uti_rate
FROM l WHERE excluido IS NOT TRUE GROUP BY estadoSigla, week_start"""


def doses_occupancy_lags(doses: DataFrame, occupancy_weeks: DataFrame, max_lag: int = 8) -> DataFrame:
    """Correlation per state between weekly doses and ICU occupancy ``lag`` weeks later.

    ``doses`` has (state, week_start, doses); ``occupancy_weeks`` has
    (state, week_start, uti_rate). Both are one row per state and week, so
    the lagged pairs are a join of two small tables on (state, week).
    """
    lagged = doses.select(
        "state", "doses", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_weeks"), "week_start"
    ).withColumn("week_start", F.date_add("week_start", F.col("lag_weeks") * 7))
    occ = occupancy_weeks.where(F.col("uti_rate").isNotNull()).select("state", "week_start", "uti_rate")
    pairs = lagged.join(occ, ["state", "week_start"]).withColumn("x", F.col("doses").cast("double"))
    g = pairs.groupBy("state", "lag_weeks").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("x").alias("sx"), F.sum("uti_rate").alias("sy"),
        F.sum(F.col("x") * F.col("uti_rate")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("uti_rate") * F.col("uti_rate")).alias("syy"),
    )
    # Pearson correlation from sums; null when either side does not vary.
    num = F.col("weeks") * F.col("sxy") - F.col("sx") * F.col("sy")
    den = (F.col("weeks") * F.col("sxx") - F.col("sx") ** 2) * (F.col("weeks") * F.col("syy") - F.col("sy") ** 2)
    r = F.when(den > 0, F.try_divide(num, F.sqrt(den)))
    return g.select("state", F.col("lag_weeks").cast("int").alias("lag_weeks"), "weeks", r.alias("correlation"))


def occupancy_vs_doses_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """How weekly doses in a state relate to its ICU occupancy up to eight weeks later."""
    rec = current(spark, folder)
    dose = to_date("vacina_dataaplicacao")
    d = rec.where(dose.isNotNull() & (dose <= utc_date("recebido_em")) & F.col("estabelecimento_uf").isNotNull())
    doses = d.groupBy(F.col("estabelecimento_uf").alias("state"), F.trunc(dose, "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("doses")
    )
    occ = weekly_occupancy(_responses(spark, folder)).withColumnRenamed("estadoSigla", "state")
    return doses_occupancy_lags(doses, occ)
