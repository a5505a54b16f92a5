"""Vaccination activity over current dose records: time series, intervals,
schedules, sites, age bands and residence/site state pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, to_int
from starmart.functions.text import canonical, normalized_name, upper_trim
from starmart.immunization import BOOSTERS, FIRST_DOSE, SECOND_DOSE, SINGLE_DOSE
from starmart.operators.clean import present_id
from starmart.plans import inputs
from starmart.plans.current_jobs import CURRENT_SQL, current
from starmart.plans.inputs import sql_canon, sql_date, sql_int, sql_present_id, sql_trim

DOSE_DATE = "vacina_dataaplicacao"
LABEL = "vacina_descricao_dose"
PATIENT = "paciente_id"
SITE = "estabelecimento_valor"
SITE_STATE = "estabelecimento_uf"


def dated(df: DataFrame) -> DataFrame:
    """Rows whose dose date converts, with it as ``dose_date``."""
    return df.withColumn("dose_date", to_date(DOSE_DATE)).where(F.col("dose_date").isNotNull())


def daily_counts(records: DataFrame) -> DataFrame:
    return dated(records).groupBy(SITE_STATE, "dose_date").agg(F.count(F.lit(1)).alias("doses"))


def weekly_counts(records: DataFrame) -> DataFrame:
    """Doses per week (starting Monday) and vaccine name."""
    d = dated(records).withColumn("week_start", F.trunc("dose_date", "week"))
    return d.groupBy("week_start", "vacina_nome").agg(F.count(F.lit(1)).alias("doses"))


def _patient_doses(records: DataFrame) -> DataFrame:
    """Dated rows of usable patient ids, with the canonical dose label."""
    return dated(records.where(present_id(PATIENT))).withColumn("dose_label", canonical(LABEL))


def dose_intervals(records: DataFrame, with_vaccine: bool = False) -> DataFrame:
    """Per patient, days from the earliest first dose to the earliest second dose.

    With ``with_vaccine``, also the vaccine name of the first-dose row that
    gives the first date (smallest name on ties, nulls last).
    """
    d = _patient_doses(records)
    first = F.when(
        F.col("dose_label") == FIRST_DOSE,
        F.struct(F.col("dose_date"), F.col("vacina_nome").isNull().alias("n"), F.col("vacina_nome")),
    )
    second = F.when(F.col("dose_label") == SECOND_DOSE, F.col("dose_date"))
    per = d.groupBy(PATIENT).agg(F.min(first).alias("f"), F.min(second).alias("second_dose_date"))
    per = per.where(F.col("f").isNotNull() & F.col("second_dose_date").isNotNull())
    cols = [
        PATIENT,
        F.col("f.dose_date").alias("first_dose_date"),
        "second_dose_date",
        F.datediff("second_dose_date", F.col("f.dose_date")).alias("interval_days"),
    ]
    if with_vaccine:
        cols.append(F.col("f.vacina_nome").alias("vacina_nome"))
    return per.select(*cols)


def interval_summary(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("vacina_nome").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("interval_days").alias("mean_days"),
        F.min("interval_days").alias("min_days"),
        F.max("interval_days").alias("max_days"),
    )


def completed_schedules(records: DataFrame) -> DataFrame:
    """Patients who completed a primary schedule, by the state of the
    site of their earliest completing dose (smallest state on ties, nulls last)."""
    d = _patient_doses(records).where(F.col("dose_label").isin(SECOND_DOSE, SINGLE_DOSE))
    first = F.min(F.struct(F.col("dose_date"), F.col(SITE_STATE).isNull().alias("n"), F.col(SITE_STATE)))
    per = d.groupBy(PATIENT).agg(first.alias("f"))
    return per.groupBy(F.col(f"f.{SITE_STATE}").alias(SITE_STATE)).agg(F.count(F.lit(1)).alias("patients"))


def site_counts(records: DataFrame) -> DataFrame:
    """Dose records and distinct usable patient ids per site.

    The distinct count is planned as an aggregate on (site, patient) first,
    so a site holding a large share of the rows is spread over many tasks.
    """
    pid = F.when(present_id(PATIENT), F.col(PATIENT))
    return records.groupBy(SITE).agg(
        F.count(F.lit(1)).alias("doses"), F.count_distinct(pid).alias("patients")
    )


def top_sites(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest sites per state (doses descending, site id ascending, nulls last)."""
    per = records.groupBy(SITE_STATE, SITE).agg(F.count(F.lit(1)).alias("doses"))
    w = Window.partitionBy(SITE_STATE).orderBy(F.col("doses").desc(), F.col(SITE).asc_nulls_last())
    ranked = per.withColumn("site_rank", F.row_number().over(w)).where(F.col("site_rank") <= k)
    return ranked.select(SITE_STATE, "site_rank", SITE, "doses")


def age_band(age: F.Column) -> F.Column:
    return (
        F.when(age.isNull() | (age < 0) | (age > 130), "unknown")
        .when(age <= 11, "0-11")
        .when(age <= 17, "12-17")
        .when(age <= 59, "18-59")
        .when(age <= 79, "60-79")
        .otherwise("80+")
    )


def age_band_pivot(records: DataFrame) -> DataFrame:
    """Dose counts per age band, one column per kind of dose.

    The kinds are fixed, so the pivot is one pass of conditional counts.
    """
    label = canonical(LABEL)
    kind = (
        F.when(label == FIRST_DOSE, "first_dose")
        .when(label == SECOND_DOSE, "second_dose")
        .when(label == SINGLE_DOSE, "single_dose")
        .when(label.isin(*BOOSTERS), "booster")
        .otherwise("other")
    )
    d = records.select(age_band(to_int("paciente_idade")).alias("age_band"), kind.alias("kind"))
    kinds = ["first_dose", "second_dose", "single_dose", "booster", "other"]
    return d.groupBy("age_band").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])


def cross_state(records: DataFrame) -> DataFrame:
    p, s = upper_trim("paciente_endereco_uf"), upper_trim(SITE_STATE)
    d = records.select(p.alias("patient_state"), s.alias("site_state"))
    d = d.where(F.col("patient_state").isNotNull() & F.col("site_state").isNotNull())
    d = d.where(F.col("patient_state") != F.col("site_state"))
    return d.groupBy("patient_state", "site_state").agg(F.count(F.lit(1)).alias("doses"))


def label_conflicts(records: DataFrame) -> DataFrame:
    d = _patient_doses(records).where(F.col("dose_label").isNotNull())
    g = d.groupBy(PATIENT, "dose_label").agg(
        F.count_distinct("dose_date").alias("dates"),
        F.min("dose_date").alias("first_date"),
        F.max("dose_date").alias("last_date"),
    )
    return g.where(F.col("dates") > 1)


def daily_doses_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return daily_counts(current(spark, folder))


def weekly_doses_by_vaccine(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_counts(current(spark, folder))


def second_dose_interval(spark: SparkSession, folder: str) -> DataFrame:
    return dose_intervals(current(spark, folder))


def interval_stats_by_vaccine(spark: SparkSession, folder: str) -> DataFrame:
    return interval_summary(dose_intervals(current(spark, folder), with_vaccine=True))


def completed_schedule_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return completed_schedules(current(spark, folder))


def site_activity(spark: SparkSession, folder: str) -> DataFrame:
    return site_counts(current(spark, folder))


def top_sites_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return top_sites(current(spark, folder))


def age_band_dose_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return age_band_pivot(current(spark, folder))


def cross_state_doses(spark: SparkSession, folder: str) -> DataFrame:
    return cross_state(current(spark, folder))


def dose_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return label_conflicts(current(spark, folder))


_DATED = f"""dated AS (SELECT *, {sql_date(DOSE_DATE)} AS dose_date FROM current_rows
  WHERE {sql_date(DOSE_DATE)} IS NOT NULL)"""
_PATIENT_DOSES = _DATED + f""", pd AS (SELECT *, {sql_canon(LABEL)} AS dose_label FROM dated
  WHERE {sql_present_id(PATIENT)})"""

DAILY_DOSES_BY_STATE_SQL = f"""WITH {CURRENT_SQL}, {_DATED}
SELECT estabelecimento_uf, dose_date, count(*) AS doses FROM dated GROUP BY ALL"""

WEEKLY_DOSES_BY_VACCINE_SQL = f"""WITH {CURRENT_SQL}, {_DATED}
SELECT CAST(date_trunc('week', dose_date) AS DATE) AS week_start, vacina_nome, count(*) AS doses
FROM dated GROUP BY ALL"""

_INTERVALS = f"""{_PATIENT_DOSES},
firsts AS (SELECT paciente_id, min(dose_date) AS first_dose_date FROM pd WHERE dose_label = '{FIRST_DOSE}' GROUP BY 1),
seconds AS (SELECT paciente_id, min(dose_date) AS second_dose_date FROM pd WHERE dose_label = '{SECOND_DOSE}' GROUP BY 1),
intervals AS (SELECT f.paciente_id, first_dose_date, second_dose_date,
  CAST(second_dose_date - first_dose_date AS INTEGER) AS interval_days
  FROM firsts f JOIN seconds s USING (paciente_id))"""

SECOND_DOSE_INTERVAL_SQL = f"WITH {CURRENT_SQL}, {_INTERVALS} SELECT * FROM intervals"

INTERVAL_STATS_BY_VACCINE_SQL = f"""WITH {CURRENT_SQL}, {_INTERVALS},
names AS (SELECT i.paciente_id, min(p.vacina_nome) AS vacina_nome, any_value(i.interval_days) AS interval_days
  FROM intervals i JOIN pd p ON p.paciente_id = i.paciente_id AND p.dose_label = '{FIRST_DOSE}'
   AND p.dose_date = i.first_dose_date GROUP BY i.paciente_id)
SELECT vacina_nome, count(*) AS patients, avg(interval_days) AS mean_days,
  min(interval_days) AS min_days, max(interval_days) AS max_days FROM names GROUP BY ALL"""

COMPLETED_SCHEDULE_BY_STATE_SQL = f"""WITH {CURRENT_SQL}, {_PATIENT_DOSES},
c AS (SELECT paciente_id, estabelecimento_uf, row_number() OVER (PARTITION BY paciente_id
  ORDER BY dose_date, estabelecimento_uf NULLS LAST) AS rn FROM pd
  WHERE dose_label IN ('{SECOND_DOSE}', '{SINGLE_DOSE}'))
SELECT estabelecimento_uf, count(*) AS patients FROM c WHERE rn = 1 GROUP BY ALL"""

SITE_ACTIVITY_SQL = f"""WITH {CURRENT_SQL}
SELECT estabelecimento_valor, count(*) AS doses,
  count(DISTINCT CASE WHEN {sql_present_id(PATIENT)} THEN paciente_id END) AS patients
FROM current_rows GROUP BY ALL"""

TOP_SITES_PER_STATE_SQL = f"""WITH {CURRENT_SQL},
s AS (SELECT estabelecimento_uf, estabelecimento_valor, count(*) AS doses FROM current_rows GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY estabelecimento_uf
  ORDER BY doses DESC, estabelecimento_valor ASC NULLS LAST) AS INTEGER) AS site_rank FROM s)
SELECT estabelecimento_uf, site_rank, estabelecimento_valor, doses FROM r WHERE site_rank <= 5"""

_AGE = sql_int("paciente_idade")
_LABEL = sql_canon(LABEL)
AGE_BAND_DOSE_PIVOT_SQL = f"""WITH {CURRENT_SQL},
b AS (SELECT CASE WHEN {_AGE} IS NULL OR {_AGE} < 0 OR {_AGE} > 130 THEN 'unknown'
  WHEN {_AGE} <= 11 THEN '0-11' WHEN {_AGE} <= 17 THEN '12-17' WHEN {_AGE} <= 59 THEN '18-59'
  WHEN {_AGE} <= 79 THEN '60-79' ELSE '80+' END AS age_band, {_LABEL} AS l FROM current_rows)
SELECT age_band,
  count(*) FILTER (WHERE l = '{FIRST_DOSE}') AS first_dose,
  count(*) FILTER (WHERE l = '{SECOND_DOSE}') AS second_dose,
  count(*) FILTER (WHERE l = '{SINGLE_DOSE}') AS single_dose,
  count(*) FILTER (WHERE l IN ('{BOOSTERS[0]}', '{BOOSTERS[1]}')) AS booster,
  count(*) FILTER (WHERE l IS NULL OR l NOT IN ('{FIRST_DOSE}', '{SECOND_DOSE}', '{SINGLE_DOSE}',
    '{BOOSTERS[0]}', '{BOOSTERS[1]}')) AS other
FROM b GROUP BY ALL"""

CROSS_STATE_DOSES_SQL = f"""WITH {CURRENT_SQL},
s AS (SELECT upper({sql_trim('paciente_endereco_uf')}) AS patient_state,
  upper({sql_trim('estabelecimento_uf')}) AS site_state FROM current_rows)
SELECT patient_state, site_state, count(*) AS doses FROM s
WHERE patient_state IS NOT NULL AND site_state IS NOT NULL AND patient_state <> site_state GROUP BY ALL"""

DOSE_LABEL_CONFLICTS_SQL = f"""WITH {CURRENT_SQL}, {_PATIENT_DOSES}
SELECT paciente_id, dose_label, count(DISTINCT dose_date) AS dates, min(dose_date) AS first_date,
  max(dose_date) AS last_date FROM pd WHERE dose_label IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT dose_date) > 1"""


def name_variants(values: DataFrame, column: str) -> DataFrame:
    """Normalised names written more than one way, with their raw spellings.

    Raw values are de-duplicated before normalising, so the text function
    runs once per distinct spelling, not once per row.
    """
    raw = values.where(F.col(column).isNotNull()).select(F.col(column).alias("raw")).distinct()
    g = raw.groupBy(normalized_name("raw").alias("normalized_name")).agg(
        F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_list("raw")).alias("variants")
    )
    return g.where(F.col("variant_count") > 1)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return name_variants(inputs.feed(spark, folder), "paciente_endereco_nmmunicipio")


CITY_NAME_VARIANTS_SQL = """WITH raw AS (SELECT DISTINCT paciente_endereco_nmmunicipio AS raw FROM dose_feed
  WHERE paciente_endereco_nmmunicipio IS NOT NULL),
n AS (SELECT raw, upper(regexp_replace(nfc_normalize(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g'))
  AS normalized_name FROM raw)
SELECT normalized_name, count(*) AS variant_count, list_sort(list(raw)) AS variants FROM n
GROUP BY normalized_name HAVING count(*) > 1"""


def coverage_series(records: DataFrame) -> DataFrame:
    """Per site state and week: patients first dosed and patients completing a
    primary schedule that week, and the running totals.

    Each patient counts once in each series: at the week of their earliest
    first dose, and at the week of their earliest completing dose (second
    dose or single dose), under the state of the site of that dose (smallest
    state on ties, nulls last). The running totals are windows over one
    state's weeks, bounded by the number of weeks.
    """
    d = _patient_doses(records)

    def earliest(labels):
        pick = F.when(
            F.col("dose_label").isin(*labels),
            F.struct("dose_date", F.col(SITE_STATE).isNull().alias("n"), F.col(SITE_STATE)),
        )
        return F.min(pick)

    per = d.groupBy(PATIENT).agg(
        earliest([FIRST_DOSE]).alias("f"), earliest([SECOND_DOSE, SINGLE_DOSE]).alias("c")
    )
    firsts = per.where(F.col("f").isNotNull()).select(
        F.col(f"f.{SITE_STATE}").alias(SITE_STATE), F.trunc("f.dose_date", "week").alias("week_start"),
        F.lit(1).alias("first"), F.lit(0).alias("completed"),
    )
    completes = per.where(F.col("c").isNotNull()).select(
        F.col(f"c.{SITE_STATE}").alias(SITE_STATE), F.trunc("c.dose_date", "week").alias("week_start"),
        F.lit(0).alias("first"), F.lit(1).alias("completed"),
    )
    weekly = firsts.unionByName(completes).groupBy(SITE_STATE, "week_start").agg(
        F.sum("first").cast("bigint").alias("first_dose_patients"),
        F.sum("completed").cast("bigint").alias("completed_patients"),
    )
    w = Window.partitionBy(SITE_STATE).orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        SITE_STATE, "week_start", "first_dose_patients", "completed_patients",
        F.sum("first_dose_patients").over(w).alias("cumulative_first_dose"),
        F.sum("completed_patients").over(w).alias("cumulative_completed"),
    )


def weekly_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_series(current(spark, folder))


WEEKLY_COVERAGE_BY_STATE_SQL = f"""WITH {CURRENT_SQL}, {_PATIENT_DOSES},
f AS (SELECT paciente_id, estabelecimento_uf, dose_date, row_number() OVER (PARTITION BY paciente_id
  ORDER BY dose_date, estabelecimento_uf NULLS LAST) AS rn FROM pd WHERE dose_label = '{FIRST_DOSE}'),
c AS (SELECT paciente_id, estabelecimento_uf, dose_date, row_number() OVER (PARTITION BY paciente_id
  ORDER BY dose_date, estabelecimento_uf NULLS LAST) AS rn FROM pd WHERE dose_label IN ('{SECOND_DOSE}', '{SINGLE_DOSE}')),
e AS (SELECT estabelecimento_uf, CAST(date_trunc('week', dose_date) AS DATE) AS week_start, 1 AS fi, 0 AS co
  FROM f WHERE rn = 1
  UNION ALL SELECT estabelecimento_uf, CAST(date_trunc('week', dose_date) AS DATE), 0, 1 FROM c WHERE rn = 1),
g AS (SELECT estabelecimento_uf, week_start, CAST(sum(fi) AS BIGINT) AS first_dose_patients,
  CAST(sum(co) AS BIGINT) AS completed_patients FROM e GROUP BY ALL)
SELECT *, CAST(sum(first_dose_patients) OVER (PARTITION BY estabelecimento_uf ORDER BY week_start) AS BIGINT)
  AS cumulative_first_dose,
  CAST(sum(completed_patients) OVER (PARTITION BY estabelecimento_uf ORDER BY week_start) AS BIGINT)
  AS cumulative_completed FROM g"""
