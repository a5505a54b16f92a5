"""Jobs that learn from the feed: weekly dose forecasts, second-dose return
propensity, record linkage of people and clusters of site-name spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, to_int, utc_date
from starmart.functions.text import canonical, normalized_name, upper_trim
from starmart.immunization import FIRST_DOSE, SECOND_DOSE, STAR
from starmart.operators.clean import present_id
from starmart.operators.components import connected
from starmart.operators.lookup import join_lookup
from starmart.operators.star import build_table
from starmart.plans import inputs
from starmart.plans.activity import age_band, dated
from starmart.plans.current_jobs import current
from starmart.plans.reports import institution_vaccine_counts
from starmart.session import run_path
from starmart.sources.parquet import stage


# Weekly forecast ---------------------------------------------------------

def weekly_series(records: DataFrame, group: str) -> DataFrame:
    """Dense weekly dose counts per group, from its first week to the last week of the feed.

    Only doses dated on or before their receipt, and not before the feed's first
    receipt, count: other dates are typing errors. Weeks without doses count 0. Each group's weeks are
    generated from its own range, bounded by the number of weeks in the feed.
    """
    d = dated(records)
    received = utc_date("recebido_em")
    d = d.where((F.col("dose_date") <= received) & (F.col("dose_date") >= records.agg(F.min(received)).scalar()))
    d = d.withColumn("week_start", F.trunc("dose_date", "week"))
    counts = d.groupBy(group, "week_start").agg(F.count(F.lit(1)).alias("doses"))
    last = counts.agg(F.max("week_start")).scalar()
    spans = counts.groupBy(group).agg(F.min("week_start").alias("first"))
    weeks = spans.select(group, F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    counts = counts.select(F.col(group).alias("counted"), F.col("week_start").alias("week"), "doses")
    same = F.col(group).eqNullSafe(F.col("counted")) & (F.col("week_start") == F.col("week"))
    return weeks.join(counts, same, "left").select(group, "week_start", F.coalesce("doses", F.lit(0)).cast("bigint").alias("doses"))


def trend_forecast(series: DataFrame, group: str, history: int = 12, horizon: int = 4) -> DataFrame:
    """Least-squares line through each group's last ``history`` weeks, projected ``horizon`` weeks.

    The fit is closed-form from per-group sums, so it is one aggregate.
    Forecasts are floored at zero.
    """
    last = series.agg(F.max("week_start")).scalar()
    x = (F.datediff("week_start", last) / 7).cast("double")
    recent = series.withColumn("x", x).where(F.col("x") > -history)
    fit = recent.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum(F.col("doses").cast("double")).alias("sy"),
        F.sum(F.col("x") * F.col("doses")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    h = fit.select(group, "n", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return h.select(
        group,
        F.date_add(last, F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("horizon")).alias("forecast_doses"),
        F.col("n").cast("int").alias("history_weeks"),
    )


def dose_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next four weeks of doses per site state from the trend of the last twelve."""
    return trend_forecast(weekly_series(current(spark, folder), "estabelecimento_uf"), "estabelecimento_uf")


# Second-dose return ------------------------------------------------------

FEATURES = ["age_band", "vacina_nome", "estabelecimento_uf", "vacina_categoria_nome", "sexo", "first_month"]


def first_dose_patients(records: DataFrame) -> DataFrame:
    """One row per patient with a first dose: its attributes and whether a second dose followed.

    Doses dated after their receipt are typing errors and do not count.
    """
    d = dated(records.where(present_id("paciente_id"))).where(F.col("dose_date") <= utc_date("recebido_em"))
    d = d.withColumn("label", canonical("vacina_descricao_dose"))
    first = F.when(
        F.col("label") == FIRST_DOSE,
        F.struct(
            "dose_date",
            age_band(to_int("paciente_idade")).alias("age_band"),
            F.coalesce("vacina_nome", F.lit("?")).alias("vacina_nome"),
            F.coalesce(upper_trim("estabelecimento_uf"), F.lit("?")).alias("estabelecimento_uf"),
            F.coalesce("vacina_categoria_nome", F.lit("?")).alias("vacina_categoria_nome"),
            F.coalesce("paciente_enumsexobiologico", F.lit("?")).alias("sexo"),
        ),
    )
    # Bounded: a patient has few second doses, and equal dates count once.
    seconds = F.collect_set(F.when(F.col("label") == SECOND_DOSE, F.col("dose_date")))
    p = d.groupBy("paciente_id").agg(F.min(first).alias("f"), seconds.alias("seconds")).where(F.col("f").isNotNull())
    return p.select(
        "paciente_id",
        F.col("f.dose_date").alias("first_dose_date"),
        *[F.col(f"f.{c}").alias(c) for c in FEATURES[:-1]],
        F.date_format("f.dose_date", "MM").alias("first_month"),
        F.exists("seconds", lambda date: date > F.col("f.dose_date")).cast("double").alias("returned"),
    )


def stored_patients(spark: SparkSession, folder: str) -> DataFrame:
    """First-dose patients, stored once, since learning and scoring read them many times."""
    return stage(first_dose_patients(current(spark, folder)), run_path(spark, "first_dose_patients"))


def return_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_i" for c in FEATURES], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES], outputCols=[f"{c}_v" for c in FEATURES],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="returned", maxIter=50, regParam=0.001)
    return Pipeline(stages=[idx, enc, vec, lr])


def return_model(patients: DataFrame, follow_up_days: int = 120):
    """Fit on patients whose first dose is at least ``follow_up_days`` before the feed's end.

    Later first doses have not had the time to return, so they would bias
    the label; they are scored but not learnt from.
    """
    end = patients.agg(F.max("first_dose_date")).scalar()
    train = patients.where(F.col("first_dose_date") <= F.date_sub(end, follow_up_days))
    return return_pipeline().fit(train)


def second_dose_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each first-dose patient with the learnt probability of a second dose."""
    patients = stored_patients(spark, folder)
    model = return_model(patients)
    scored = model.transform(patients)
    return scored.select(
        "paciente_id", "first_dose_date", (F.col("returned") == 1.0).alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
    )


# Record linkage ----------------------------------------------------------

def person_keys(records: DataFrame) -> DataFrame:
    """``records`` with ``keys``: what identifies the person of each record.

    A usable patient id is one key; birth date, sex, residence city and state
    and the vaccination site together are another. Without the site, strangers of
    one large city would share a key. Records sharing a key are the same person.
    """
    birth = to_date("paciente_datanascimento")
    sex = upper_trim("paciente_enumsexobiologico")
    city, state = normalized_name("paciente_endereco_nmmunicipio"), upper_trim("paciente_endereco_uf")
    attrs_ok = F.col("estabelecimento_valor").isNotNull() & birth.isNotNull() & sex.isin("F", "M") & city.isNotNull() & state.isNotNull()
    by_id = F.when(present_id("paciente_id"), F.concat(F.lit("id:"), "paciente_id"))
    by_attrs = F.when(attrs_ok, F.concat_ws("|", F.lit("attrs"), birth.cast("string"), sex, city, state, "estabelecimento_valor"))
    return records.withColumn("keys", F.array_compact(F.array(by_id, by_attrs)))


def link_keys(records: DataFrame) -> DataFrame:
    """Edges from each record to the keys that identify its person: (documento_id, key)."""
    return person_keys(records).select("documento_id", F.explode("keys").alias("key")).distinct()


def people(records: DataFrame) -> DataFrame:
    """``records`` with ``person_id`` and ``linked_records`` in place of ``keys``.

    Records linked through shared keys, directly or over others, are one person, named by the smallest record id.
    Only keys that occur together in a record are linked with one another, so the rounds that find the
    groups handle pairs of numbers and not records. A key's number is its 64-bit hash. The numbered records are
    stored once, and the hottest key costs no more than others.
    """
    numbered = records.withColumn("keys", F.array_sort(F.transform("keys", lambda key: F.xxhash64(key))))
    # A record without keys is a group of its own.
    numbered = numbered.withColumn("node", F.coalesce(F.get("keys", F.lit(0)), F.xxhash64(F.lit("record"), "documento_id")))
    numbered = stage(numbered, run_path(records.sparkSession, "people"))
    roots = connected(numbered.where("size(keys) > 1").select(F.col("node").alias("a"), F.explode("keys").alias("b")))
    nodes = numbered.groupBy("node").agg(F.min("documento_id").alias("first"), F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("person_id"), F.sum("n").alias("linked_records"))
    found = nodes.select("node", "root").join(groups, "root").drop("root")
    return numbered.drop("keys").join(found, "node").drop("node")


def connected_records(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of records linked through shared keys: (documento_id, person_id)."""
    keys = edges.groupBy("documento_id").agg(F.collect_set("key").alias("keys"))
    return people(records.select("documento_id").distinct().join(keys, "documento_id", "left")).select("documento_id", "person_id")


def patient_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Current records grouped into people, with each group's size."""
    records = person_keys(current(spark, folder)).select("documento_id", "paciente_id", "keys")
    return people(records).select("documento_id", "paciente_id", "person_id", "linked_records")


# Site-name clusters ------------------------------------------------------

def site_name_map(staged: DataFrame) -> DataFrame:
    """Per site id, spellings of its name that normalise alike, mapped to one canonical spelling.

    Spellings are grouped only within a site id, since different sites
    share names. The canonical spelling is the most used one (smallest on
    ties). Text is normalised once per distinct (site, spelling).
    """
    site, name = "estabelecimento_valor", "estalecimento_nofantasia"
    spell = staged.groupBy(site, name).agg(F.count(F.lit(1)).alias("rows"))
    spell = spell.withColumn("cluster_name", normalized_name(name))
    w = Window.partitionBy(site, "cluster_name")
    best = F.min(F.struct((F.lit(0) - F.col("rows")).alias("r"), F.col(name).alias("n"))).over(w)
    ranked = spell.withColumn("__best", best).withColumn("spellings", F.count(F.lit(1)).over(w))
    return ranked.select(site, name, "cluster_name", F.col("__best.n").alias("canonical_name"), "spellings", "rows")


def site_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return site_name_map(inputs.staged(spark, folder))


# Held-out checks of the learnt jobs ----------------------------------------

def forecast_backtest(series: DataFrame, group: str, history: int = 12, horizon: int = 4) -> DataFrame:
    """Mean absolute error of the trend forecast on the last ``horizon`` weeks, held out.

    The model sees only weeks before the hold-out; a naive forecast (the last
    seen week repeated) is scored on the same weeks for comparison.
    """
    last = series.agg(F.max("week_start")).scalar()
    cut = F.date_sub(last, 7 * horizon)
    train = series.where(F.col("week_start") <= cut)
    held = series.where(F.col("week_start") > cut).select(group, "week_start", F.col("doses").alias("actual"))
    fc = trend_forecast(train, group, history, horizon)
    last_seen = train.where(F.col("week_start") == cut).select(group, F.col("doses").alias("naive"))
    # The null group meets its own forecast.
    fc = fc.select(F.col(group).alias("fc_group"), F.col("week_start").alias("fc_week"), "forecast_doses")
    last_seen = last_seen.withColumnRenamed(group, "seen_group")
    j = held.join(fc, F.col(group).eqNullSafe(F.col("fc_group")) & (F.col("week_start") == F.col("fc_week")), "left")
    j = j.join(last_seen, F.col(group).eqNullSafe(F.col("seen_group")), "left")
    j = j.fillna(0.0, ["forecast_doses"]).fillna(0, ["naive"])
    return j.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("held_out_weeks"),
        F.avg(F.abs(F.col("forecast_doses") - F.col("actual"))).alias("mae_trend"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("mae_naive"),
        F.avg("actual").alias("mean_actual"),
    )


def dose_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the weekly state forecast against a naive forecast."""
    return forecast_backtest(weekly_series(current(spark, folder), "estabelecimento_uf"), "estabelecimento_uf")


def evaluate_return_model(patients: DataFrame, follow_up_days: int = 120, folds: int = 3) -> DataFrame:
    """Cross-validated AUC, Brier score and base rate of the return model.

    Every followed-up patient is scored exactly once, by a model fitted on
    the other folds; folds come from a hash of the patient id, so they are
    the same in every run.
    """
    end = patients.agg(F.max("first_dose_date")).scalar()
    ready = patients.where(F.col("first_dose_date") <= F.date_sub(end, follow_up_days))
    ready = ready.withColumn("__fold", F.pmod(F.xxhash64("paciente_id"), F.lit(folds)))
    scored = reduce(
        DataFrame.unionByName,
        [
            return_pipeline().fit(ready.where(F.col("__fold") != k)).transform(ready.where(F.col("__fold") == k))
            .select("returned", "rawPrediction", "probability")
            for k in range(folds)
        ],
    )
    auc = BinaryClassificationEvaluator(labelCol="returned", rawPredictionCol="rawPrediction").evaluate(scored)
    p = vector_to_array("probability")[1]
    return scored.agg(
        F.lit(auc).alias("auc"),
        F.avg((p - F.col("returned")) * (p - F.col("returned"))).alias("brier"),
        F.avg("returned").alias("base_rate"),
        F.count(F.lit(1)).alias("scored_patients"),
        F.lit(folds).alias("folds"),
    )


def return_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_return_model(stored_patients(spark, folder))


def reminder_list(patients: DataFrame, model, due_days: int = 28) -> DataFrame:
    """Patients due a second dose who have not returned, least likely to return first.

    Due means the first dose is at least ``due_days`` before the latest
    first dose in the feed.
    """
    end = patients.agg(F.max("first_dose_date")).scalar()
    due = patients.where((F.col("returned") == 0.0) & (F.col("first_dose_date") <= F.date_sub(end, due_days)))
    scored = model.transform(due)
    return scored.select(
        "paciente_id",
        "first_dose_date",
        "vacina_nome",
        "estabelecimento_uf",
        F.datediff(end, "first_dose_date").alias("days_since_first_dose"),
        vector_to_array("probability")[1].alias("return_probability"),
    ).orderBy("return_probability", "paciente_id")


def second_dose_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Who to remind about a second dose, ranked by the learnt return probability."""
    patients = stored_patients(spark, folder)
    return reminder_list(patients, return_model(patients))


def with_canonical_site_names(staged: DataFrame) -> DataFrame:
    """Staging with each site name replaced by its cluster's canonical spelling.

    The spelling map has one row per (site, spelling), so it is joined as a
    size-checked lookup.
    """
    site, name = "estabelecimento_valor", "estalecimento_nofantasia"
    names = site_name_map(staged).select(site, name, "canonical_name")
    joined = join_lookup(staged, names, [site, name], how="left")
    return joined.withColumn(name, F.coalesce("canonical_name", F.col(name))).drop("canonical_name")


def canonical_health_institution(spark: SparkSession, folder: str) -> DataFrame:
    """The site dimension built after merging spellings of each site's name."""
    staged = with_canonical_site_names(inputs.staged(spark, folder))
    return build_table(staged, STAR.table("health_institution"))


def canonical_institution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Doses by site name and vaccine name over the canonical site dimension."""
    s = inputs.star(spark, folder)
    return institution_vaccine_counts(s["immunization"], canonical_health_institution(spark, folder), s["vaccines"])


def linkage_quality(linked: DataFrame) -> DataFrame:
    """One row summarising a linkage: people, records, and how ids were merged.

    ``several_ids`` counts people whose records carry more than one usable
    patient id (attribute matches joined them); ``no_id`` counts people none
    of whose records has a usable id.
    """
    pid = F.when(present_id("paciente_id"), F.col("paciente_id"))
    per = linked.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(pid).alias("ids")
    )
    return per.agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("records").cast("bigint").alias("records"),
        F.count_if(F.col("ids") > 1).alias("several_ids"),
        F.count_if(F.col("ids") == 0).alias("no_id"),
        F.max("records").cast("bigint").alias("largest_group"),
    )


def patient_linkage_quality(spark: SparkSession, folder: str) -> DataFrame:
    return linkage_quality(patient_record_linkage(spark, folder))
