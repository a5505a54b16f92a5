"""Learnt and iterative jobs against brute-force versions and their laws."""

import datetime as dt
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import models, reports
from starmart.plans.current_jobs import current
from starmart.plans.search_jobs import doses_occupancy_lags


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_forecast_matches_numpy_fit(spark, request, dataset):
    series = models.weekly_series(current(spark, request.getfixturevalue(dataset)), "estabelecimento_uf")
    got = models.trend_forecast(series, "estabelecimento_uf", history=12, horizon=4).collect()
    rows = series.collect()
    last = max(r["week_start"] for r in rows)
    per = defaultdict(list)
    for r in rows:
        x = (r["week_start"] - last).days / 7
        if x > -12:
            per[r["estabelecimento_uf"]].append((x, r["doses"]))
    assert {r["estabelecimento_uf"] for r in got} == set(per)
    for r in got:
        pts = per[r["estabelecimento_uf"]]
        if len(pts) > 1:
            slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        else:
            slope, intercept = 0.0, pts[0][1]
        assert abs(max(0.0, intercept + slope * r["horizon"]) - r["forecast_doses"]) < 1e-6


def test_return_model_is_calibrated_on_training_patients(spark, sf001):
    patients = models.first_dose_patients(current(spark, sf001))
    model = models.return_model(patients)
    end = patients.agg(F.max("first_dose_date")).first()[0]
    train = patients.where(F.col("first_dose_date") <= F.date_sub(F.lit(end), 120))
    scored = model.transform(train).select(
        "returned", models.vector_to_array("probability")[1].alias("p")
    ).agg(F.avg("returned").alias("y"), F.avg("p").alias("p"), F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    assert abs(scored["y"] - scored["p"]) < 0.02
    assert 0.0 <= scored["lo"] <= scored["hi"] <= 1.0


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
def test_linkage_matches_union_find(spark, request, dataset):
    tiny = request.getfixturevalue(dataset)
    records = current(spark, tiny)
    edges = models.link_keys(records).collect()
    ids = [r[0] for r in records.select("documento_id").collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for e in edges:
        by_key[e["key"]].append(e["documento_id"])
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for i in ids:
        groups[find(i)].add(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    got = {r["documento_id"]: r["person_id"] for r in models.patient_record_linkage(spark, tiny).collect()}
    assert got == expected


def test_site_name_clusters_stay_within_site(spark, sf001):
    rows = models.site_name_clusters(spark, sf001).collect()
    clusters = defaultdict(set)
    for r in rows:
        clusters[(r["estabelecimento_valor"], r["cluster_name"])].add(r["canonical_name"])
        raw = unicodedata.normalize("NFC", r["estalecimento_nofantasia"].strip())
        assert r["cluster_name"] == " ".join(raw.split()).upper()
    assert all(len(c) == 1 for c in clusters.values())


def test_backtest_scores_every_state(spark, sf001):
    rows = models.dose_forecast_backtest(spark, sf001).collect()
    assert rows and all(r["held_out_weeks"] == 4 and r["mae_trend"] >= 0 and r["mae_naive"] >= 0 for r in rows)


def test_return_model_evaluation_is_sane(spark, sf001):
    r = models.return_model_evaluation(spark, sf001).first()
    assert 0.0 <= r["auc"] <= 1.0 and 0.0 <= r["brier"] <= 1.0
    end = models.first_dose_patients(current(spark, sf001)).agg(F.max("first_dose_date")).first()[0]
    ready = models.first_dose_patients(current(spark, sf001)).where(
        F.col("first_dose_date") <= F.date_sub(F.lit(end), 120)).count()
    assert r["scored_patients"] == ready and r["folds"] == 3
    # Better than always predicting the base rate would be a Brier of b(1-b).
    assert r["brier"] <= r["base_rate"] * (1 - r["base_rate"]) + 0.02


def test_reminders_are_due_and_ranked(spark, sf001):
    rows = models.second_dose_reminders(spark, sf001).collect()
    probs = [r["return_probability"] for r in rows]
    assert rows and probs == sorted(probs)
    assert all(r["days_since_first_dose"] >= 28 for r in rows)
    patients = models.first_dose_patients(current(spark, sf001))
    returned = {r["paciente_id"] for r in patients.where(F.col("returned") == 1.0).select("paciente_id").collect()}
    assert not returned & {r["paciente_id"] for r in rows}


def test_canonical_report_keeps_grand_total_at_most(spark, sf001):
    canon = {(r[0], r[1]): r[2] for r in models.canonical_institution_report(spark, sf001).collect()}
    raw = {(r[0], r[1]): r[2] for r in reports.institution_vaccine_report(spark, sf001).collect()}
    total = ("# Total Institution", "# Total Vaccines")
    assert canon[total] <= raw[total]
    assert sum(v for (i, k), v in canon.items() if i == total[0] and k != total[1]) == canon[total]


def test_linkage_quality_adds_up(spark, tiny):
    linked = models.patient_record_linkage(spark, tiny)
    q = models.linkage_quality(linked).first()
    assert q["records"] == linked.count()
    assert q["people"] == linked.select("person_id").distinct().count()
    assert q["several_ids"] + q["no_id"] <= q["people"]


def test_lagged_correlation_matches_numpy(spark):
    # Made-up weekly series for two states.
    base = dt.date(2021, 1, 4)
    doses, occ = [], []
    for s, k in [("AA", 1.0), ("BB", -0.5)]:
        for i in range(20):
            week = base + dt.timedelta(days=7 * i)
            doses.append((s, week, 100 + 10 * i + (i % 3)))
            occ.append((s, week, 0.5 + k * 0.01 * i + 0.003 * (i % 4)))
    d = spark.createDataFrame(doses, "state string, week_start date, doses bigint")
    o = spark.createDataFrame(occ, "state string, week_start date, uti_rate double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in doses_occupancy_lags(d, o, max_lag=3).collect()}
    for s in ["AA", "BB"]:
        ds = [x[2] for x in doses if x[0] == s]
        os_ = [x[2] for x in occ if x[0] == s]
        for lag in range(4):
            x, y = ds[: len(ds) - lag], os_[lag:]
            n, c = got[(s, lag)]
            assert n == len(x) and abs(c - np.corrcoef(x, y)[0, 1]) < 1e-9


def test_null_group_meets_its_own_forecast(spark):
    """Two equal series, one of them without a state, are forecast equally well."""
    start = dt.date(2021, 1, 4)
    series = [(state, start + dt.timedelta(weeks=w), 100 + 10 * w) for state in ("SP", None) for w in range(16)]
    rows = models.forecast_backtest(spark.createDataFrame(series, "state string, week_start date, doses long"), "state").collect()
    assert len(rows) == 2 and all(r.mae_trend < 1e-6 and r.mae_naive == 25 for r in rows)


def test_a_second_dose_after_the_first_counts_as_return(spark):
    """Made-up patients: one with second doses before and after the first, one with only an earlier one."""
    rows = [("p", 10, "1ª Dose"), ("p", 5, "2ª Dose"), ("p", 20, "2ª Dose"), ("q", 10, "1ª Dose"), ("q", 5, "2ª Dose")]
    usual = ["vacina_nome", "estabelecimento_uf", "vacina_categoria_nome", "paciente_enumsexobiologico"]
    made = [(p, f"2021-03-{d:02}", label, "30", *usual, dt.datetime(2021, 4, 1)) for p, d, label in rows]
    records = spark.createDataFrame(made, "paciente_id string, vacina_dataaplicacao string, vacina_descricao_dose string, paciente_idade string, "
                                    + ", ".join(f"{c} string" for c in usual) + ", recebido_em timestamp")
    assert {r.paciente_id: r.returned for r in models.first_dose_patients(records).collect()} == {"p": 1.0, "q": 0.0}


@pytest.mark.parametrize("job", ["return_model_evaluation", "second_dose_return_model", "second_dose_reminders"])
def test_patients_are_read_from_their_stored_copy(spark, tiny, job):
    files = getattr(models, job)(spark, tiny).inputFiles()
    assert files and all("first_dose_patients" in f for f in files)
