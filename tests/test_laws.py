"""Jobs whose results are approximate or random, checked by their laws
against exact results computed by brute force."""

import math
import re
from collections import Counter

import pytest

from starmart.functions.convert import to_int
from starmart.plans import approx_jobs, id_jobs
from starmart.plans.current_jobs import current
from starmart.plans.inputs import feed, staged


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _present(v):
    return v is not None and v != "" and v != "null"


def test_approx_patients_within_five_percent(spark, folder):
    rows = current(spark, folder).select("estabelecimento_uf", "paciente_id").collect()
    exact = {}
    for r in rows:
        if _present(r["paciente_id"]):
            exact.setdefault(r["estabelecimento_uf"], set()).add(r["paciente_id"])
    got = {r[0]: r[1] for r in approx_jobs.approx_patients_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_approx_quartiles_rank_error(spark, folder):
    rows = current(spark, folder).select("vacina_nome", to_int("paciente_idade").alias("a")).collect()
    groups = {}
    for r in rows:
        if r["a"] is not None and 0 <= r["a"] <= 130:
            groups.setdefault(r["vacina_nome"], []).append(r["a"])
    got = {r["vacina_nome"]: r for r in approx_jobs.approx_age_quartiles_by_vaccine(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, ages in groups.items():
        ages.sort()
        n = len(ages)
        for q, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = got[k][col]
            assert v in ages
            lo, hi = ages.index(v), n - 1 - ages[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_busiest_sites_band_and_counts(spark, folder):
    rows = [r[0] for r in current(spark, folder).select("estabelecimento_valor").collect()]
    n, counts = len(rows), Counter(rows)
    got = {r[0]: r[1] for r in approx_jobs.approx_busiest_sites(spark, folder).collect()}
    for site, c in counts.items():
        if c >= 0.01 * n:
            assert site in got
    for site, est in got.items():
        assert counts[site] >= 0.009 * n
        assert abs(est - counts[site]) <= 0.02 * counts[site]


def test_sample_is_reproducible_and_within_band(spark, folder):
    a = approx_jobs.feed_sample_by_state(spark, folder)
    b = approx_jobs.feed_sample_by_state(spark, folder)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = Counter(r[0] for r in feed(spark, folder).select("estabelecimento_uf").collect())
    kept = Counter(r[0] for r in a.select("estabelecimento_uf").collect())
    for state, n in sizes.items():
        assert abs(kept[state] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_random_ids_laws(spark, folder):
    before = staged(spark, folder).collect()
    after = id_jobs.patient_id_fill_random(spark, folder).collect()
    assert len(before) == len(after)
    def key(r):
        return tuple(r[c] for c in r.__fields__ if c != "paciente_id")

    assert Counter(map(key, before)) == Counter(map(key, after))
    existing = {r["paciente_id"] for r in before}
    replaced = [r["paciente_id"] for r in after if r["paciente_id"] not in existing]
    n_missing = sum(1 for r in before if r["paciente_id"] is None or r["paciente_id"] == "null")
    assert len(replaced) == n_missing == len(set(replaced))
    assert all(re.fullmatch(r"[0-9a-f]{32}", v) for v in replaced)


def test_stable_ids_depend_only_on_record(spark, folder):
    out = [(r[0], r[1]) for r in id_jobs.patient_id_fill_stable(spark, folder).collect()]
    again = [(r[0], r[1]) for r in id_jobs.patient_id_fill_stable(spark, folder).repartition(3).collect()]
    assert Counter(out) == Counter(again)
    rows = [(r[0], r[1]) for r in feed(spark, folder).select("documento_id", "paciente_id").collect()]
    existing = {p for _, p in rows if p is not None}
    kept = Counter((d, p) for d, p in rows if p is not None and p != "null")
    needing = Counter(d for d, p in rows if p is None or p == "null")
    generated = [(d, p) for d, p in out if p not in existing]
    assert Counter((d, p) for d, p in out if p in existing) == kept
    assert Counter(d for d, _ in generated) == needing
    assert all(re.fullmatch(r"[0-9a-f]{32}", p) for _, p in generated)
    per_doc = {}
    for d, p in generated:
        per_doc.setdefault(d, set()).add(p)
    assert all(len(v) == 1 for v in per_doc.values())
    assert len({next(iter(v)) for v in per_doc.values()}) == len(per_doc)
