"""Joins by time, dated descriptions and followed reports against plain loops. All records are made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starmart.functions.convert import to_date
from starmart.immunization import STAR
from starmart.operators.as_of import as_of_join
from starmart.operators.clean import staging
from starmart.operators.star import build_star
from starmart.plans import dated_star, report_changes, reports, site_load
from starmart.plans.current_jobs import current_records
from tests.test_history_coverage import ALLOWED, SCHEMA, day, dose, feed, result


def test_as_of_join_equals_a_nested_loop(spark):
    pick = random.Random(1)
    date = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    ask = [(i, pick.choice(["a", "b", "c", None]), date(pick.randrange(30)) if i % 9 else None) for i in range(300)]
    seen = [(pick.choice(["a", "b", None]), date(pick.randrange(5, 40)), pick.choice([None, 1, 2, 3]), i) for i in range(60)]
    left = spark.createDataFrame(ask, "n int, k string, d date")
    right = spark.createDataFrame(seen, "k string, d date, rank int, n int")
    got = as_of_join(left, right, "k", "d", [F.col("rank"), F.col("n")]).select("n", "known.n").collect()

    def last(key, when):
        rows = [r for r in seen if key and when and r[0] == key and r[1] <= when]
        return max(rows, key=lambda r: (r[1], r[2] or 0, r[3]))[3] if rows else None

    assert sorted(map(tuple, got)) == [(i, last(k, d)) for i, k, d in ask]


def test_dose_meets_last_report_of_its_site(spark, feed, scratch):
    rows = feed(dose("a", "p", 3), dose("b", "p", 1), dose("c", "p", 3, estabelecimento_valor="2"), dose("d", "p", 3, estabelecimento_valor=None),
                dose("e", "p", 3, vacina_dataaplicacao="31/05/2021"))
    hit = lambda i, site, used, gone="false": f'{{"_id":"{i}","_source":{{"cnes":"{site}","ocupadosUti":{used},"leitosUti":9,"excluido":{gone}}}}}'
    body = lambda *hits: '{"hits":{"hits":[' + ",".join(hits) + "]}}"
    responses = spark.createDataFrame(
        [(1, day(2), body(hit("x", 1, 5), "7")), (2, day(3), body(hit("x", 1, "null"), hit("w", 1, 8))), (3, day(3), body(hit("z", 1, 1, "true"))), (4, day(4), body(hit("x", 1, 3)))],
        "resposta_id long, buscado_em timestamp, corpo string")
    got = site_load.doses_with_occupancy(rows, responses, scratch + "/run")
    assert [(r.documento_id, r.ocupadosUti, r.leitosUti, r.buscado_em and r.buscado_em.day) for r in got.orderBy("documento_id").collect()] == [
        ("a", None, 9, 7), ("b", None, None, None), ("c", None, None, None), ("d", None, None, None)]
    assert [r.documento_id for r in spark.read.parquet(scratch + "/run/set_aside").collect()] == ["e"]


def test_each_dose_meets_one_description(spark, feed, scratch):
    rows = feed(dose("a", "p", 0, paciente_idade=None, estabelecimento_uf="SP"), dose("b", "p", 5, paciente_idade="31", estalecimento_nofantasia=None),
                dose("c", "p", 9, paciente_idade=None, paciente_endereco_uf=None), dose("d", "null", 5), dose("e", None, 5),
                dose("f", "q", 5, vacina_categoria_codigo=None, estabelecimento_valor="7", estalecimento_nofantasia=None), dose("g", "q", 1, vacina_dataaplicacao="2021-02-30"))
    got = dated_star.publish_dated(rows, ALLOWED, scratch)
    assert got.columns[:7] == STAR.fact.targets and len(got.columns) == 21
    seen = {(r.patient_id, r.jab_date[8:]): (r.patient_age, r.patient_state, r.health_institution_name, r.category_name) for r in got.collect()}
    assert got.count() == 5 and seen == {
        ("p", "04"): (None, "SP", "1", "1"), ("p", "09"): ("31", "SP", "1", "1"), ("p", "13"): ("31", "SP", "1", "1"),
        ("null", "09"): (None, None, "1", "1"), ("q", "09"): ("30", "SP", "N/A", None)}


def state(rows):
    """Both reports in full over ``rows``, one line per key."""
    star = build_star(staging(current_records(rows, ALLOWED).select(*ALLOWED), ALLOWED, STAR.fills), STAR)
    made = {"institution_vaccine_report": reports.institution_vaccine_counts(star["immunization"], star["health_institution"], star["vaccines"]),
            "supplier_vaccine_report": reports.supplier_vaccine_counts(star["immunization"], star["vaccines"])}
    return {(name, r[0], r[1]): r[2] for name, df in made.items() for r in df.collect()}


def test_followed_reports_equal_full_ones_after_every_batch(spark, scratch):
    pick = random.Random(7)
    change = lambda: {"estabelecimento_valor": pick.choice("12"), "estalecimento_nofantasia": pick.choice(["A", "B", None]), "vacina_codigo": pick.choice("89"),
                      "vacina_nome": pick.choice("xy"), "estabelecimento_municipio_nome": pick.choice("mn")}
    rows = [dose(pick.choice("abcdefgh"), pick.choice(["p", "q", None]), pick.randrange(3), pick.randrange(40), lote, **change()) for lote in (1, 2, 4, 5) for _ in range(6)]
    whole = spark.createDataFrame(rows + rows[:5], SCHEMA)
    changes = report_changes.follow_reports(whole, ALLOWED, scratch + "/once")
    before = {}
    for lote in (1, 2, 4, 5):
        after = state(whole.where(F.col("lote") <= lote))
        want = {(*k, before.get(k, 0), after.get(k, 0)) for k in before.keys() | after.keys() if before.get(k, 0) != after.get(k, 0)}
        assert {tuple(r)[1:] for r in changes.where(F.col("lote") == lote).collect()} == want
        stored = spark.read.parquet(f"{report_changes.current_folder(spark, scratch + '/once')}/reports.parquet").where(F.col("lote") == lote)
        assert {(r.report_name, r.label, r.vaccine): r.total for r in stored.collect()} == after
        before = after
    for until in (2, 4, 4, 5):
        resumed = report_changes.follow_reports(whole.where(F.col("lote") <= until), ALLOWED, scratch + "/steps")
        assert result(resumed) == result(changes.where(F.col("lote") <= until))
