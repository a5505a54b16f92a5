"""Histories, coverage, delays and the stored stars on hand-written dose records (all made up for these tests)."""

import datetime as dt

import pytest

from starmart.immunization import SOURCE_ORDER, STAR
from starmart.plans import coverage, current_jobs, history, release, typed_star, weekly_star
from starmart.sources.parquet import current_folder

ALLOWED = list(SOURCE_ORDER)
SCHEMA = ", ".join(f"{c} string" for c in ["documento_id", *ALLOWED]) + ", lote int, recebido_em timestamp"
USUAL = dict.fromkeys(ALLOWED, "1") | {
    "paciente_idade": "30", "paciente_datanascimento": "1991-01-01", "paciente_endereco_uf": "SP", "vacina_descricao_dose": "1ª Dose"}


def day(n):
    """Noon of a day after Monday, 4 January 2021."""
    return dt.datetime(2021, 1, 4, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def dose(record, patient, given, received=None, lote=1, **other):
    row = USUAL | {"paciente_id": patient, "vacina_dataaplicacao": str(day(given).date())} | other
    return (record, *[row[c] for c in ALLOWED], lote, day(given if received is None else received))


@pytest.fixture
def feed(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_every_changed_value_is_listed(feed):
    rows = feed(dose("a", "p", 0), dose("a", "p", 0), dose("a", "p", 0, 5, paciente_idade=None), dose("a", "p", 0, 9), dose("b", "q", 0))
    got = [(r.documento_id, r.column_name, r.old_value, r.new_value) for r in history.changed_values(rows, ALLOWED).orderBy("recebido_em").collect()]
    assert got == [("a", "paciente_idade", "30", None), ("a", "paciente_idade", None, "30")]


def test_a_returning_description_opens_a_new_period(feed):
    rows = feed(dose("a", "p", 0), dose("b", "p", 3), dose("c", "p", 5, paciente_idade="31"), dose("d", "p", 9), dose("e", "null", 0))
    got = history.description_periods(rows, ALLOWED).select("age", "valid_from", "valid_to")
    days = [day(n).date() for n in (0, 5, 9)]
    assert {tuple(r) for r in got.collect()} == {("30", days[0], days[1]), ("31", days[1], days[2]), ("30", days[2], None)}
    assert got.count() == 3


def test_spelling_variants_hide_nobody(spark):
    rows = [("a", "1990-01-01", "F", "SP", "Sé"), ("b", "1990-01-01", "F", "sp ", "SÉ"), ("c", None, "F", "SP", "Sé"), ("", None, "F", "SP", "Sé"),
            ("a", "1980-01-01", "F", "SP", "Sé")]
    patients = spark.createDataFrame(rows, "id string, birthdate string, gender string, state string, city string")
    assert result(history.anonymity_profile(patients)) == [(1, 2), (2, 1)]


def test_share_keeps_both_sides(spark, feed):
    rows = feed(dose("a", "p", 0, vacina_descricao_dose="2ª Dose "), dose("b", "p", 9, vacina_descricao_dose="2ª Dose", paciente_endereco_uf="RJ"),
                dose("c", "q", 0, vacina_descricao_dose="Dose Única", paciente_endereco_uf=None), dose("d", "r", 0))
    census = spark.createDataFrame([("sp", "18-59", 3), ("SP", "18-59", 1), ("SP", "80+", None)], "uf string, faixa_etaria string, residentes long")
    want = [("SP", "18-59", 4, 1, 0.25), ("SP", "80+", None, 0, None), (None, "18-59", None, 1, None)]
    assert result(coverage.completed_share(rows, census)) == want


def test_waiting_patients_stay_at_risk_until_the_last_receipt(feed, scratch):
    second = {"vacina_descricao_dose": "2ª Dose"}
    rows = feed(dose("a", "p", 0), dose("b", "p", 20, **second), dose("c", "q", 0), dose("d", "q", 30, **second), dose("e", "r", 15),
                dose("f", "s", 0), dose("g", "t", -9, 0), dose("h", "s", 25, 1, **second))
    got = coverage.return_curve(rows, rows, scratch + "/curve")
    assert [tuple(r)[1:] for r in got.orderBy("days").collect()] == [(20, 3, 1, pytest.approx(1 / 3)), (30, 2, 1, pytest.approx(2 / 3))]
    assert rows.sparkSession.read.parquet(scratch + "/curve/set_aside").count() == 2


def test_recent_weeks_expect_late_reports(feed, scratch):
    rows = feed(dose("a", "p", 0), dose("b", "p", 0, 7), dose("c", "p", 7), dose("d", "p", 7, 14), dose("e", "p", 14), dose("f", "p", 15), dose("g", "p", 14, 0))
    got = coverage.nowcast(rows, rows, scratch + "/nowcast")
    assert [tuple(r)[1:] for r in got.orderBy("week_start").collect()] == [(2, 2.0), (2, 2.0), (2, 4.0)]


def test_typed_star_sets_whole_rows_aside(spark, feed, scratch):
    rows = feed(dose("a", "7", 0), dose("b", "7", 0, estabelecimento_valor="01"), dose("c", "8", 0, paciente_idade="old"), dose("d", None, 0, paciente_idade=None))
    types = {"age": "int", "birthdate": "date", "jab_date": "date", "health_institution_id": "int"}
    declared = {t.name: [{"coluna": c, "coluna_origem": s, "descricao": c, "tipo": "int" if (t.name, c) == ("health_institution", "id") else types.get(c, "string")}
                         for c, s in t.columns] for t in STAR.tables}
    report = {r.table_name: tuple(r)[1:] for r in typed_star.publish_typed(spark, rows.select(*ALLOWED), declared, scratch).collect()}
    assert report["patient"] == (1, 1, True) and report["immunization"] == (1, 0, True) and report["vaccines"] == (1, 0, True)
    assert dict(spark.read.parquet(f"{current_folder(spark, scratch)}/patient.parquet").dtypes)["birthdate"] == "date"
    broken = feed(dose("c", "8", 0, paciente_idade="old"))
    before = current_folder(spark, scratch)
    assert not any(r.passed for r in typed_star.publish_typed(spark, broken.select(*ALLOWED), declared, scratch).collect())
    assert current_folder(spark, scratch) == before


def test_stopped_loads_run_again(spark, feed, scratch, monkeypatch):
    rows = feed(dose("a", "p", 0), dose("b", "p", 0, lote=2), dose("c", "q", 1, lote=2), dose("d", "q", 1, lote=3, vacina_codigo=None))

    def stop(*_):
        raise OSError("stopped")

    for module, load in ((weekly_star, lambda f: weekly_star.load_batches(spark, scratch + "/star", f, ALLOWED)),
                         (current_jobs, lambda f: current_jobs.merge_batches(spark, scratch + "/state", f, ALLOWED))):
        load(rows.where("lote = 1"))
        with monkeypatch.context() as patch:
            patch.setattr(module, "make_current" if module is weekly_star else "publish", stop)
            with pytest.raises(OSError):
                load(rows)
        load(rows)
        load(rows)
    assert result(weekly_star.load_report(spark, scratch + "/star")) == [(1, 0, 1, 1, 1, 1, 1, 1), (2, 0, 0, 0, 0, 0, 1, 1), (3, 1, 0, 0, 0, 0, 0, 0)]
    assert current_jobs.read_current_state(spark, scratch + "/state").count() == 4


def test_small_groups_are_released_more_coarsely(spark, scratch):
    def people(n, born, city, until=None):
        return [(born, "f ", "SP", city, until)] * n

    rows = [*people(5, "1990-01-01", "Sé"), *people(4, "1990-01-02", "SÉ"), *people(1, "1990-03-01T00", "Sé"), *people(3, "1991-01-01", "A"),
            *people(2, "1991-05-01", "B"), *people(4, "1992-01-01", "A"), *people(1, "1993-01-01", "B"), *people(4, "old", "A"),
            *people(9, "1990-01-01", "A", day(0).date())]
    periods = spark.createDataFrame(rows, "birthdate string, gender string, state string, city string, valid_to date")
    assert result(release.coarsened_groups(periods, scratch + "/release")) == [
        ("1990", "F", "SP", "SÉ", 5), ("1990-01-01", "F", "SP", "SÉ", 5), ("1990s", "F", "SP", None, 5), ("1991", "F", "SP", None, 5)]
    assert result(spark.read.parquet(scratch + "/release/withheld")) == [(4,)]
