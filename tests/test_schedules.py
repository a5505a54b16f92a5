"""Dose order, people per range of weeks and SQL over the stored star. All records are made up for these tests."""

import datetime as dt
import itertools
import os
import random
import unicodedata

from starmart.plans import coverage, history, typed_star
from tests.helpers import norm
from tests.test_history_coverage import day, dose, feed

ORDER = ["1ª Dose", "Dose Única", "2ª Dose", "Reforço", "2º Reforço"]
RIGHT = [["1ª Dose", "2ª Dose", "Reforço", "2º Reforço"], ["Dose Única", "Reforço", "2º Reforço"]]


def first_break(doses):
    place = lambda label: (ORDER.index(label), "") if label in ORDER else (6, "") if label is None else (5, label)
    labels = sorted(set(doses), key=lambda d: (d[0], place(d[1])))
    for i in range(len(labels)):
        if [d[1] for d in labels[: i + 1]] not in [right[: i + 1] for right in RIGHT]:
            return i + 1, day(labels[i][0]).date(), labels[i - 1][1] if i else None, labels[i][1]


def test_first_wrong_dose_equals_a_loop(feed):
    pick = random.Random(4)
    people = {f"p{i}": [(pick.randrange(6), pick.choice([*ORDER, *ORDER, "Outra", None])) for _ in range(pick.randrange(1, 6))] for i in range(300)}
    people |= {f"r{i}": list(enumerate(right[: n + 1])) for i, right in enumerate(RIGHT) for n in range(len(right))}
    written = lambda label: label and pick.choice([label, label + " ", unicodedata.normalize("NFD", label)])
    rows = [dose(f"{p}{i}", p, when, vacina_descricao_dose=written(label)) for p, doses in people.items() for i, (when, label) in enumerate(doses)]
    got = {r[0]: tuple(r)[1:] for r in history.schedule_breaks(feed(*rows, dose("x", "null", 0, vacina_descricao_dose=None))).collect()}
    assert got == {p: found for p, doses in people.items() if (found := first_break(doses))}


def test_estimates_of_week_ranges_are_close(spark, scratch):
    pick = random.Random(5)
    weeks = [dt.date(2021, 1, 4) + dt.timedelta(weeks=w) for w in (0, 1, 2, 5, 6)]
    rows = [(f"p{pick.randrange(20_000)}", pick.choice(weeks) + dt.timedelta(days=pick.randrange(7))) for _ in range(60_000)]
    doses = spark.createDataFrame(rows + rows[:100], "paciente_id string, dose_date date")
    got = {(r.from_week, r.to_week): r.patients_estimate for r in coverage.week_range_patients(doses, scratch + "/run").collect()}
    assert set(got) == set(itertools.combinations_with_replacement(weeks, 2))
    for (start, end), estimate in got.items():
        exact = len({p for p, d in rows if start <= d < end + dt.timedelta(weeks=1)})
        assert abs(estimate - exact) <= 0.05 * exact


def test_public_users_query_the_stored_star(spark, tiny):
    rows = typed_star.priority_group_progress(spark, tiny).collect()
    tables = {name: [r.asDict() for r in df.collect()] for name, df in typed_star.stored_star(spark, tiny).items()}
    assert len(tables) == 6
    fact = [r for r in tables["immunization"] if r["patient_id"] not in ("", "null")]
    done = {r["patient_id"] for r in fact if unicodedata.normalize("NFC", r["vaccines_dose"].strip()) in ("2ª Dose", "Dose Única")}
    people = {}
    for r in fact:
        for c in (c for c in tables["category"] if c["id"] == r["category_id"]):
            for g in (g for g in tables["population_group"] if g["id"] == r["population_group_id"]):
                people.setdefault((c["name"], g["name"]), set()).add(r["patient_id"])
    want = {(*key, len(ids), len(ids & done), norm(len(ids & done) / len(ids))) for key, ids in people.items()}
    assert {tuple(map(norm, r)) for r in rows} == want and want
