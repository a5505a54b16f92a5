"""Checks of loads and tables on hand-written rows, all made up for these tests, with answers counted by hand."""

import random
from collections import Counter

from pyspark.sql import functions as F
from starmart.operators.matching import capped
from starmart.operators.quality import duplicate_keys, orphan_keys, profile
from starmart.operators.star import star_join
from starmart.plans.quality_jobs import reconciliation


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_ids_with_several_rows(spark):
    dim = spark.createDataFrame([("1", "a"), ("1", "b"), ("01", "a"), (None, "a"), (None, "b"), ("", "c")], "id string, name string")
    assert rows(duplicate_keys(dim, "id", "sites")) == {("sites", "1", 2): 1, ("sites", None, 2): 1}


def test_fact_keys_without_a_row(spark):
    fact = spark.createDataFrame([("1",), ("1",), ("2",), (" 2",), (None,), ("",)], "site string")
    dim = spark.createDataFrame([("2",), ("2",), (None,)], "id string")
    assert rows(orphan_keys(fact, "site", dim)) == {("site", "1", 2): 1, ("site", " 2", 1): 1, ("site", "", 1): 1}


def test_every_staged_row_is_accounted_for(spark):
    staged = spark.createDataFrame([("p", "a"), ("p", "a"), ("p", "b"), (None, "a"), (None, "a"), ("null", "a")], "paciente_id string, dose string")
    fact = staged.where("paciente_id is not null").distinct()
    assert rows(reconciliation(staged, fact)) == {(6, 2, 4, 1, 3): 1}


def test_profile_counts_nulls_and_repeats(spark):
    table = spark.createDataFrame([("x", None), ("x", None), ("", 1), ("null", None), (None, None)], "a string, b int")
    assert rows(profile(table)) == {("a", 1, 5, 1): 1, ("b", 4, 5, 1): 1}


def test_cap_takes_the_first_rows_in_order(spark):
    hits = spark.createDataFrame([("b", 1), ("a", 2), ("a", 10), ("c", 0), ("a", 2)], "hit_id string, resposta_id int")
    first = capped(hits, 3, ["hit_id", "resposta_id"])
    assert [tuple(r) for r in first.collect()] == [("a", 2), ("a", 2), ("a", 10)]
    assert capped(hits, 9, ["hit_id"]).count() == 5


def test_shared_ids_meet_every_row_in_several_tasks(spark):
    fact = spark.range(300).select(F.when(F.col("id") % 3 > 0, "null").otherwise(F.col("id").cast("string")).alias("p"), "id")
    dim = spark.createDataFrame([("null", i) for i in range(5)] + [("3", 0), ("3", 1), (None, 9)], "id string, n int")
    plain, dealt = (star_join(fact, [(dim, "who", "p")], shared) for shared in (None, {"who": ["null", ""]}))
    assert rows(dealt) == rows(plain) and dealt.columns == plain.columns and dealt.count() == 1002
    assert "__own" in dealt._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_of_shared_ids_are_made_last(spark):
    fact = spark.createDataFrame([("null", "s", 1), ("null", "s", 2), ("7", "s", 3)], "p string, s string, n int")
    who = spark.createDataFrame([("null", "x"), ("null", "y"), ("7", "z")], "id string, name string")
    site = spark.createDataFrame([("s", "a")], "id string, name string")
    got = star_join(fact, [(who, "who", "p"), (site, "site", "s")], {"who": ["null"]})
    assert got.columns == ["p", "s", "n", "who_name", "site_name"]
    assert rows(got) == {("null", "s", n, name, "a"): 1 for n in (1, 2) for name in "xy"} | {("7", "s", 3, "z", "a"): 1}
    joins = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert "__own" in joins[0] and "__own" not in joins[1]
