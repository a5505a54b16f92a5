"""Rows that look unlike ordinary ones. All texts and ids here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.operators.approx import bernoulli_sample
from starmart.plans.models import connected_records, link_keys, people
from starmart.sources.csv_text import fields
from starmart.sources.parquet import current_folder, read_if_there
from starmart.sources.search import quarantine
from starmart.streaming import jobs


def test_quoted_fields(spark):
    long = "x;" * 100_000
    cases = {'a;"b;c";d': ["a", "b;c", "d"], '"a;b"x;c': ["a;bx", "c"], '"abc;def': ['"abc;def'], '"a""b";': ['a"b', None],
             '"";x': [None, "x"], f'"{long}";y': [long, "y"]}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", fields("t").alias("f")).collect()
    assert {r["t"]: r["f"] for r in rows} == cases


def test_only_one_complete_json_value_is_accepted(spark):
    bodies = {'{"hits":{"hits":[]}}': None, '{"hits":{"hits":[]}} x': "unparsable", '{"a":1} {"b":2}': "unparsable", '{"a":1},{"b":2}': "unparsable",
              '{"hits":{"hits":[]},"hits":{"hits":[]}}': None, '{"error":null,"hits":{"hits":[]}}': "error", '{"a":': "unparsable",
              '{"a":1}': "no_hits", "": "unparsable", "{'hits':{'hits':[]}}": "unparsable", "NaN": "unparsable", '{"hits":{"hits":[{"_id":"a"},7]}}': None}
    rows = [(i, 200, b) for i, b in enumerate(bodies)]
    found = quarantine(spark.createDataFrame(rows, "resposta_id long, status_http int, corpo string"))
    reasons = {r["resposta_id"]: r["reason"] for r in found.collect()}
    assert [reasons.get(i) for i in range(len(rows))] == list(bodies.values())


def test_long_chain_is_one_person(spark):
    ids = [f"r{i:03d}" for i in range(80)]
    edges = [(ids[i], f"k{i}") for i in range(79)] + [(ids[i + 1], f"k{i}") for i in range(79)]
    records = spark.createDataFrame([(i,) for i in ids], "documento_id string")
    people = connected_records(records, spark.createDataFrame(edges, "documento_id string, key string"))
    assert people.select("person_id").distinct().count() == 1


def test_people_are_counted_by_their_records(spark):
    """Made-up records: two keys that meet in one record, one record without keys and one with a key of its own."""
    records = [("a", ["k"]), ("b", ["k", "l"]), ("c", ["l"]), ("d", []), ("e", ["m"])]
    found = people(spark.createDataFrame(records, "documento_id string, keys array<string>"))
    assert {r.documento_id: (r.person_id, r.linked_records) for r in found.collect()} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_strangers_of_one_city_share_no_key(spark):
    row = dict(paciente_datanascimento="1980-01-02", paciente_enumsexobiologico="F", paciente_endereco_nmmunicipio="RECIFE", paciente_endereco_uf="PE")
    records = spark.createDataFrame([row | dict(documento_id=str(i), paciente_id=str(i) * 64, estabelecimento_valor=f"site{i}") for i in range(2)])
    assert link_keys(records).groupBy("key").count().where("count > 1").isEmpty()


def test_sample_does_not_depend_on_the_split(spark):
    rows = spark.range(20_000).withColumn("s", F.lit("PE"))
    samples = [sorted(r["id"] for r in bernoulli_sample(rows.repartition(n), "s", 0.1, 5).collect()) for n in (1, 7)]
    assert samples[0] == samples[1] and 1_700 < len(samples[0]) < 2_300


def test_stream_reads_part_files_and_resumes(spark, tiny, scratch):
    spark.read.parquet(f"{tiny}/search_responses.parquet").repartition(3).write.parquet(os.path.join(scratch, "search_responses.parquet"))
    whole = jobs.stream_flatten_search(spark, tiny).count()
    assert jobs.stream_flatten_search(spark, scratch).count() == whole > 0
    assert jobs.stream_flatten_search(spark, scratch).count() == whole


def test_only_a_missing_path_counts_as_absent(spark, scratch):
    assert current_folder(spark, os.path.join(scratch, "nothing")) is None
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_if_there(spark, broken).count()
