"""Golden results on a hand-built seven-row feed written as ';'-separated
text, and on four small search responses. All values are made up for the test."""

import json
import os
from collections import Counter
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.ids import fill_random_id
from starmart.immunization import STAR
from starmart.operators.clean import MissingColumnsError, staging
from starmart.operators.matching import keys_only, match, match_all, match_words
from starmart.operators.quality import content_check, null_check
from starmart.operators.star import build_star
from starmart.plans import inputs
from starmart.plans.reports import institution_vaccine_counts, supplier_vaccine_counts
from starmart.sources.parquet import current_folder
from starmart.sources.search import flatten_payload
from starmart.sources.views import query_views
from starmart.sources.tables import read_csv

HEADER = (
    "paciente_id;paciente_idade;paciente_datanascimento;paciente_enumsexobiologico;paciente_endereco_nmpais;"
    "paciente_endereco_uf;paciente_endereco_nmmunicipio;estabelecimento_valor;estabelecimento_razaosocial;"
    "estalecimento_nofantasia;estabelecimento_uf;estabelecimento_municipio_nome;vacina_categoria_codigo;"
    "vacina_categoria_nome;vacina_grupoatendimento_codigo;vacina_grupoatendimento_nome;vacina_fabricante_nome;"
    "vacina_codigo;vacina_nome;vacina_dataaplicacao;vacina_descricao_dose;extra_flag"
)
ROWS = {
    "a": "p1;70;1950-06-01;F;BRASIL;MA;SÃO LUÍS;101;ORG A;POSTO A;MA;SÃO LUÍS;2;IDADE;000201;70+;LAB X;85;ALFA;2021-02-01;1;a",
    "b": "p1;70;1950-06-01;F;BRASIL;MA;SÃO LUÍS;101;ORG A;POSTO A;MA;SÃO LUÍS;2;IDADE;000201;70+;LAB X;85;ALFA;2021-03-01;2;b",
    "c": "p1;70;1950-06-01;F;BRASIL;MA;SÃO LUÍS;101;ORG A;POSTO A;MA;SÃO LUÍS;2;IDADE;000201;70+;LAB X;85;ALFA;2021-03-01;2;c",
    "d": "p2;35;1985-09-09;;;;;102;ORG B;;MA;PINHEIRO;;;000999;;LAB Y;86;BETA;2021-02-10;1;d",
    "e": ";50;1970-05-05;M;BRASIL;PI;TERESINA;103;ORG C;POSTO C;PI;TERESINA;9;SAUDE;000901;MEDICO;LAB Y;87;GAMA;2021-02-11;1;e",
    "f": 'p3;41;1979-07-07;M;BRASIL;PI;TERESINA;104;"ORG D; FILIAL";POSTO A;PI;TERESINA;9;SAUDE;000901;MEDICO;LAB Y;86;BETA;2021-02-10;1;f',
    "g": "null;72;1948-04-04;M;BRASIL;MA;SÃO LUÍS;101;ORG A;POSTO A;MA;SÃO LUÍS;2;IDADE;000201;70+;LAB X;85;ALFA;2021-02-02;1;g",
}
ALLOWED = HEADER.split(";")[:-1]

INSTITUTION_REPORT = [
    ("# Total Institution", "# Total Vaccines", 5),
    ("# Total Institution", "ALFA", 3),
    ("# Total Institution", "BETA", 2),
    ("N/A", "# Total Vaccines", 1),
    ("N/A", "BETA", 1),
    ("POSTO A", "# Total Vaccines", 4),
    ("POSTO A", "ALFA", 3),
    ("POSTO A", "BETA", 1),
]
SUPPLIER_REPORT = [
    ("# Total Supplier", "# Total Vaccines", 5),
    ("# Total Supplier", "ALFA", 3),
    ("# Total Supplier", "BETA", 2),
    ("LAB X", "# Total Vaccines", 3),
    ("LAB X", "ALFA", 3),
    ("LAB Y", "# Total Vaccines", 2),
    ("LAB Y", "BETA", 2),
]


def write_feed(folder, rows, name="feed.csv"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *rows]) + "\n")
    return path


def variant(key, **changes):
    fields = ROWS[key].replace('"ORG D; FILIAL"', "ORG_D_FILIAL").split(";")
    names = HEADER.split(";")
    for k, v in changes.items():
        fields[names.index(k)] = v
    return ";".join(fields).replace("ORG_D_FILIAL", '"ORG D; FILIAL"')


def star_of(spark, scratch, rows):
    feed = read_csv(spark, write_feed(scratch, rows))
    return feed, build_star(staging(feed, ALLOWED, STAR.fills), STAR)


def counts(star):
    return {k: v.count() for k, v in star.items()}


def test_seven_rows(spark, scratch):
    feed, star = star_of(spark, scratch, list(ROWS.values()))
    assert staging(feed, ALLOWED, STAR.fills).count() == 7
    assert "extra_flag" not in staging(feed, ALLOWED, STAR.fills).columns
    assert counts(star) == {"vaccines": 3, "health_institution": 4, "category": 3, "population_group": 3,
                            "patient": 4, "immunization": 5}
    by_site = [tuple(r) for r in institution_vaccine_counts(star["immunization"], star["health_institution"],
                                                       star["vaccines"]).collect()]
    by_supplier = [tuple(r) for r in supplier_vaccine_counts(star["immunization"], star["vaccines"]).collect()]
    assert by_site == INSTITUTION_REPORT and by_supplier == SUPPLIER_REPORT
    for name, df in star.items():
        assert null_check(df, df.columns, 0) == (True, 0), name
        assert content_check(df)
    assert star["health_institution"].where(F.col("organization") == "ORG D; FILIAL").count() == 1
    assert star["patient"].where(F.col("id") == "null").count() == 1


def test_fan_out_inflates_both_totals(spark, scratch):
    extra = variant("a", paciente_idade="71", vacina_fabricante_nome="LAB X2", vacina_dataaplicacao="2021-09-01",
                    vacina_descricao_dose="3", extra_flag="h")
    _, star = star_of(spark, scratch, [*ROWS.values(), extra])
    c = counts(star)
    assert (c["vaccines"], c["patient"], c["immunization"]) == (4, 5, 6)
    by_site = institution_vaccine_counts(star["immunization"], star["health_institution"], star["vaccines"])
    by_supplier = supplier_vaccine_counts(star["immunization"], star["vaccines"])
    assert by_site.first()["TOTAL"] == 10 and by_supplier.first()["TOTAL"] == 10


def test_fatal_null_fails_vaccines_gate(spark, scratch):
    rows = [*ROWS.values()]
    rows[4] = variant("e", vacina_nome="")
    _, star = star_of(spark, scratch, rows)
    assert null_check(star["vaccines"], ["id", "name", "supplier"], 0) == (False, 1)


def test_harmless_null_keeps_tables(spark, scratch):
    rows = [*ROWS.values()]
    rows[4] = variant("e", paciente_idade="")
    base = os.path.join(scratch, "base")
    os.makedirs(base)
    _, star = star_of(spark, scratch, rows)
    _, ref = star_of(spark, base, list(ROWS.values()))
    for name in star:
        assert sorted(map(tuple, star[name].collect())) == sorted(map(tuple, ref[name].collect())), name
        assert null_check(star[name], star[name].columns)[0]


def test_empty_feed_fails_content_check_only(spark, scratch):
    _, star = star_of(spark, scratch, [])
    for df in star.values():
        assert null_check(df, df.columns, 0)[0]
        assert not content_check(df)


def test_generated_ids_before_staging(spark, scratch):
    feed = read_csv(spark, write_feed(scratch, list(ROWS.values())))
    filled = feed.withColumn("paciente_id", fill_random_id("paciente_id"))
    root = os.path.join(scratch, "ids")
    staged = staging(filled, ALLOWED, STAR.fills)
    staged.write.parquet(root)
    star = build_star(spark.read.parquet(root), STAR)
    assert counts(star)["patient"] == 5 and counts(star)["immunization"] == 6
    ids = [r["paciente_id"] for r in spark.read.parquet(root).collect() if r["paciente_id"] not in ("p1", "p2", "p3")]
    assert len(ids) == 2 and len(set(ids)) == 2 and all(re.fullmatch(r"[0-9a-f]{32}", i) for i in ids)


def test_missing_columns_are_all_named(spark, scratch):
    feed = read_csv(spark, write_feed(scratch, list(ROWS.values()))).drop("vacina_nome", "paciente_idade")
    with pytest.raises(MissingColumnsError) as e:
        staging(feed, ALLOWED, STAR.fills)
    assert e.value.missing == ["paciente_idade", "vacina_nome"]


BODIES = [
    '{"hits":{"hits":[{"_id":"1","_source":{"estadoSigla":"MA","city":"PINHEIRO","beds":4}},'
    '{"_id":"2","_source":{"estadoSigla":"MA","city":"SÃO LUÍS"}}]}}',
    '{"hits":{"hits":[{"_id":"3","_source":{"estadoSigla":"PI","city":"TERESINA","beds":9}}]}}',
    '{"hits":{"hits":[]}}',
    '{"error":"unavailable"}',
]
PAYLOAD = T.StructType([T.StructField("beds", T.LongType()), T.StructField("city", T.StringType()),
                        T.StructField("estadoSigla", T.StringType())])


def test_search_fixture(spark):
    responses = spark.createDataFrame([(b,) for b in BODIES], "corpo string")
    flat = flatten_payload(responses, PAYLOAD)
    rows = {r["_id"]: r for r in flat.collect()}
    assert len(rows) == 3 and rows["2"]["beds"] is None
    assert flat.columns == ["_id", "beds", "city", "estadoSigla"]
    assert flatten_payload(responses.limit(0).union(responses.where(F.col("corpo").contains("[]"))), PAYLOAD).count() == 0
    assert match(flat, "estadoSigla", "MA").count() == 2
    assert [r["_id"] for r in keys_only(match_all(flat, [("estadoSigla", "MA"), ("city", "PINHEIRO")]), ["_id"]).collect()] == ["1"]
    assert [r["_id"] for r in match_words(flat, "city", "luís").collect()] == ["2"]


def counted(pairs, first, second):
    """Every pair with both, one or neither of its parts replaced by a total label, counted."""
    return Counter(t for a, b in pairs for t in ((a, b), (a, second), (first, b), (first, second)))


def test_reports_equal_counts_by_hand(spark, sf001):
    star = inputs.star(spark, sf001)
    sites, vaccines = (star[k].collect() for k in ("health_institution", "vaccines"))
    named, bought, placed = {}, {}, {}
    for v in vaccines:
        named.setdefault(v["id"], []).append(v["name"])
        bought.setdefault(v["id"], []).append((v["supplier"], v["name"]))
    for h in sites:
        placed.setdefault(h["id"], []).append(h["name"])
    by_site, by_supplier = [], []
    for f in star["immunization"].select("health_institution_id", "vaccines_id").collect():
        by_supplier += bought.get(f["vaccines_id"], [])
        by_site += [(h, v) for h in placed.get(f["health_institution_id"], []) for v in named.get(f["vaccines_id"], [])]
    found = institution_vaccine_counts(star["immunization"], star["health_institution"], star["vaccines"]).collect()
    assert {(r[0], r[1]): r[2] for r in found} == counted(by_site, "# Total Institution", "# Total Vaccines")
    found = supplier_vaccine_counts(star["immunization"], star["vaccines"]).collect()
    assert {(r[0], r[1]): r[2] for r in found} == counted(by_supplier, "# Total Supplier", "# Total Vaccines")


def test_views_can_be_queried_by_name(spark):
    doses = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "n int, site string")
    assert [tuple(r) for r in query_views(spark, {"doses": doses}, "SELECT site, sum(n) FROM doses GROUP BY site ORDER BY site").collect()] == [("a", 3), ("b", 3)]
