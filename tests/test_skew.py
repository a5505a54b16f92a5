"""Hot keys: one site holding most rows and one record copied many times.
Rows are made up for the test."""

import datetime as dt
from collections import defaultdict

from starmart.immunization import SOURCE_ORDER
from starmart.plans.activity import site_counts
from starmart.plans.current_jobs import current_records


def skewed_feed(spark):
    rows = []
    t0 = dt.datetime(2021, 3, 1, 12, 0, 0)
    for i in range(3000):
        site = "HOT" if i % 3 else f"S{i % 17}"
        values = {c: None for c in SOURCE_ORDER}
        values.update(paciente_id=f"p{i % 700}", estabelecimento_valor=site, vacina_dataaplicacao="2021-03-01")
        rows.append((f"d{i}", *[values[c] for c in SOURCE_ORDER], 7, t0 + dt.timedelta(seconds=i)))
    copy = {c: "x" for c in SOURCE_ORDER}
    rows += [("copied", *[copy[c] for c in SOURCE_ORDER], 8, t0)] * 1500
    schema = "documento_id string, " + ", ".join(f"{c} string" for c in SOURCE_ORDER) + ", lote int, recebido_em timestamp"
    return spark.createDataFrame(rows, schema).repartition(8)


def test_hot_site_counts_match_brute_force(spark):
    feed = skewed_feed(spark)
    current = current_records(feed, list(SOURCE_ORDER))
    got = {r[0]: (r[1], r[2]) for r in site_counts(current).collect()}
    docs, pats = defaultdict(set), defaultdict(set)
    for r in feed.collect():
        docs[r["estabelecimento_valor"]].add(r["documento_id"])
        if r["paciente_id"] not in (None, "", "null"):
            pats[r["estabelecimento_valor"]].add(r["paciente_id"])
    assert got == {k: (len(v), len(pats[k])) for k, v in docs.items()}
