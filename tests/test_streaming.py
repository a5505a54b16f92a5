"""Streaming jobs end equal to their batch counterparts, also across a restart."""

import os
import random

from pyspark.sql import functions as F
from starmart.plans import search_jobs
from starmart.streaming import jobs, notices, periods, recent_doses
from tests.helpers import assert_same_rows, spark_rows
from tests.test_history_coverage import day, dose, feed


def _land(feed, landing, lotes, name):
    feed.where(F.col("lote").isin(lotes)).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_daily_stream_counts_every_row(spark, tiny, scratch):
    feed = spark.read.parquet(f"{tiny}/dose_feed.parquet")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(feed, landing, list(range(1, 40)), "b1")
    jobs.run_daily_counts(spark, jobs.landing_stream(spark, landing, feed.schema), root)
    _land(feed, landing, list(range(40, 200)), "b2")
    out = jobs.run_daily_counts(spark, jobs.landing_stream(spark, landing, feed.schema), root)
    expected = jobs.daily_counts_stream(feed)
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_flatten_stream_equals_batch(spark, sf001):
    assert_same_rows(
        spark_rows(jobs.stream_flatten_search(spark, sf001)),
        spark_rows(search_jobs.flatten_search_responses(spark, sf001)),
    )


def test_watermarked_counts_never_exceed_running_counts(spark, sf001):
    closed = {(r["dose_date"], r["vacina_codigo"]): r["doses"] for r in jobs.stream_daily_doses_watermark(spark, sf001).collect()}
    running = {(r["dose_date"], r["vacina_codigo"]): r["doses"] for r in jobs.stream_daily_doses(spark, sf001).collect()}
    assert closed and all(v <= running[k] for k, v in closed.items())


def test_periods_equal_a_loop_across_a_restart(spark, feed, scratch):
    """Made-up doses of three sites that arrive in two parts, the second of which joins periods."""
    pick = random.Random(9)
    made = [(f"r{i}", pick.choice(["1", "2", None]), pick.randrange(150), pick.choice([0, 3, 365, 366, -1])) for i in range(120)]
    rows = [dose(r, "p", given, given + wait, estabelecimento_valor=site) for r, site, given, wait in made]
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    for part in (rows[:70], rows[70:] + rows[:5]):
        feed(*part).write.mode("append").parquet(landing)
        out = periods.run_active_periods(spark, jobs.landing_stream(spark, landing, feed(rows[0]).schema), root)
    want, counted = {}, 0
    for site in ("1", "2", None):
        last = None
        for d in sorted(d for r, s, d, wait in made + made[:5] if s == site and 0 <= wait <= 365):
            first = d if last is None or d - last > 7 else first
            want[site, first] = (d, want.get((site, first), (0, 0))[1] + 1)
            last, counted = d, counted + 1
    start = day(0).date()
    got = {(r[0], (r.first_day - start).days): ((r.last_day - start).days, r.doses) for r in out.collect()}
    assert got == want and spark.read.parquet(f"{root}/set_aside").count() == len(rows) + 5 - counted


def test_notices_equal_a_loop_across_restarts(spark, feed, scratch):
    """Made-up first and second doses that arrive in order, in four parts cut anywhere."""
    pick = random.Random(5)
    made = []
    for i in range(260):
        received = pick.randrange(300)
        label = pick.choice(["1ª Dose", "1ª Dose", " 2ª Dose", "Reforço", None])
        made.append((received, f"p{pick.randrange(60)}", received - pick.choice([0, 0, 4, 100, 365, 366, -1]), label))
    made.sort(key=lambda r: r[0])
    made += [(300, "null", 300, "1ª Dose")]
    rows = [dose(f"r{i}", p, given, received, vacina_descricao_dose=label) for i, (received, p, given, label) in enumerate(made)]
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    for a, b in ((0, 90), (90, 91), (91, 200), (200, len(rows))):
        feed(*rows[a:b]).write.mode("append").parquet(landing)
        out = notices.run_notices(spark, jobs.landing_stream(spark, landing, feed(rows[0]).schema), root)
    want = set()
    for person in {r[1] for r in made} - {"null"}:
        own = [r for r in made if r[1] == person]
        firsts = [(received, given) for received, _, given, label in own if label == "1ª Dose" and 0 <= received - given <= 365]
        if firsts:
            received, given = min(firsts)
            notice = max(given + 84, received)
            if notice < 300 and not any(r[3] == " 2ª Dose" and r[0] <= notice for r in own):
                want.add((person, day(given).date(), day(notice).date()))
    got = [tuple(r) for r in out.collect()]
    assert len(want) > 10 and set(got) == want and len(got) == len(want)


def test_recent_doses_equal_a_loop_across_a_restart(spark, feed, scratch):
    """Made-up doses and bed reports, of which the second part holds doses for earlier reports."""
    pick = random.Random(6)
    made = [(pick.choice(["1", "2", None]), pick.randrange(60), pick.choice([0, 3, 14, 15, -1])) for _ in range(150)]
    doses = [dose(f"r{i}", "p", given, given + wait, estabelecimento_valor=site) for i, (site, given, wait) in enumerate(made)]
    asked = [(i, pick.choice(["1", "2", "3"]), pick.randrange(70)) for i in range(30)]
    body = '{"hits": {"hits": [{"_id": "h", "_source": {"cnes": "%s", "leitosUti": 9, "ocupadosUti": 4}}, {"_id": "g", "_source": {"cnes": "1", "excluido": true}}]}}'
    schema = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/search_responses.parquet").schema
    answers = [{"resposta_id": i, "buscado_em": day(n), "status_http": 200, "corpo": body % site} for i, site, n in asked]
    answers = [tuple(a.get(c) for c in schema.names) for a in answers]
    for part in (slice(0, 80), slice(80, None)):
        feed(*doses[part]).write.mode("append").parquet(f"{scratch}/doses")
        spark.createDataFrame(answers[:20] if part.start == 0 else answers[15:], schema).write.mode("append").parquet(f"{scratch}/answers")
        out = recent_doses.run_recent_doses(spark, jobs.landing_stream(spark, f"{scratch}/doses", feed(doses[0]).schema),
                                            jobs.landing_stream(spark, f"{scratch}/answers", schema), f"{scratch}/out")
    want = {i: sum(s == site and 0 <= n - given <= 14 and 0 <= wait <= 14 for s, given, wait in made) for i, site, n in asked}
    got = out.collect()
    assert {r.resposta_id: r.doses for r in got} == want and len(got) == 30 and got[0].leitosUti == 9
    assert spark.read.parquet(f"{scratch}/out/set_aside").count() == sum(not 0 <= wait <= 14 for *_, wait in made)
