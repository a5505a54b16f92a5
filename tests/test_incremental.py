"""Incremental loads: batch by batch equals one pass equals a full build; replays add nothing."""
from starmart.plans.inputs import allowlist, feed
from tests.helpers import assert_same_rows, spark_rows


def test_unseen_compares_whole_rows_with_nulls_equal(spark):
    from starmart.operators.incremental import ROW_HASH, row_hash, unseen

    cols = ["a", "b"]
    existing = spark.createDataFrame([("x", None), ("y", "1"), ("", "2")], "a string, b string")
    new = spark.createDataFrame([("x", None), ("y", "2"), (None, "2"), ("", "2"), ("z", None)], "a string, b string")
    e = existing.withColumn(ROW_HASH, row_hash(cols))
    n = new.withColumn(ROW_HASH, row_hash(cols))
    got = [tuple(r) for r in unseen(n, e, cols).select(*cols).collect()]
    assert len(got) == 3 and set(got) == {("y", "2"), (None, "2"), ("z", None)}


def test_merge_is_order_free_and_idempotent(spark, tiny, scratch):
    import os

    from pyspark.sql import functions as F

    from starmart.plans.current_jobs import merge_batches, read_current_state

    f = feed(spark, tiny)
    allowed = allowlist(spark, tiny)
    late_first = os.path.join(scratch, "a")
    merge_batches(spark, late_first, f.where(F.col("lote") > 50), allowed)
    merge_batches(spark, late_first, f.where(F.col("lote") <= 50), allowed)
    a = merge_batches(spark, late_first, f, allowed)
    b = merge_batches(spark, os.path.join(scratch, "b"), f, allowed)
    assert_same_rows(spark_rows(a), spark_rows(b))
    assert_same_rows(spark_rows(read_current_state(spark, late_first)), spark_rows(b))


def test_bed_occupancy_upsert_in_two_steps_equals_one(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from starmart.plans.search_jobs import latest_hits, latest_hits_merge
    from starmart.sources.parquet import upsert

    responses = spark.read.parquet(f"{sf001}/search_responses.parquet")
    upsert(spark, scratch, latest_hits(responses.where(F.col("resposta_id") % 2 == 0)), latest_hits_merge)
    two_steps = upsert(spark, scratch, latest_hits(responses.where(F.col("resposta_id") % 2 == 1)), latest_hits_merge)
    assert_same_rows(spark_rows(two_steps), spark_rows(latest_hits(responses)))
