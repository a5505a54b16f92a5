"""Streaming loads: the fact kept current, daily dose counts, flattened hits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, utc_date
from starmart.immunization import STAR
from starmart.operators.clean import staging
from starmart.plans import inputs
from starmart.session import progress_root, run_path
from starmart.sources.parquet import current_folder, publish, read_if_there
from starmart.sources.search import flatten
from starmart.sources.tables import read_table


def file_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``name`` in ``folder``, which is one Parquet file or a folder of part files.

    The schema is fixed from the files already there, never inferred per run.
    """
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def written(spark: SparkSession, stream: DataFrame, path: str) -> DataFrame:
    """What ``stream`` has written to ``path``; no rows if it has written nothing yet."""
    found = read_if_there(spark, path)
    return spark.createDataFrame([], stream.schema) if found is None else found


def landing_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in the folder ``path`` or below it."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fact_stream(feed_stream: DataFrame, allowed: list[str]) -> DataFrame:
    """Fact rows of arriving feed rows, each distinct row once.

    Staging fills apply per row; de-duplication keeps every fact key seen so
    far in the state store, so a row is emitted the first time it is seen,
    whatever the arrival order.
    """
    staged = staging(feed_stream, allowed, STAR.fills)
    fact = staged.where(F.col(STAR.fact.required).isNotNull()).select(
        *[F.col(s).alias(t) for t, s in STAR.fact.columns]
    )
    return fact.dropDuplicates(STAR.fact.targets)


def run_fact_stream(spark: SparkSession, source: DataFrame, allowed: list[str], root: str) -> DataFrame:
    """Append new fact rows to ``root``/fact with the exactly-once file sink."""
    q = (
        fact_stream(source, allowed)
        .writeStream.format("parquet")
        .option("path", f"{root}/fact")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return written(spark, fact_stream(source, allowed), f"{root}/fact")


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    root = progress_root(spark, "stream_fact", folder)
    return run_fact_stream(spark, file_stream(spark, folder, "dose_feed"), inputs.allowlist(spark, folder), root)


def daily_counts_stream(feed_stream: DataFrame) -> DataFrame:
    d = feed_stream.select(to_date("vacina_dataaplicacao").alias("dose_date"), "vacina_codigo")
    return d.where(F.col("dose_date").isNotNull()).groupBy("dose_date", "vacina_codigo").agg(
        F.count(F.lit(1)).alias("doses")
    )


def run_daily_counts(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Running counts with no watermark: every row counts however late.

    The aggregate state lives in the checkpoint; each micro-batch publishes
    the complete counts as a new version of ``root``/counts.
    """

    def publish_counts(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch writes a new version; the latest logged one wins.
        version = f"{root}/counts/versions/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        publish(batch.sparkSession, f"{root}/counts", version, {"daily": batch})

    q = (
        daily_counts_stream(source)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_counts)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    folder = current_folder(spark, f"{root}/counts")
    if folder is None:
        return spark.createDataFrame([], "dose_date date, vacina_codigo string, doses bigint")
    return spark.read.parquet(f"{folder}/daily.parquet")


def stream_daily_doses(spark: SparkSession, folder: str) -> DataFrame:
    return run_daily_counts(spark, file_stream(spark, folder, "dose_feed"), progress_root(spark, "stream_daily", folder))


def closed_daily_counts(feed_stream: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Daily counts per vaccine code that close once the watermark passes the day.

    Event time is the dose date; a day's count is emitted when the latest
    dose date seen, minus ``lateness``, has passed the day's end, and rows
    for a closed day arriving later are dropped. Dose dates after the row's
    receipt are typing errors (some lie decades ahead) and would move the
    watermark past every open day, so they do not count here.
    """
    dose = to_date("vacina_dataaplicacao")
    d = feed_stream.where(dose <= utc_date("recebido_em")).select(
        dose.cast("timestamp").alias("event_time"), "vacina_codigo"
    )
    return (
        d.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"), "vacina_codigo")
        .agg(F.count(F.lit(1)).alias("doses"))
        .select(F.to_date(F.col("day.start")).alias("dose_date"), "vacina_codigo", "doses")
    )


def run_closed_daily_counts(spark: SparkSession, source: DataFrame, root: str, lateness: str = "14 days") -> DataFrame:
    q = (
        closed_daily_counts(source, lateness)
        .writeStream.format("parquet")
        .option("path", f"{root}/closed_days")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return written(spark, closed_daily_counts(source, lateness), f"{root}/closed_days")


def stream_daily_doses_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return run_closed_daily_counts(
        spark, file_stream(spark, folder, "dose_feed", max_files=1), run_path(spark, "stream_closed_days")
    )


def run_flatten_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Flattened hits of landing responses, appended exactly once."""
    q = (
        flatten(source)
        .writeStream.format("parquet")
        .option("path", f"{root}/hits")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return written(spark, flatten(source), f"{root}/hits")


def stream_flatten_search(spark: SparkSession, folder: str) -> DataFrame:
    return run_flatten_stream(spark, file_stream(spark, folder, "search_responses"), progress_root(spark, "stream_hits", folder))
