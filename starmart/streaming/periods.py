"""When each vaccination site was active, kept current from the feed as it arrives."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, utc_date
from starmart.session import progress_root
from starmart.sources.parquet import current_folder, publish
from starmart.streaming.jobs import file_stream

SITE = "estabelecimento_valor"
PERIODS = f"{SITE} string, first_day date, last_day date, doses long"


def timely(days: int = 365) -> Column:
    """Whether a dose has a date, of the day of its receipt (UTC) or up to ``days`` before."""
    dose, received = to_date("vacina_dataaplicacao"), utc_date("recebido_em")
    return F.coalesce(dose.between(F.date_sub(received, days), received), F.lit(False))


def daily_site_counts(feed: DataFrame, days: int = 365) -> DataFrame:
    return feed.where(timely(days)).groupBy(SITE, to_date("vacina_dataaplicacao").alias("day")).agg(F.count("*").alias("doses"))


def active_periods(daily: DataFrame, pause: int = 7) -> DataFrame:
    """Runs of days of one site, each at most ``pause`` days after the one before. One row per site and day comes in, so no site is hot."""
    in_order = Window.partitionBy(SITE).orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > pause, F.lit(True)).cast("int")
    numbered = daily.withColumn("opens", opens).withColumn("period", F.sum("opens").over(in_order))
    return numbered.groupBy(SITE, "period").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("doses").alias("doses")).drop("period")


def run_active_periods(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Publish the periods after each micro-batch; rows set aside for their dates are appended to ``root``/set_aside.

    The state holds one count per site and day, so late rows count like any others and may join two periods.
    Both streams keep their progress in checkpoints: a restart neither loses nor repeats a row.
    """

    def publish_periods(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch writes a new version; the latest logged one wins.
        version = f"{root}/periods/versions/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        publish(batch.sparkSession, f"{root}/periods", version, {"periods": active_periods(batch)})

    aside = source.where(~timely()).writeStream.format("parquet").option("path", f"{root}/set_aside").outputMode("append")
    counts = daily_site_counts(source).writeStream.outputMode("complete").foreachBatch(publish_periods)
    for name, writer in (("set_aside", aside), ("periods", counts)):
        writer.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()
    folder = current_folder(spark, f"{root}/periods")
    return spark.read.parquet(f"{folder}/periods.parquet") if folder else spark.createDataFrame([], PERIODS)


def site_active_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of activity of every site in the feed."""
    return run_active_periods(spark, file_stream(spark, folder, "dose_feed"), progress_root(spark, "site_periods", folder))
