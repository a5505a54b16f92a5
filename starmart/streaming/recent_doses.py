"""How many doses a hospital had just given when it reported its beds, from two streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.convert import utc_date
from starmart.plans.search_jobs import active
from starmart.session import progress_root
from starmart.sources.parquet import current_folder, publish
from starmart.sources.search import hits
from starmart.streaming.jobs import file_stream, written
from starmart.streaming.periods import SITE, daily_site_counts, timely

REPORT = ["resposta_id", "buscado_em", "hit_id", "cnes", "leitosUti", "ocupadosUti"]


def bed_reports(responses: DataFrame) -> DataFrame:
    return active(hits(responses, keep=["buscado_em"])).where("cnes is not null").select(*REPORT)


def with_recent_doses(reports: DataFrame, daily: DataFrame, days: int = 14) -> DataFrame:
    """Each distinct report with the doses that its site gave on the day of the report (UTC) and the ``days`` before.

    ``daily`` holds the doses per site and day. The days asked about join them as rows of no doses, so a
    site has at most two rows a day in the window, however many doses and reports it has.
    """
    reports = reports.distinct().withColumn("day", utc_date("buscado_em"))
    asked = reports.select(F.col("cnes").alias(SITE), "day", F.lit(0).cast("long").alias("doses"), F.lit(True).alias("asked")).distinct()
    both = daily.select(SITE, "day", "doses", F.lit(False).alias("asked")).unionByName(asked)
    lately = Window.partitionBy(SITE).orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    sums = both.withColumn("doses", F.sum("doses").over(lately)).where("asked").select(F.col(SITE).alias("cnes"), "day", "doses")
    return reports.join(sums, ["cnes", "day"]).select(*REPORT, "doses")


def run_recent_doses(spark: SparkSession, feed: DataFrame, responses: DataFrame, root: str, days: int = 14) -> DataFrame:
    """Take in what has arrived on both streams, then count for every report.

    A dose may arrive up to ``days`` after it was given, so after reports that it belongs to. Hence the streams keep
    doses per site and day, and the reports, and the count is taken when it is read: it is
    right at once and stays right, whichever side comes first. Doses received later than that, or dated after
    their receipt, go to ``root``/set_aside. Progress is in checkpoints, so a restart neither loses nor repeats a row.
    """

    def keep_counts(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch writes a new version; the latest logged one wins.
        publish(batch.sparkSession, f"{root}/daily", f"{root}/daily/versions/{batch_id:012d}-{uuid.uuid4().hex[:8]}", {"daily": batch})

    found = bed_reports(responses)
    writers = {
        "set_aside": feed.where(~timely(days)).writeStream.format("parquet").option("path", f"{root}/set_aside").outputMode("append"),
        "daily": daily_site_counts(feed, days).writeStream.outputMode("complete").foreachBatch(keep_counts),
        "reports": found.writeStream.format("parquet").option("path", f"{root}/reports").outputMode("append"),
    }
    for name, writer in writers.items():
        writer.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()
    folder = current_folder(spark, f"{root}/daily")
    daily = spark.read.parquet(f"{folder}/daily.parquet") if folder else spark.createDataFrame([], f"{SITE} string, day date, doses long")
    return with_recent_doses(written(spark, found, f"{root}/reports"), daily, days)


def occupancy_recent_doses(spark: SparkSession, folder: str) -> DataFrame:
    """Bed reports of the search responses beside the doses of the feed, both read as streams."""
    return run_recent_doses(spark, file_stream(spark, folder, "dose_feed"), file_stream(spark, folder, "search_responses"),
                            progress_root(spark, "recent_doses", folder))
