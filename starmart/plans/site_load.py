"""How full a vaccination site's intensive care was when its doses were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import to_date, utc_date
from starmart.immunization import RECORD_ID
from starmart.operators.as_of import as_of_join
from starmart.plans.current_jobs import current
from starmart.plans.search_jobs import active
from starmart.session import run_path
from starmart.sources.parquet import stage, write_parquet
from starmart.sources.search import PAYLOAD, hits
from starmart.sources.tables import read_table

SITE = "estabelecimento_valor"


def doses_with_occupancy(records: DataFrame, responses: DataFrame, root: str) -> DataFrame:
    """Every dated dose once, with its site's last bed report fetched on the dose date (UTC) or earlier.

    Records whose dose date does not convert go to ``root``/set_aside. Reports of one fetch time are
    ranked by response, hit and payload. Doses without a report have nulls.
    """
    doses = stage(records.select(RECORD_ID, SITE, "vacina_dataaplicacao", to_date("vacina_dataaplicacao").alias("dose_date")), f"{root}/doses")
    write_parquet(doses.where("dose_date is null").drop("dose_date"), f"{root}/set_aside")
    fetch = ["buscado_em", "resposta_id", "hit_id"]
    reports = active(hits(responses, keep=["buscado_em"]).where("has_source")).select(
        F.col("cnes").alias(SITE), utc_date("buscado_em").alias("dose_date"), *fetch, *[c for c in PAYLOAD if c != "cnes"])
    found = as_of_join(doses.where("dose_date is not null"), reports, SITE, "dose_date", [F.col(c) for c in reports.columns[2:]])
    return found.select(RECORD_ID, SITE, "dose_date", "known.buscado_em", "known.leitosUti", "known.ocupadosUti")


def dose_site_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Doses of the feed beside the bed reports of the landed search responses."""
    return doses_with_occupancy(current(spark, folder), read_table(spark, folder, "search_responses"), run_path(spark, "dose_site_occupancy"))

