"""Named relations: register DataFrames as session views and query them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each frame as a temporary view under its name, then run ``sql``.

    Catalyst plans the SQL exactly as it plans the equivalent DataFrame
    calls; the views live only in this session.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
