"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import run_path
from starmart.sources.parquet import stage


def connected(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach: (node, root).

    Each round takes the smallest label among a node's neighbours and then
    that label's own label, so long chains shorten quickly. Rounds run until no
    label changes. Labels are stored in the shared folder after each round.
    """
    spark = edges.sparkSession
    keep = lambda df: stage(df, run_path(spark, "components"))
    both = keep(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("far"))
        step = keep(step.join(jump, "next", "left").select(
            "node", F.coalesce("far", "next").alias("root"), (F.coalesce("far", "next") != F.col("root")).alias("moved")))
        labels = step.select("node", "root")
        if step.where("moved").isEmpty():
            return labels
