"""Joins by time: each row meets what was last known on its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, day: str, order: list[Column] | None = None) -> DataFrame:
    """Each row of ``left`` with ``known``: the last row of ``right`` for its ``key`` on its ``day`` or earlier, or null.

    Both sides have the columns ``key`` and ``day``; ``known`` is a struct of the other columns of ``right``.
    Of several rows of one key and day, the one greatest by ``order`` counts (nulls lowest); without ``order``, ``right`` must
    have no such rows. Null keys and days never match.

    Both sides are first reduced to one row per key and day. Only these are merged in order of time, so a
    key has at most as many rows in one task as it has days, and a hot key's own rows meet their answer by key and day.
    """
    known = F.struct(*[F.col(f"`{c}`") for c in right.columns if c not in (key, day)])
    latest = right.groupBy(key, day).agg(F.max_by(known, F.struct(*order)).alias("known")) if order else right.select(key, day, known.alias("known"))
    asked = left.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
    both = latest.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day, "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = both.select(key, day, "asked", F.last("known", ignorenulls=True).over(so_far).alias("known")).where("asked").drop("asked")
    return left.join(answers, [key, day], "left")
