"""Current state of a record feed: the latest received version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str], order: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (a column or columns): the row that is greatest on ``order`` (nulls lowest).

    Ties on every ordering column are broken by the ``carry`` columns, so the
    choice never depends on arrival order: merging batches in any order, or
    one batch twice, gives the same table. Spark plans the rank filter as a
    per-key top-1 before and after the shuffle by key, so repeated versions
    are dropped map-side; a record has only a few versions, so no key is
    hot. It measured faster than the equivalent max-of-struct aggregate.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = [c for c in (carry or []) if c not in order and c not in keys]
    cols = order + carry
    w = Window.partitionBy(*keys).orderBy(*[F.col(f"`{c}`").desc_nulls_last() for c in cols])
    ranked = df.select(*keys, *[F.col(f"`{c}`") for c in cols]).withColumn("__rank", F.row_number().over(w))
    return ranked.where(F.col("__rank") == 1).drop("__rank")
