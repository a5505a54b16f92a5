"""Search-style filters over flattened records: field matches, word matches,
keys-only results and a deterministic size cap."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import has_word


def match(df: DataFrame, field: str, value: str) -> DataFrame:
    """Rows whose field equals the value exactly; null never matches."""
    return df.where(F.col(field) == F.lit(value))


def match_all(df: DataFrame, clauses: list[tuple[str, str]]) -> DataFrame:
    """Rows matching every ``(field, value)`` clause."""
    return df.where(reduce(and_, [F.col(f) == F.lit(v) for f, v in clauses], F.lit(True)))


def match_words(df: DataFrame, field: str, word: str) -> DataFrame:
    """Rows where any white-space separated word of the field equals ``word``, ignoring case."""
    return df.where(has_word(field, word))


def keys_only(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys)


def capped(df: DataFrame, size: int, order: list[str]) -> DataFrame:
    """The first ``size`` rows in a stated order.

    Planned as a per-partition top-k merged once, not a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(size)
