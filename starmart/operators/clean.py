"""Staging operators: allowlist projection, null fills, renames and filters."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """The feed lacks allowlisted columns."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("feed lacks allowlisted columns: " + ", ".join(self.missing))


def check_columns(df: DataFrame, allowed: list[str]) -> None:
    """Raise naming every allowlisted column the frame lacks (case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in allowed if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def allowlist_project(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Keep only allowlisted columns, in the frame's own column order."""
    check_columns(df, allowed)
    keep = set(allowed)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep])


def fill_defaults(df: DataFrame, fills: dict[str, str]) -> DataFrame:
    """Replace nulls per column with fixed text; other columns are untouched."""
    return df.select(
        *[
            F.coalesce(F.col(f"`{c}`"), F.lit(fills[c])).alias(c) if c in fills else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def staging(feed: DataFrame, allowed: list[str], fills: dict[str, str]) -> DataFrame:
    """The cleaned feed: allowlisted columns with the fixed null fills."""
    return fill_defaults(allowlist_project(feed, allowed), fills)


def project_rename(df: DataFrame, columns: list[tuple[str, str]] | tuple) -> DataFrame:
    """Select source columns under their target names: ``[(target, source)]``."""
    return df.select(*[F.col(src).alias(tgt) for tgt, src in columns])


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def any_null(columns: list[str]) -> Column:
    """True where any listed column is null; false for an empty list."""
    return reduce(or_, [F.col(c).isNull() for c in columns], F.lit(False))


def filter_any_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a null in at least one listed column."""
    return df.where(any_null(columns))


def present_id(c: str) -> Column:
    """A usable person id: not null, not empty and not the text 'null'."""
    col = F.col(c)
    return col.isNotNull() & (col != F.lit("")) & (col != F.lit("null"))
