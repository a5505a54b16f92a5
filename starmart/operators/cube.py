"""Grouping-set reports with labelled subtotals.

Reports count fact rows per combination of dimension attributes. The fact is
first reduced to counts per foreign-key combination, which is small; only
that reduction meets the dimensions, so the join never moves fact rows and a
hot key costs no more than a cold one. The grouping sets then sum the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import subtotal_label

WEIGHT = "__weight"


@dataclass(frozen=True)
class Axis:
    """One report axis: source column, output name, label on rolled-up rows."""

    column: str
    output: str
    total_label: str


def count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts per key combination, as the weight column."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(WEIGHT))


def join_weighted(counts: DataFrame, dim: DataFrame, fk: str, key: str, attrs: dict[str, str]) -> DataFrame:
    """Attach dimension attributes to weighted rows; k matches repeat k times.

    ``attrs`` maps a dimension column to its name in the result.
    """
    d = dim.select(F.col(key).alias("__dim_key"), *[F.col(c).alias(a) for c, a in attrs.items()])
    return counts.join(d, counts[fk] == d["__dim_key"], "inner").drop("__dim_key")


def labelled_grouping_sets(df: DataFrame, axes: list[Axis], mode: str = "cube", total: str = "TOTAL") -> DataFrame:
    """Sum the weight over a cube or rollup of the axes, with labels.

    ``mode`` 'cube' gives every subset of the axes; 'rollup' gives the
    prefixes (hierarchical subtotals). Rolled-up cells show the axis label;
    real nulls stay null.
    """
    cols = [a.column for a in axes]
    grouped = df.cube(*cols) if mode == "cube" else df.rollup(*cols)
    measure = F.sum(WEIGHT) if WEIGHT in df.columns else F.count(F.lit(1))
    return grouped.agg(
        *[subtotal_label(a.column, a.total_label).alias(a.output) for a in axes],
        measure.cast("bigint").alias(total),
    ).select(*[a.output for a in axes], total)


def report_order(df: DataFrame, first: str, second: str, total: str = "TOTAL") -> DataFrame:
    """First axis ascending (nulls first), count descending, second axis ascending."""
    return df.orderBy(F.col(first).asc_nulls_first(), F.col(total).desc(), F.col(second).asc_nulls_first())
