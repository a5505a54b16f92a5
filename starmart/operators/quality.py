"""Data-quality checks that return DataFrames.

A check is an aggregate over the table; only gates collect, and then only
one row per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.clean import any_null

GATE_SCHEMA = "table_name string, row_count bigint, null_rows bigint, passed boolean"


class GateFailed(RuntimeError):
    """A quality gate failed; nothing was published."""

    def __init__(self, rows):
        self.rows = rows
        failed = [r["table_name"] for r in rows if not r["passed"]]
        super().__init__("quality gate failed for: " + ", ".join(failed))


def null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: the row count and the rows with a null in any listed column.

    Rows are counted, not cells; an empty list counts 0.
    """
    cols = df.columns if columns is None else columns
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(any_null(cols)).alias("null_rows"),
    )


def null_check(df: DataFrame, columns: list[str], expected: int = 0) -> tuple[bool, int]:
    """Whether the number of rows with a null equals ``expected``, and that number."""
    n = null_rows(df, columns).first()["null_rows"]
    return n == expected, n


def content_check(df: DataFrame) -> bool:
    """True if the table has a row."""
    return not df.isEmpty()


def table_gate(name: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Gate row of one table: passes with no null row and at least one row."""
    return null_rows(df, columns).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "null_rows",
        ((F.col("null_rows") == 0) & (F.col("row_count") > 0)).alias("passed"),
    )


def gate_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Gate rows of several tables, computed by one job and kept on the driver.

    The result has one row per table, so it is small by construction.
    """
    rows = reduce(DataFrame.unionByName, [table_gate(n, df) for n, df in tables.items()]).collect()
    return spark.createDataFrame(rows, GATE_SCHEMA)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys with more than one row; null keys form one group."""
    return (
        df.groupBy(F.col(key).alias("id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), "id", "row_count")
    )


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, key: str = "id") -> DataFrame:
    """Non-null fact key values with no dimension row, with their fact row counts.

    The fact is reduced to counts per key before the anti-join, so only
    distinct key values are shuffled against the dimension.
    """
    counts = fact.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    keys = dim.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return counts.join(keys, counts["key_value"] == keys["__k"], "left_anti").select(
        F.lit(fk).alias("fk_column"), "key_value", "fact_rows"
    )


def profile(df: DataFrame) -> DataFrame:
    """Null count of every column, the row count and the repeated-row count.

    One aggregate pass gives the null counts and the row count; the
    distinct-row count is a scalar subquery. The result is unpivoted to one
    row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.withColumn("__distinct", distinct_rows).selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, null_count)",
        "__rows AS row_count",
        "__rows - __distinct AS repeated_rows",
    )
