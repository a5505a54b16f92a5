"""Declared types: strict casts, rejected rows and column comments."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.convert import convert, fails


def declared_types(declared: DataFrame, table: str) -> list[dict]:
    """Declared columns of one table in position order (configuration rows)."""
    rows = declared.where(F.col("tabela") == table).distinct().orderBy("posicao").collect()
    return [r.asDict() for r in rows]


def _failing(columns: list[dict]):
    return [fails(c["coluna"], c["tipo"]) for c in columns]


def conform(df: DataFrame, columns: list[dict]) -> DataFrame:
    """Rows whose every non-null value converts, cast to the declared types.

    Each column carries its declared description as a comment. Rows are
    de-duplicated after casting, since text such as '07' and '7' merges.
    """
    bad = reduce(or_, _failing(columns), F.lit(False))
    typed = df.where(~bad).select(
        *[
            convert(c["coluna"], c["tipo"]).alias(c["coluna"], metadata={"comment": c["descricao"]})
            for c in columns
        ]
    )
    return typed.distinct()


def rejects(df: DataFrame, columns: list[dict]) -> DataFrame:
    """Rows with a value that does not convert, and the failing columns in order."""
    names = F.array_compact(
        F.array(*[F.when(f, F.lit(c["coluna"])) for f, c in zip(_failing(columns), columns)])
    )
    return (
        df.select(*[F.col(c["coluna"]) for c in columns], names.alias("failed_columns"))
        .where(F.size("failed_columns") > 0)
    )


def column_stats(df: DataFrame, table: str, columns: list[dict]) -> DataFrame:
    """Per declared column: the table's rows, its nulls and its cast failures."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c["coluna"]).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(fails(c["coluna"], c["tipo"])).alias(f"f{i}"))
    stack = ", ".join(f"'{c['coluna']}', n{i}, f{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stack}) AS (column_name, null_count, cast_failures)",
        "__rows AS rows",
    )
