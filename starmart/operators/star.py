"""Star-table builders and the joins that read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.clean import filter_not_null, project_rename
from starmart.spec import StarSpec, TableSpec


def build_table(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct projected rows of staging, after the spec's row filter.

    Distinctness is over the whole projected row, never the id: an id
    written two ways gives two rows. Aggregation-based de-duplication
    combines map-side first, so hot values do not skew the shuffle.
    """
    df = filter_not_null(staged, spec.required) if spec.required else staged
    return project_rename(df, spec.columns).distinct()


def ordered(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table in its published order (ascending, nulls first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in spec.order_by]) if spec.order_by else df


def laid_out(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows sorted by the published order within each output file.

    Keeps the per-file min/max statistics tight for readers that filter on
    the order column, without the sampling job and range shuffle of a
    global sort.
    """
    return df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in spec.order_by]) if spec.order_by else df


def build_star(staged: DataFrame, star: StarSpec) -> dict[str, DataFrame]:
    return {t.name: build_table(staged, t) for t in star.tables}


def prefixed(dim: DataFrame, name: str, key: str = "id") -> DataFrame:
    """Dimension columns renamed ``<name>_<column>``, the key kept as ``key``."""
    return dim.select(
        F.col(key).alias(f"__{name}_key"),
        *[F.col(c).alias(f"{name}_{c}") for c in dim.columns if c != key],
    )


def star_join(fact: DataFrame, joins: list[tuple[DataFrame, str, str]], shared: dict[str, list[str]] | None = None, parts: int = 64) -> DataFrame:
    """Inner-join the fact to each ``(dimension, name, fact_key)``.

    Keys compare as exact strings and nulls never match. A fact row that
    matches k rows of a dimension appears k times. ``shared`` lists, by dimension,
    ids that many fact and dimension rows have in common: their fact rows are dealt to ``parts``
    parts, each of which meets a copy of the dimension rows, so no task makes all pairs. These
    dimensions are joined last, so the pairs are never shuffled.
    """
    out = fact
    for dim, name, fk in sorted(joins, key=lambda join: join[1] in (shared or {})):
        p, ids = prefixed(dim, name), (shared or {}).get(name)
        if ids:
            every = F.when(F.col(f"__{name}_key").isin(ids), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
            p = p.withColumn("__part", F.explode(every))
            own = F.when(F.col(fk).isin(ids), F.pmod(F.xxhash64(*fact.columns), F.lit(parts)).cast("int")).otherwise(0)
            out = out.withColumn("__own", own).join(p, (F.col(fk) == F.col(f"__{name}_key")) & (F.col("__own") == F.col("__part"))).drop("__own", "__part")
        else:
            out = out.join(p, out[fk] == p[f"__{name}_key"], "inner")
        out = out.drop(f"__{name}_key")
    return out.select(*fact.columns, *[f"{name}_{c}" for dim, name, _ in joins for c in dim.columns if c != "id"])
