"""Approximate aggregates: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: Column, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group; the sketches merge map-side."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_quartiles(df: DataFrame, group: str, value: Column, accuracy: int = 10_000) -> DataFrame:
    """Quartiles with rank error at most 1/``accuracy`` of the group size.

    Each result is a value that occurs in the group.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(group).agg(q.alias("q")).select(
        group,
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float, slack: float = 0.9) -> DataFrame:
    """Values holding at least ``share`` of the rows, with their counts.

    A frequent-items sketch (one pass, bounded memory) proposes candidates
    whose share may exceed ``share * slack``; a second pass counts only the
    candidates, so the membership is exact and the counts are exact. Nulls
    are counted in the first pass and treated as one value.
    """
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(column).isNull()).alias("nulls")).first()
    n, nulls = totals["n"], totals["nulls"]
    if n == 0:
        return df.sparkSession.createDataFrame([], f"{column} string, estimate double")
    found = df.where(F.col(column).isNotNull()).freqItems([column], support=share * slack).first()
    candidates = [c for c in found[0] if c is not None]
    counted = (
        df.where(F.col(column).isin(candidates))
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("double").alias("estimate"))
        .where(F.col("estimate") >= share * n)
    )
    if nulls >= share * n:
        counted = counted.unionByName(
            df.sparkSession.createDataFrame([(None, float(nulls))], f"{column} string, estimate double")
        )
    return counted


def bernoulli_sample(df: DataFrame, strata: str, fraction: float, seed: int,
                     fractions: dict[str, float] | None = None, row: list[str] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` overrides the probability for named strata; the others
    (and null) use ``fraction``. The same seed and input give the same rows,
    however the input is split: a row is drawn by the hash of the columns ``row``, by default all.
    """
    p = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
        p = F.coalesce(F.element_at(lookup, F.col(strata)), p)
    draw = F.pmod(F.xxhash64(F.lit(seed), *(row or df.columns)), F.lit(2**40)) / 2**40
    return df.where(draw < p)
