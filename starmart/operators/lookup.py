"""Joins against small lookup tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; above it the join shuffles and
# adaptive execution splits any skewed key.
MAX_BROADCAST_ROWS = 200_000


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting the lookup when it is small.

    The lookup's row count is checked first (one small job). A broadcast
    keeps the large side where it is, so a key holding a large share of the
    rows costs nothing extra; beyond the bound the join shuffles both sides.
    """
    n = lookup.limit(max_rows + 1).count()
    side = F.broadcast(lookup) if n <= max_rows else lookup
    return df.join(side, on, how)
