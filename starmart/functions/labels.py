"""Subtotal labels for grouping-set reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subtotal_label(column: str, label: str) -> Column:
    """The column's value, or ``label`` on rows where it is rolled up.

    ``grouping`` tells a rolled-up cell from a real null, so a null value in
    the data stays null. Use it inside the grouping-set ``agg``.
    """
    return F.when(F.grouping(column) == 1, F.lit(label)).otherwise(F.col(column))
