"""Generated patient ids for rows that lack one.

Both fills replace a null id or the exact text 'null' (case-sensitive) with
32 lower-case hexadecimal digits. Real ids in the feed are 64 hex digits, so
a 32-digit id never collides with one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def needs_id(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit("null"))


def random_hex_id() -> Column:
    """A random 32-digit hex id (a version-4 UUID without dashes)."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def fill_random_id(c: str) -> Column:
    return F.when(needs_id(c), random_hex_id()).otherwise(F.col(c))


def stable_hex_id(*keys: str | Column, namespace: str = "patient") -> Column:
    """32 hex digits that depend only on the key values.

    The first 128 bits of SHA-256 over a namespace and the keys: the same
    record gives the same id in every run and every partition.
    """
    parts = [F.lit(namespace)] + [F.coalesce(F.col(k) if isinstance(k, str) else k, F.lit("")) for k in keys]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 32)


def fill_stable_id(c: str, *keys: str) -> Column:
    return F.when(needs_id(c), stable_hex_id(*keys)).otherwise(F.col(c))
