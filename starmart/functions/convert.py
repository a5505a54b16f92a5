"""Strict conversions of feed text to declared types.

int: optional sign and decimal digits, surrounding white space ignored,
within the 32-bit range ('07' is 7). date: a four-digit year, two-digit month
and day joined by '-', a real calendar date, optionally followed by 'T' and a
time that is ignored. Anything else does not convert. Nulls stay null and are
never failures. All of it runs as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_int(c: str | Column) -> Column:
    """Integer value of the text, or null when it does not convert."""
    t = strip_space(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def to_date(c: str | Column) -> Column:
    """Date value of the text, or null when it does not convert."""
    v = _col(c)
    return F.when(v.rlike(DATE_PATTERN), F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))


def convert(c: str | Column, type_name: str) -> Column:
    """Convert to a declared type name: 'int', 'date' or 'string'."""
    if type_name == "int":
        return to_int(c)
    if type_name == "date":
        return to_date(c)
    if type_name == "string":
        return _col(c)
    raise ValueError(f"unknown declared type {type_name!r}")


def fails(c: str | Column, type_name: str) -> Column:
    if type_name == "string":
        return F.lit(False)
    return _col(c).isNotNull() & convert(c, type_name).isNull()


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
