"""Text canonicalisation used to compare labels and names.

Spark has no built-in Unicode normalisation, so NFC is a vectorised pandas
UDF; it returns ASCII values untouched and is applied only to the columns a
job compares. Everything else is native string functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_value(v):
    if v is None or v.isascii():
        return v
    return unicodedata.normalize("NFC", v)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value."""
    return s.map(_nfc_value)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def canonical(c: str | Column) -> Column:
    """Surrounding white space removed, then Unicode NFC."""
    return nfc(trim_space(c))


def normalized_name(c: str | Column) -> Column:
    """NFC, trimmed, inner white-space runs made one space, upper case."""
    return F.upper(F.regexp_replace(canonical(c), r"\s+", " "))


def has_word(c: str | Column, word: str) -> Column:
    """True when any white-space separated word, lower-cased, equals ``word``.

    Null text never matches. Case is folded with Unicode lower case; accents
    and Unicode composition are compared as they are.
    """
    words = F.split(F.lower(trim_space(c)), r"\s+")
    return F.coalesce(F.array_contains(words, word.lower()), F.lit(False))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trim_space(c))
