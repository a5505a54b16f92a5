"""Landed delimited text, read line by line by each file's own header.

Input is one row per landed line: file name, 1-based line number and the
line's text. Line 1 of a file is its header. Fields split at ';'; a field
starting with a double quote runs to its closing quote, may hold ';', and a
doubled quote inside stands for one quote. Splitting, unquoting and the
mapping of header names to columns are native Spark expressions, so any
number of files of any size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import join_lookup

BOM = "\ufeff"


def clean_lines(lines: DataFrame, file: str = "arquivo", number: str = "linha", text: str = "texto") -> DataFrame:
    """Drop one trailing carriage return from every line and a byte-order mark from line 1."""
    t = F.regexp_replace(F.col(text), "\r$", "")
    t = F.when(F.col(number) == 1, F.regexp_replace(t, f"^{BOM}", "")).otherwise(t)
    return lines.select(F.col(file).alias("arquivo"), F.col(number).alias("linha"), t.alias("texto"))


def raw_fields(text: str | Column) -> Column:
    """The line's fields as written, quotes included."""
    c = F.col(text) if isinstance(text, str) else text
    odd = lambda piece: F.length(F.replace(piece, F.lit('"'), F.lit('""'))) % 2 != F.length(piece) % 2
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("open"))

    def take(state: Column, piece: Column) -> Column:
        """Add a piece between semicolons to the open quoted field, or let it stand for itself."""
        field = F.coalesce(F.concat(state["open"], F.lit(";"), piece), piece)
        stays_open = F.when(state["open"].isNull(), piece.startswith('"') & odd(piece)).otherwise(~odd(piece))
        return F.struct(F.when(stays_open, state["done"]).otherwise(F.array_append(state["done"], field)).alias("done"),
                        F.when(stays_open, field).alias("open"))

    return F.aggregate(F.split(c, ";", -1), start, take, lambda s: F.when(
        s["open"].isNull(), s["done"]).otherwise(F.array_append(s["done"], s["open"])))


def unquote(field: Column) -> Column:
    """Outer quotes removed and doubled quotes made single; empty becomes null.

    Text after the closing quote stays; a field whose quote never closes is kept as written.
    """
    rest = F.substring_index(field, '"', -1)
    quoted = field.startswith('"') & (F.length(F.regexp_replace(field, '[^"]', "")) % 2 == 0)
    inner = F.substring(field, F.lit(2), F.length(field) - F.length(rest) - 2)
    value = F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)
    return F.when(value != "", value)


def fields(text: str | Column) -> Column:
    return F.transform(raw_fields(text), unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1)."""
    return lines.where(F.col("linha") == 1).select("arquivo", fields("texto").alias("header"))


def records(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their parsed fields."""
    return lines.where((F.col("linha") > 1) & (F.col("texto") != "")).select(
        "arquivo", "linha", fields("texto").alias("fields")
    )


def parse(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Records mapped to ``columns`` by each file's own header.

    A column missing from a file's header is null in its rows; short
    records have nulls for the rest and fields beyond the header are
    ignored. Header names match exactly (case-sensitive).
    """
    cleaned = clean_lines(lines)
    per_file = headers(cleaned).select(
        "arquivo", *[F.array_position("header", c).cast("int").alias(f"__p{i}") for i, c in enumerate(columns)]
    )
    joined = join_lookup(records(cleaned), per_file, "arquivo")
    values = []
    for i, c in enumerate(columns):
        pos = F.col(f"__p{i}")
        values.append(F.when(pos > 0, F.try_element_at("fields", pos)).alias(c))
    return joined.select("arquivo", "linha", *values)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Record lines whose field count differs from their header's."""
    cleaned = clean_lines(lines)
    per_file = headers(cleaned).select("arquivo", F.size("header").alias("header_count"))
    recs = records(cleaned).select("arquivo", "linha", F.size("fields").alias("field_count"))
    joined = join_lookup(recs, per_file, "arquivo")
    return joined.where(F.col("field_count") != F.col("header_count")).select(
        "arquivo", "linha", "field_count", "header_count"
    )


def drift(lines: DataFrame, allowed: list[str]) -> DataFrame:
    """Per file: allowlisted names its header lacks and header names outside the allowlist."""
    cleaned = clean_lines(lines)
    header = F.split(F.col("texto"), ";")
    manifest = F.array(*[F.lit(c) for c in allowed])
    return cleaned.where(F.col("linha") == 1).select(
        "arquivo",
        F.filter(manifest, lambda x: ~F.array_contains(header, x)).alias("missing_columns"),
        F.filter(header, lambda x: ~F.array_contains(manifest, x)).alias("extra_columns"),
    )
