"""Landed text parsing against a brute-force reading with Python's csv module."""

import csv
from collections import defaultdict

import duckdb
import pytest

from starmart.immunization import SOURCE_ORDER
from starmart.plans import text_jobs
from tests.helpers import assert_same_rows, spark_rows


def brute_force(lines):
    files = defaultdict(dict)
    for f, n, t in lines:
        files[f][n] = t
    parsed, bad, drift = [], [], {}
    for f, rows in files.items():
        header_text = rows[1].removesuffix("\r").removeprefix("﻿")
        header = next(csv.reader([header_text], delimiter=";", quotechar='"'))
        drift[f] = (
            tuple(c for c in SOURCE_ORDER if c not in header_text.split(";")),
            tuple(c for c in header_text.split(";") if c not in SOURCE_ORDER),
        )
        for n in sorted(rows):
            if n == 1:
                continue
            t = rows[n].removesuffix("\r")
            if t == "":
                continue
            fields = next(csv.reader([t], delimiter=";", quotechar='"'))
            if len(fields) != len(header):
                bad.append((f, n, len(fields), len(header)))
            values = []
            for c in SOURCE_ORDER:
                if c in header:
                    i = header.index(c)
                    v = fields[i] if i < len(fields) else None
                    values.append(v if v != "" else None)
                else:
                    values.append(None)
            parsed.append((f, n, *values))
    return parsed, bad, drift


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet").distinct().collect()
    return folder, brute_force([(r["arquivo"], r["linha"], r["texto"]) for r in lines])


def test_parse_matches_csv_module(spark, case):
    folder, (parsed, _, _) = case
    assert_same_rows(spark_rows(text_jobs.csv_text_parse(spark, folder).distinct()), parsed)


def test_bad_lines_match_field_counts(spark, case):
    folder, (_, bad, _) = case
    assert_same_rows(spark_rows(text_jobs.csv_bad_lines(spark, folder).distinct()), bad)


def test_schema_drift(spark, case):
    folder, (_, _, drift) = case
    got = {r["arquivo"]: (tuple(r["missing_columns"]), tuple(r["extra_columns"]))
           for r in text_jobs.schema_drift_report(spark, folder).collect()}
    assert got == drift
