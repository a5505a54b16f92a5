"""Command line: run one named job over a folder of input tables.

    python -m starmart JOB INPUT_FOLDER [--out PATH] [--show N]
    python -m starmart load-csv FEED.csv MANIFEST.json ROOT

The result is written as Parquet to ``--out`` or shown. The full loads exit
with status 2 when a quality gate fails (nothing is published then).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans import (
    activity,
    approx_jobs,
    coverage,
    current_jobs,
    dated_star,
    history,
    id_jobs,
    incremental_jobs,
    models,
    quality_jobs,
    release,
    report_changes,
    reports,
    search_jobs,
    site_load,
    star_jobs,
    text_jobs,
    typed_star,
    weekly_star,
)
from starmart.streaming import jobs as streaming_jobs
from starmart.streaming import notices, periods, recent_doses

MODULES = [
    activity, approx_jobs, coverage, current_jobs, dated_star, history, id_jobs, incremental_jobs, models, quality_jobs, release,
    report_changes, reports, search_jobs, site_load, star_jobs, text_jobs, typed_star, weekly_star,
    streaming_jobs, notices, periods, recent_doses,
]
GATED = {"full_refresh_star", "full_refresh_from_text"}


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def load_csv(argv: list[str]) -> int:
    """``load-csv CSV MANIFEST_JSON ROOT``: the gated full load from one text feed."""
    p = argparse.ArgumentParser(prog="starmart load-csv")
    p.add_argument("csv")
    p.add_argument("manifest_json")
    p.add_argument("root", help="folder for staging and the published star")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("starmart-load-csv").config("spark.ui.enabled", "false").getOrCreate()
    result = star_jobs.full_refresh_from_csv(spark, a.csv, a.manifest_json, a.root)
    result.report.show(truncate=False)
    if not result.passed:
        print("quality gate failed: nothing was published", file=sys.stderr)
        return 2
    print(f"published {result.folder}")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "load-csv":
        return load_csv(argv[1:])
    p = argparse.ArgumentParser(prog="starmart")
    p.add_argument("job")
    p.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    p.add_argument("--out", help="write the result as Parquet to this new path")
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{a.job}").config("spark.ui.enabled", "false").getOrCreate()
    df = find_job(a.job)(spark, a.folder)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    if a.job in GATED and not all(r["passed"] for r in df.collect()):
        print("quality gate failed: nothing was published", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
