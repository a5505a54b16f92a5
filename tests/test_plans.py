"""Physical plans: filters and columns reach the scan, no cartesian products,
and Python runs only where text must be Unicode-normalised."""

import pytest

from starmart.functions.convert import to_date
from starmart.immunization import STAR
from starmart.plans import activity, current_jobs, quality_jobs, reports, search_jobs, dated_star, inputs, report_changes


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.institution_vaccine_report,
        reports.supplier_vaccine_report,
        reports.state_dose_cube_report,
        reports.state_city_rollup,
        quality_jobs.orphan_fact_keys,
        quality_jobs.fanout_inflation,
        current_jobs.current,
        activity.site_activity,
        search_jobs.occupancy_vs_doses_by_state,
    ],
)
def test_no_cartesian_product_and_no_python(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_reports_join_pre_aggregated_fact(spark, sf001):
    p = reports.institution_vaccine_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The fact is reduced to counts per key pair before any join.
    assert p.index("Aggregate [health_institution_id") > p.index("Join Inner")


def test_label_normalisation_is_vectorised(spark, sf001):
    p = plan(activity.second_dose_interval(spark, sf001))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def below_shuffle(df) -> str:
    """The part of the plan that runs before the last shuffle's rows are written; there must be only one."""
    p = df._jdf.queryExecution().executedPlan().toString()
    assert p.count("Exchange hashpartitioning") == 1
    return p[p.index("Exchange hashpartitioning"):]


def test_current_records_are_sorted_once(spark, sf001):
    assert "Sort [" not in below_shuffle(current_jobs.current(spark, sf001))


def test_changes_of_records_need_one_shuffle(spark, sf001):
    changes = report_changes.replaced_versions(inputs.feed(spark, sf001), None, inputs.allowlist(spark, sf001))
    assert "Sort [" not in below_shuffle(changes)


def test_periods_of_patients_need_one_shuffle(spark, sf001):
    records = current_jobs.current(spark, sf001).localCheckpoint().withColumn("dose_date", to_date("vacina_dataaplicacao"))
    assert "Aggregate" not in below_shuffle(dated_star.description_periods(records, STAR.table("patient")))
