"""Cube and rollup reports over the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cube import Axis, count_by, join_weighted, labelled_grouping_sets, report_order
from starmart.plans import inputs


def institution_vaccine_counts(fact: DataFrame, institution: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Doses by site name and vaccine name with every subtotal, labelled.

    Sites sharing a name merge; a fact row matching k site rows (or k vaccine
    rows) counts k times, as the star join does.
    """
    w = count_by(fact, ["health_institution_id", "vaccines_id"])
    w = join_weighted(w, institution, "health_institution_id", "id", {"name": "__site"})
    w = join_weighted(w, vaccines, "vaccines_id", "id", {"name": "__vaccine"})
    cube = labelled_grouping_sets(
        w, [Axis("__site", "Institution", "# Total Institution"), Axis("__vaccine", "Vaccine", "# Total Vaccines")]
    )
    return report_order(cube, "Institution", "Vaccine")


def supplier_vaccine_counts(fact: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Doses by supplier and vaccine name with every subtotal, labelled."""
    w = count_by(fact, ["vaccines_id"])
    w = join_weighted(w, vaccines, "vaccines_id", "id", {"supplier": "__supplier", "name": "__vaccine"})
    cube = labelled_grouping_sets(
        w, [Axis("__supplier", "Supplier", "# Total Supplier"), Axis("__vaccine", "Vaccine", "# Total Vaccines")]
    )
    return report_order(cube, "Supplier", "Vaccine")


def state_dose_counts(fact: DataFrame, institution: DataFrame) -> DataFrame:
    """Doses by site state and dose label with every subtotal, labelled."""
    w = count_by(fact, ["health_institution_id", "vaccines_dose"])
    w = join_weighted(w, institution, "health_institution_id", "id", {"state": "__state"})
    cube = labelled_grouping_sets(
        w, [Axis("__state", "State", "# Total State"), Axis("vaccines_dose", "Dose", "# Total Dose")]
    )
    return report_order(cube, "State", "Dose")


def state_city_counts(fact: DataFrame, institution: DataFrame) -> DataFrame:
    """Hierarchical doses by site state then city: (state, city), (state), ()."""
    w = count_by(fact, ["health_institution_id"])
    w = join_weighted(w, institution, "health_institution_id", "id", {"state": "__state", "city": "__city"})
    rollup = labelled_grouping_sets(
        w, [Axis("__state", "State", "# Total State"), Axis("__city", "City", "# Total City")], mode="rollup"
    )
    return rollup.orderBy(F.col("State").asc_nulls_first(), F.col("City").asc_nulls_first())


def institution_vaccine_report(spark: SparkSession, folder: str) -> DataFrame:
    s = inputs.star(spark, folder)
    return institution_vaccine_counts(s["immunization"], s["health_institution"], s["vaccines"])


def supplier_vaccine_report(spark: SparkSession, folder: str) -> DataFrame:
    s = inputs.star(spark, folder)
    return supplier_vaccine_counts(s["immunization"], s["vaccines"])


def state_dose_cube_report(spark: SparkSession, folder: str) -> DataFrame:
    s = inputs.star(spark, folder)
    return state_dose_counts(s["immunization"], s["health_institution"])


def state_city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    s = inputs.star(spark, folder)
    return state_city_counts(s["immunization"], s["health_institution"])


STATE_DOSE_CUBE_REPORT_SQL = "WITH " + inputs.STAR_SQL + """
SELECT CASE WHEN GROUPING(h.state) = 1 THEN '# Total State' ELSE h.state END AS State,
       CASE WHEN GROUPING(f.vaccines_dose) = 1 THEN '# Total Dose' ELSE f.vaccines_dose END AS Dose,
       count(*) AS TOTAL
FROM immunization f
JOIN health_institution h ON f.health_institution_id = h.id
GROUP BY CUBE (h.state, f.vaccines_dose)"""

STATE_CITY_ROLLUP_SQL = "WITH " + inputs.STAR_SQL + """
SELECT CASE WHEN GROUPING(h.state) = 1 THEN '# Total State' ELSE h.state END AS State,
       CASE WHEN GROUPING(h.city) = 1 THEN '# Total City' ELSE h.city END AS City,
       count(*) AS TOTAL
FROM immunization f
JOIN health_institution h ON f.health_institution_id = h.id
GROUP BY ROLLUP (h.state, h.city)"""
