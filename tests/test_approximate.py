"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from talentlens.functions import is_usable
from talentlens.operators import explore, monitoring, standing
from talentlens.sources.tables import read_employees, read_score_requests


def test_employee_percentiles_within_half_a_point(spark, medium_dir):
    emp = read_employees(spark, medium_dir)
    exact = standing.employee_standing(emp).select("employee_id", "rating_3", F.col("percentile").alias("exact"))
    approx = standing.employee_percentiles_approx(emp)
    by_rating = approx.groupBy("rating_3").agg(F.min("percentile").alias("lo"), F.max("percentile").alias("hi"))
    assert by_rating.where("lo != hi").count() == 0
    joined = exact.join(by_rating, "rating_3")
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("exact") - F.col("lo")) > 0.5 + 0.05).count() == 0


def test_department_median_rank_error(spark, medium_dir):
    emp = read_employees(spark, medium_dir)
    med = standing.department_median_salary_approx(emp)
    ranks = (
        emp.where(is_usable("salary") & F.col("department").isNotNull())
        .join(med, "department")
        .groupBy("department", "salary_count", "approx_median")
        .agg(F.count_if(F.col("salary") <= F.col("approx_median")).alias("rank"),
             F.count_if(F.col("salary") == F.col("approx_median")).alias("occurs"))
    )
    for r in ranks.collect():
        assert r.occurs >= 1
        assert abs(r["rank"] - r.salary_count / 2) <= max(1, 0.01 * r.salary_count) + 1


def test_profile_quartiles_rank_error(spark, medium_dir):
    emp = read_employees(spark, medium_dir)
    approx = {r.column_name: r for r in explore.profile_columns_approx(emp).collect()}
    exact = {r.column_name: r for r in explore.profile_columns(emp).collect()}
    for name, a in approx.items():
        e = exact[name]
        assert (a.value_count, a.null_count, a.min_value, a.max_value) == (e.value_count, e.null_count, e.min_value, e.max_value)
        assert abs(a.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
    values = emp.select(*approx).toPandas()
    for name, a in approx.items():
        v = np.sort(values[name].to_numpy("float64", na_value=np.nan))
        v = v[np.isfinite(v)]
        for q, found in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            first, last = np.searchsorted(v, found) + 1, np.searchsorted(v, found, side="right")
            slack = 1 + len(v) / 10_000
            assert first <= last and first - slack <= q * len(v) <= last + slack


def test_distinct_requests_within_five_percent(spark, medium_dir):
    req = read_score_requests(spark, medium_dir)
    approx = monitoring.daily_distinct_requests_approx(req)
    exact = req.groupBy(F.to_date("received_at").alias("received_day"), "source").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("d"))
    a, e = approx.alias("a"), exact.alias("e")
    joined = a.join(
        e, (F.col("a.received_day") == F.col("e.received_day")) & F.col("a.source").eqNullSafe(F.col("e.source")),
        "full_outer")
    assert joined.where(F.col("n").isNull() | F.col("request_count").isNull()).count() == 0
    assert joined.where(F.col("n") != F.col("request_count")).count() == 0
    assert joined.where(F.abs(F.col("approx_distinct_requests") - F.col("d")) > 0.05 * F.col("d")).count() == 0
