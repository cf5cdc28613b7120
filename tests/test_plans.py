"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import pytest

from talentlens.operators import explore
from talentlens.plans import workforce as W
from talentlens.sources.tables import read_employees


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    p = plan(W.search_employees(spark, small_dir))
    assert "EqualTo(department,IT)" in p and "EqualTo(gender,Female)" in p


def test_columns_are_pruned(spark, small_dir):
    p = plan(W.department_summary(spark, small_dir))
    assert "ReadSchema: struct<department:string,salary:double,performance_rating:double>" in p


def test_top_k_is_cut_before_the_shuffle(spark, small_dir):
    p = plan(W.top_rated_per_department(spark, small_dir))
    assert p.count("WindowGroupLimit") == 2


def test_page_is_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject(limit=20, offset=10" in plan(W.directory_page(spark, small_dir))


@pytest.mark.parametrize("job", [
    W.workforce_overview, W.department_summary, W.coaching_insights, W.performance_tiers,
    W.tier_mix_by_department, W.insight_frequency_by_department, W.mean_rating_by_feature_value,
     W.employee_standing,
    W.rating_percentile_grid,
])
def test_no_python_evaluation_or_pair_joins(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in p, node


def test_correlations_keep_one_row_an_employee(spark, small_dir):
    """Pairs of columns are summed within the tasks; no employee becomes a row for each pair."""
    got = explore.correlation_matrix(read_employees(spark, small_dir))
    assert "Generate" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 45
