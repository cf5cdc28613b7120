"""Importance, effects, readiness and drift against row-by-row versions over the smallest tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from talentlens.ml import models as M
from talentlens.operators import scoring
from talentlens.plans import models as PM
from talentlens.sources.tables import read_employees


@pytest.fixture(scope="module")
def emp(spark, small_dir):
    return read_employees(spark, small_dir)


@pytest.fixture(scope="module")
def models(emp):
    specs = [M.ModelSpec("linear_regression", "", "linear"), M.ModelSpec("decision_tree", "", "tree", 3, None, 42)]
    return M.fit_models(M.split_train_test(emp).where("split = 'train'"), specs)[1]


def test_promotion_readiness(spark, small_dir, emp):
    PM.train_performance_models(spark, small_dir)
    got = PM.promotion_readiness(spark, small_dir).collect()
    plain = Counter()
    for r in PM.assess_employees(spark, small_dir).collect():
        if r.predicted_rating is not None and r.predicted_rating >= 4:
            plain[r.employee_id, r.predicted_rating] += 1
    ready, rated = Counter(r.department for r in got), defaultdict(int)
    for r in emp.collect():
        rated[r.department] += r.performance_rating is not None and math.isfinite(r.performance_rating)
    assert got and not Counter((r.employee_id, r.predicted_rating) for r in got) - plain
    for r in got:
        assert r.experience >= 5 and r.department_ready == ready[r.department] and r.department_rated == rated[r.department]
    assert PM.promotion_readiness(spark, small_dir, min_rating=4.5).count() <= len(got)


def test_percentile_lookup_moves_no_scored_row(emp, models):
    model = models["decision_tree"]
    assessed = scoring.assess_employees(emp, M.model_scorer(model), M.known_categories(emp.sparkSession, model))
    assert "Exchange hashpartitioning" not in assessed._jdf.queryExecution().executedPlan().toString()
