"""Split, preprocessor and models: determinism, least squares, round trip, tree limits."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.ml import models as M
from talentlens.plans import models as PM
from talentlens.sources.tables import read_employees, read_model_catalog

from .conftest import data_root


@pytest.fixture(scope="module")
def emp(spark, medium_dir):
    return read_employees(spark, medium_dir)


def test_split_is_deterministic_complete_and_near_twenty_percent(emp):
    a = M.split_train_test(emp)
    b = M.split_train_test(emp.repartition(7)).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    complete = M.complete_rows(emp).count()
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == complete
    assert 0.19 <= counts["test"] / complete <= 0.21
    # Identical rows land on the same side.
    sides = a.groupBy(*S.COLUMN_NAMES).agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_linear_terms_match_least_squares(spark, small_dir):
    emp = read_employees(spark, small_dir)
    terms = dict((t, c) for t, c in (tuple(r) for r in PM.train_linear(spark, small_dir).collect()))
    rows = M.complete_rows(emp).collect()
    genders = sorted({r.gender for r in rows})
    depts = sorted({r.department for r in rows})
    names = ["intercept", *S.NUMERIC_FEATURES, *[f"gender={g}" for g in genders[1:]],
             *[f"department={d}" for d in depts[1:]]]
    X = np.array([
        [1.0, *[float(r[c]) for c in S.NUMERIC_FEATURES],
         *[1.0 if r.gender == g else 0.0 for g in genders[1:]],
         *[1.0 if r.department == d else 0.0 for d in depts[1:]]]
        for r in rows
    ])
    y = np.array([r.performance_rating for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert set(terms) == set(names)
    got = np.array([terms[n] for n in names])
    np.testing.assert_allclose(X @ got, X @ beta, atol=1e-8)
    np.testing.assert_allclose(got, beta, rtol=1e-4, atol=1e-9)


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    emp = read_employees(spark, small_dir)
    train = M.split_train_test(emp).where("split = 'train'").drop("split")
    specs = M.catalog_specs(read_model_catalog(spark, small_dir))
    return specs, M.fit_models(train, specs)[1], emp


def test_saved_models_reload_with_identical_predictions(spark, fitted, tmp_path):
    specs, models, emp = fitted
    root = str(tmp_path / "models")
    M.save_models(models, root)
    test = PM.held_out(emp)
    for s in specs:
        before = M.model_scorer(models[s.model_key])(test).select("employee_id", "raw_prediction")
        after = M.model_scorer(M.load_model(root, s.model_key))(test).select("employee_id", "raw_prediction")
        assert before.exceptAll(after).count() == 0
    with pytest.raises(FileNotFoundError, match="missing_model"):
        M.load_model(root, "missing_model")


def test_tree_and_forest_shapes(fitted):
    _, models, _ = fitted
    tree = models["decision_tree"].stages[-1]
    forest = models["random_forest"].stages[-1]
    assert tree.depth <= 8 and (tree.numNodes + 1) // 2 <= 256
    assert forest.getNumTrees == 100 and max(t.depth for t in forest.trees) <= 8


def test_held_out_accuracy_floors(spark, medium_dir):
    PM.train_performance_models(spark, medium_dir)
    rows = {r.model_key: r for r in PM.evaluate_models(spark, medium_dir).collect()}
    assert rows["linear_regression"].r2 >= 0.75
    assert rows["decision_tree"].r2 >= 0.70
    assert rows["random_forest"].r2 >= 0.75
    for r in rows.values():
        assert 0 <= r.mae <= 0.25 and r.rmse >= r.mae
    assert len({r.test_rows for r in rows.values()}) == 1
    board = PM.model_leaderboard(spark, medium_dir).orderBy("position").collect()
    assert [r.position for r in board] == [1, 2, 3]
    assert all(a.r2 >= b.r2 for a, b in zip(board, board[1:]))
    by_dept = PM.model_error_by_department(spark, medium_dir)
    total = {r.model_key: r["sum(test_rows)"] for r in by_dept.groupBy("model_key").sum("test_rows").collect()}
    assert all(total[k] == rows[k].test_rows for k in rows)


def test_feature_encoding_slots(spark, small_dir):
    enc = PM.feature_encoding(spark, small_dir).collect()
    numeric = [r for r in enc if r.category is None]
    assert [r.feature for r in sorted(numeric, key=lambda r: r.slot)] == S.NUMERIC_FEATURES
    depts = [r.category for r in sorted((r for r in enc if r.feature == "department"), key=lambda r: r.slot)]
    assert depts == sorted(depts)
