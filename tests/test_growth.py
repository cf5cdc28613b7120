"""Trees and forests that grow from binned rows: the same splits as Spark ML's, samples, saving."""

from __future__ import annotations

import numpy as np
import pytest

from talentlens import schema as S
from talentlens.ml import growth
from talentlens.ml import models as M


@pytest.fixture(scope="module")
def emp(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        age, dept, manager, hours = (int(v) for v in rng.integers((20, 0, 1, 0), (50, 6, 6, 30)))
        rating = 1 + manager / 2 + (dept % 3) / 5 + (hours > 20) / 4 + float(rng.normal(0, 0.1))
        rows.append((f"E{i}", age, "FM"[i % 2], f"d{dept}", age - 18, 1000.0 * (age % 9), 90.0 + dept, hours, 2, 3, manager, rating, i % 2))
    rows += rows[:1] * 50  # equal rows
    columns = ["employee_id", "age", "gender", "department", "experience", "salary", "attendance_pct", "training_hours",
               "projects_completed", "overtime_hours", "manager_rating", S.TARGET, "promotion_status"]
    types = dict(S.EMPLOYEE_COLUMNS)
    return spark.createDataFrame(rows, ", ".join(f"{c} {types[c].simpleString()}" for c in columns)).select(*S.COLUMN_NAMES).cache()


def _fit(emp, spec):
    model = M.fit_models(emp, [spec])[1][spec.model_key]
    return model, {r.employee_id: r.raw_prediction for r in M.model_scorer(model)(emp).collect()}


def test_large_table_gets_the_tree_of_a_small_one(emp, monkeypatch):
    spec = M.ModelSpec("tree", "", "tree", 4, None, 42)
    small, expected = _fit(emp, spec)
    monkeypatch.setattr(M, "ROWS_A_PARTITION", 50)
    monkeypatch.setattr(M.DecisionTreeRegressor, "fit", None)  # it keeps an object for each row
    large, got = _fit(emp, spec)
    assert large.stages[-1].numNodes == small.stages[-1].numNodes and large.stages[-1].depth == 4
    assert got == pytest.approx(expected, rel=1e-9)
    assert large.stages[-1].featureImportances.toArray() == pytest.approx(small.stages[-1].featureImportances.toArray(), abs=1e-9)


def test_large_forest_is_saved_and_as_good_as_a_small_one(emp, monkeypatch, tmp_path):
    spec = M.ModelSpec("forest", "", "forest", 5, 12, 42)
    _, small = _fit(emp, spec)
    monkeypatch.setattr(M, "ROWS_A_PARTITION", 50)
    monkeypatch.setattr(growth, "SUMS_AT_ONCE", 5_000)  # several passes a level
    monkeypatch.setattr(M.RandomForestRegressor, "fit", None)
    model, large = _fit(emp, spec)
    truth = {r.employee_id: r[S.TARGET] for r in emp.collect()}
    error = lambda p: np.sqrt(np.mean([(p[k] - truth[k]) ** 2 for k in truth]))
    assert error(large) == pytest.approx(error(small), rel=0.1)
    M.save_models({"forest": model}, str(tmp_path))
    again = M.model_scorer(M.load_model(str(tmp_path), "forest"))(emp)
    assert {r.employee_id: r.raw_prediction for r in again.collect()} == large


def test_samples_are_drawn_with_replacement():
    drawn = dict(growth._copies(np.arange(200_000), 42, range(6)))
    for n in drawn.values():
        assert n.mean() == pytest.approx(1, abs=0.02) and n.var() == pytest.approx(1, abs=0.03)
    assert np.abs(np.corrcoef(list(drawn.values())) - np.eye(6)).max() < 0.02


def test_one_value_has_no_split():
    assert growth.best_split(np.array([0, 4.0, 0, 4.0]), np.array([0, 1.0, 0, 1.0]), [np.zeros(1), None], [2, 2])[0] == -1
