"""Coefficients against NumPy's least-norm solution on the same design."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.ml import models as M
from talentlens.ml.least_squares import fit_least_squares
from talentlens.sources.tables import read_employees


def _design(rows):
    columns = {"intercept": [1.0] * len(rows)} | {c: [float(r[c]) for r in rows] for c in S.NUMERIC_FEATURES}
    for c in S.CATEGORICAL_FEATURES:
        columns |= {f"{c}={v}": [float(r[c] == v) for r in rows] for v in sorted({r[c] for r in rows})[1:]}
    return columns, np.array([r[S.TARGET] for r in rows])


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"experience": "age - 20"},
        {"experience": "age - 20", "training_hours": "40", "promotion_status": "0"},
        {"gender": "department", "overtime_hours": "projects_completed * 3 - manager_rating"},
        {"gender": "'F'", "department": "'Sales'"},
    ],
)
def test_least_norm_of_dependent_columns(spark, small_dir, changes):
    emp = M.complete_rows(read_employees(spark, small_dir)).where("salary < 1e7")
    emp = emp.select(*[F.expr(changes.get(c, c)).alias(c) for c in emp.columns])
    terms = dict(fit_least_squares(emp.repartition(5), S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES, S.TARGET))
    columns, y = _design(emp.collect())
    assert list(terms) == list(columns)
    x, got = np.array(list(columns.values())).T, np.array(list(terms.values()))
    size = np.linalg.norm(x, axis=0)
    size[size == 0] = 1
    # The plain solution on columns of one size has the right predictions; its norm is made least below.
    best = np.linalg.lstsq(x / size, y, rcond=1e-11)[0] / size
    np.testing.assert_allclose(x @ got, x @ best, atol=1e-9)
    _, s, v = np.linalg.svd(x / size, full_matrices=False)
    free = v[s < 1e-11 * s[0]].T / size[:, None]
    if free.size:
        best = best - free @ np.linalg.lstsq(free, best, rcond=None)[0]
    np.testing.assert_allclose(got, best, rtol=1e-6, atol=1e-10)


def test_saved_model_predicts_the_same(spark, small_dir):
    """Dependent columns leave a choice of coefficients, but not of predictions."""
    emp = M.complete_rows(read_employees(spark, small_dir)).withColumn("experience", F.col("age") - 20)
    terms = dict(fit_least_squares(emp, S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES, S.TARGET))
    model = M.fit_models(emp, [M.ModelSpec("linear", "", "linear")])[1]["linear"]
    for r in M.model_scorer(model)(emp).collect():
        own = terms["intercept"] + sum(terms[c] * r[c] for c in S.NUMERIC_FEATURES) + sum(terms.get(f"{c}={r[c]}", 0) for c in S.CATEGORICAL_FEATURES)
        assert abs(own - r[M.PREDICTION]) < 1e-5


def test_no_rows(spark, small_dir):
    with pytest.raises(ValueError, match="at least one row"):
        fit_least_squares(read_employees(spark, small_dir).limit(0), S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES, S.TARGET)
