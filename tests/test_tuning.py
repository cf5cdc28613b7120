"""Depth tuning: rows set aside by value, errors as from separate fits, and the choice."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from talentlens.ml import models as M
from talentlens.plans import models as PM
from talentlens.sources.tables import read_employees, read_model_catalog


@pytest.fixture(scope="module")
def train(spark, small_dir):
    return M.split_train_test(read_employees(spark, small_dir)).where("split = 'train'").drop("split")


@pytest.fixture(scope="module")
def specs(spark, small_dir):
    return [replace(s, num_trees=5) for s in M.catalog_specs(read_model_catalog(spark, small_dir))]


def test_chosen_depth(spark, medium_dir):
    rows = PM.tune_tree_depth(spark, medium_dir, (3, 6)).collect()
    assert len({(r.fit_rows, r.validation_rows) for r in rows}) == 1
    for key in {r.model_key for r in rows}:
        own = sorted((r for r in rows if r.model_key == key), key=lambda r: r.max_depth)
        best = min(own, key=lambda r: (r.validation_rmse, r.max_depth))
        assert [r.chosen for r in own] == [r is best for r in own]
        assert own[0].fit_rmse >= own[1].fit_rmse
        assert best.validation_rmse < 0.3
