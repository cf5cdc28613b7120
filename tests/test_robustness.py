"""Inputs and events that must not lose rows or stop a job. All rows here are made up for the test."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.ml import models as M
from talentlens.ml.least_squares import fit_least_squares
from talentlens.operators import explore, summary
from talentlens.session import output_path, progress_path
from talentlens.sources.sinks import write_table
from talentlens.sources.tables import read_employee_csv, read_employees, read_model_catalog, read_request_lines
from talentlens.streaming import exports as SX

PAYLOAD = {
    "Age": 40, "Gender": "Male", "Department": "Operations", "Experience": 10, "Salary": 79000,
    "Attendance Percentage": 94, "Training Hours": 50, "Projects Completed": 5,
    "Overtime Hours": 30, "Manager Rating": 3, "Promotion Status": 0,
}
HEADER = ",".join(S.DISPLAY_NAMES[c] for c in S.COLUMN_NAMES)
LINE = "EMP1,40,Male,{},10,79000,94,50,5,30,3,3.5,0"


def _lines(spark, *lines):
    rows = [("f.csv", i + 1, t) for i, t in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_missing_and_damaged_models_fail_and_stay(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model at .*nothing"):
        M.load_model(str(tmp_path), "nothing")
    folder = tmp_path / "broken" / "metadata"
    os.makedirs(folder)
    (folder / "part-00000").write_text("not a model")
    with pytest.raises(Exception) as error:
        M.load_model(str(tmp_path), "broken")
    assert not isinstance(error.value, FileNotFoundError)
    assert (folder / "part-00000").read_text() == "not a model"


def test_forest_repeats_on_other_partitions(spark, small_dir):
    spec = [s for s in M.catalog_specs(read_model_catalog(spark, small_dir)) if s.family == "forest"]
    emp = M.complete_rows(read_employees(spark, small_dir))
    first, second = (M.fit_models(emp.repartition(n), spec)[1][spec[0].model_key] for n in (3, 7))
    predict = lambda m: sorted(r.raw_prediction for r in M.model_scorer(m)(emp).select("raw_prediction").collect())
    assert predict(first) == predict(second)


def test_a_row_that_fills_a_third_of_the_table_is_spread(spark, small_dir):
    emp = M.complete_rows(read_employees(spark, small_dir)).limit(800).cache()
    hot = emp.limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30_500)))).drop("copy")
    other = emp.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(75)))).drop("copy")
    rows = hot.unionByName(other)
    got = M.placed(rows)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
    count = lambda df: sorted(map(tuple, df.groupBy(*S.COLUMN_NAMES).count().collect()), key=repr)
    assert count(got) == count(rows)
    spec = M.ModelSpec("random_forest", "", "forest", 4, 5, 42)
    first, second = (M.fit_models(rows.repartition(n), [spec])[1]["random_forest"].stages[-1].toDebugString for n in (3, 7))
    assert first.split("\n", 1)[1] == second.split("\n", 1)[1]


def test_constant_column_gets_the_least_norm(spark, small_dir):
    emp = M.complete_rows(read_employees(spark, small_dir)).withColumn("promotion_status", F.lit(1))
    terms = dict(fit_least_squares(emp, S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES, S.TARGET))
    assert np.isclose(terms["intercept"], terms["promotion_status"])


@pytest.mark.parametrize("constant", [0, 1])
def test_constant_column_has_no_correlation(spark, small_dir, constant):
    emp = read_employees(spark, small_dir).withColumns({"promotion_status": F.lit(constant), "salary": F.lit(0.1)}).repartition(5)
    got = {(r.column_a, r.column_b): r for r in explore.correlation_matrix(emp).collect()}
    assert len(got) == 45 and all((r.pearson is None) == bool({"promotion_status", "salary"} & set(k)) for k, r in got.items())
    few = {r.pair_count: r.pearson for r in explore.correlation_matrix(emp.limit(1)).collect()}
    assert set(few.values()) == {None}


def test_panel_takes_huge_salaries(spark):
    rows = [("a", 3.0, 1e30), ("a", 4.0, 1e30), ("b", None, 5.0), (None, 1.0, 1.0)]
    emp = spark.createDataFrame(rows, "department string, performance_rating double, salary double")
    got = {r.department: r for r in SX.summarize_increments(SX._increments(emp)).collect()}
    assert set(got) == {"a", "b"} and got["a"].avg_performance == 3.5
    assert np.isclose(got["a"].avg_salary, 1e30) and got["b"].avg_salary == 5.0


def test_rows_at_risk_without_department_are_listed(spark):
    rows = [("1", "a", 80.0, 50, 3.0), ("2", None, 80.0, 50, 3.0), ("3", "a", 99.0, 50, 3.0)]
    emp = spark.createDataFrame(
        rows, "employee_id string, department string, attendance_pct double, overtime_hours int, performance_rating double")
    got = {r.employee_id: r.department_risk_share for r in summary.attendance_risk_list(emp).collect()}
    assert got == {"1": 50.0, "2": None}


def test_progress_folder_is_the_same_in_each_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert progress_path(spark, "streams", "x") == f"{configured}/streams/x"
    assert output_path(spark, "a").endswith("/a")


def test_csv_file_gives_the_table_back(spark, tmp_path):
    texts = ["a\nb", 'say ""x""', " pad\t", "a,b", "é", "NA", None]
    rows = [(f"E{i}", 41, "F", t, 1, 1.5e9 if i else float("nan"), 90.25, 1, 2, 3, 4, 3.125, None) for i, t in enumerate(texts)]
    emp = spark.createDataFrame(rows, ", ".join(f"{c} {t.simpleString()}" for c, t in S.EMPLOYEE_COLUMNS))
    path = str(tmp_path / "csv")
    write_table(emp.select(*[F.col(c).alias(S.DISPLAY_NAMES[c]) for c in reversed(S.COLUMN_NAMES)]), path, "csv")
    got = {r.employee_id: r for r in read_employee_csv(spark, path).collect()}
    assert [got[f"E{i}"].department for i in range(7)] == [*texts[:5], None, None]
    assert got["E0"].salary is None and got["E1"].salary == 1.5e9 and got["E1"].performance_rating == 3.125


def test_blank_lines_are_no_requests(spark, tmp_path):
    (tmp_path / "r.jsonl").write_text('{"a": 1}\n\n \t\n{bad\n{"a": 1}')
    assert sorted(r.payload for r in read_request_lines(spark, str(tmp_path)).collect()) == ['{"a": 1}', '{"a": 1}', "{bad"]


def test_large_forest_grows_in_several_fits(spark, medium_dir, monkeypatch):
    """However many rows there are, sums for tree nodes come from a bounded number of partitions and trees."""
    monkeypatch.setattr(M, "ROWS_A_PARTITION", 100)
    emp = M.complete_rows(read_employees(spark, medium_dir))
    assert M.placed(emp).rdd.getNumPartitions() == M.PARTITIONS
    spec = M.ModelSpec("forest", "", "forest", max_depth=3, num_trees=25, seed=42)
    first, second = (M.fit_models(emp.repartition(n), [spec])[1]["forest"] for n in (3, 7))
    forest = first.stages[-1]
    assert forest.getNumTrees == 25 and len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) == 25
    assert forest.toDebugString.split("\n", 1)[1] == second.stages[-1].toDebugString.split("\n", 1)[1]
    row = first.transform(emp.limit(1)).select("features_tree", M.PREDICTION).first()
    assert abs(row[1] - sum(t.predict(row[0]) for t in forest.trees) / 25) < 1e-9


def test_a_fit_grows_few_trees_however_few_partitions(spark, medium_dir, monkeypatch):
    """Sums for the nodes of all trees at once take many times the room of the table."""
    fits, fit = [], M.RandomForestRegressor.fit
    monkeypatch.setattr(M.RandomForestRegressor, "fit", lambda self, rows: fits.append(self.getNumTrees()) or fit(self, rows))
    emp = M.complete_rows(read_employees(spark, medium_dir))
    spec = M.ModelSpec("forest", "", "forest", max_depth=2, num_trees=45, seed=42)
    assert M.fit_models(emp, [spec])[1]["forest"].stages[-1].getNumTrees == 45
    assert sum(fits) == 45 and max(fits) <= M.TREES_AT_ONCE
