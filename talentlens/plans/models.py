"""Model jobs: retraining, evaluation, leaderboard, and scoring with the saved models.

Models are saved under ``<output root>/models/<dataset>/<model_key>``, one folder per input
folder, so scoring jobs reuse what the retraining job published. A scoring job fails, naming the
path, where a model is missing; it never trains one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import finite, performance_tier, round_binary
from talentlens.ml import evaluation, explain
from talentlens.ml import models as M
from talentlens.ml.least_squares import fit_least_squares
from talentlens.ml.tuning import tune_depth
from talentlens.operators import scoring
from talentlens.operators.drift import error_by_month
from talentlens.operators.standing import join_small
from talentlens.plans.requests import QUARANTINE_COLUMNS, write_quarantine
from talentlens.session import dataset_tag, materialize, output_path, spread
from talentlens.sources.exports import type_export_lines
from talentlens.sources.requests import validate_requests
from talentlens.sources.sinks import write_table
from talentlens.sources.tables import (
    read_employees,
    read_export_lines,
    read_model_catalog,
    read_request_lines,
    read_scenarios,
    read_score_requests,
)


def models_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "models", dataset_tag(data_dir))


def fit_and_save(
    spark: SparkSession, emp: DataFrame, catalog: DataFrame, root: str,
) -> tuple[list[M.ModelSpec], dict[str, PipelineModel], dict[str, int]]:
    """Split complete rows, fit the preprocessor and every catalog model, save them.

    Returns the specs, fitted models and row counts (train, test, dropped).
    """
    specs = M.catalog_specs(catalog)
    labelled = emp.select(
        *S.COLUMN_NAMES,
        F.when(M.complete_condition(), M.split_column()).otherwise(F.lit("dropped")).alias("split"),
    )
    counts = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = labelled.where(F.col("split") == "train").drop("split")
    _, fitted = M.fit_models(train, specs)
    M.save_models(fitted, root)
    counts = {k: counts.get(k, 0) for k in ("train", "test", "dropped")}
    write_table(spark.createDataFrame([counts], "train long, test long, dropped long").coalesce(1), f"{root}/row_counts", "parquet")
    return specs, fitted, counts


def train_performance_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and publish the three catalog models; one row per model with row counts."""
    emp = read_employees(spark, data_dir)
    specs, _, counts = fit_and_save(spark, emp, read_model_catalog(spark, data_dir), models_root(spark, data_dir))
    rows = [(s.model_key, s.label, counts["train"], counts["test"], counts["dropped"]) for s in specs]
    return spark.createDataFrame(
        rows, "model_key string, label string, train_rows long, test_rows long, dropped_rows long")


def saved_models(spark: SparkSession, data_dir: str) -> tuple[list[M.ModelSpec], dict[str, PipelineModel]]:
    """The catalog's saved models for this input."""
    specs = M.catalog_specs(read_model_catalog(spark, data_dir))
    return specs, M.load_models(models_root(spark, data_dir), [s.model_key for s in specs])


def held_out(emp: DataFrame) -> DataFrame:
    return M.split_train_test(emp).where(F.col("split") == "test").drop("split")


def scored_held_out(
    spark: SparkSession, data_dir: str, saved: tuple[list[M.ModelSpec], dict[str, PipelineModel]] | None = None,
) -> DataFrame:
    """Every held-out row scored by every saved model, with ``model_key``."""
    specs, models = saved or saved_models(spark, data_dir)
    test = materialize(spread(held_out(read_employees(spark, data_dir))))
    parts = [
        M.model_scorer(models[s.model_key])(test).withColumn("model_key", F.lit(s.model_key))
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE, RMSE and R² per model, written as a CSV with a header and returned."""
    saved = saved_models(spark, data_dir)
    labels = {s.model_key: s.label for s in saved[0]}
    metrics = evaluation.model_metrics(scored_held_out(spark, data_dir, saved))
    out = metrics.select(
        "model_key", scoring.label_of(labels, F.col("model_key")).alias("label"),
        "test_rows", "mae", "rmse", "r2",
    )
    path = output_path(spark, "model_metrics", dataset_tag(data_dir))
    write_table(out.coalesce(1), path, "csv")
    return spark.read.schema(out.schema).option("header", True).csv(path)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    specs, models = saved_models(spark, data_dir)
    metrics = evaluation.model_metrics(scored_held_out(spark, data_dir, (specs, models)))
    catalog = spark.createDataFrame(
        [(s.model_key, s.label, s.is_default) for s in specs],
        "model_key string, label string, is_default boolean")
    ranked = evaluation.leaderboard(catalog.join(metrics, "model_key", "left"))
    return ranked.select("position", "model_key", "label", "is_default", "r2", "mae", "rmse")


def model_error_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_by_department(scored_held_out(spark, data_dir))


def batch_score_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete employee row scored by every saved model, with tier and residual."""
    specs, models = saved_models(spark, data_dir)
    complete = M.complete_rows(read_employees(spark, data_dir))
    known = M.known_categories(spark, models[specs[0].model_key])
    rows = scoring.mark_unknown_categories(spread(complete).withColumn("status", F.lit("ok")), known, "status", None)
    parts = []
    for s in specs:
        parts.append(M.model_scorer(models[s.model_key])(rows).withColumn("model_key", F.lit(s.model_key)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pred = F.when(F.col("status") == "ok", round_binary("raw_prediction", 3))
    return out.select(
        "employee_id", "model_key", "status", pred.alias("predicted_rating"),
        performance_tier(pred).alias("tier"),
        (pred - F.col(S.TARGET)).alias("residual"),
    )


def _default(specs: list[M.ModelSpec]) -> M.ModelSpec:
    defaults = [s for s in specs if s.is_default]
    if len(defaults) != 1:
        raise ValueError(f"model catalog must mark exactly one default model, found {len(defaults)}")
    return defaults[0]


def assess_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee row scored by the default saved model, with standing, tier and advice."""
    specs, models = saved_models(spark, data_dir)
    model = models[_default(specs).model_key]
    return scoring.assess_employees(
        read_employees(spark, data_dir), M.model_scorer(model),
        M.known_categories(spark, model), require_complete=True,
    )


def assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses for every request, scored by the saved model each request names.

    Rejected requests, unseen categories included, go to the quarantine table.
    """
    specs, models = saved_models(spark, data_dir)
    labels = {s.model_key: s.label for s in specs}
    scorers = {k: M.model_scorer(m) for k, m in models.items()}
    known = M.known_categories(spark, next(iter(models.values())))
    validated = validate_requests(read_score_requests(spark, data_dir))
    served = scoring.mark_unserved(validated, scorers)
    checked = materialize(scoring.mark_unknown_categories(served, known, "status", "error_code"))
    write_quarantine(
        spark, checked.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS), "assessed_requests", data_dir)
    return scoring.assess_requests(checked, read_employees(spark, data_dir), scorers, labels)


def score_request_file(spark: SparkSession, data_dir: str, requests: str, responses: str) -> DataFrame:
    """Score the JSON Lines file ``requests`` and write a response for each line to ``responses``.

    ``data_dir`` has the workforce, the catalog and what the saved models belong to. A line that is
    no valid request gets a rejected response.
    """
    specs, models = saved_models(spark, data_dir)
    scorers = {k: M.model_scorer(m) for k, m in models.items()}
    lines = read_request_lines(spark, requests).select(
        F.col("payload").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"), "payload")
    scored = scoring.assess_requests(
        validate_requests(lines), read_employees(spark, data_dir), scorers, {s.model_key: s.label for s in specs},
        M.known_categories(spark, next(iter(models.values()))),
    )
    out = scored.drop("received_at").withColumnRenamed("request_id", "request")
    write_table(out, responses, "json")
    return spark.read.schema(out.schema).json(responses)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee row under every scenario, scored by the default saved model."""
    specs, models = saved_models(spark, data_dir)
    model = models[_default(specs).model_key]
    return scoring.score_scenarios(
        read_employees(spark, data_dir), read_scenarios(spark, data_dir), M.model_scorer(model),
        M.known_categories(spark, model),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy that each saved model loses on held-out rows when one feature is permuted."""
    _, models = saved_models(spark, data_dir)
    return explain.feature_importance(held_out(read_employees(spark, data_dir)), models)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to every employee's rating by the default saved model."""
    specs, models = saved_models(spark, data_dir)
    return explain.explain_predictions(read_employees(spark, data_dir), models[_default(specs).model_key])


def promotion_readiness(
    spark: SparkSession, data_dir: str, min_rating: float = 4.0, min_experience: int = 5,
) -> DataFrame:
    """Rated employees whose prediction by the default saved model and experience reach both thresholds.

    ``department_ready`` and ``department_rated`` count the rows returned and all rated rows of the department.
    """
    specs, models = saved_models(spark, data_dir)
    model, emp = models[_default(specs).model_key], read_employees(spark, data_dir)
    rated = emp.where(finite(S.TARGET).isNotNull())
    ok = explain.ready_to_score(rated.where(F.col("experience") >= min_experience), model).where("status = 'ok'")
    scored = M.model_scorer(model)(ok).withColumn("predicted_rating", round_binary("raw_prediction", 3))
    ready = materialize(scored.where(F.col("predicted_rating") >= min_rating).select(
        "employee_id", "department", "experience", S.TARGET, "predicted_rating"))
    count = lambda df, name: df.groupBy("department").agg(F.count(F.lit(1)).alias(name))
    counted = join_small(join_small(ready, count(ready, "department_ready"), "department"), count(rated, "department_rated"), "department")
    return counted.select(*ready.columns, "department_ready", "department_rated")


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each saved model on export lines, by the month in the name of their file."""
    _, models = saved_models(spark, data_dir)
    lines = materialize(type_export_lines(read_export_lines(spark, data_dir)).where("status = 'ok'"))
    known = M.known_categories(spark, next(iter(models.values())))
    return error_by_month(lines, {k: M.model_scorer(m) for k, m in models.items()}, known)


def tune_tree_depth(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (4, 6, 8, 10)) -> DataFrame:
    """Error of the catalog's tree and forest at each depth; only training rows take part."""
    train = M.split_train_test(read_employees(spark, data_dir)).where("split = 'train'").drop("split")
    return tune_depth(train, M.catalog_specs(read_model_catalog(spark, data_dir)), list(depths))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.split_train_test(read_employees(spark, data_dir))


def feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted state of the preprocessor over every complete row: slots, means, deviations."""
    prep = M.fit_preprocessor(M.complete_rows(read_employees(spark, data_dir)))
    rows = [(f, None, i, mean, std) for i, (f, mean, std) in enumerate(M.scaler_state(prep))]
    for f, labels in M.category_labels(prep).items():
        rows += [(f, c, i, None, None) for i, c in enumerate(labels)]
    return spark.createDataFrame(rows, "feature string, category string, slot int, mean double, stddev double")


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients over every complete row, one row per design term."""
    complete = M.complete_rows(read_employees(spark, data_dir))
    terms = fit_least_squares(complete, S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES, S.TARGET)
    return spark.createDataFrame(terms, "term string, coefficient double")


def _tree_summary(spark: SparkSession, data_dir: str, key: str):
    specs, models = saved_models(spark, data_dir)
    model = models[key]
    emp = read_employees(spark, data_dir)
    train_rows = spark.read.parquet(f"{models_root(spark, data_dir)}/row_counts").first()["train"]
    test = held_out(emp)
    scored = M.model_scorer(model)(test).withColumn("model_key", F.lit(key))
    r2 = evaluation.model_metrics(scored).first()
    return model.stages[-1], train_rows, (r2["r2"] if r2 else None)


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    tree, train_rows, r2 = _tree_summary(spark, data_dir, "decision_tree")
    leaves = (tree.numNodes + 1) // 2
    return spark.createDataFrame(
        [(tree.depth, leaves, train_rows, r2)],
        "tree_depth int, leaf_count int, train_rows long, test_r2 double")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, train_rows, r2 = _tree_summary(spark, data_dir, "random_forest")
    depth = max(t.depth for t in forest.trees)
    return spark.createDataFrame(
        [(forest.getNumTrees, depth, train_rows, r2)],
        "tree_count int, max_tree_depth int, train_rows long, test_r2 double")
