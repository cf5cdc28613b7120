"""Jobs over raw HR export lines: typed load with quarantine, reject report, model refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.ml import evaluation
from talentlens.ml import models as M
from talentlens.operators import quality
from talentlens.operators.merging import employee_key, merge_exports
from talentlens.operators.scoring import label_of
from talentlens.plans.models import fit_and_save
from talentlens.session import checkpoint_root, dataset_tag, output_path
from talentlens.sources.exports import (
    QUARANTINE_COLUMNS,
    TYPED_COLUMNS,
    export_rejects_by_file as rejects_by_file,
    type_export_lines,
)
from talentlens.sources.sinks import write_table
from talentlens.sources.tables import read_employees, read_export_lines, read_model_catalog


def load_export(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Type export lines, publish ok rows as an employee table and rejects to quarantine.

    The typed lines are checkpointed once, so both tables and the returned rows come from
    one parse. Returns the typed lines (file, line number, status, columns).
    """
    checkpoint_root(spark)
    typed = type_export_lines(lines).checkpoint()
    write_table(typed.where(F.col("status") == "ok").select(*S.COLUMN_NAMES),
                output_path(spark, "export_employees", name), "parquet")
    write_table(typed.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS),
                output_path(spark, "quarantine", "export_lines", name), "parquet")
    return typed.select(*TYPED_COLUMNS)


def ingest_employee_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_export(spark, read_export_lines(spark, data_dir), dataset_tag(data_dir))


def merge_employee_exports(spark: SparkSession, data_dir: str, newer: DataFrame | None = None) -> DataFrame:
    """Publish the employee table after all export lines, and after typed lines in ``newer``.

    Rejected lines and lines without an employee ID go to quarantine. Returns the merged table with
    what happened to each row.
    """
    tag = dataset_tag(data_dir) + "-merge"
    checkpoint_root(spark)
    typed = type_export_lines(read_export_lines(spark, data_dir)).checkpoint()
    loaded = (F.col("status") == "ok") & employee_key().isNotNull()
    write_table(typed.where(~loaded).select(*QUARANTINE_COLUMNS), output_path(spark, "quarantine", "merged_lines", tag), "parquet")
    lines = typed.where(loaded).select("file_name", "line_no", *S.COLUMN_NAMES)
    merged = merge_exports(read_employees(spark, data_dir), lines if newer is None else lines.unionByName(newer))
    path = output_path(spark, "merged_employees", tag)
    write_table(merged, path, "parquet")
    return spark.read.schema(merged.schema).parquet(path)


def export_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects_by_file(type_export_lines(read_export_lines(spark, data_dir)))


def refresh_models_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export to published models: type, clean, drop unrated rows, retrain, evaluate.

    The cleaned table and the metrics are written next to the models; returns one row per
    catalog model with its row counts and held-out metrics.
    """
    tag = dataset_tag(data_dir) + "-export"
    typed = load_export(spark, read_export_lines(spark, data_dir), tag)
    cleaned = quality.clean_employees(typed.where(F.col("status") == "ok").select(*S.COLUMN_NAMES))
    clean_path = output_path(spark, "export_clean_employees", tag)
    write_table(cleaned, clean_path, "parquet")
    rated = spark.read.parquet(clean_path).where(F.col(S.TARGET).isNotNull())
    catalog = read_model_catalog(spark, data_dir)
    specs, fitted, counts = fit_and_save(spark, rated, catalog, output_path(spark, "models", tag))
    test = M.split_train_test(rated).where(F.col("split") == "test").drop("split")
    parts = [M.model_scorer(fitted[s.model_key])(test).withColumn("model_key", F.lit(s.model_key))
             for s in specs]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    labels = {s.model_key: s.label for s in specs}
    metrics = evaluation.model_metrics(scored).select(
        "model_key", label_of(labels, F.col("model_key")).alias("label"),
        F.lit(counts["train"]).cast("long").alias("train_rows"),
        F.lit(counts["test"]).cast("long").alias("test_rows"),
        "mae", "rmse", "r2",
    )
    path = output_path(spark, "model_metrics", tag)
    write_table(metrics.coalesce(1), path, "csv")
    return spark.read.schema(metrics.schema).option("header", True).csv(path)
