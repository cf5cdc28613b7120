"""The export load and the live department panel, run continuously over arriving files.

Export lines arrive file by file in a landing folder; a Parquet file of lines is never split
across micro-batches, so every batch holds whole export files with their header lines and
can be typed on its own. Each batch's typed rows, rejects and summary increments are
written under its batch id (see ``talentlens.streaming.batches``), which makes a restart at
any point lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlens import schema as S
from talentlens.functions import finite, round_binary
from talentlens.sources.exports import QUARANTINE_COLUMNS, TYPED_COLUMNS, type_export_lines
from talentlens.sources.sinks import write_table
from talentlens.sources.tables import EXPORT_LINES_SCHEMA, read_stream
from talentlens.streaming.batches import add_to_totals, read_batches, write_batch

SUMMARY_COLUMNS = ["department", "employee_count", "avg_performance", "avg_salary"]


def start_export_load(
    spark: SparkSession, source: str, out_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream export lines from ``source`` into ``out_root/employees`` and ``out_root/quarantine``.

    ``employees`` holds ok rows (with file name and line number), ``quarantine`` the rejected
    lines with their text and status.
    """
    lines = read_stream(spark, source, EXPORT_LINES_SCHEMA, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        typed = type_export_lines(batch).cache()
        write_batch(typed.where(F.col("status") == "ok").select("file_name", "line_no", *S.COLUMN_NAMES),
                    f"{out_root}/employees", batch_id)
        write_batch(typed.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS),
                    f"{out_root}/quarantine", batch_id)
        typed.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def loaded_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything the export load has written: one row per data line, ok or rejected."""
    cols = [F.col(c) for c in TYPED_COLUMNS]
    ok = read_batches(spark, f"{out_root}/employees")
    bad = read_batches(spark, f"{out_root}/quarantine")
    parts = []
    if ok is not None:
        parts.append(ok.withColumn("status", F.lit("ok")).select(*cols))
    if bad is not None:
        parts.append(bad.select(
            "file_name", "line_no", "status",
            *[F.lit(None).cast(S.COLUMN_TYPES[c]).alias(c) for c in S.COLUMN_NAMES]))
    if not parts:
        schema = "file_name string, line_no long, status string, " + ", ".join(
            f"{c} {S.COLUMN_TYPES[c].simpleString()}" for c in S.COLUMN_NAMES)
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Sums are kept as exact decimals so the panel does not depend on how files fall into batches.
# The few values too large for that are added up apart.
_EXACT, _LARGE = "decimal(38,10)", 1e15
_SUMS = ["rows", "rating_sum", "rating_large", "rating_n", "salary_sum", "salary_large", "salary_n"]


def _increments(typed_ok: DataFrame) -> DataFrame:
    """Per-department sums one batch adds to the panel."""
    sums = []
    for name, column in (("rating", "performance_rating"), ("salary", "salary")):
        v = finite(column)
        sums += [
            F.coalesce(F.sum(F.when(F.abs(v) < _LARGE, v).cast(_EXACT)), F.lit(0)).cast(_EXACT).alias(f"{name}_sum"),
            F.coalesce(F.sum(F.when(F.abs(v) >= _LARGE, v)), F.lit(0.0)).alias(f"{name}_large"),
            F.count(v).alias(f"{name}_n"),
        ]
    return typed_ok.where(F.col("department").isNotNull()).groupBy("department").agg(F.count(F.lit(1)).alias("rows"), *sums)


def _fold(increments: DataFrame) -> DataFrame:
    exact = lambda c: F.sum(c).cast(_EXACT) if c in ("rating_sum", "salary_sum") else F.sum(c)
    return increments.groupBy("department").agg(*[exact(c).alias(c) for c in _SUMS])


def summarize_increments(increments: DataFrame) -> DataFrame:
    """Fold increments into the published panel."""
    mean = lambda x: F.try_divide(F.col(f"{x}_sum").cast("double") + F.col(f"{x}_large"), F.col(f"{x}_n"))
    return _fold(increments).select(
        "department",
        F.col("rows").cast("long").alias("employee_count"),
        round_binary(mean("rating"), 2).alias("avg_performance"),
        round_binary(mean("salary"), 2).alias("avg_salary"),
    )


def start_live_department_summary(
    spark: SparkSession, source: str, out_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``out_root/summary`` equal to the department panel over every loaded line.

    Each batch adds its per-department sums to those of all earlier ones (the group state, kept
    under the batch id in the checkpoint folder) and publishes the panel from them.
    """
    lines = read_stream(spark, source, EXPORT_LINES_SCHEMA, max_files_per_trigger)
    totals = f"{checkpoint}/state/totals"

    def update(batch: DataFrame, batch_id: int) -> None:
        typed = type_export_lines(batch)
        new = _increments(typed.where(F.col("status") == "ok"))
        upto = add_to_totals(spark, new, totals, batch_id, _fold)
        write_table(summarize_increments(upto), f"{out_root}/summary", "parquet")

    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published_summary(spark: SparkSession, out_root: str) -> DataFrame:
    summary = read_batches(spark, f"{out_root}/summary")
    if summary is not None:
        return summary.select(*SUMMARY_COLUMNS)
    return spark.createDataFrame(
        [], "department string, employee_count long, avg_performance double, avg_salary double")
