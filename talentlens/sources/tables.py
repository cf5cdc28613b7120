"""Readers for the Parquet tables the jobs consume, batch and streaming."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens import schema as S
from talentlens.sources.csv_files import csv_fields

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select columns by name in a fixed order with their declared types."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in columns])


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table in table order and types, read by column name."""
    return conform(read_table(spark, data_dir, "employees"), S.EMPLOYEE_COLUMNS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "hr_export_lines"), list(
        (f.name, f.dataType) for f in EXPORT_LINES_SCHEMA.fields))


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "score_requests"), list(
        (f.name, f.dataType) for f in SCORE_REQUESTS_SCHEMA.fields))


def read_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_catalog")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming Parquet source over a landing folder, or over a single Parquet file.

    A folder is watched for new files. A single file is read through a glob with its folder
    as ``basePath``, since the file source needs a folder to list.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local) or (not os.path.isdir(local) and glob.has_magic(local) is False
                                 and local.endswith(".parquet")):
        folder, name = os.path.split(path.rstrip("/"))
        pattern = name[:-1] + "[" + name[-1] + "]"
        return reader.option("basePath", folder + "/").parquet(f"{folder}/{pattern}")
    return reader.parquet(path)


def read_employee_csv(spark: SparkSession, path: str) -> DataFrame:
    """The employee table from headed CSV files with the display names, in any order in each file.

    Quoted text may hold commas, quotes and line breaks; a large file is still read by many tasks.
    Missing-value tokens, and numbers that are no finite number, are null. A column that a file
    lacks is null in its rows.
    """
    text = csv_fields(spark, path, [S.DISPLAY_NAMES[c] for c in S.COLUMN_NAMES])

    def typed(column: str, kind: T.DataType):
        value = F.col(f"`{S.DISPLAY_NAMES[column]}`")
        if column in S.TEXT_COLUMNS:
            return F.when(~value.isin("", "NA", "N/A", "null", "NaN", "nan", "None"), value).alias(column)
        number = value.try_cast("double")
        return F.when(F.abs(number) < float("inf"), number).try_cast(kind).alias(column)

    return text.select([typed(n, t) for n, t in S.EMPLOYEE_COLUMNS])


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Requests from JSON Lines files: ``payload`` for each line that is not blank."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("payload"))
    return lines.where(~F.col("payload").rlike(r"^[ \t]*$"))
