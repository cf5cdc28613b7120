"""Jobs over the employee table: dashboard figures, directory, quality and exploration.

Each job takes the session and the folder holding the input tables, and returns the
result as a DataFrame; jobs whose purpose is to publish a table also write it under the
session's output folder (see ``talentlens.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.operators import annotate, directory, explore, quality, standing, summary
from talentlens.session import dataset_tag, output_path
from talentlens.sources.sinks import write_table
from talentlens.sources.tables import read_employees

# Directory parameters the dashboard opens with in its default checks.
DIRECTORY_SEARCH = ("0+1", "Operations", "Female")
DIRECTORY_PAGE = (2, 10)
EXPORT_SEARCH = ("emp0+1", "IT", "Female")
HISTOGRAM = ("performance_rating", 1.0, 5.0, 16)


def workforce_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.workforce_overview(read_employees(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.department_summary(read_employees(spark, data_dir))


def manager_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.manager_rating_distribution(read_employees(spark, data_dir))


def workforce_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested statistics record, written as one JSON object and returned."""
    snap = summary.workforce_snapshot(read_employees(spark, data_dir))
    path = output_path(spark, "workforce_snapshot", dataset_tag(data_dir))
    write_table(snap.coalesce(1), path, "json")
    return spark.read.schema(snap.schema).json(path)


def group_share_of_largest(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.group_share_of_largest(read_employees(spark, data_dir))


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-department report, written as CSV with a header and returned."""
    report = summary.performance_report(read_employees(spark, data_dir))
    path = output_path(spark, "performance_report", dataset_tag(data_dir))
    write_table(report, path, "csv")
    return report


def department_gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.department_gender_summary(read_employees(spark, data_dir))


def mean_rating_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.mean_rating_by_feature_value(read_employees(spark, data_dir))


def mean_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.mean_salary_by_experience(read_employees(spark, data_dir))


def tier_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.tier_mix_by_department(read_employees(spark, data_dir))


def insight_frequency_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.insight_frequency_by_department(read_employees(spark, data_dir))


def top_rated_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.top_rated_per_department(read_employees(spark, data_dir))


def coaching_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.coaching_insights(read_employees(spark, data_dir))


def performance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.performance_tiers(read_employees(spark, data_dir))


def search_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.search_employees(read_employees(spark, data_dir), *EXPORT_SEARCH)


SEARCH_EMPLOYEES_SQL = directory.search_employees_sql(*EXPORT_SEARCH)


def directory_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.directory_page(read_employees(spark, data_dir), *DIRECTORY_SEARCH, *DIRECTORY_PAGE)


DIRECTORY_PAGE_SQL = directory.directory_page_sql(*DIRECTORY_SEARCH, *DIRECTORY_PAGE)


def directory_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.directory_page_info(read_employees(spark, data_dir), *DIRECTORY_SEARCH, *DIRECTORY_PAGE)


DIRECTORY_PAGE_INFO_SQL = directory.directory_page_info_sql(*DIRECTORY_SEARCH, *DIRECTORY_PAGE)


def export_directory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every display record as one JSON line, replacing the folder; return what was written."""
    records = directory.directory_records(read_employees(spark, data_dir))
    path = output_path(spark, "directory_records", dataset_tag(data_dir))
    write_table(records, path, "json")
    return spark.read.schema(records.schema).json(path)


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered table and publish it as Parquet; return the published rows."""
    cleaned = quality.clean_employees(read_employees(spark, data_dir))
    path = output_path(spark, "clean_employees", dataset_tag(data_dir))
    write_table(cleaned, path, "parquet")
    return spark.read.parquet(path)


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_employee_ids(read_employees(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(read_employees(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.profile_columns(read_employees(spark, data_dir))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.profile_columns_approx(read_employees(spark, data_dir))


def column_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.column_histogram(read_employees(spark, data_dir), *HISTOGRAM)


COLUMN_HISTOGRAM_SQL = explore.column_histogram_sql(*HISTOGRAM)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(read_employees(spark, data_dir))


def employee_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing.employee_standing(read_employees(spark, data_dir))


def rating_percentile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing.rating_percentile_grid(read_employees(spark, data_dir))


def employee_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing.employee_percentiles_approx(read_employees(spark, data_dir))


def department_median_salary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing.department_median_salary_approx(read_employees(spark, data_dir))


def salary_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.salary_band_report(read_employees(spark, data_dir))


def attendance_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.attendance_risk_list(read_employees(spark, data_dir))
