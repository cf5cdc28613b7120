"""Per-row annotations of the employee table: coaching advice and performance tiers.

Pure projections: no shuffle, one whole-stage-codegen span from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions import coaching_insights as insights_expr
from talentlens.functions import performance_tier, round_binary


def coaching_insights(emp: DataFrame) -> DataFrame:
    """Advice codes for every row, from the stored values; never empty."""
    return emp.select("employee_id", insights_expr().alias("insights"))


COACHING_INSIGHTS_SQL = """
SELECT employee_id,
       CASE WHEN len(c) = 0 THEN ['balanced'] ELSE c END AS insights
FROM (
  SELECT employee_id, list_filter([
    CASE WHEN isfinite(attendance_pct) AND attendance_pct < 90 THEN 'low_attendance' END,
    CASE WHEN training_hours < 30 THEN 'low_training' END,
    CASE WHEN manager_rating <= 2 THEN 'low_manager_rating' END,
    CASE WHEN manager_rating >= 4 THEN 'high_manager_rating' END,
    CASE WHEN overtime_hours > 45 THEN 'high_overtime' END,
    CASE WHEN projects_completed >= 8 THEN 'high_project_volume' END
  ], lambda x: x IS NOT NULL) AS c
  FROM employees
) t
"""


def performance_tiers(emp: DataFrame) -> DataFrame:
    """The 3-place actual rating and its tier for every row; null for unusable ratings."""
    r3 = round_binary("performance_rating", 3)
    return emp.select("employee_id", r3.alias("rating_3")).withColumn(
        "tier", performance_tier("rating_3")
    )


PERFORMANCE_TIERS_SQL = """
SELECT employee_id, r3 AS rating_3,
       CASE WHEN r3 IS NULL THEN NULL
            WHEN r3 >= 4.5 THEN 'Exceptional Performer'
            WHEN r3 >= 4.0 THEN 'High Performer'
            WHEN r3 >= 3.5 THEN 'Solid Contributor'
            WHEN r3 >= 3.0 THEN 'Average Performer'
            ELSE 'Needs Improvement' END AS tier
FROM (
  SELECT employee_id,
         CAST(printf('%.3f', CASE WHEN isfinite(performance_rating) THEN performance_rating END) AS DOUBLE) + 0.0 AS r3
  FROM employees
) t
"""
