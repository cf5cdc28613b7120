"""Workforce summaries behind the dashboard: overview, department panel, rating histograms.

Every summary is a single hash aggregation (partial on the map side, final after one shuffle
on the group key), so a department holding a third of all rows costs no more than any other.
Windows only ever run over already-aggregated rows, whose number is bounded by the number
of distinct group values, not by the number of employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import (
    coaching_insights,
    finite,
    is_usable,
    performance_tier,
    round_binary,
)


def _mean2(c: str):
    return round_binary(F.avg(finite(c)), 2)


def _promotion_rate():
    return round_binary(F.avg("promotion_status") * F.lit(100.0), 2)


def workforce_overview(emp: DataFrame) -> DataFrame:
    """Head count; mean rating, salary and attendance over finite values; promotion rate.

    Every row counts toward the head count, unrated and ID-less rows included.
    """
    return emp.agg(
        F.count(F.lit(1)).alias("employee_count"),
        _mean2("performance_rating").alias("avg_performance"),
        _mean2("salary").alias("avg_salary"),
        _mean2("attendance_pct").alias("avg_attendance"),
        _promotion_rate().alias("promotion_rate"),
    )


WORKFORCE_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS employee_count,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(performance_rating) THEN performance_rating END)) AS DOUBLE) + 0.0 AS avg_performance,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(salary) THEN salary END)) AS DOUBLE) + 0.0 AS avg_salary,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(attendance_pct) THEN attendance_pct END)) AS DOUBLE) + 0.0 AS avg_attendance,
       CAST(printf('%.2f', avg(promotion_status) * 100.0) AS DOUBLE) + 0.0 AS promotion_rate
FROM employees
"""


def department_summary(emp: DataFrame) -> DataFrame:
    """Per department as stored: head count, mean rating and salary, and its place by size.

    Departments are compared exactly as stored; a null department forms no row.
    """
    agg = (
        emp.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            _mean2("performance_rating").alias("avg_performance"),
            _mean2("salary").alias("avg_salary"),
        )
    )
    order = Window.orderBy(F.desc("employee_count"), F.asc("department"))
    return agg.withColumn("position", F.row_number().over(order))


DEPARTMENT_SUMMARY_SQL = """
SELECT department, employee_count, avg_performance, avg_salary,
       CAST(row_number() OVER (ORDER BY employee_count DESC, department ASC) AS INTEGER) AS position
FROM (
  SELECT department,
         CAST(count(*) AS BIGINT) AS employee_count,
         CAST(printf('%.2f', avg(CASE WHEN isfinite(performance_rating) THEN performance_rating END)) AS DOUBLE) + 0.0 AS avg_performance,
         CAST(printf('%.2f', avg(CASE WHEN isfinite(salary) THEN salary END)) AS DOUBLE) + 0.0 AS avg_salary
  FROM employees WHERE department IS NOT NULL GROUP BY department
) t
"""


def manager_rating_distribution(emp: DataFrame) -> DataFrame:
    """Row count per manager rating that occurs, out-of-range ratings included."""
    return (
        emp.where(F.col("manager_rating").isNotNull())
        .groupBy("manager_rating")
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )


MANAGER_RATING_DISTRIBUTION_SQL = """
SELECT manager_rating, CAST(count(*) AS BIGINT) AS employee_count
FROM employees WHERE manager_rating IS NOT NULL GROUP BY manager_rating
"""


def workforce_snapshot(emp: DataFrame) -> DataFrame:
    """The overview, department list and manager-rating histogram as one nested record.

    The three aggregates are stacked into one small frame (one overview row, one row per
    department, one per rating) and folded by a single global aggregation, so no join is
    needed and the final task only ever sees aggregated rows.
    """
    overview = workforce_overview(emp).select(
        F.lit("overview").alias("part"),
        "employee_count", "avg_performance", "avg_salary", "avg_attendance", "promotion_rate",
        F.lit(None).cast("struct<position:int,department:string,employee_count:bigint,"
                         "avg_performance:double,avg_salary:double>").alias("dept"),
        F.lit(None).cast("struct<manager_rating:int,employee_count:bigint>").alias("rating"),
    )
    depts = department_summary(emp).select(
        F.lit("department").alias("part"),
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("employee_count", "bigint"), ("avg_performance", "double"), ("avg_salary", "double"),
            ("avg_attendance", "double"), ("promotion_rate", "double")]],
        F.struct("position", "department", "employee_count", "avg_performance",
                 "avg_salary").alias("dept"),
        F.lit(None).cast("struct<manager_rating:int,employee_count:bigint>").alias("rating"),
    )
    ratings = manager_rating_distribution(emp).select(
        F.lit("rating").alias("part"),
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("employee_count", "bigint"), ("avg_performance", "double"), ("avg_salary", "double"),
            ("avg_attendance", "double"), ("promotion_rate", "double")]],
        F.lit(None).cast("struct<position:int,department:string,employee_count:bigint,"
                         "avg_performance:double,avg_salary:double>").alias("dept"),
        F.struct("manager_rating", "employee_count").alias("rating"),
    )
    stacked = overview.unionByName(depts).unionByName(ratings)
    departments = F.transform(
        F.sort_array(F.collect_list("dept")),
        lambda d: F.struct(
            d["department"].alias("department"),
            d["employee_count"].alias("employee_count"),
            d["avg_performance"].alias("avg_performance"),
            d["avg_salary"].alias("avg_salary"),
        ),
    )
    rating_entries = F.sort_array(F.collect_list("rating"))
    manager_ratings = F.map_from_entries(
        F.transform(
            rating_entries,
            lambda r: F.struct(
                r["manager_rating"].cast("string").alias("key"),
                r["employee_count"].alias("value"),
            ),
        )
    )
    return stacked.agg(
        F.max("employee_count").alias("employee_count"),
        F.max("avg_performance").alias("avg_performance"),
        F.max("avg_salary").alias("avg_salary"),
        F.max("avg_attendance").alias("avg_attendance"),
        F.max("promotion_rate").alias("promotion_rate"),
        departments.alias("departments"),
        manager_ratings.alias("manager_ratings"),
    )


def group_share_of_largest(emp: DataFrame) -> DataFrame:
    """Each department's and manager rating's head count as a percentage of the largest.

    One scan feeds both groupings: every row is emitted once per grouping and a single
    aggregation counts them; the share is a window over the aggregated rows.
    """
    pairs = emp.select(
        F.inline(
            F.array(
                F.struct(F.lit("department").alias("grouping"),
                         F.col("department").alias("group_value")),
                F.struct(F.lit("manager_rating").alias("grouping"),
                         F.col("manager_rating").cast("string").alias("group_value")),
            )
        )
    )
    counts = (
        pairs.where(F.col("group_value").isNotNull())
        .groupBy("grouping", "group_value")
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )
    largest = F.max("employee_count").over(Window.partitionBy("grouping"))
    return counts.withColumn(
        "share_pct", F.lit(100.0) * F.col("employee_count") / largest
    )


GROUP_SHARE_OF_LARGEST_SQL = """
WITH g AS (
  SELECT 'department' AS grouping, department AS group_value, CAST(count(*) AS BIGINT) AS employee_count
  FROM employees WHERE department IS NOT NULL GROUP BY department
  UNION ALL
  SELECT 'manager_rating', CAST(manager_rating AS VARCHAR), CAST(count(*) AS BIGINT)
  FROM employees WHERE manager_rating IS NOT NULL GROUP BY manager_rating
)
SELECT grouping, group_value, employee_count,
       100.0 * employee_count / max(employee_count) OVER (PARTITION BY grouping) AS share_pct
FROM g
"""


def performance_report(emp: DataFrame) -> DataFrame:
    """Per department: head count, rated count, mean rating, promotion rate and band mix."""
    r2 = round_binary("performance_rating", 2)
    return (
        emp.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.count_if(is_usable("performance_rating")).alias("rated_count"),
            _mean2("performance_rating").alias("avg_performance"),
            _promotion_rate().alias("promotion_rate"),
            F.count_if(r2 >= 4.5).alias("high_count"),
            F.count_if((r2 >= 3.5) & (r2 < 4.5)).alias("medium_count"),
            F.count_if(r2 < 3.5).alias("low_count"),
        )
    )


PERFORMANCE_REPORT_SQL = """
WITH e AS (
  SELECT department, promotion_status,
         CASE WHEN isfinite(performance_rating) THEN performance_rating END AS r,
         CAST(printf('%.2f', CASE WHEN isfinite(performance_rating) THEN performance_rating END) AS DOUBLE) + 0.0 AS r2
  FROM employees WHERE department IS NOT NULL
)
SELECT department,
       CAST(count(*) AS BIGINT) AS employee_count,
       CAST(count(r) AS BIGINT) AS rated_count,
       CAST(printf('%.2f', avg(r)) AS DOUBLE) + 0.0 AS avg_performance,
       CAST(printf('%.2f', avg(promotion_status) * 100.0) AS DOUBLE) + 0.0 AS promotion_rate,
       CAST(count(*) FILTER (WHERE r2 >= 4.5) AS BIGINT) AS high_count,
       CAST(count(*) FILTER (WHERE r2 >= 3.5 AND r2 < 4.5) AS BIGINT) AS medium_count,
       CAST(count(*) FILTER (WHERE r2 < 3.5) AS BIGINT) AS low_count
FROM e GROUP BY department
"""


def department_gender_summary(emp: DataFrame) -> DataFrame:
    """Head count, mean rating and salary, and promotion rate per department and gender."""
    return (
        emp.where(F.col("department").isNotNull() & F.col("gender").isNotNull())
        .groupBy("department", "gender")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            _mean2("performance_rating").alias("avg_performance"),
            _mean2("salary").alias("avg_salary"),
            _promotion_rate().alias("promotion_rate"),
        )
    )


DEPARTMENT_GENDER_SUMMARY_SQL = """
SELECT department, gender,
       CAST(count(*) AS BIGINT) AS employee_count,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(performance_rating) THEN performance_rating END)) AS DOUBLE) + 0.0 AS avg_performance,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(salary) THEN salary END)) AS DOUBLE) + 0.0 AS avg_salary,
       CAST(printf('%.2f', avg(promotion_status) * 100.0) AS DOUBLE) + 0.0 AS promotion_rate
FROM employees WHERE department IS NOT NULL AND gender IS NOT NULL
GROUP BY department, gender
"""

INTEGER_FEATURES = [
    "age", "experience", "training_hours", "projects_completed", "overtime_hours",
    "manager_rating", "promotion_status",
]


def mean_rating_by_feature_value(emp: DataFrame) -> DataFrame:
    """Head count, rated count, mean rating and promotion rate per value of each integer feature.

    The seven features are unpivoted with ``stack`` inside the scan's stage and counted by one
    aggregation, so the table is read once.
    """
    stacked = emp.select(
        "performance_rating",
        "promotion_status",
        F.inline(
            F.array(*[
                F.struct(F.lit(f).alias("feature"), F.col(f).alias("feature_value"))
                for f in INTEGER_FEATURES
            ])
        ),
    )
    return (
        stacked.where(F.col("feature_value").isNotNull())
        .groupBy("feature", "feature_value")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.count_if(is_usable("performance_rating")).alias("rated_count"),
            _mean2("performance_rating").alias("avg_performance"),
            _promotion_rate().alias("promotion_rate"),
        )
    )


MEAN_RATING_BY_FEATURE_VALUE_SQL = """
WITH s AS (
  SELECT 'age' AS feature, age AS feature_value, performance_rating, promotion_status FROM employees
  UNION ALL SELECT 'experience', experience, performance_rating, promotion_status FROM employees
  UNION ALL SELECT 'training_hours', training_hours, performance_rating, promotion_status FROM employees
  UNION ALL SELECT 'projects_completed', projects_completed, performance_rating, promotion_status FROM employees
  UNION ALL SELECT 'overtime_hours', overtime_hours, performance_rating, promotion_status FROM employees
  UNION ALL SELECT 'manager_rating', manager_rating, performance_rating, promotion_status FROM employees
  UNION ALL SELECT 'promotion_status', promotion_status, performance_rating, promotion_status FROM employees
)
SELECT feature, CAST(feature_value AS INTEGER) AS feature_value,
       CAST(count(*) AS BIGINT) AS employee_count,
       CAST(count(CASE WHEN isfinite(performance_rating) THEN 1 END) AS BIGINT) AS rated_count,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(performance_rating) THEN performance_rating END)) AS DOUBLE) + 0.0 AS avg_performance,
       CAST(printf('%.2f', avg(promotion_status) * 100.0) AS DOUBLE) + 0.0 AS promotion_rate
FROM s WHERE feature_value IS NOT NULL GROUP BY feature, feature_value
"""


def mean_salary_by_experience(emp: DataFrame) -> DataFrame:
    """Head count, salaried count and mean salary per department and years of experience."""
    return (
        emp.where(F.col("department").isNotNull() & F.col("experience").isNotNull())
        .groupBy("department", "experience")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.count_if(is_usable("salary")).alias("salary_count"),
            _mean2("salary").alias("avg_salary"),
        )
    )


MEAN_SALARY_BY_EXPERIENCE_SQL = """
SELECT department, experience,
       CAST(count(*) AS BIGINT) AS employee_count,
       CAST(count(CASE WHEN isfinite(salary) THEN 1 END) AS BIGINT) AS salary_count,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(salary) THEN salary END)) AS DOUBLE) + 0.0 AS avg_salary
FROM employees WHERE department IS NOT NULL AND experience IS NOT NULL
GROUP BY department, experience
"""


def tier_mix_by_department(emp: DataFrame) -> DataFrame:
    """Rows per department and performance tier (from the actual rating), with each tier's share."""
    rating3 = round_binary("performance_rating", 3)
    tier = F.coalesce(performance_tier(rating3), F.lit("unrated"))
    counts = (
        emp.where(F.col("department").isNotNull())
        .groupBy("department", tier.alias("tier"))
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )
    total = F.sum("employee_count").over(Window.partitionBy("department"))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("employee_count") / total)


TIER_MIX_BY_DEPARTMENT_SQL = """
WITH e AS (
  SELECT department,
         CAST(printf('%.3f', CASE WHEN isfinite(performance_rating) THEN performance_rating END) AS DOUBLE) + 0.0 AS r3
  FROM employees WHERE department IS NOT NULL
), t AS (
  SELECT department,
         CASE WHEN r3 IS NULL THEN 'unrated'
              WHEN r3 >= 4.5 THEN 'Exceptional Performer'
              WHEN r3 >= 4.0 THEN 'High Performer'
              WHEN r3 >= 3.5 THEN 'Solid Contributor'
              WHEN r3 >= 3.0 THEN 'Average Performer'
              ELSE 'Needs Improvement' END AS tier
  FROM e
), c AS (
  SELECT department, tier, CAST(count(*) AS BIGINT) AS employee_count FROM t GROUP BY department, tier
)
SELECT department, tier, employee_count,
       100.0 * employee_count / sum(employee_count) OVER (PARTITION BY department) AS share_pct
FROM c
"""

_ROWS_MARKER = "\u0000rows"


def insight_frequency_by_department(emp: DataFrame) -> DataFrame:
    """Rows per department receiving each coaching code, next to the department's row count.

    Each row emits its codes plus one marker; a single aggregation counts both, and the
    marker's count becomes ``department_rows`` through a window over the aggregated rows.
    """
    codes = F.concat(coaching_insights(), F.array(F.lit(_ROWS_MARKER)))
    counts = (
        emp.where(F.col("department").isNotNull())
        .select("department", F.explode(codes).alias("insight"))
        .groupBy("department", "insight")
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )
    rows = F.max(F.when(F.col("insight") == _ROWS_MARKER, F.col("employee_count"))).over(
        Window.partitionBy("department")
    )
    return (
        counts.withColumn("department_rows", rows)
        .where(F.col("insight") != _ROWS_MARKER)
    )


_INSIGHTS_SQL_LIST = """
list_filter([
  CASE WHEN isfinite(attendance_pct) AND attendance_pct < 90 THEN 'low_attendance' END,
  CASE WHEN training_hours < 30 THEN 'low_training' END,
  CASE WHEN manager_rating <= 2 THEN 'low_manager_rating' END,
  CASE WHEN manager_rating >= 4 THEN 'high_manager_rating' END,
  CASE WHEN overtime_hours > 45 THEN 'high_overtime' END,
  CASE WHEN projects_completed >= 8 THEN 'high_project_volume' END
], lambda x: x IS NOT NULL)
"""

INSIGHT_FREQUENCY_BY_DEPARTMENT_SQL = f"""
WITH e AS (
  SELECT department, {_INSIGHTS_SQL_LIST} AS codes FROM employees WHERE department IS NOT NULL
), x AS (
  SELECT department, unnest(CASE WHEN len(codes) = 0 THEN ['balanced'] ELSE codes END) AS insight FROM e
), d AS (
  SELECT department, CAST(count(*) AS BIGINT) AS department_rows FROM employees
  WHERE department IS NOT NULL GROUP BY department
)
SELECT x.department, x.insight, CAST(count(*) AS BIGINT) AS employee_count, d.department_rows
FROM x JOIN d ON x.department = d.department
GROUP BY x.department, x.insight, d.department_rows
"""


def top_rated_per_department(emp: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` highest-rated rows of each department, ties broken by every column.

    ``row_number() <= n`` lets Spark insert a partial group limit before the shuffle, so
    each task ships at most ``n`` rows per department: a department holding a third of the
    table is cut down on the map side instead of being sorted in one task.
    """
    others = [c for c in S.COLUMN_NAMES if c not in ("employee_id", "performance_rating")]
    order = Window.partitionBy("department").orderBy(
        F.desc("performance_rating"),
        F.asc_nulls_last("employee_id"),
        *[F.asc_nulls_last(c) for c in others if c != "department"],
    )
    return (
        emp.where(F.col("department").isNotNull() & is_usable("performance_rating"))
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= top_n)
        .select("department", "position", "employee_id", "performance_rating")
    )


TOP_RATED_PER_DEPARTMENT_SQL = """
SELECT department, position, employee_id, performance_rating FROM (
  SELECT department, employee_id, performance_rating,
         CAST(row_number() OVER (PARTITION BY department ORDER BY performance_rating DESC,
              employee_id ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST,
              experience ASC NULLS LAST, salary ASC NULLS LAST, attendance_pct ASC NULLS LAST,
              training_hours ASC NULLS LAST, projects_completed ASC NULLS LAST,
              overtime_hours ASC NULLS LAST, manager_rating ASC NULLS LAST,
              promotion_status ASC NULLS LAST) AS INTEGER) AS position
  FROM employees WHERE department IS NOT NULL AND isfinite(performance_rating)
) t WHERE position <= 10
"""


def salary_band_report(emp: DataFrame, band_width: float = 25_000.0) -> DataFrame:
    """Head count, rated count, mean rating and promotion rate per department and pay band.

    A band is ``[k * band_width, (k + 1) * band_width)`` of the stored salary; rows without
    a finite salary or department form no band. One hash aggregation on (department, band).
    """
    s = finite("salary")
    band = F.floor(s / F.lit(float(band_width))).cast("long")
    grouped = (
        emp.where(F.col("department").isNotNull() & s.isNotNull())
        .groupBy("department", band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.count_if(is_usable("performance_rating")).alias("rated_count"),
            _mean2("performance_rating").alias("avg_performance"),
            _promotion_rate().alias("promotion_rate"),
        )
    )
    return grouped.select(
        "department",
        (F.col("band").cast("double") * F.lit(float(band_width))).alias("band_low"),
        ((F.col("band") + 1).cast("double") * F.lit(float(band_width))).alias("band_high"),
        "employee_count", "rated_count", "avg_performance", "promotion_rate",
    )


SALARY_BAND_REPORT_SQL = """
WITH e AS (
  SELECT department, performance_rating, promotion_status,
         CAST(floor(salary / 25000.0) AS BIGINT) AS band
  FROM employees WHERE department IS NOT NULL AND isfinite(salary)
)
SELECT department, CAST(band AS DOUBLE) * 25000.0 AS band_low, CAST(band + 1 AS DOUBLE) * 25000.0 AS band_high,
       CAST(count(*) AS BIGINT) AS employee_count,
       CAST(count(CASE WHEN isfinite(performance_rating) THEN 1 END) AS BIGINT) AS rated_count,
       CAST(printf('%.2f', avg(CASE WHEN isfinite(performance_rating) THEN performance_rating END)) AS DOUBLE) + 0.0 AS avg_performance,
       CAST(printf('%.2f', avg(promotion_status) * 100.0) AS DOUBLE) + 0.0 AS promotion_rate
FROM e GROUP BY department, band
"""


def attendance_risk_list(emp: DataFrame) -> DataFrame:
    """Rows with attendance below 90 and overtime above 45, with their department's at-risk share.

    The share is 100 times the department's at-risk rows over all its rows, from a per-
    department aggregate (one row per department); rows without a department have no share.
    """
    from talentlens.operators.standing import join_small

    att = finite("attendance_pct")
    risk = F.coalesce((att < F.lit(S.LOW_ATTENDANCE_BELOW)) & (F.col("overtime_hours") > F.lit(S.HIGH_OVERTIME_ABOVE)), F.lit(False))
    depts = (
        emp.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg((F.lit(100.0) * F.count_if(risk) / F.count(F.lit(1))).alias("department_risk_share"))
    )
    at_risk = emp.where(risk).select(
        "employee_id", "department", "attendance_pct", "overtime_hours", "performance_rating")
    return join_small(at_risk, depts, "department", "left")


ATTENDANCE_RISK_LIST_SQL = """
WITH d AS (
  SELECT department,
         100.0 * count(*) FILTER (WHERE isfinite(attendance_pct) AND attendance_pct < 90 AND overtime_hours > 45) / count(*)
           AS department_risk_share
  FROM employees WHERE department IS NOT NULL GROUP BY department
)
SELECT e.department, e.employee_id, e.attendance_pct, e.overtime_hours, e.performance_rating, d.department_risk_share
FROM employees e LEFT JOIN d ON e.department = d.department
WHERE isfinite(e.attendance_pct) AND e.attendance_pct < 90 AND e.overtime_hours > 45
"""
