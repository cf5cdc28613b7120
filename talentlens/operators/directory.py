"""The searchable employee directory: search, filters, paging and display records.

Search and the two equality filters fuse into one ``Filter`` over the scan; the equalities
reach the Parquet reader as pushed filters. An early page is a top-k
(``TakeOrderedAndProject``) holding ``page * limit`` rows per task; a deep page numbers the
matches by range slices, so no task sorts the whole table either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import promotion_label, rating_band, round_binary
from talentlens.session import checkpoint_root


def _check_paging(page: int, limit: int) -> None:
    if page < 1 or limit < 1:
        raise ValueError(f"page and limit must be at least 1, got page={page}, limit={limit}")


def match_condition(search: str = "", department: str = "", gender: str = "") -> Column | None:
    """The directory's match rule, or None when nothing is filtered.

    ``search`` is stripped; if not blank it is a case-insensitive, unanchored regular
    expression (Java dialect) on the stored ID, which a null ID never matches. Department
    and gender require exact, case-sensitive equality unless they are '' or 'All'.
    """
    conds: list[Column] = []
    pattern = (search or "").strip()
    if pattern:
        conds.append(F.coalesce(F.col("employee_id").rlike("(?iu)" + pattern), F.lit(False)))
    for name, value in (("department", department), ("gender", gender)):
        if value and value != "All":
            conds.append(F.col(name) == F.lit(value))
    if not conds:
        return None
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def search_employees(emp: DataFrame, search: str = "", department: str = "", gender: str = "") -> DataFrame:
    """Every matching row with all 13 columns as stored, repeats kept."""
    cond = match_condition(search, department, gender)
    return emp if cond is None else emp.where(cond)


def search_employees_sql(search: str, department: str, gender: str) -> str:
    """DuckDB statement with the same match rule, for checking ``search_employees``."""
    conds = []
    pattern = (search or "").strip()
    if pattern:
        escaped = pattern.replace("'", "''")
        conds.append(f"coalesce(regexp_matches(employee_id, '(?i){escaped}'), false)")
    for name, value in (("department", department), ("gender", gender)):
        if value and value != "All":
            conds.append(f"{name} = '{value.replace(chr(39), chr(39) * 2)}'")
    where = " AND ".join(conds) if conds else "true"
    return f"SELECT * FROM employees WHERE {where}"


def directory_order() -> list[Column]:
    """ID in code-point order, nulls last, then every other column: a total order."""
    return [F.asc_nulls_last(c) for c in S.COLUMN_NAMES]


def display_columns(df: DataFrame) -> DataFrame:
    """Round salary, attendance and rating to 2 places; add rating band and promotion label."""
    return df.withColumns(
        {
            "salary": round_binary("salary", 2),
            "attendance_pct": round_binary("attendance_pct", 2),
            "performance_rating": round_binary("performance_rating", 2),
        }
    ).withColumns(
        {
            "rating_band": rating_band("performance_rating"),
            "promotion_label": promotion_label("promotion_status"),
        }
    )


def directory_records(emp: DataFrame) -> DataFrame:
    """Every row as a display record: rounded figures, rating band and promotion label."""
    return display_columns(emp.select(*S.COLUMN_NAMES))


DIRECTORY_RECORDS_SQL = """
SELECT employee_id, age, gender, department, experience, salary, attendance_pct, training_hours,
       projects_completed, overtime_hours, manager_rating, performance_rating, promotion_status,
       CASE WHEN performance_rating >= 4.5 THEN 'high' WHEN performance_rating >= 3.5 THEN 'medium'
            WHEN performance_rating IS NOT NULL THEN 'low' END AS rating_band,
       CASE WHEN promotion_status = 1 THEN 'Promoted' END AS promotion_label
FROM (
  SELECT employee_id, age, gender, department, experience,
         CAST(printf('%.2f', CASE WHEN isfinite(salary) THEN salary END) AS DOUBLE) + 0.0 AS salary,
         CAST(printf('%.2f', CASE WHEN isfinite(attendance_pct) THEN attendance_pct END) AS DOUBLE) + 0.0 AS attendance_pct,
         training_hours, projects_completed, overtime_hours, manager_rating,
         CAST(printf('%.2f', CASE WHEN isfinite(performance_rating) THEN performance_rating END) AS DOUBLE) + 0.0 AS performance_rating,
         promotion_status
  FROM employees
) t
"""


# Pages ending within this many rows use a top-k; deeper pages number rows by range slices.
TOP_K_ROWS = 10_000


def number_in_order(df: DataFrame, order: list) -> DataFrame:
    """Add a 1-based ``row_number`` in ``order`` without sorting the table in one task.

    Rows are range-partitioned by the order into slices (checkpointed, so the numbering and
    the slice sizes see the same slices), numbered within each slice, and shifted by the
    sizes of the slices before it, a table of one row per slice.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    sliced = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_slice")
        .withColumn("row_number", (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_slice", "_local", "_offset")
    )


def directory_page(
    emp: DataFrame,
    search: str = "",
    department: str = "",
    gender: str = "",
    page: int = 1,
    limit: int = 10,
    top_k_rows: int = TOP_K_ROWS,
) -> DataFrame:
    """Rows ``(page-1)*limit+1`` to ``page*limit`` of the matches in directory order.

    Early pages are a top-k holding ``page * limit`` rows per task; a top-k merges that many
    rows from every task in one place, so pages ending beyond ``top_k_rows`` number the
    matches by range slices instead. Rounding and labels are applied to the page only. A
    page past the end is empty.
    """
    _check_paging(page, limit)
    start = (page - 1) * limit
    matches = search_employees(emp, search, department, gender)
    if page * limit <= top_k_rows:
        ordered = matches.orderBy(*directory_order())
        sliced = ordered.offset(start).limit(limit) if start else ordered.limit(limit)
        numbered = sliced.withColumn(
            "row_number",
            (F.row_number().over(Window.orderBy(*directory_order())) + F.lit(start)).cast("bigint"),
        )
    else:
        numbered = number_in_order(matches, directory_order()).where(
            (F.col("row_number") > start) & (F.col("row_number") <= start + limit))
    return display_columns(numbered).select("row_number", *S.COLUMN_NAMES, "rating_band", "promotion_label")


def directory_page_sql(search: str, department: str, gender: str, page: int, limit: int) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in S.COLUMN_NAMES)
    lo, hi = (page - 1) * limit + 1, page * limit
    base = search_employees_sql(search, department, gender)
    return f"""
WITH m AS ({base}),
n AS (SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS row_number, * FROM m)
SELECT row_number, employee_id, age, gender, department, experience,
       r.salary, r.attendance_pct, training_hours, projects_completed, overtime_hours,
       manager_rating, r.performance_rating, promotion_status,
       CASE WHEN r.performance_rating >= 4.5 THEN 'high' WHEN r.performance_rating >= 3.5 THEN 'medium'
            WHEN r.performance_rating IS NOT NULL THEN 'low' END AS rating_band,
       CASE WHEN promotion_status = 1 THEN 'Promoted' END AS promotion_label
FROM (
  SELECT * REPLACE (
    CAST(printf('%.2f', CASE WHEN isfinite(salary) THEN salary END) AS DOUBLE) + 0.0 AS salary,
    CAST(printf('%.2f', CASE WHEN isfinite(attendance_pct) THEN attendance_pct END) AS DOUBLE) + 0.0 AS attendance_pct,
    CAST(printf('%.2f', CASE WHEN isfinite(performance_rating) THEN performance_rating END) AS DOUBLE) + 0.0 AS performance_rating)
  FROM n WHERE row_number BETWEEN {lo} AND {hi}
) r
"""


def directory_page_info(
    emp: DataFrame,
    search: str = "",
    department: str = "",
    gender: str = "",
    page: int = 1,
    limit: int = 10,
) -> DataFrame:
    """Match count, page count and the first and last row numbers of the requested page."""
    _check_paging(page, limit)
    total = F.count(F.lit(1))
    return search_employees(emp, search, department, gender).agg(total.alias("total")).select(
        "total",
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("page_limit"),
        F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("total") / F.lit(limit)).cast("bigint")).alias("pages"),
        F.when(F.col("total") > 0, F.lit((page - 1) * limit + 1)).otherwise(F.lit(0)).cast("bigint").alias("first_row"),
        F.least(F.lit(page * limit).cast("bigint"), F.col("total")).alias("last_row"),
    )


def directory_page_info_sql(search: str, department: str, gender: str, page: int, limit: int) -> str:
    base = search_employees_sql(search, department, gender)
    return f"""
SELECT total, CAST({page} AS INTEGER) AS page, CAST({limit} AS INTEGER) AS page_limit,
       CAST(greatest(1, ceil(total / {limit})) AS BIGINT) AS pages,
       CAST(CASE WHEN total > 0 THEN {(page - 1) * limit + 1} ELSE 0 END AS BIGINT) AS first_row,
       CAST(least({page * limit}, total) AS BIGINT) AS last_row
FROM (SELECT CAST(count(*) AS BIGINT) AS total FROM ({base}) m) t
"""
