"""Monitoring of scoring traffic: outcomes per day and source, distinct callers, unseen inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.values import utc_day
from talentlens.operators.standing import join_small


def outcome(validated: DataFrame) -> DataFrame:
    return validated.withColumn("outcome", F.coalesce(F.col("error_code"), F.lit("ok")))


def request_error_summary(validated: DataFrame) -> DataFrame:
    """Requests and distinct request IDs per UTC day of arrival, source and outcome.

    The distinct count is planned as a two-level aggregation on (group, request_id), so a
    busy day or source is reduced on the map side.
    """
    return (
        outcome(validated)
        .groupBy(utc_day("received_at").alias("received_day"), "source", "outcome")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_distinct("request_id").alias("distinct_requests"),
        )
    )


def daily_distinct_requests_approx(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct request IDs per UTC day and source.

    Sketches merge across tasks, so no group's IDs are ever shuffled. ``rsd`` 0.005 gives
    65,536 registers per group: a group of a dozen IDs then loses one to a register
    collision with a probability of about 0.1%.
    """
    return requests.groupBy(utc_day("received_at").alias("received_day"), "source").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.approx_count_distinct("request_id", rsd).alias("approx_distinct_requests"),
    )


def unseen_request_categories(validated: DataFrame, emp: DataFrame) -> DataFrame:
    """Gender and department values of valid requests that no employee row carries.

    Requests are unpivoted to (field, value) and anti-joined with the distinct stored values,
    a table bounded by the number of categories (broadcast after a size check).
    """
    ok = validated.where(F.col("status") == "ok").select(
        "request_id",
        F.inline(F.array(
            F.struct(F.lit("gender").alias("field"), F.col("gender").alias("field_value")),
            F.struct(F.lit("department").alias("field"), F.col("department").alias("field_value")),
        )),
    )
    stored = emp.select(F.inline(F.array(
        F.struct(F.lit("gender").alias("field"), F.col("gender").alias("field_value")),
        F.struct(F.lit("department").alias("field"), F.col("department").alias("field_value")),
    ))).where(F.col("field_value").isNotNull()).distinct()
    unseen = join_small(ok, stored, ["field", "field_value"], "left_anti")
    return unseen.groupBy("field", "field_value").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("request_id").alias("distinct_requests"),
    )


def request_error_summary_sql(validated_sql: str) -> str:
    return f"""
WITH v AS ({validated_sql})
SELECT CAST(received_at AS DATE) AS received_day, source, coalesce(error_code, 'ok') AS outcome,
       CAST(count(*) AS BIGINT) AS request_count, CAST(count(DISTINCT request_id) AS BIGINT) AS distinct_requests
FROM v GROUP BY ALL
"""


def unseen_request_categories_sql(validated_sql: str) -> str:
    return f"""
WITH v AS ({validated_sql}),
r AS (
  SELECT request_id, 'gender' AS field, gender AS field_value FROM v WHERE status = 'ok'
  UNION ALL SELECT request_id, 'department', department FROM v WHERE status = 'ok'
),
s AS (
  SELECT DISTINCT 'gender' AS field, gender AS field_value FROM employees WHERE gender IS NOT NULL
  UNION SELECT DISTINCT 'department', department FROM employees WHERE department IS NOT NULL
)
SELECT field, field_value, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(DISTINCT request_id) AS BIGINT) AS distinct_requests
FROM r WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.field = r.field AND s.field_value = r.field_value)
GROUP BY field, field_value
"""
