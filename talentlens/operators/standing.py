"""Where a rating stands in the workforce: mean, share rated lower, lookup grid, medians.

Comparing each prediction with every employee is quadratic. Ratings and predictions are
compared on the thousandths grid instead: a 3-place value is the double nearest k/1000, and
a rating r lies strictly below it exactly when ``k >= c(r)``, where c(r) is the smallest k
whose grid value exceeds r. Counting ratings per c(r) and taking running sums over the
distinct keys answers every lookup with one equi-join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.functions import finite, is_usable, round_binary
from talentlens.operators.ranks import cumulative_histogram
from talentlens.session import materialize

# Keys beyond this magnitude are clamped so that they fit a long.
_KEY_LIMIT = 2**62


def grid_key(value_3: Column | str) -> Column:
    """Thousandths key k of a value already rounded to 3 places."""
    v = F.col(value_3) if isinstance(value_3, str) else value_3
    clamped = F.least(F.greatest(v * F.lit(1000.0), F.lit(float(-_KEY_LIMIT))), F.lit(float(_KEY_LIMIT)))
    return F.round(clamped).cast("long")


def first_key_above(rating: Column | str) -> Column:
    """c(r): the smallest k with k/1000 > r, computed from floor(r*1000) and corrected by one."""
    r = finite(F.col(rating) if isinstance(rating, str) else rating)
    scaled = F.least(F.greatest(r * F.lit(1000.0), F.lit(float(-_KEY_LIMIT))), F.lit(float(_KEY_LIMIT)))
    k0 = F.floor(scaled).cast("long") + F.lit(1)
    return (
        F.when((k0 - 1).cast("double") / F.lit(1000.0) > r, k0 - 1)
        .when(k0.cast("double") / F.lit(1000.0) <= r, k0 + 1)
        .otherwise(k0)
    )


def population_stats(emp: DataFrame) -> dict[str, float | int | None]:
    """All-row count, usable-rating count and mean of usable ratings, as driver scalars."""
    row = emp.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(finite("performance_rating")).alias("rated"),
        F.avg(finite("performance_rating")).alias("mean"),
    ).first()
    return {"rows": row["rows"], "rated": row["rated"], "mean": row["mean"]}


def ratings_by_key(emp: DataFrame) -> DataFrame:
    """Usable ratings counted per c(r): one row per distinct key, ``value`` and ``w``."""
    return (
        emp.where(is_usable("performance_rating"))
        .groupBy(first_key_above("performance_rating").alias("value"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def rated_below(emp: DataFrame | None, keys: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """For each requested thousandths ``key``: rows with a usable rating strictly below it.

    Ratings are reduced to counts per c(r) (or taken from ``ratings``, the output of
    ``ratings_by_key``), unioned with the requested keys at weight 0, and the running
    totals come from the distributed cumulative histogram. The result has one row per
    distinct requested key, bounded by the distinct 3-place values requested.
    """
    by_key = ratings if ratings is not None else ratings_by_key(emp)
    ratings = by_key.select(
        F.lit("r").alias("column_name"),
        F.col("value").cast("long").alias("value"),
        F.col("w").cast("long").alias("w"),
        F.lit(False).alias("requested"),
    )
    requested = keys.select(
        F.lit("r").alias("column_name"),
        F.col("key").cast("long").alias("value"),
        F.lit(0).cast("long").alias("w"),
        F.lit(True).alias("requested"),
    ).distinct()
    cum = cumulative_histogram(ratings.unionByName(requested), weight="w", flag="requested")
    return cum.where(F.col("requested")).select(F.col("value").alias("key"), F.col("cum").alias("below"))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join with a lookup table. Spark broadcasts it if its size allows, and else splits skewed keys."""
    return big.join(small, on, how)


def with_standing(
    scored: DataFrame, emp: DataFrame | None, prediction: str, stats: dict | None = None,
    ratings: DataFrame | None = None, durable: bool = True,
) -> DataFrame:
    """Add average_rating, difference_from_average and percentile for a 3-place column.

    ``prediction`` must already be rounded to 3 places; rows where it is null get nulls.
    The population is ``emp``, or ``stats`` plus ``ratings`` (from ``ratings_by_key``)
    prepared once, as a stream does. ``durable`` is for the lookup table: once written, Spark
    knows that it is small, and moves no scored row to join it.
    """
    stats = stats or population_stats(emp)
    rows, mean = stats["rows"], stats["mean"]
    keyed = scored.withColumn("_key", grid_key(prediction))
    keys = keyed.where(F.col("_key").isNotNull()).select(F.col("_key").alias("key"))
    lookup = rated_below(emp, keys, ratings).withColumnRenamed("key", "_key")
    lookup = materialize(lookup) if durable else lookup
    joined = join_small(keyed, lookup, "_key", "left")
    has = F.col(prediction).isNotNull()
    mean_lit = F.lit(mean).cast("double")
    pct = F.lit(100.0) * F.coalesce(F.col("below"), F.lit(0)).cast("double") / F.lit(float(rows)) if rows else F.lit(None)
    return joined.withColumns({
        "average_rating": F.when(has, round_binary(mean_lit, 3)),
        "difference_from_average": F.when(has, round_binary(F.col(prediction) - mean_lit, 3)),
        "percentile": F.when(has, round_binary(pct, 1)),
    }).drop("_key", "below")


def employee_standing(emp: DataFrame) -> DataFrame:
    """Every rated row: 3-place rating, workforce mean, difference, and share rated lower."""
    rated = emp.where(is_usable("performance_rating")).select(
        "employee_id", round_binary("performance_rating", 3).alias("rating_3")
    )
    return with_standing(rated, emp, "rating_3").select(
        "employee_id", "rating_3", "average_rating", "difference_from_average", "percentile"
    )


EMPLOYEE_STANDING_SQL = """
WITH u AS (SELECT performance_rating AS r FROM employees WHERE isfinite(performance_rating)),
s AS (SELECT (SELECT count(*) FROM employees) AS n, (SELECT avg(r) FROM u) AS m),
e AS (
  SELECT employee_id, CAST(printf('%.3f', performance_rating) AS DOUBLE) + 0.0 AS rating_3
  FROM employees WHERE isfinite(performance_rating)
),
k AS (SELECT DISTINCT rating_3 FROM e),
b AS (SELECT k.rating_3, (SELECT count(*) FROM u WHERE u.r < k.rating_3) AS below FROM k)
SELECT e.employee_id, e.rating_3,
       CAST(printf('%.3f', s.m) AS DOUBLE) + 0.0 AS average_rating,
       CAST(printf('%.3f', e.rating_3 - s.m) AS DOUBLE) + 0.0 AS difference_from_average,
       CAST(printf('%.1f', 100.0 * b.below / s.n) AS DOUBLE) + 0.0 AS percentile
FROM e JOIN b ON e.rating_3 = b.rating_3, s
"""


def rating_percentile_grid(emp: DataFrame, top_milli: int = 5000) -> DataFrame:
    """Share of all rows rated strictly below each grid value 0.000 .. top_milli/1000."""
    spark = emp.sparkSession
    rows = population_stats(emp)["rows"]
    grid = spark.range(0, top_milli + 1).select(F.col("id").alias("key"))
    below = rated_below(emp, grid)
    return below.select(
        F.col("key").cast("int").alias("grid_milli"),
        (F.lit(100.0) * F.col("below").cast("double") / F.lit(float(rows))).alias("share_below")
        if rows else F.lit(None).cast("double").alias("share_below"),
    )


RATING_PERCENTILE_GRID_SQL = """
WITH g AS (SELECT CAST(range AS INTEGER) AS grid_milli, range / 1000.0 AS gv FROM range(0, 5001)),
u AS (SELECT performance_rating AS r FROM employees WHERE isfinite(performance_rating)),
n AS (SELECT count(*) AS n FROM employees)
SELECT grid_milli, 100.0 * (SELECT count(*) FROM u WHERE u.r < g.gv) / n.n AS share_below
FROM g, n
"""


def employee_percentiles_approx(emp: DataFrame, cut_points: int = 2000, accuracy: int = 20_000) -> DataFrame:
    """Approximate share of rows rated strictly below each rated row, in one aggregation.

    One pass builds ``cut_points`` approximate quantiles of the usable ratings (mergeable
    per-task sketches); each row's share is then the fraction of cut points below its
    3-place rating, found by binary search in an Arrow-batched function. The error is at
    most about 100 * (1/cut_points + 1/accuracy) percentage points; equal ratings get
    equal values.
    """
    probs = [(j + 1) / cut_points for j in range(cut_points)]
    row = emp.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(finite("performance_rating")).alias("rated"),
        F.percentile_approx(finite("performance_rating"), probs, accuracy).alias("cuts"),
    ).first()
    rows, rated = row["rows"], row["rated"]
    cuts = np.array(row["cuts"] or [], dtype="float64")
    scale = 100.0 * rated / rows / cut_points if rows and len(cuts) else 0.0

    @F.pandas_udf("double")
    def share_below(r3: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, r3.to_numpy(dtype="float64"), side="left") * scale)

    rated_rows = emp.where(is_usable("performance_rating")).select(
        "employee_id", round_binary("performance_rating", 3).alias("rating_3")
    )
    return rated_rows.withColumn("percentile", share_below("rating_3"))


def department_median_salary_approx(emp: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact salaried count and an approximate median salary per department.

    ``percentile_approx`` merges per-task sketches, so a department holding a third of the
    table costs one sketch per task, never one task holding all of its salaries.
    """
    s = finite("salary")
    return (
        emp.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count(s).alias("salary_count"),
            F.percentile_approx(s, 0.5, accuracy).alias("approx_median"),
        )
    )
