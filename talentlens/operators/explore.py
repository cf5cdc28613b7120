"""Exploratory tables: column profiles, binned histograms and the correlation matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import finite
from talentlens.operators.ranks import cumulative_histogram, values_at_ranks
from talentlens.session import materialize, spread

PROFILE_COLUMNS = [c for c in S.NUMERIC_COLUMNS]
QUARTILES = (0.25, 0.5, 0.75)


def _profile_moments(emp: DataFrame) -> DataFrame:
    """Counts, mean, sample deviation and extremes per numeric column, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILE_COLUMNS:
        v = finite(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = emp.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("value_count"),
            (F.col("rows") - F.col(f"{c}__n")).alias("null_count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in PROFILE_COLUMNS
    ])))


def _long_values(emp: DataFrame) -> DataFrame:
    return emp.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite(F.col(c).cast("double")).alias("value"))
        for c in PROFILE_COLUMNS
    ]))).where(F.col("value").isNotNull())


def profile_columns(emp: DataFrame) -> DataFrame:
    """Exact profile of each numeric column; quartiles by linear interpolation.

    The q quantile lies at zero-based position h = q*(n-1) of the sorted values, between the
    values at ranks floor(h)+1 and ceil(h)+1; those ranks are resolved by the distributed
    rank computation, never by sorting a column in one task.
    """
    moments = materialize(_profile_moments(emp))
    spark = emp.sparkSession
    rank_rows = []
    for row in moments.select("column_name", "value_count").collect():
        n = row["value_count"]
        if not n:
            continue
        for q in QUARTILES:
            h = q * (n - 1)
            lo = math.floor(h)
            rank_rows.append((row["column_name"], lo + 1, q, "lo", h - lo))
            rank_rows.append((row["column_name"], math.ceil(h) + 1, q, "hi", h - lo))
    schema = "column_name string, rank long, q double, side string, frac double"
    ranks = spark.createDataFrame(rank_rows, schema)
    at = values_at_ranks(cumulative_histogram(_long_values(emp)), ranks)
    lo = at.where(F.col("side") == "lo").select("column_name", "q", "frac", F.col("value").alias("lo"))
    hi = at.where(F.col("side") == "hi").select("column_name", "q", F.col("value").alias("hi"))
    quant = lo.join(hi, ["column_name", "q"]).select(
        "column_name", "q",
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac")).alias("v"),
    )
    wide_q = quant.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("v"))).alias(name)
          for q, name in zip(QUARTILES, ("p25", "p50", "p75"))]
    )
    out = moments.join(wide_q, "column_name", "left")
    return out.select(
        "column_name", "value_count", "null_count", "mean", "stddev", "min_value", "max_value",
        "p25", "p50", "p75",
    )


def _profile_columns_sql() -> str:
    parts = []
    for c in PROFILE_COLUMNS:
        v = f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS value_count, "
            f"CAST(count(*) - count({v}) AS BIGINT) AS null_count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS stddev, min({v}) AS min_value, max({v}) AS max_value, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75 FROM employees"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_columns_sql()


def profile_columns_approx(emp: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The column profile in one pass, quartiles from ``percentile_approx``.

    Counts, extremes, mean and deviation are exact; each quartile is a value of the column
    whose rank is within ``1/accuracy`` of the target, from mergeable per-task sketches.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILE_COLUMNS:
        v = finite(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"),
        ]
    wide = emp.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("value_count"),
            (F.col("rows") - F.col(f"{c}__n")).alias("null_count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
        )
        for c in PROFILE_COLUMNS
    ])))


def column_histogram(
    emp: DataFrame, column: str, low: float, high: float, bins: int, by: str | None = "department"
) -> DataFrame:
    """Equal-width binned counts of a numeric column, per group of ``by``.

    Buckets 1..bins cover [low + (b-1)w, low + bw), the last also holding ``high``; bucket 0
    holds values below ``low`` and bins+1 values above ``high``. The bucket from the division
    is corrected by one against the actual bounds, so a value never lands on the wrong side
    of a printed bound. Null groups form one group.
    """
    if bins < 1 or not high > low:
        raise ValueError("need bins >= 1 and high > low")
    w = (high - low) / bins
    v = finite(F.col(column).cast("double"))
    b0 = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((v - F.lit(low)) / F.lit(w)) + 1).cast("int")))
    lower = F.lit(low) + (b0 - 1).cast("double") * F.lit(w)
    upper = F.lit(low) + b0.cast("double") * F.lit(w)
    bucket = (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(v < F.lit(low), F.lit(0))
        .when(v > F.lit(high), F.lit(bins + 1))
        .when(v == F.lit(high), F.lit(bins))
        .when(v < lower, b0 - 1)
        .when((v >= upper) & (b0 < F.lit(bins)), b0 + 1)
        .otherwise(b0)
    )
    keys = [F.col(by).alias(by)] if by else []
    counted = (
        emp.select(*keys, bucket.alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy(*([by] if by else []), "bucket")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    b = F.col("bucket")
    return counted.select(
        *([by] if by else []),
        b.cast("int").alias("bucket"),
        F.when(b == 0, F.lit(None).cast("double"))
        .when(b == bins + 1, F.lit(float(high)))
        .otherwise(F.lit(low) + (b - 1).cast("double") * F.lit(w)).alias("bucket_low"),
        F.when(b == 0, F.lit(float(low)))
        .when(b == bins + 1, F.lit(None).cast("double"))
        .otherwise(F.lit(low) + b.cast("double") * F.lit(w)).alias("bucket_high"),
        "row_count",
    )


def column_histogram_sql(column: str, low: float, high: float, bins: int) -> str:
    w = (high - low) / bins
    low, high, w = (f"CAST({x!r} AS DOUBLE)" for x in (float(low), float(high), w))
    v = f"(CASE WHEN isfinite(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END)"
    b0 = f"least({bins}, greatest(1, CAST(floor(({v} - {low}) / {w}) AS INTEGER) + 1))"
    return f"""
WITH e AS (
  SELECT department, {v} AS v, {b0} AS b0 FROM employees
), b AS (
  SELECT department,
         CASE WHEN v < {low} THEN 0 WHEN v > {high} THEN {bins + 1} WHEN v = {high} THEN {bins}
              WHEN v < {low} + (b0 - 1) * {w} THEN b0 - 1
              WHEN v >= {low} + b0 * {w} AND b0 < {bins} THEN b0 + 1 ELSE b0 END AS bucket
  FROM e WHERE v IS NOT NULL
)
SELECT department, CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN bucket = 0 THEN NULL WHEN bucket = {bins + 1} THEN {high}
            ELSE {low} + (bucket - 1) * {w} END AS bucket_low,
       CASE WHEN bucket = 0 THEN {low} WHEN bucket = {bins + 1} THEN NULL
            ELSE {low} + bucket * {w} END AS bucket_high,
       CAST(count(*) AS BIGINT) AS row_count
FROM b GROUP BY department, bucket
"""


CORRELATION_COLUMNS = list(S.NUMERIC_COLUMNS)


def _pair_sums(batches, pairs: list[tuple[int, int]]):
    """Sums for each pair of columns over the rows that have both: a record of ``_PAIR_SUMS`` a pair and task."""
    first, second = np.array(pairs).T
    total, low, high = None, np.inf, -np.inf
    for b in batches:
        if not b.num_rows:
            continue
        there = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in b.columns])
        x = np.stack([c.fill_null(0.0).to_numpy() for c in b.columns])
        one, square = there.astype("f8"), x * x
        with_other = [one @ one.T, x @ one.T, square @ one.T, x @ x.T]
        # Least and greatest value of each column where the other one has a value too.
        both = [there & other for other in there]
        low = np.minimum(low, np.stack([np.where(k, x, np.inf).min(1) for k in both], 1))
        high = np.maximum(high, np.stack([np.where(k, x, -np.inf).max(1) for k in both], 1))
        total = np.stack(with_other) if total is None else total + with_other
    if total is None:
        return
    n, own, squares, products = total
    columns = [
        np.arange(len(pairs), dtype="i4"), n[first, second].astype("i8"), own[first, second], own[second, first],
        squares[first, second], squares[second, first], products[first, second],
        low[first, second], high[first, second], low[second, first], high[second, first],
    ]
    yield pa.record_batch([pa.array(c) for c in columns], [c.split()[0] for c in _PAIR_SUMS.split(", ")])


_PAIR_SUMS = (
    "pair int, pair_count bigint, sa double, sb double, aa double, bb double, ab double, "
    "low_a double, high_a double, low_b double, high_b double"
)


def correlation_matrix(emp: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over rows where both are finite.

    Each task sums values, squares and products of all pairs at once, as products of matrices, and
    leaves 45 rows to add up. Null when fewer than two rows or either column is constant over them.
    """
    cols = CORRELATION_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    numbers = [(cols.index(a), cols.index(b)) for a, b in pairs]
    values = {c: finite(F.col(c).cast("double")) for c in cols}
    # Sums of products are exact enough once columns are near 0 and of one size.
    shape = emp.agg(*[f(values[c]).alias(f"{k}_{c}") for c in cols for k, f in (("mean", F.avg), ("size", F.stddev_pop))]).first()
    values = {c: (values[c] - (shape[f"mean_{c}"] or 0.0)) / (shape[f"size_{c}"] or 1.0) for c in cols}
    sums = spread(emp).select(*[v.alias(c) for c, v in values.items()]).mapInArrow(lambda batches: _pair_sums(batches, numbers), _PAIR_SUMS)
    stats = sums.groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in ("pair_count", "sa", "sb", "aa", "bb", "ab")],
        # The variance of a constant column is only almost zero.
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varied"),
    ).where("pair_count > 0")
    n, col = F.col("pair_count"), F.col
    spread_of = lambda square, total: n * col(square) - col(total) * col(total)
    size = F.sqrt(spread_of("aa", "sa")) * F.sqrt(spread_of("bb", "sb"))
    r = F.try_divide(n * col("ab") - col("sa") * col("sb"), size)
    names = emp.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string")
    return F.broadcast(names).join(stats, "pair", "left").select(
        "column_a", "column_b",
        F.coalesce(F.col("pair_count"), F.lit(0)).cast("long").alias("pair_count"),
        F.when(F.col("varied"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("pearson"),
    )


def _correlation_matrix_sql() -> str:
    parts = []
    cols = CORRELATION_COLUMNS
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            va = f"CAST({a} AS DOUBLE)"
            vb = f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(count(*) AS BIGINT) AS pair_count, "
                f"CASE WHEN min({va}) < max({va}) AND min({vb}) < max({vb}) "
                f"THEN corr({va}, {vb}) END AS pearson "
                f"FROM employees WHERE isfinite({va}) AND isfinite({vb})"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_matrix_sql()
