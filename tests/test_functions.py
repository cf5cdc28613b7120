"""Column functions: exact-binary rounding, finiteness, tiers, bands, labels and advice."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from talentlens.functions import (
    coaching_insights,
    finite,
    fixed_score,
    performance_tier,
    promotion_label,
    rating_band,
    round_binary,
)


def _tie_heavy_values() -> list[float]:
    rng = random.Random(7)
    vals = {0.0, -0.0, 2.675, 0.0005, -0.0005, 0.005, 0.05, 1.0005, 0.125, 4.4999}
    for k in range(-4000, 4001):
        vals.update((k / 2000, k / 20000, k / 200))
    for _ in range(5000):
        n, s = rng.randint(1, 64), rng.randint(-500000, 500000)
        vals.update((s / n / 1000.0, s / n / 100.0, rng.uniform(-1e6, 1e6)))
    return sorted(vals)


def test_round_binary_matches_python_round(spark):
    vals = _tie_heavy_values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", *[round_binary("x", p).alias(f"r{p}") for p in (1, 2, 3)]).collect()
    for p in (1, 2, 3):
        bad = [r.x for r in rows
               if r[f"r{p}"] != round(r.x, p) or (r[f"r{p}"] == 0 and math.copysign(1, r[f"r{p}"]) < 0)]
        assert not bad, (p, bad[:5])


def test_non_finite_values_become_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,), (1.5,)], "x double")
    got = [tuple(r) for r in df.select(finite("x"), round_binary("x", 2)).collect()]
    assert got == [(None, None)] * 4 + [(1.5, 1.5)]


def test_tiers_bands_and_labels(spark):
    df = spark.createDataFrame(
        [(4.5, 1), (4.499, 2), (4.0, 0), (3.5, None), (3.0, 1), (2.999, 1), (None, 1)],
        "r double, p int")
    rows = df.select(performance_tier("r"), rating_band(round_binary("r", 2)), promotion_label("p")).collect()
    assert [r[0] for r in rows] == [
        "Exceptional Performer", "High Performer", "High Performer", "Solid Contributor",
        "Average Performer", "Needs Improvement", None]
    # 4.499 rounds to 4.5 for display, so its band is high.
    assert [r[1] for r in rows] == ["high", "high", "medium", "medium", "low", "low", None]
    assert [r[2] for r in rows] == ["Promoted", None, None, None, "Promoted", "Promoted", "Promoted"]


def test_coaching_rules_in_order_and_never_empty(spark):
    schema = ("attendance_pct double, training_hours int, manager_rating int, "
              "overtime_hours int, projects_completed int")
    rows = [
        (99.0, 80, 5, 45, 10),            # 45 overtime hours is not above 45
        (80.0, 15, 1, 10, 2),
        (92.0, 60, 3, 20, 3),
        (89.99, 29, 2, 46, 8),
        (float("nan"), None, 0, None, None),  # NaN and nulls hold no rule; rating 0 is low
        (float("-inf"), 30, 3, 0, 7),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(coaching_insights()).collect()]
    assert got == [
        ["high_manager_rating", "high_project_volume"],
        ["low_attendance", "low_training", "low_manager_rating"],
        ["balanced"],
        ["low_attendance", "low_training", "low_manager_rating", "high_overtime", "high_project_volume"],
        ["low_manager_rating"],
        ["balanced"],
    ]


def test_fixed_score_is_three_place_and_null_safe(spark):
    schema = ("manager_rating int, projects_completed int, training_hours int, "
              "attendance_pct double, overtime_hours int, promotion_status int")
    df = spark.createDataFrame(
        [(3, 5, 50, 94.0, 30, 0), (5, 10, 80, 99.0, 45, 1), (3, 5, 50, float("nan"), 30, 0), (None, 5, 50, 94.0, 30, 0)],
        schema)
    got = [r[0] for r in df.select(fixed_score()).collect()]
    expected = [
        round((9000 + 3800 * 3 + 600 * 5 + 50 * 50 + 300 * (94.0 - 75) + 40 * 30) / 10000, 3),
        round((9000 + 3800 * 5 + 600 * 10 + 50 * 80 + 300 * (99.0 - 75) + 40 * 45 + 1500) / 10000, 3),
        None, None,
    ]
    assert got == expected
