"""Business rules as column expressions: tiers, rating bands, labels, coaching advice, fixed scorer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions.values import col_of, finite, round_binary


def performance_tier(rating: Column | str) -> Column:
    """Tier label for a (3-place) rating; null in, null out."""
    rating = col_of(rating)
    expr = None
    for bound, label in S.TIERS:
        cond = rating >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(rating.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(S.LOWEST_TIER))
    )


def rating_band(rounded_rating: Column | str) -> Column:
    """Directory band of a 2-place rating: high, medium or low; null in, null out."""
    r = col_of(rounded_rating)
    (hi, hi_label), (mid, mid_label) = S.RATING_BANDS
    return (
        F.when(r >= F.lit(hi), F.lit(hi_label))
        .when(r >= F.lit(mid), F.lit(mid_label))
        .when(r.isNotNull(), F.lit(S.LOWEST_BAND))
    )


def promotion_label(status: Column | str) -> Column:
    """'Promoted' when the promotion flag is exactly 1, else null."""
    return F.when(col_of(status) == F.lit(1), F.lit("Promoted"))


def coaching_insights(
    attendance_pct: Column | str = "attendance_pct",
    training_hours: Column | str = "training_hours",
    manager_rating: Column | str = "manager_rating",
    overtime_hours: Column | str = "overtime_hours",
    projects_completed: Column | str = "projects_completed",
) -> Column:
    """Ordered advice codes; a rule with a null or non-finite input does not hold.

    The list is never empty: with no rule holding it is ``['balanced']``.
    """
    att = finite(attendance_pct)
    trn = finite(training_hours)
    mgr = finite(manager_rating)
    ovt = finite(overtime_hours)
    prj = finite(projects_completed)
    codes = F.array_compact(
        F.array(
            F.when(att < F.lit(S.LOW_ATTENDANCE_BELOW), F.lit("low_attendance")),
            F.when(trn < F.lit(S.LOW_TRAINING_BELOW), F.lit("low_training")),
            F.when(mgr <= F.lit(S.LOW_MANAGER_RATING_AT_MOST), F.lit("low_manager_rating")),
            F.when(mgr >= F.lit(S.HIGH_MANAGER_RATING_AT_LEAST), F.lit("high_manager_rating")),
            F.when(ovt > F.lit(S.HIGH_OVERTIME_ABOVE), F.lit("high_overtime")),
            F.when(prj >= F.lit(S.HIGH_PROJECTS_AT_LEAST), F.lit("high_project_volume")),
        )
    )
    return F.when(F.size(codes) == 0, F.array(F.lit("balanced"))).otherwise(codes)


# The fixed linear formula that stands in for a fitted model where results must be exact.
FIXED_SCORER_SQL = (
    "(9000 + 3800 * manager_rating + 600 * projects_completed + 50 * training_hours"
    " + 300 * (attendance_pct - 75) + 40 * overtime_hours + 1500 * promotion_status) / 10000"
)


def fixed_score(
    manager_rating: Column | str = "manager_rating",
    projects_completed: Column | str = "projects_completed",
    training_hours: Column | str = "training_hours",
    attendance_pct: Column | str = "attendance_pct",
    overtime_hours: Column | str = "overtime_hours",
    promotion_status: Column | str = "promotion_status",
) -> Column:
    """The fixed scorer, rounded to 3 places on the exact binary value.

    Evaluated in doubles, left to right: the integer terms are exact in a double, so this
    equals the integer-then-double evaluation while never overflowing an int. Null when any
    input is null, NaN or infinite.
    """
    def d(c):
        return finite(col_of(c).cast("double"))

    raw = (
        F.lit(9000.0)
        + F.lit(3800.0) * d(manager_rating)
        + F.lit(600.0) * d(projects_completed)
        + F.lit(50.0) * d(training_hours)
        + F.lit(300.0) * (d(attendance_pct) - F.lit(75.0))
        + F.lit(40.0) * d(overtime_hours)
        + F.lit(1500.0) * d(promotion_status)
    ) / F.lit(10000.0)
    return round_binary(raw, 3)
