"""Column expressions for value hygiene and display rounding.

All helpers return JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and infinities become null).

    Spark orders NaN above every number, so ``abs(NaN) < inf`` is false just like ``abs(inf)``.
    """
    c = col_of(c)
    return F.when(F.abs(c) < F.lit(_INF), c)


def is_usable(c: Column | str) -> Column:
    """True for a non-null finite number, false otherwise (never null)."""
    c = col_of(c)
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def _small_rounds_up(places: int) -> tuple[float, bool]:
    """The double nearest half a unit in the last place, and whether it lies above that half."""
    half = 5 * 10.0 ** -(places + 1)
    exact = Decimal(half) - Decimal(5) * Decimal(10) ** -(places + 1)
    return half, exact > 0


def round_binary(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals on the exact binary value of the double.

    This is the rounding of Python's ``round``: 2.675 is stored as 2.67499999..., so it
    gives 2.67, where Spark's ``round`` and ``bround`` give 2.68. ``format_number`` with a
    pattern formats the exact binary value with half-even rounding, except below one unit
    in the last place, where the JVM's formatter rounds the stored 0.0005 (just above the
    tie) down; values of that size are decided directly against the half-unit double.
    Non-finite input gives null, and adding 0.0 turns a negative zero into zero.
    """
    x = finite(c)
    pattern = "0." + "0" * places if places > 0 else "0"
    text = F.call_function("format_number", x, F.lit(pattern))
    formatted = text.try_cast("double") + F.lit(0.0)
    if places <= 0:
        return formatted
    unit = 10.0 ** -places
    half, half_above_tie = _small_rounds_up(places)
    up = F.abs(x) >= F.lit(half) if half_above_tie else F.abs(x) > F.lit(half)
    small = F.when(up, F.signum(x) * F.lit(unit)).otherwise(F.lit(0.0)) + F.lit(0.0)
    return F.when(F.abs(x) < F.lit(unit), small).otherwise(formatted)


# The white space trimmed from text: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends (a character-set trim, no regular expression)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim white space at both ends; empty becomes null."""
    trimmed = strip_space(c)
    return F.when(trimmed != "", trimmed)


def in_range(c: Column | str, low: float, high: float, low_inclusive: bool, high_inclusive: bool) -> Column:
    c = col_of(c)
    lo = c >= F.lit(low) if low_inclusive else c > F.lit(low)
    hi = c <= F.lit(high) if high_inclusive else c < F.lit(high)
    return lo & hi


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS))
