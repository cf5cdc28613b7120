"""Bring the employee table up to date from exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import clean_text


def employee_key(column: str = "employee_id") -> Column:
    """The ID as exports and the table are matched: trimmed and upper-cased; null if nothing is left."""
    return F.upper(clean_text(column))


def merge_exports(emp: DataFrame, lines: DataFrame) -> DataFrame:
    """``emp`` after typed export ``lines`` (file_name, line_no and the employee columns), with ``change``.

    Each exported ID has one row, from its newest line: that of the last file by name, then the last
    line. It replaces all rows of that ID (updated) or is new (added). Other rows stay as they are
    (kept), repeats and rows without an ID too. Lines without an ID are left out.
    """
    others = [c for c in S.COLUMN_NAMES if c != "employee_id"]
    keyed = lines.select(employee_key().alias("employee_id"), F.struct("file_name", "line_no", *others).alias("line"))
    # A maximum is taken before the shuffle too, so an ID of many lines is no burden.
    newest = keyed.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.max("line").alias("line"))
    held = emp.select(employee_key().alias("key")).where(F.col("key").isNotNull()).distinct()
    exported = newest.join(held, F.col("employee_id") == F.col("key"), "left").select(
        "employee_id", *[F.col(f"line.{c}").alias(c) for c in others], F.when(F.col("key").isNull(), "added").otherwise("updated").alias("change")
    )
    ids = newest.select(F.col("employee_id").alias("key"))
    kept = emp.select(*S.COLUMN_NAMES, employee_key().alias("key")).join(ids, "key", "left_anti")
    return kept.select(*S.COLUMN_NAMES, F.lit("kept").alias("change")).unionByName(exported)
