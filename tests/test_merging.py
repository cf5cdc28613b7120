"""Merged tables against a row-by-row merge. The employees are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.operators.merging import merge_exports


def _row(i, age):
    return (i, age, "F", None, 1, 1.5, None, 1, 2, 3, 4, 3.5, 0)


def test_merge_keeps_replaces_and_adds(spark):
    held = [_row("E1", 20), _row(" e1\t", 21), _row("E2", 22), _row("E2", 22), _row(None, 23), _row("", 24), _row("E3", 25)]
    lines = [("b", 2, *_row("e1 ", 30)), ("a", 9, *_row("E1", 31)), ("b", 10, *_row("E1", None)), ("a", 1, *_row("E9", 32)), ("a", 2, *_row(" ", 33)), ("a", 3, *_row(None, 34))]
    kinds = ", ".join(f"{c} {t.simpleString()}" for c, t in S.EMPLOYEE_COLUMNS)
    emp = spark.createDataFrame(held, kinds)
    exported = spark.createDataFrame(lines, f"file_name string, line_no long, {kinds}")
    merged = merge_exports(emp, exported)
    got = Counter((r.employee_id, r.age, r.change) for r in merged.collect())
    assert got == Counter([("E1", None, "updated"), ("E9", 32, "added"), ("E2", 22, "kept"), ("E2", 22, "kept"), (None, 23, "kept"), ("", 24, "kept"), ("E3", 25, "kept")])
    again = merge_exports(merged.drop("change"), exported)
    assert Counter(map(tuple, again.drop("change").collect())) == Counter(map(tuple, merged.drop("change").collect()))
    assert merge_exports(emp, exported.where(F.lit(False))).drop("change").exceptAll(emp).count() == 0
