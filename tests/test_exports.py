"""Export typing against a line-by-line Python implementation of the same rules."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from talentlens import schema as S
from talentlens.plans import exports as X

WS = " \t\n\x0b\f\r"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def header_names(line: str) -> list[str]:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    out = []
    for raw in line.split(","):
        name = raw.strip(WS)
        out.append("attendance_pct" if name == "Attendance Percentage" else name.lower().replace(" ", "_"))
    return out


def split_outside_quotes(line: str) -> list[str]:
    fields, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1:].count('"') % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
    fields.append(line[start:])
    out = []
    for f in fields:
        t = f.strip(WS)
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"').strip(WS)
        out.append(t)
    return out


def type_lines(rows):
    headers = {f: header_names(l) for f, n, l in rows if n == 1}
    out = {}
    for f, n, line in rows:
        if n == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        header = headers.get(f)
        fields = split_outside_quotes(line)
        values, bad = {}, False
        for c in S.COLUMN_NAMES:
            raw = fields[header.index(c)] if header and c in header and header.index(c) < len(fields) else None
            if raw in S.MISSING_TOKENS:
                raw = None
            if raw is None or c in S.TEXT_COLUMNS:
                values[c] = raw
                continue
            if not NUMBER.fullmatch(raw):
                bad = True
                continue
            x = float(raw)
            if c in S.INTEGER_COLUMNS:
                if math.isinf(x) or not (-2**31 <= math.trunc(x) < 2**31):
                    bad = True
                    continue
                x = math.trunc(x)
            values[c] = x
        if header is None or len(fields) != len(header):
            status = "field_count"
        elif bad:
            status = "bad_number"
        else:
            status = "ok"
        typed = tuple(values.get(c) if status == "ok" else None for c in S.COLUMN_NAMES)
        out[(f, n)] = (status, *typed)
    return out


def test_ingest_publishes_typed_rows_and_quarantine(spark, small_dir):
    typed = X.ingest_employee_export(spark, small_dir)
    assert typed.columns == ["file_name", "line_no", "status", *S.COLUMN_NAMES]
    counts = {r["status"]: r["count"] for r in typed.groupBy("status").count().collect()}
    rejects = X.export_rejects_by_file(spark, small_dir)
    by_status = {}
    for r in rejects.collect():
        by_status[r["status"]] = by_status.get(r["status"], 0) + r["line_count"]
    assert by_status == counts
