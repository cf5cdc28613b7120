"""CSV files read in splits, against Python's csv module. The rows are made up."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.sources.csv_files import csv_fields, csv_records
from talentlens.sources.tables import read_employee_csv

NAMES = ["a", "b", "c"]


@pytest.fixture
def small_splits(spark):
    """Splits of about 300 bytes, many of which begin inside quotes."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_in_many_splits(spark, tmp_path, small_splits, end):
    draw, want = random.Random(6), []
    bits = ["x", ",", '"', "\n", "\r\n", " ", "é🙂", "\n\n\n", '5" pipe', "long " * 30]
    for k in range(4):
        names = draw.sample(NAMES, 3)
        rows = [["".join(draw.choice(bits) for _ in range(draw.randrange(5))) + str(i) for _ in NAMES] for i in range(draw.choice([0, 1, 60]) if k else 90)]
        if k == 0:
            rows[40][1] = "\n" * 2000  # over several splits
        with open(tmp_path / f"{k}.csv", "w", newline="", encoding="utf-8-sig" if k % 2 else "utf-8") as f:
            out = csv.writer(f, lineterminator=end, quoting=csv.QUOTE_ALL if k == 1 else csv.QUOTE_MINIMAL)
            out.writerows([names, *rows])
        want += [tuple(dict(zip(names, r, strict=True))[n] for n in NAMES) for r in rows]
    records, _ = csv_records(spark, str(tmp_path))
    assert records.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, csv_fields(spark, str(tmp_path), NAMES).collect())) == sorted(want)


def test_single_quotes_in_words_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n5" pipe,1\n\n\r\nx,"2\n3"\n')
    (tmp_path / "b.csv").write_text("c\n7")
    (tmp_path / "c.csv").write_text("")
    got = csv_fields(spark, str(tmp_path), NAMES).collect()
    assert {tuple(r) for r in got} == {('5" pipe', "1", None), ("x", "2\n3", None), (None, None, "7")}


def test_employee_files_with_other_column_orders(spark, tmp_path):
    rows = [(f"E{i}", 41, "F", "Sales\nEast", 1, 1.5, 90.25, 1, 2, 3, 4, 3.125, None) for i in range(3)]
    emp = spark.createDataFrame(rows, S.EMPLOYEE_SCHEMA)
    for k, names in enumerate([S.COLUMN_NAMES, S.COLUMN_NAMES[::-1], S.COLUMN_NAMES[:-4]]):
        with open(tmp_path / f"{k}.csv", "w", newline="") as f:
            csv.writer(f).writerows([[S.DISPLAY_NAMES[n] for n in names], *[[r[n] for n in names] for r in emp.collect()]])
    got = read_employee_csv(spark, str(tmp_path))
    full, short = got.where("manager_rating is not null"), got.where("manager_rating is null")
    assert sorted(map(tuple, full.collect())) == sorted(rows * 2)
    assert {tuple(r[:9]) for r in short.collect()} == {r[:9] for r in rows} and short.where(F.col("performance_rating").isNotNull()).isEmpty()


def test_rows_of_one_file_stay_in_their_tasks(spark, tmp_path):
    """Headers go to the records: a join by file would put all rows of a file in one task."""
    rows = spark.range(5000).select(F.col("id").cast("string").alias("a"), F.lit("made up").alias("b"))
    rows.repartition(1).write.option("header", True).csv(str(tmp_path / "one"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = csv_fields(spark, str(tmp_path / "one"), ["a", "b"])
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.where("b = 'made up'").agg(F.countDistinct("a")).first()[0] == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
