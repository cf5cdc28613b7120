"""Operators on a small hand-built employee table with boundary values.

The eight rows are made up for the test: a lower-case ID, a null salary, a null rating,
a null department, a row without ID, 4.499 and 2.675 ratings, and attendance just under 90.
"""

from __future__ import annotations

import pytest

from talentlens import schema as S
from talentlens.operators import directory, standing, summary

ROWS = [
    ("E001", 30, "Female", "IT", 5, 60000.0, 90.0, 30, 7, 45, 3, 4.5, 1),
    ("E002", 41, "Male", "IT", 15, 90000.0, 89.99, 29, 8, 46, 2, 3.5, 0),
    ("e003", 25, "Female", "HR", 1, 40000.0, 95.0, 40, 3, 10, 4, 2.675, 0),
    ("E004", 35, "Male", "HR", 9, None, 97.0, 55, 6, 20, 5, 4.499, 1),
    ("E005", 50, "Female", "Sales", 22, 80000.0, 85.0, 60, 9, 50, 1, None, 0),
    ("E006", 28, "Male", None, 3, 50000.0, 92.0, 35, 4, 0, 3, 3.0, 0),
    (None, 33, "Female", "IT", 7, 70000.0, 93.0, 45, 5, 5, None, 3.5, 0),
    ("E008", 45, "Male", "IT", 20, 100000.0, 99.0, 70, 10, 30, 4, 4.0, 1),
]


@pytest.fixture(scope="module")
def emp(spark):
    return spark.createDataFrame(ROWS, S.EMPLOYEE_SCHEMA)


def test_overview(emp):
    r = summary.workforce_overview(emp).first()
    assert (r.employee_count, r.avg_performance, r.avg_salary, r.avg_attendance, r.promotion_rate) == (
        8, 3.67, 70000.0, 92.62, 37.5)


def test_department_summary_and_shares(emp):
    rows = {r.department: r for r in summary.department_summary(emp).collect()}
    assert set(rows) == {"IT", "HR", "Sales"}
    assert (rows["IT"].employee_count, rows["IT"].avg_performance, rows["IT"].avg_salary, rows["IT"].position) == (4, 3.88, 80000.0, 1)
    assert (rows["HR"].employee_count, rows["HR"].avg_performance, rows["HR"].avg_salary, rows["HR"].position) == (2, 3.59, 40000.0, 2)
    assert (rows["Sales"].avg_performance, rows["Sales"].position) == (None, 3)
    shares = {(r.grouping, r.group_value): r.share_pct for r in summary.group_share_of_largest(emp).collect()}
    assert shares[("department", "IT")] == 100.0
    assert shares[("department", "HR")] == 50.0
    assert shares[("department", "Sales")] == 25.0


def test_manager_rating_histogram(emp):
    got = {r.manager_rating: r.employee_count for r in summary.manager_rating_distribution(emp).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 1}


def test_search_and_filters(emp):
    ids = lambda df: sorted(r.employee_id for r in df.collect())
    assert ids(directory.search_employees(emp, " e00[13] ")) == ["E001", "e003"]
    assert directory.search_employees(emp, ".").count() == 7
    assert directory.search_employees(emp, "").count() == 8
    assert directory.search_employees(emp, department="IT").count() == 4
    assert directory.search_employees(emp, department="it").count() == 0
    assert directory.search_employees(emp, department="All").count() == 8


def test_pages_tile_the_matches(emp):
    info = directory.directory_page_info(emp, page=3, limit=3).first()
    assert (info.total, info.pages, info.first_row, info.last_row) == (8, 3, 7, 8)
    pages = [directory.directory_page(emp, page=p, limit=3).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [3, 3, 2, 0]
    numbers = [r.row_number for p in pages for r in p]
    assert numbers == list(range(1, 9))
    assert [r.employee_id for r in pages[2]] == ["e003", None]
    none = directory.directory_page_info(emp, search="zzz", page=1, limit=3).first()
    assert (none.total, none.pages, none.first_row, none.last_row) == (0, 1, 0, 0)
    with pytest.raises(ValueError):
        directory.directory_page(emp, page=0, limit=3)


def test_display_rounding_and_bands(emp):
    recs = {r.employee_id: r for r in directory.directory_records(emp).collect()}
    assert (recs["e003"].performance_rating, recs["e003"].rating_band) == (2.67, "low")
    assert (recs["E004"].performance_rating, recs["E004"].rating_band) == (4.5, "high")
    assert recs["E002"].rating_band == "medium"
    assert recs["E005"].rating_band is None


def test_standing_at_three_and_a_half(spark, emp):
    scored = spark.createDataFrame([(3.5,), (None,)], "p double")
    r = standing.with_standing(scored, emp, "p").orderBy("p").collect()
    assert r[0].p is None and r[0].percentile is None
    assert (r[1].average_rating, r[1].difference_from_average, r[1].percentile) == (3.668, -0.168, 25.0)


def test_deep_pages_number_rows_like_the_top_k(spark, medium_dir):
    from talentlens.sources.tables import read_employees

    emp = read_employees(spark, medium_dir)
    for page in (1, 7, 40):
        top = directory.directory_page(emp, department="IT", page=page, limit=25)
        deep = directory.directory_page(emp, department="IT", page=page, limit=25, top_k_rows=0)
        assert top.collect() == deep.orderBy("row_number").collect()
    total = directory.directory_page_info(emp, department="IT", page=1, limit=25).first().total
    last = directory.directory_page(emp, department="IT", page=1, limit=total + 5, top_k_rows=0)
    assert [r.row_number for r in last.orderBy("row_number").collect()] == list(range(1, total + 1))
