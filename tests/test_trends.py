"""Trend, advising and delivery reports: on rows made up here and worked out by hand,
and against DuckDB windows over whole test tables."""

import duckdb
import pytest

from quadrel.plans import reports as r
from quadrel.sources.tables import read_delivered, read_raw
from tests.helpers import assert_same_rows, spark_rows, tables

TAKES = [
    # Student 1 fails 581, passes it in Fall 2008 (in two sections of that
    # term), then takes it again twice in 2009; one 2009 row is a copy.
    ("1", "581", "1", "Spring", 2008, "F"),
    ("1", "581", "1", "Fall", 2008, "B"),
    ("1", "581", "2", "Fall", 2008, "A"),
    ("1", "581", "1", "Spring", 2009, "A"),
    ("1", "581", "1", "Spring", 2009, "A"),
    ("1", "581", "1", "Summer", 2009, None),
    # Student 2 never passes 581.
    ("2", "581", "1", "Fall", 2008, None),
    ("2", "581", "1", "Spring", 2009, "F"),
    # Student 3's pass in an unknown semester cannot be placed in time.
    ("3", "100", "1", "Winter", 2008, "A"),
    ("3", "100", "1", "Spring", 2009, "A"),
    ("3", "100", "1", "Fall", 2009, "C"),
]

COURSE = [
    ("581", "Databases", "Comp. Sci.", 3),
    ("100", "Latin", "Languages", 2),
]

TEACHES = [
    ("10", "581", "1", "Fall", 2008),
    ("11", "581", "1", "Fall", 2008),
    ("10", "581", "2", "Fall", 2008),
    ("10", "581", "2", "Fall", 2008),
    ("10", "581", "1", "Spring", 2009),
    (None, "100", "1", "Fall", 2009),
    ("12", "999", "1", "Fall", 2009),
]


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, takes=TAKES, course=COURSE, teaches=TEACHES)


def test_retakes_after_pass(t):
    assert_same_rows(spark_rows(r.retakes_after_pass(t["takes"])), [
        ("1", "581", "1", "Spring", 2009, "A", 2008, "Fall"),
        ("1", "581", "1", "Summer", 2009, None, 2008, "Fall"),
        ("3", "100", "1", "Fall", 2009, "C", 2009, "Spring"),
    ])


def test_grade_distribution_keeps_ungraded_as_a_group(t):
    assert_same_rows(spark_rows(r.grade_distribution(t["takes"])), [
        ("581", "F", 2), ("581", "B", 1), ("581", "A", 2), ("581", None, 2),
        ("100", "A", 2), ("100", "C", 1),
    ])


def test_department_enrollment_trend(t):
    assert_same_rows(spark_rows(r.department_enrollment_trend(t["takes"], t["course"])), [
        ("Comp. Sci.", 2008, 4, 2), ("Comp. Sci.", 2009, 3, 2),
        ("Languages", 2008, 1, 1), ("Languages", 2009, 2, 1),
    ])


def test_instructor_enrollment_load_counts_co_taught_sections_for_each(t):
    assert_same_rows(spark_rows(r.instructor_enrollment_load(t["teaches"], t["takes"])), [
        ("10", 2008, 2, 3), ("11", 2008, 1, 2), ("10", 2009, 1, 2), ("12", 2009, 1, 0),
    ])


def _late_by_window(pattern):
    """Late rows by a window over each whole file, in DuckDB."""
    return duckdb.sql(f"""
        WITH t AS (
          SELECT *, MAX(year) OVER (PARTITION BY filename ORDER BY file_row_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM read_parquet('{pattern}', file_row_number = true, filename = true))
        SELECT id, course_id, sec_id, semester, year, grade, filename, file_row_number, before
        FROM t WHERE year < before""").fetchall()


def _late_by_spark(spark, root, block_rows):
    rows = r.late_enrollments(read_delivered(spark, root, "takes"), block_rows).collect()
    return [(*row[:6], row["file_path"].removeprefix("file:"), *row[7:]) for row in rows]


@pytest.mark.parametrize("block_rows", [97, 1_000_000])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_late_enrollments_equal_a_window_over_the_file(spark, request, folder, block_rows):
    root = request.getfixturevalue(folder)
    expected = _late_by_window(f"{root}/takes.parquet")
    assert expected
    assert_same_rows(_late_by_spark(spark, root, block_rows), expected)


def test_late_enrollments_are_judged_per_file(spark, sf0001, scratch):
    # The same rows delivered as three files: positions restart in each.
    read_raw(spark, sf0001, "takes").repartition(3).write.parquet(f"{scratch}/takes.parquet")
    expected = _late_by_window(f"{scratch}/takes.parquet/*.parquet")
    assert len({row[6] for row in expected}) == 3
    assert_same_rows(_late_by_spark(spark, scratch, 50), expected)


def test_instructor_student_reach_counts_a_student_once_per_instructor_year(t):
    assert_same_rows(spark_rows(r.instructor_student_reach(t["teaches"], t["takes"])), [
        ("10", 2008, 2), ("11", 2008, 2), ("10", 2009, 2), ("12", 2009, 0),
    ])


def test_student_term_load(spark, t):
    # Course 999 is not in the catalog: it counts as an enrollment, adds no credits.
    takes = t["takes"].unionByName(spark.createDataFrame(
        [("2", "999", "1", "Fall", 2008, "A")], t["takes"].schema))
    assert_same_rows(spark_rows(r.student_term_load(takes, t["course"])), [
        ("1", 2008, "Spring", 1, 3), ("1", 2008, "Fall", 2, 6),
        ("1", 2009, "Spring", 1, 3), ("1", 2009, "Summer", 1, 3),
        ("2", 2008, "Fall", 2, 3), ("2", 2009, "Spring", 1, 3),
        ("3", 2008, "Winter", 1, 2), ("3", 2009, "Spring", 1, 2), ("3", 2009, "Fall", 1, 2),
    ])
