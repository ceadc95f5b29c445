"""Reports and changes on the micro fixture, with results worked out by hand."""

from decimal import Decimal

import pytest

from quadrel.plans import maintenance as m
from quadrel.plans import reports as r
from tests import fixture
from tests.helpers import assert_same_rows, spark_rows, tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, **fixture.ROWS)


def rows(df):
    return spark_rows(df)


def test_department_filter(t):
    assert rows(r.instructors_in_department(t["instructor"])) == [("Fen",)]


def test_repeated_titles_survive(t):
    assert rows(r.courses_by_credits(t["course"])) == [("Databases",), ("Databases",)]


def test_retake_listed_once_and_summed_twice(t):
    assert rows(r.student_courses(t["takes"], t["course"])) == [
        ("100", "Latin"), ("581", "Databases")]
    assert rows(r.student_course_credits(t["takes"], t["course"])) == [
        ("100", "Latin", 2), ("581", "Databases", 6)]


def test_strict_threshold(t):
    assert rows(r.students_above_credits(t["takes"], t["course"])) == [("20", 88)]


def test_shared_names_once(t):
    assert rows(r.students_with_grade(t["student"], t["takes"], t["course"])) == [("Ada",)]


def test_idle_instructors(t):
    assert rows(r.idle_instructor_ids(t["instructor"], t["teaches"])) == [("40",)]
    assert rows(r.idle_instructors(t["instructor"], t["teaches"])) == [("40", "Cy")]
    assert rows(r.idle_instructors_not_in(t["instructor"], t["teaches"])) == [("40", "Cy")]


def test_not_in_is_emptied_by_a_null(spark, t):
    teaches = t["teaches"].unionByName(
        spark.createDataFrame([(None, "300", "1", "Fall", 2009)], t["teaches"].schema))
    assert rows(r.idle_instructors(t["instructor"], teaches)) == [("40", "Cy")]
    assert rows(r.idle_instructors_not_in(t["instructor"], teaches)) == []


def test_section_enrollment_skips_empty_sections(t):
    assert rows(r.section_enrollment(t["takes"])) == [
        ("100", "1", "Fall", 2009, 2), ("545", "1", "Fall", 2009, 1),
        ("581", "1", "Spring", 2009, 1), ("591", "1", "Fall", 2009, 1)]


def test_enrollment_ranges(t):
    assert rows(r.enrollment_range(t["takes"])) == [(2, 1)]
    assert rows(r.enrollment_range_all(t["course_section"], t["takes"])) == [(2, 0)]


def test_ties_kept(t):
    assert_same_rows(rows(r.fullest_sections(t["takes"])), [
        ("100", "1", "Fall", 2009, 2), ("200", "1", "Spring", 2010, 2)])


def test_empty_takes(spark, t):
    empty = t["takes"].limit(0)
    assert rows(r.enrollment_range(empty)) == [(None, None)]
    assert rows(r.fullest_sections(empty)) == []
    assert rows(r.enrollment_range_all(t["course_section"], empty)) == [(0, 0)]


def test_instructor_sections(t):
    assert_same_rows(rows(r.instructor_sections(t["teaches"])), [
        ("19368", "581", "1", "Fall", 2008), ("19368", "545", "1", "Fall", 2009),
        ("19368", "591", "1", "Fall", 2009)])
    assert_same_rows(rows(r.instructor_sections_distinct(t["teaches"])), [
        ("581", "1", "Fall", 2008), ("545", "1", "Fall", 2009), ("591", "1", "Fall", 2009)])


@pytest.mark.parametrize("courses,expected", [
    (("581", "545", "591"), [("19368",)]),
    (("581", "545", "999"), [("19368",), ("60",)]),
    (("999",), [("19368",), ("40",), ("60",), ("70",)]),
])
def test_division(t, courses, expected):
    got = r.instructors_teaching_all(t["instructor"], t["teaches"], t["course"], courses)
    assert_same_rows(rows(got), expected)


def _ids_credits(df):
    return [(row["id"], row["tot_cred"]) for row in df.collect()]


def test_enroll_instructors(t):
    assert_same_rows(_ids_credits(m.enroll_instructors(t["student"], t["instructor"])), [
        ("30397", 8), ("20", 84), ("3", 85), ("40", 0), ("50", None), ("19368", 5),
        ("60", 0), ("70", 0)])


def test_enroll_all_instructors_repeats_ids(t):
    got = _ids_credits(m.enroll_all_instructors(t["student"], t["instructor"]))
    assert_same_rows(got, [
        ("30397", 8), ("20", 84), ("3", 85), ("40", 0), ("50", None), ("19368", 5),
        ("19368", 0), ("40", 0), ("60", 0), ("70", 0)])


def test_remove_instructor_students(spark, t):
    got = _ids_credits(m.remove_instructor_students(t["student"], t["instructor"]))
    assert_same_rows(got, [("30397", 8), ("20", 84), ("3", 85), ("50", None), ("19368", 5)])
    null_total = spark.createDataFrame(
        [(i, n, d, None if i == "40" else c) for i, n, d, c in fixture.STUDENT],
        t["student"].schema)
    assert m.remove_instructor_students(null_total, t["instructor"]).count() == 6


def test_credit_audits(t):
    args = (t["student"], t["takes"], t["course"])
    assert_same_rows(rows(r.credits_matching(*args)), [("30397", 8, 8), ("3", 85, 85)])
    assert rows(r.credit_mismatches(*args)) == [("19368", 5, 0), ("3", 85, 0), ("30397", 8, 5)]
    assert rows(r.credit_mismatches_attempted(*args)) == [("20", 84, 88)]


def test_recompute_credits(t):
    args = (t["student"], t["takes"], t["course"])
    assert_same_rows(_ids_credits(m.recompute_credits(*args)), [
        ("30397", 5), ("20", 84), ("3", 0), ("40", 0), ("50", 0), ("19368", 0)])
    assert_same_rows(_ids_credits(m.recompute_credits_nullable(*args)), [
        ("30397", 5), ("20", 84), ("3", None), ("40", None), ("50", None), ("19368", None)])


def test_course_passed_twice_counts_twice(spark, t):
    takes = spark.createDataFrame(
        [row[:5] + ("C",) if row[:5] == ("30397", "581", "1", "Fall", 2008) else row
         for row in fixture.TAKES], t["takes"].schema)
    got = dict(_ids_credits(m.recompute_credits(t["student"], takes, t["course"])))
    assert got["30397"] == 8


def test_recompute_is_idempotent(t):
    once = m.recompute_credits(t["student"], t["takes"], t["course"])
    twice = m.recompute_credits(once, t["takes"], t["course"])
    assert_same_rows(rows(once), rows(twice))


def test_salaries(t):
    got = [(row["id"], row["salary"]) for row in
           m.recompute_salaries(t["instructor"], t["teaches"]).collect()]
    assert_same_rows(got, [("19368", Decimal("59001.00")), ("40", Decimal("29001.00")),
                           ("60", Decimal("59001.00")), ("70", Decimal("39001.00"))])
    assert rows(r.preview_salaries(t["instructor"], t["teaches"])) == [
        ("40", "Cy", 0, Decimal("50000.00"), 29001),
        ("19368", "Eli", 3, Decimal("70000.00"), 59001),
        ("60", "Fen", 3, Decimal("60000.00"), 59001),
        ("70", "Fen", 1, Decimal("65000.00"), 39001)]


def test_raise_keeps_idle_salary(t):
    got = {row["id"]: row["salary"] for row in
           m.raise_salary_per_section(t["instructor"], t["teaches"]).collect()}
    assert got == {"19368": Decimal("70300.00"), "40": Decimal("50000.00"),
                   "60": Decimal("60300.00"), "70": Decimal("65100.00")}


def test_first_instructors_tie_broken_by_id(spark, t):
    assert rows(r.first_instructors(t["instructor"], 3)) == [
        ("40", "Cy", Decimal("50000.00")), ("19368", "Eli", Decimal("70000.00")),
        ("60", "Fen", Decimal("60000.00"))]
    nameless = spark.createDataFrame(
        [(i, None if i == "40" else n, d, s) for i, n, d, s in fixture.INSTRUCTOR],
        t["instructor"].schema)
    assert [row[0] for row in rows(r.first_instructors(nameless, 3))] == ["19368", "60", "70"]


def test_maintenance_run(spark, t, scratch):
    out = m.maintenance_run(spark, scratch, t["student"], t["instructor"], t["course"],
                            t["takes"], t["teaches"])
    assert_same_rows(_ids_credits(out["recompute_credits"]), [
        ("30397", 5), ("20", 84), ("3", 0), ("50", 0), ("19368", 0)])
    assert out["credit_mismatches"].count() == 0
    again = m.maintenance_run(spark, scratch, t["student"], t["instructor"], t["course"],
                              t["takes"], t["teaches"])
    assert_same_rows(rows(again["recompute_credits"]), rows(out["recompute_credits"]))


def test_students_in_every_department(spark, t):
    # Student 20 took a Languages, a Biology and a Comp. Sci. course.
    got = r.students_in_every_department(t["student"], t["takes"], t["course"])
    assert rows(got) == [("20",)]
    one_dept = t["course"].where("dept_name = 'Comp. Sci.'")
    got = r.students_in_every_department(t["student"], t["takes"], one_dept)
    assert_same_rows(rows(got), [("30397",), ("20",), ("3",)])
    no_dept = t["course"].limit(0)
    got = r.students_in_every_department(t["student"], t["takes"], no_dept)
    assert got.count() == 6
