"""Invariants over small random tables: idempotent changes and agreeing reports.

The tables are generated; they share small id and course spaces so that
overlaps, retakes, copies, NULL totals and NULL grades are common.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrel.operators.joins import lookup_join, salted_join
from quadrel.plans import maintenance as m
from quadrel.plans import reports as r
from tests.helpers import assert_same_rows, spark_rows, tables

IDS = st.sampled_from(["1", "2", "3", "19", "20", "300"])
COURSES = st.sampled_from(["101", "581", "77"])
GRADES = st.sampled_from(["A+", "B", "F", "D", None])
SECTION = st.tuples(COURSES, st.sampled_from(["1", "2"]), st.sampled_from(["Fall", "Spring"]),
                    st.integers(2008, 2010))

students = st.lists(st.tuples(IDS, st.sampled_from(["Ann", " Bo", None]),
                              st.sampled_from(["Biology", "biology", None]),
                              st.one_of(st.none(), st.integers(0, 12))),
                    max_size=6, unique_by=lambda row: row[0])
instructors = st.lists(st.tuples(IDS, st.sampled_from(["Cy", "Di", None]),
                                 st.sampled_from(["History", "Biology"]),
                                 st.one_of(st.none(), st.just(Decimal("1000.50")))),
                       max_size=4, unique_by=lambda row: row[0])
courses = st.lists(st.tuples(COURSES, st.just("T"), st.sampled_from(["Biology", "History"]),
                             st.one_of(st.none(), st.integers(1, 4))),
                   max_size=3, unique_by=lambda row: row[0])
# Rows with the same student and section are exact copies, as the tables
# promise: one grade per enrollment, and the first two rows delivered twice.
takes = st.lists(st.tuples(IDS, SECTION, GRADES), max_size=14,
                 unique_by=lambda row: (row[0], row[1])).map(
    lambda rows: [(i, *sk, g) for i, sk, g in rows] + [(i, *sk, g) for i, sk, g in rows[:2]])
teaches = st.lists(st.tuples(st.one_of(IDS, st.none()), SECTION), max_size=6).map(
    lambda rows: [(i, *sk) for i, sk in rows])
sections = st.lists(SECTION, max_size=6, unique=True)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def world(spark, s, i, c, sec, tk, te):
    return tables(spark, student=s, instructor=i, course=c, course_section=sec,
                  takes=tk, teaches=te)


@SETTINGS
@given(s=students, i=instructors, c=courses, tk=takes, te=teaches)
def test_changes_are_idempotent(spark, s, i, c, tk, te):
    t = world(spark, s, i, c, [], tk, te)
    once = m.enroll_instructors(t["student"], t["instructor"])
    assert_same_rows(spark_rows(m.enroll_instructors(once, t["instructor"])), spark_rows(once))
    gone = m.remove_instructor_students(t["student"], t["instructor"])
    assert_same_rows(spark_rows(m.remove_instructor_students(gone, t["instructor"])),
                     spark_rows(gone))
    credits = m.recompute_credits(t["student"], t["takes"], t["course"])
    assert_same_rows(spark_rows(m.recompute_credits(credits, t["takes"], t["course"])),
                     spark_rows(credits))
    assert r.credit_mismatches(credits, t["takes"], t["course"]).count() == 0
    pay = m.recompute_salaries(t["instructor"], t["teaches"])
    assert_same_rows(spark_rows(m.recompute_salaries(pay, t["teaches"])), spark_rows(pay))


@SETTINGS
@given(s=students, c=courses, tk=takes)
def test_matching_and_mismatching_partition_enrolled_students(spark, s, c, tk):
    t = world(spark, s, [], c, [], tk, [])
    args = (t["student"], t["takes"], t["course"])
    matching = {row["id"] for row in r.credits_matching(*args).collect()}
    differing = {row["id"] for row in r.credit_mismatches_attempted(*args).collect()}
    audited = {row["id"] for row in r.credit_audit(*args).collect()
               if row["tot_cred"] is not None}
    known = {row["id"] for row in r.credits_matching(*args).unionByName(
        r.credit_mismatches_attempted(*args)).collect()}
    assert not matching & differing
    assert matching | differing == known <= audited


@SETTINGS
@given(sec=sections, tk=takes)
def test_section_reports_agree(spark, sec, tk):
    t = world(spark, [], [], [], sec, tk, [])
    rng = r.enrollment_range(t["takes"]).first()
    top = r.fullest_sections(t["takes"]).collect()
    assert all(row["enrollment_count"] == rng["max"] for row in top)
    assert (len(top) == 0) == (rng["max"] is None)
    hist = r.section_size_histogram(t["takes"]).collect()
    assert sum(h["enrollment"] * h["sections"] for h in hist) == t["takes"].distinct().count()
    every = r.section_enrollment_all(t["course_section"], t["takes"])
    assert_same_rows(spark_rows(every.agg(F.max("student_count"), F.min("student_count"))),
                     spark_rows(r.enrollment_range_all(t["course_section"], t["takes"])))


@SETTINGS
@given(tk=takes, c=courses)
def test_salted_join_equals_plain_join(spark, tk, c):
    t = world(spark, [], [], c, [], tk, [])
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = t["takes"].join(t["course"], "course_id", how)
        assert_same_rows(spark_rows(salted_join(t["takes"], t["course"], ["course_id"], how)),
                         spark_rows(plain))
        forced = lookup_join(t["takes"], t["course"], ["course_id"], how, max_rows=0)
        assert_same_rows(spark_rows(forced), spark_rows(plain))


@SETTINGS
@given(c=courses, tk=takes, te=teaches)
def test_new_reports_agree_with_the_old(spark, c, tk, te):
    t = world(spark, [], [], c, [], tk, te)
    # Term loads add up to each student's attempted credits.
    per_term = {}
    for row in r.student_term_load(t["takes"], t["course"]).collect():
        per_term[row["id"]] = per_term.get(row["id"], 0) + row["attempted"]
    attempted = {row["id"]: row["credit_sum"] or 0
                 for row in r.students_above_credits(t["takes"], t["course"], -1).collect()}
    assert {k: v for k, v in per_term.items() if k in attempted} == attempted
    # An instructor never reaches more students than enrollments taught.
    load = {(row["id"], row["year"]): row["enrollments"]
            for row in r.instructor_enrollment_load(t["teaches"], t["takes"]).collect()}
    reach = {(row["id"], row["year"]): row["students"]
             for row in r.instructor_student_reach(t["teaches"], t["takes"]).collect()}
    assert reach.keys() == load.keys()
    assert all(reach[k] <= load[k] for k in reach)
    # The pass itself is an attempt that is no retake, so a catalog course
    # has fewer retakes after a pass than attempts.
    attempts = {(row["id"], row["course_id"]): row["attempts"]
                for row in r.course_histories(t["takes"], t["course"]).collect()}
    retakes = {}
    for row in r.retakes_after_pass(t["takes"]).collect():
        key = (row["id"], row["course_id"])
        retakes[key] = retakes.get(key, 0) + 1
    for key, n in retakes.items():
        if key in attempts:
            assert n < attempts[key]
