"""Every query with result SQL returns what the SQL returns.

Runs on sf0.01 and on the small folder whose tables hold NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quadrel import jobs
from quadrel.plans.oracles import ORDERED_QUERIES, oracle_names, oracle_sql
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

NAMES = oracle_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_result_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    expected = duckdb_rows(root, oracle_sql(name))
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED_QUERIES)


def test_result_sql_selects_rows(sf001):
    # Queries whose default parameters may pick nobody in generated data are exempt.
    may_be_empty = {"student_courses", "student_course_credits", "instructor_sections",
                    "instructor_sections_distinct", "idle_instructors_not_in",
                    "listed_courses", "students_in_every_department"}
    empty = [n for n in NAMES if n not in may_be_empty and not duckdb_rows(sf001, oracle_sql(n))]
    assert not empty, empty


# Reports whose joins go through lookup_join; at full scale the catalog and
# the student table exceed the broadcast bound, so they take the salted path.
LOOKUP_QUERIES = [
    "students_above_credits", "top_attempted_credit_students", "credits_matching",
    "credit_audit", "credit_mismatches", "earned_credits_or_null", "recompute_credits",
    "set_attempted_credits", "course_histories", "enrollment_details_for_year",
    "orphan_enrollments", "students_in_every_department", "teaching_with_titles",
    "students_with_grade", "department_enrollment_trend", "instructor_enrollment_load",
    "retakes_after_pass", "instructor_student_reach", "student_term_load",
]


@pytest.fixture()
def no_broadcasts(spark, monkeypatch):
    """Every lookup shuffled, with enough partitions that course 101 is hot."""
    from quadrel.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    settings = {"spark.sql.shuffle.partitions": "40",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield joins
    for k, v in before.items():
        spark.conf.set(k, v)
