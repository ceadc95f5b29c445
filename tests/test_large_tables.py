"""Reports on tables too large for the memory of one task."""

from __future__ import annotations

import re

import pytest

from quadrel import jobs
from quadrel.operators import joins, setops
from quadrel.plans import reports
from quadrel.sources.incremental import new_enrollments
from quadrel.sources.storage import latest_version
from quadrel.sources.tables import Tables, read_raw
from tests.helpers import assert_same_rows, spark_rows

REPORTS = [
    "graded_enrollments_per_year",
    "repeated_enrollments",
    "retakes_after_pass",
    "forecast_enrollment",
    "passing_enrollments",
    "enrollments_per_year",
    "grade_distribution",
    "enrollments_with_sections",
    "release_student_records",
    "graded_enrollments",
]


def _gathers_before_shuffle(df) -> bool:
    """Whether a task that reads enrollments by student gathers them before dealing them out."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [n for n, line in enumerate(lines) if "FileScan parquet" in line and "takes.parquet" in line and "[id#" in line]
    assert scans
    for n in scans:
        while n and "Exchange" not in lines[n]:
            if "Aggregate" in lines[n]:
                return True
            n -= 1
    return False


@pytest.mark.parametrize("name", REPORTS)
def test_enrollments_are_dealt_out_before_copies_are_removed(spark, sf0001, name):
    assert not _gathers_before_shuffle(getattr(jobs, name)(spark, sf0001))


#: Reports whose tasks must not grow with the table.
BOUNDED = [
    "retakes_after_pass",
    "forecast_enrollment",
    "passing_enrollments",
    "enrollments_per_year",
    "grade_distribution",
    "enrollments_with_sections",
    "release_student_records",
    "graded_enrollments",
    "issue_transcripts",
    "course_histories",
]


@pytest.mark.parametrize("name", BOUNDED)
def test_larger_tables_are_dealt_to_more_tasks(spark, sf0001, name, monkeypatch):
    monkeypatch.setattr(setops, "TASK_ROWS", 100)
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and min(map(int, dealt)) > 8


def test_hand_in_run_counts_sections_once(spark, sf0001, scratch):
    jobs.hand_in_run(spark, sf0001, f"{scratch}/run")
    stored = lambda name: spark.read.parquet(latest_version(spark, f"{scratch}/run/{name}"))
    takes, sections = Tables(spark, sf0001).takes, Tables(spark, sf0001).course_section
    assert stored("section_counts").count() == takes.select("course_id", "sec_id", "semester", "year").distinct().count()
    for name, expected in {
        "section_enrollment": reports.section_enrollment(takes),
        "enrollment_range": reports.enrollment_range(takes),
        "fullest_sections": reports.fullest_sections(takes),
        "enrollment_range_all": reports.enrollment_range_all(sections, takes),
    }.items():
        assert stored(name).columns == expected.columns
        assert_same_rows(spark_rows(stored(name)), spark_rows(expected))


def test_a_large_batch_is_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(setops, "TASK_ROWS", 100)
    takes = read_raw(spark, sf0001, "takes")
    plan = new_enrollments(takes.where("year < 2010"), takes)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("task_rows", [100, 1_000])
def test_joins_of_larger_tables_are_dealt_to_more_tasks(spark, sf0001, monkeypatch, task_rows):
    expected = spark_rows(jobs.enrollments_with_sections(spark, sf0001))
    monkeypatch.setattr(setops, "TASK_ROWS", task_rows)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.enrollments_with_sections(spark, sf0001)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(spark_rows(joined), expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan
    sides = [line for line in plan.splitlines() if "Exchange hashpartitioning(course_id" in line]
    tasks = -(-read_raw(spark, sf0001, "takes").count() // task_rows)
    dealt = [line for line in sides if f", {tasks})" in line]
    assert tasks > 8 and len(dealt) == 2, plan
