"""Ways in besides the Python functions: SQL views and the command line."""

from quadrel.__main__ import main
from quadrel.cli import job_names
from quadrel.plans import reports
from quadrel.schemas import TABLE_NAMES
from quadrel.sources.tables import Tables, register_views
from tests.helpers import assert_same_rows, spark_rows


def test_views_answer_sql_like_the_reports(spark, sf0001):
    assert register_views(spark, sf0001) == list(TABLE_NAMES)
    t = Tables(spark, sf0001)
    by_sql = spark.sql("SELECT name FROM instructor WHERE dept_name = 'Biology'")
    assert_same_rows(spark_rows(by_sql), spark_rows(reports.instructors_in_department(t.instructor)))


def test_command_line_writes_a_job_result(spark, sf0001, scratch):
    assert "credit_audit" in job_names() and "hand_in_run" in job_names()
    out = f"{scratch}/credit_audit"
    assert main(["credit_audit", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["id", "tot_cred", "attempted", "earned",
                               "matches_attempted", "matches_earned"]
    assert written.count() == Tables(spark, sf0001).student.count()
