"""Physical plans: no Python UDF, no Cartesian product, filters reach the scan."""

import contextlib
import inspect
import io

import pytest

from quadrel import jobs
from quadrel.plans import reports as r

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def unpartitioned_windows(df) -> list[str]:
    """Window steps of the physical plan that have no partition key."""
    found = []

    def walk(node):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            found.append(node.toString())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().sparkPlan())
    return found


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_step(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    text = plan_text(df)
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"
    assert not unpartitioned_windows(df), f"{name} sorts everything in one window"


def test_unpartitioned_windows_are_found(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(ranked)


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(jobs.students_with_grade(spark, sf0001))
    assert "PushedFilters: [IsNotNull(grade), EqualTo(grade,A+)" in text
    text = plan_text(jobs.courses_by_credits(spark, sf0001))
    assert "EqualTo(dept_name,Comp. Sci.)" in text and "EqualTo(credits,3)" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.enrollments_per_year(spark, sf0001))
    assert "ReadSchema: struct<id:string,course_id:string,sec_id:string,semester:string,year:int>" in text
