"""Table changes on the student and instructor tables.

Each function returns the whole table after the change, in the table's own
schema; saving it is up to the caller.  ``maintenance_run`` chains the changes
with their audits, storing every intermediate table so that each step reads
stored rows and a rerun after a stop resumes from the last finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.columns import linear
from quadrel.operators.joins import keyed_join
from quadrel.operators.changes import (
    delete_where,
    insert_missing,
    insert_select,
    standard_spelling,
    update_from,
    update_lookup,
    version_changes,
)
from quadrel.plans import reports
from quadrel.plans.enrollment import (
    attempted_credits,
    credit_totals,
    earned_credits,
    sections_taught,
)
from quadrel.schemas import INSTRUCTOR, STUDENT
from quadrel.sources.storage import stored_step


def _as_students(instructors: DataFrame) -> DataFrame:
    """Instructor rows staged as zero-credit students."""
    return instructors.select("id", "name", "dept_name", F.lit(0).cast("int").alias("tot_cred"))


def enroll_all_instructors(student: DataFrame, instructor: DataFrame) -> DataFrame:
    """Appends every instructor as a zero-credit student, with no key check."""
    return insert_select(student, _as_students(instructor))


def append_dept_instructors(
    student: DataFrame, instructor: DataFrame, dept: str = "History"
) -> DataFrame:
    """Appends one department's instructors as zero-credit students, no key check."""
    mine = instructor.where(F.col("dept_name") == F.lit(dept))
    return insert_select(student, _as_students(mine))


def enroll_instructors(student: DataFrame, instructor: DataFrame) -> DataFrame:
    """Adds each instructor whose id is no student id as a zero-credit student."""
    return insert_missing(student, _as_students(instructor), ["id"], rows_unique=True)


def insert_missing_dept_instructors(
    student: DataFrame, instructor: DataFrame, dept: str = "History"
) -> DataFrame:
    """Adds one department's instructors as students, skipping existing ids."""
    mine = instructor.where(F.col("dept_name") == F.lit(dept))
    return insert_missing(student, _as_students(mine), ["id"], rows_unique=True)


def remove_instructor_students(student: DataFrame, instructor: DataFrame) -> DataFrame:
    """Deletes zero-credit students whose id is also an instructor id."""
    return delete_where(student, instructor, ["id"], F.col("tot_cred") == F.lit(0))


def delete_failing_high_credit_students(
    student: DataFrame, takes: DataFrame, threshold: int = 100, grade: str = "F"
) -> DataFrame:
    """Deletes students above ``threshold`` credits with at least one ``grade``."""
    failed = takes.where(F.col("grade") == F.lit(grade)).select("id")
    return delete_where(student, failed, ["id"], F.col("tot_cred") > F.lit(threshold))


def set_attempted_credits(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """Sets every stored total to attempted credits, 0 when there are none."""
    totals = attempted_credits(takes, course, "c_sum")
    return update_lookup(student, totals, ["id"], "tot_cred", "c_sum", 0, source_unique=True,
                         target_unique=True)


def recompute_credits(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """Sets every stored total to earned credits, 0 when nothing is earned."""
    totals = earned_credits(takes, course)
    return update_lookup(student, totals, ["id"], "tot_cred", "earned", 0, source_unique=True,
                         target_unique=True)


def recompute_credits_nullable(
    student: DataFrame, takes: DataFrame, course: DataFrame
) -> DataFrame:
    """Sets every stored total to earned credits, NULL when nothing is earned."""
    totals = earned_credits(takes, course)
    return update_lookup(student, totals, ["id"], "tot_cred", "earned", None, source_unique=True,
                         target_unique=True)


def recompute_salaries(
    instructor: DataFrame, teaches: DataFrame, base: int = 29001, rate: int = 10000
) -> DataFrame:
    """Sets every salary to ``base + rate * sections taught``."""
    counts = sections_taught(teaches)
    new = linear(base, rate, F.coalesce(F.col("sec_cnt"), F.lit(0)))
    return update_lookup(
        instructor, counts.select("id", new.alias("new_salary")), ["id"], "salary",
        "new_salary", base, source_unique=True, target_unique=True,
    )


def raise_salary_per_section(
    instructor: DataFrame, teaches: DataFrame, amount: int = 100
) -> DataFrame:
    """Adds ``amount`` per section taught; instructors who teach keep the rest."""
    counts = sections_taught(teaches)
    return update_from(
        instructor, counts, ["id"], "salary",
        F.col("salary") + F.lit(amount) * F.col("sec_cnt"),
        source_unique=True, target_unique=True,
    )


def with_catalog_department(people: DataFrame, course: DataFrame) -> DataFrame:
    """Students or instructors with ``catalog_name``, NULL unless their department is misspelled."""
    return standard_spelling(people, "dept_name", course.select("dept_name"), "catalog_name")


def correct_department_names(marked: DataFrame) -> DataFrame:
    """The table under :func:`with_catalog_department` with misspelled departments corrected."""
    corrected = marked.withColumn("dept_name", F.coalesce("catalog_name", "dept_name"))
    return corrected.drop("catalog_name")


def maintenance_changes(
    student: DataFrame, new_student: DataFrame, instructor: DataFrame, new_instructor: DataFrame
) -> DataFrame:
    """Every student and instructor row that a maintenance run deleted or changed.

    Old values stand beside new ones, for approval before the new tables are published.
    """
    credits = version_changes(student, new_student, "id", "tot_cred")
    salaries = version_changes(instructor, new_instructor, "id", "salary")
    both = credits.withColumn("table_name", F.lit("student")).unionByName(
        salaries.withColumn("table_name", F.lit("instructor")), allowMissingColumns=True
    )
    return both.select(
        "table_name", "id", "change", "old_tot_cred", "new_tot_cred", "old_salary", "new_salary"
    )


# ---------------------------------------------------------------- the run


def maintenance_run(
    spark: SparkSession,
    run_dir: str,
    student: DataFrame,
    instructor: DataFrame,
    course: DataFrame,
    takes: DataFrame,
    teaches: DataFrame,
) -> dict[str, DataFrame]:
    """Runs the maintenance steps in order, each seeing the previous ones.

    The steps: enroll instructors as students, delete zero-credit students
    who are instructors, report totals that match attempted credits, set
    totals to earned credits, report remaining mismatches, recompute
    salaries, list the first instructors.

    Attempted and earned credits depend only on enrollments and the catalog,
    not on the student table being changed, so they are computed once, in one
    pass over the enrollments, and stored as the first step.  Every step's
    table or report is stored under ``run_dir/<step>``; a step already
    committed there is read instead of recomputed, and one that stopped half-way is
    written anew, so rerunning with the same
    ``run_dir`` after a stop resumes where it stopped and ends with the same
    tables.  Returns every step's stored result by name.
    """
    path = lambda step: f"{run_dir.rstrip('/')}/{step}"
    totals = stored_step(spark, path("credit_totals"), lambda: credit_totals(takes, course))
    attempted = totals.select("id", F.col("attempted").alias("c_sum"))
    earned = totals.select("id", "earned")
    out: dict[str, DataFrame] = {}
    s1 = stored_step(spark, path("enroll_instructors"),
                 lambda: enroll_instructors(student, instructor), STUDENT)
    out["enroll_instructors"] = s1
    s2 = stored_step(spark, path("remove_instructor_students"),
                 lambda: remove_instructor_students(s1, instructor), STUDENT)
    out["remove_instructor_students"] = s2
    out["credits_matching"] = stored_step(
        spark, path("credits_matching"),
        lambda: keyed_join(s2.select("id", "tot_cred"), attempted, ["id"])
        .where(F.col("tot_cred") == F.col("c_sum")),
    )
    s4 = stored_step(
        spark, path("recompute_credits"),
        lambda: update_lookup(s2, earned, ["id"], "tot_cred", "earned", 0,
                              source_unique=True, target_unique=True),
        STUDENT,
    )
    out["recompute_credits"] = s4
    out["credit_mismatches"] = stored_step(
        spark, path("credit_mismatches"),
        lambda: reports.mismatches_against(s4, earned.withColumnRenamed("earned", "sum")),
    )
    i6 = stored_step(spark, path("recompute_salaries"),
                 lambda: recompute_salaries(instructor, teaches), INSTRUCTOR)
    out["recompute_salaries"] = i6
    out["first_instructors"] = stored_step(spark, path("first_instructors"),
                                       lambda: reports.first_instructors(i6))
    return out
