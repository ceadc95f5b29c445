"""Runnable jobs: each takes a Spark session and an export folder.

An export folder holds the six registrar tables as ``<name>.parquet``.  Every
job reads what it needs from there with the declared schemas, runs one report
or table change with its default parameters, and returns a DataFrame.  Jobs
that change a table store the new table under the session's shared folder
(``spark.checkpoint.dir``) at a location no other run uses, and return it
read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quadrel.plans import maintenance as m
from quadrel.plans import planning, progress
from quadrel.plans import reports as r
from quadrel.plans.enrollment import section_counts
from quadrel.schemas import INSTRUCTOR, STUDENT, TABLE_NAMES
from quadrel.plans.timetable import exam_timetable as _timetable
from quadrel.sources import constraints, loading
from quadrel.sources.storage import (
    is_directory,
    new_location,
    save_and_reload,
    stored_step,
)
from quadrel.sources.tables import Tables, raw_path, read_delivered
from quadrel.streaming.enrollment_stream import section_enrollment_stream as _stream


def _t(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


# ---------------------------------------------------------------- catalog and people


def course_catalog(spark, sf_dir):
    return r.course_catalog(_t(spark, sf_dir).course)


def courses_above_credits(spark, sf_dir):
    return r.courses_above_credits(_t(spark, sf_dir).course)


def courses_by_credits(spark, sf_dir):
    return r.courses_by_credits(_t(spark, sf_dir).course)


def listed_courses(spark, sf_dir):
    return r.listed_courses(_t(spark, sf_dir).course)


def department_catalog_credits(spark, sf_dir):
    return r.department_catalog_credits(_t(spark, sf_dir).course)


def highest_credit_courses(spark, sf_dir):
    return r.highest_credit_courses(_t(spark, sf_dir).course)


def course_weighted_credits(spark, sf_dir):
    return r.course_weighted_credits(_t(spark, sf_dir).course)


def instructors_in_department(spark, sf_dir):
    return r.instructors_in_department(_t(spark, sf_dir).instructor)


def instructor_roster(spark, sf_dir):
    return r.instructor_roster(_t(spark, sf_dir).instructor)


def instructor_zero_credits(spark, sf_dir):
    return r.instructor_zero_credits(_t(spark, sf_dir).instructor)


def salary_range(spark, sf_dir):
    return r.salary_range(_t(spark, sf_dir).instructor)


def first_instructors(spark, sf_dir):
    return r.first_instructors(_t(spark, sf_dir).instructor)


def distinct_student_names(spark, sf_dir):
    return r.distinct_student_names(_t(spark, sf_dir).student)


def student_credits_zero_filled(spark, sf_dir):
    return r.student_credits_zero_filled(_t(spark, sf_dir).student)


def students_by_credits(spark, sf_dir):
    return r.students_by_credits(_t(spark, sf_dir).student)


def lowest_credit_students(spark, sf_dir):
    return r.lowest_credit_students(_t(spark, sf_dir).student)


def students_credit_not_in_set(spark, sf_dir):
    return r.students_credit_not_in_set(_t(spark, sf_dir).student)


def students_who_instruct(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.students_who_instruct(t.student, t.instructor)


def instructor_student_credits(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.instructor_student_credits(t.instructor, t.student)


# ---------------------------------------------------------------- enrollments


def graded_enrollments(spark, sf_dir):
    return r.graded_enrollments(_t(spark, sf_dir).takes)


def passing_enrollments(spark, sf_dir):
    return r.passing_enrollments(_t(spark, sf_dir).takes)


def top_grades_in_year(spark, sf_dir):
    return r.top_grades_in_year(_t(spark, sf_dir).takes)


def graded_enrollments_per_year(spark, sf_dir):
    return r.graded_enrollments_per_year(_t(spark, sf_dir).takes)


def enrollments_per_year(spark, sf_dir):
    return r.enrollments_per_year(_t(spark, sf_dir).takes)


def popular_courses(spark, sf_dir):
    return r.popular_courses(_t(spark, sf_dir).takes)


def repeated_enrollments(spark, sf_dir):
    return r.repeated_enrollments(_t(spark, sf_dir).takes)


def orphan_enrollments(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.orphan_enrollments(t.takes, t.student, t.course_section)


def students_without_enrollment(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.students_without_enrollment(t.student, t.takes)


def enrollment_details_for_year(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.enrollment_details_for_year(t.student, t.takes, t.course)


def enrollments_with_sections(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.enrollments_with_sections(t.takes, t.course_section)


def student_courses(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.student_courses(t.takes, t.course)


def student_course_credits(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.student_course_credits(t.takes, t.course)


def course_histories(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.course_histories(t.takes, t.course)


def students_with_grade(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.students_with_grade(t.student, t.takes, t.course)


# ---------------------------------------------------------------- credits


def students_above_credits(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.students_above_credits(t.takes, t.course)


def top_attempted_credit_students(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.top_attempted_credit_students(t.takes, t.course)


def credits_matching(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.credits_matching(t.student, t.takes, t.course)


def credit_mismatches(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.credit_mismatches(t.student, t.takes, t.course)


def credit_mismatches_attempted(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.credit_mismatches_attempted(t.student, t.takes, t.course)


def earned_credits_or_null(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.earned_credits_or_null(t.student, t.takes, t.course)


def earned_credit_mismatches_inner(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.earned_credit_mismatches_inner(t.student, t.takes, t.course)


def credit_audit(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.credit_audit(t.student, t.takes, t.course)


def students_in_every_department(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.students_in_every_department(t.student, t.takes, t.course)


# ---------------------------------------------------------------- sections and teaching


def section_enrollment(spark, sf_dir):
    return r.section_enrollment(_t(spark, sf_dir).takes)


def enrollment_range(spark, sf_dir):
    return r.enrollment_range(_t(spark, sf_dir).takes)


def enrollment_range_per_year(spark, sf_dir):
    return r.enrollment_range_per_year(_t(spark, sf_dir).takes)


def fullest_sections(spark, sf_dir):
    return r.fullest_sections(_t(spark, sf_dir).takes)


def section_size_histogram(spark, sf_dir):
    return r.section_size_histogram(_t(spark, sf_dir).takes)


def section_enrollment_all(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.section_enrollment_all(t.course_section, t.takes)


def year_sections_with_enrollment(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.year_sections_with_enrollment(t.course_section, t.takes)


def enrollment_range_all(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.enrollment_range_all(t.course_section, t.takes)


def sections_never_enrolled(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.sections_never_enrolled(t.course_section, t.takes)


def unstaffed_sections(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.unstaffed_sections(t.course_section, t.teaches)


def instructor_sections(spark, sf_dir):
    return r.instructor_sections(_t(spark, sf_dir).teaches)


def instructor_sections_distinct(spark, sf_dir):
    return r.instructor_sections_distinct(_t(spark, sf_dir).teaches)


def teaching_with_titles(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.teaching_with_titles(t.teaches, t.course)


def sections_taught_per_instructor(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.sections_taught_per_instructor(t.instructor, t.teaches)


def idle_instructor_ids(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.idle_instructor_ids(t.instructor, t.teaches)


def idle_instructors(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.idle_instructors(t.instructor, t.teaches)


def idle_instructors_not_in(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.idle_instructors_not_in(t.instructor, t.teaches)


def instructors_teaching_all(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.instructors_teaching_all(t.instructor, t.teaches, t.course)


def preview_salaries(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.preview_salaries(t.instructor, t.teaches)


def grade_distribution(spark, sf_dir):
    return r.grade_distribution(_t(spark, sf_dir).takes)


def department_enrollment_trend(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.department_enrollment_trend(t.takes, t.course)


def instructor_enrollment_load(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.instructor_enrollment_load(t.teaches, t.takes)


def instructor_student_reach(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.instructor_student_reach(t.teaches, t.takes)


def student_term_load(spark, sf_dir):
    t = _t(spark, sf_dir)
    return r.student_term_load(t.takes, t.course)


def retakes_after_pass(spark, sf_dir):
    return r.retakes_after_pass(_t(spark, sf_dir).takes)


def late_enrollments(spark, sf_dir):
    return r.late_enrollments(read_delivered(spark, sf_dir, "takes"))


def academic_progress(spark, sf_dir):
    t = _t(spark, sf_dir)
    return progress.academic_progress(t.takes, t.course)


def class_ranks(spark, sf_dir):
    t = _t(spark, sf_dir)
    return progress.class_ranks(t.takes, t.course)


def issue_transcripts(spark, sf_dir):
    t = _t(spark, sf_dir)
    return progress.issue_transcripts(t.student, t.takes, t.course)


def forecast_enrollment(spark, sf_dir):
    t = _t(spark, sf_dir)
    return planning.forecast_enrollment(t.course, t.takes)


def release_student_records(spark, sf_dir):
    t = _t(spark, sf_dir)
    return planning.release_student_records(t.student, t.takes)


def cohort_retention(spark, sf_dir):
    return progress.cohort_retention(_t(spark, sf_dir).takes)


def exam_timetable(spark, sf_dir, run_dir: str | None = None):
    """Exam slots for all sections; pass the ``run_dir`` of a stopped run to resume it."""
    run_dir = run_dir or new_location(spark, "exam_timetable")
    return _timetable(spark, _t(spark, sf_dir).takes, run_dir)


# ---------------------------------------------------------------- table changes


def _save_student(spark, df, job):
    return save_and_reload(spark, df, job, STUDENT)


def _save_instructor(spark, df, job):
    return save_and_reload(spark, df, job, INSTRUCTOR)


def enroll_all_instructors(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.enroll_all_instructors(t.student, t.instructor),
                         "enroll_all_instructors")


def append_dept_instructors(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.append_dept_instructors(t.student, t.instructor),
                         "append_dept_instructors")


def enroll_instructors(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.enroll_instructors(t.student, t.instructor),
                         "enroll_instructors")


def insert_missing_dept_instructors(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.insert_missing_dept_instructors(t.student, t.instructor),
                         "insert_missing_dept_instructors")


def remove_instructor_students(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.remove_instructor_students(t.student, t.instructor),
                         "remove_instructor_students")


def delete_failing_high_credit_students(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.delete_failing_high_credit_students(t.student, t.takes),
                         "delete_failing_high_credit_students")


def set_attempted_credits(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.set_attempted_credits(t.student, t.takes, t.course),
                         "set_attempted_credits")


def recompute_credits(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.recompute_credits(t.student, t.takes, t.course),
                         "recompute_credits")


def recompute_credits_nullable(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_student(spark, m.recompute_credits_nullable(t.student, t.takes, t.course),
                         "recompute_credits_nullable")


def recompute_salaries(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_instructor(spark, m.recompute_salaries(t.instructor, t.teaches),
                            "recompute_salaries")


def raise_salary_per_section(spark, sf_dir):
    t = _t(spark, sf_dir)
    return _save_instructor(spark, m.raise_salary_per_section(t.instructor, t.teaches),
                            "raise_salary_per_section")


def maintenance_run(spark, sf_dir, run_dir: str | None = None):
    """The maintenance steps on the export's seed; returns the final students.

    Pass the ``run_dir`` of a stopped run to resume it.
    """
    t = _t(spark, sf_dir)
    run_dir = run_dir or new_location(spark, "maintenance_run")
    out = m.maintenance_run(
        spark, run_dir, t.student, t.instructor, t.course, t.takes, t.teaches
    )
    return out["recompute_credits"]


def maintenance_changes(spark, sf_dir, run_dir: str | None = None):
    """What :func:`maintenance_run` would delete and change, old values beside new.

    The run works in a folder of its own, so the published tables stay as they are.
    """
    t = _t(spark, sf_dir)
    run_dir = run_dir or new_location(spark, "maintenance_changes")
    new = m.maintenance_run(spark, run_dir, t.student, t.instructor, t.course, t.takes, t.teaches)
    return m.maintenance_changes(
        t.student, new["recompute_credits"], t.instructor, new["recompute_salaries"]
    )


def correct_department_names(spark, sf_dir):
    """Writes both tables of people with their departments spelled as in the catalog.

    Returns the corrected rows with the old and the new name.
    """
    t = _t(spark, sf_dir)
    corrections = []
    for name, save in (("student", _save_student), ("instructor", _save_instructor)):
        marked = m.with_catalog_department(t.table(name), t.course)
        save(spark, m.correct_department_names(marked), f"correct_department_names/{name}")
        corrections.append(
            marked.where(F.col("catalog_name").isNotNull()).select(
                F.lit(name).alias("table_name"),
                "id",
                F.col("dept_name").alias("old_dept_name"),
                F.col("catalog_name").alias("dept_name"),
            )
        )
    return corrections[0].unionByName(corrections[1])


# ---------------------------------------------------------------- loading


def load_with_constraints(spark, sf_dir):
    """Loads the export's rows with sound references; returns a count of rows per table."""
    t = _t(spark, sf_dir)
    tables = {name: t.table(name) for name in TABLE_NAMES}
    return constraints.load_with_constraints(spark, tables, new_location(spark, "load_with_constraints"))


def load_dataset(spark, sf_dir):
    """Loads the export into typed tables at a new location; one row per table."""
    return loading.load_dataset(spark, sf_dir, new_location(spark, "load_dataset"))


# ---------------------------------------------------------------- streaming

#: Enrollment files that one micro-batch takes in at most.
FILES_PER_BATCH = 1_000


def section_enrollment_stream(spark, sf_dir):
    """Streams the export's ``takes`` table and returns the running section counts.

    A table stored as a folder of files is streamed file by file from that
    folder; a table stored as one file is picked out of the export folder.
    """
    run = new_location(spark, "section_enrollment_stream")
    takes = raw_path(sf_dir, "takes")
    if is_directory(spark, takes):
        source, glob = takes, None
    else:
        source, glob = sf_dir, takes.rsplit("/", 1)[-1]
    return _stream(
        spark, source, f"{run}/counts", f"{run}/checkpoint", file_glob=glob,
        max_files_per_trigger=FILES_PER_BATCH,
    )


# ---------------------------------------------------------------- the full run

HAND_IN_SCHEMA = StructType(
    [
        StructField("step", IntegerType(), False),
        StructField("task", StringType(), False),
        StructField("query", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


def hand_in_run(spark, sf_dir, run_dir: str | None = None):
    """Runs all 21 tasks in order: 17 reports, then changes interleaved with audits.

    Every statement's rows are stored under ``run_dir``; the result lists each
    statement with the number of rows it returned (for a change, the size of
    the changed table).  The changes start from the export's seed and each
    sees the previous ones.
    """
    t = _t(spark, sf_dir)
    run_dir = run_dir or new_location(spark, "hand_in_run")
    # Six tasks ask for section sizes, so the sections are counted once.
    counted = stored_step(spark, f"{run_dir}/section_counts", lambda: section_counts(t.takes))
    reads = [
        ("1", "instructors_in_department", lambda: r.instructors_in_department(t.instructor)),
        ("2", "courses_by_credits", lambda: r.courses_by_credits(t.course)),
        ("3", "student_courses", lambda: r.student_courses(t.takes, t.course)),
        ("4", "student_course_credits", lambda: r.student_course_credits(t.takes, t.course)),
        ("5", "students_above_credits", lambda: r.students_above_credits(t.takes, t.course)),
        ("6", "students_with_grade", lambda: r.students_with_grade(t.student, t.takes, t.course)),
        ("7", "idle_instructor_ids", lambda: r.idle_instructor_ids(t.instructor, t.teaches)),
        ("8", "idle_instructors", lambda: r.idle_instructors(t.instructor, t.teaches)),
        ("9", "section_enrollment", lambda: r.year_enrollment(counted)),
        ("10A", "enrollment_range", lambda: r.count_range(counted)),
        ("10B", "enrollment_range", lambda: r.count_range(counted)),
        ("11A", "fullest_sections", lambda: r.highest_counts(counted)),
        ("11B", "fullest_sections", lambda: r.highest_counts(counted)),
        ("12", "enrollment_range_all", lambda: r.count_range_all(t.course_section, counted)),
        ("13", "instructor_sections", lambda: r.instructor_sections(t.teaches)),
        ("14", "instructors_teaching_all",
         lambda: r.instructors_teaching_all(t.instructor, t.teaches, t.course)),
    ]
    counts = []
    for step, (task, query, build) in enumerate(reads, start=1):
        # Tasks that ask the same question read one stored answer.
        counts.append((step, task, query, stored_step(spark, f"{run_dir}/{query}", build)))
    changed = m.maintenance_run(
        spark, f"{run_dir}/changes", t.student, t.instructor, t.course, t.takes, t.teaches
    )
    tasks = ["15", "16", "17", "18", "19", "20", "21"]
    for offset, (task, query) in enumerate(zip(tasks, changed)):
        counts.append((len(reads) + 1 + offset, task, query, changed[query]))
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).cast("int").alias("step"),
            F.lit(task).alias("task"),
            F.lit(query).alias("query"),
            "row_count",
        )
        for step, task, query, df in counts
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
