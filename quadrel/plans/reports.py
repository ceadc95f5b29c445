"""Read-only reports over the university tables.

Every function takes the tables it reads as DataFrames, plus its parameters
(with the usual values as defaults), and returns a lazy DataFrame with the
documented columns.  Text compares exactly: case, blanks and accents count,
and ids are compared as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrel.functions.columns import (
    coalesce_default,
    earns_credit,
    linear,
    term_number,
    term_semester,
    term_year,
)
from quadrel.operators.aggregates import count_with_zeros, min_max, rows_at_max
from quadrel.operators.joins import (
    anti_join,
    keyed_join,
    lookup_join,
    match_flag,
    natural_join,
    not_in_anti_join,
    salted_join,
    scalar_lookup,
    semi_join,
)
from quadrel.operators.ordering import BLOCK_ROWS, max_before, sort_rows, top_n
from quadrel.operators.setops import divide, except_distinct
from quadrel.plans.enrollment import (
    attempted_credits,
    credit_totals,
    earned_credits,
    enrollment_keys,
    enrollments,
    section_counts,
    sections_taught,
    teaching_assignments,
)
from quadrel.schemas import ENROLLMENT_KEY, SECTION_KEY

# ---------------------------------------------------------------- catalog


def course_catalog(course: DataFrame) -> DataFrame:
    """The whole course catalog, every column as stored."""
    return course.select("course_id", "title", "dept_name", "credits")


def courses_above_credits(course: DataFrame, credits: int = 2) -> DataFrame:
    """Courses worth strictly more than ``credits``."""
    return course.where(F.col("credits") > F.lit(credits))


def courses_by_credits(
    course: DataFrame, dept: str = "Comp. Sci.", credits: int = 3
) -> DataFrame:
    """Titles of a department's courses worth ``credits``; repeats kept."""
    return course.where(
        (F.col("dept_name") == F.lit(dept)) & (F.col("credits") == F.lit(credits))
    ).select("title")


def listed_courses(
    course: DataFrame, courses: Sequence[str] = ("581", "545", "591")
) -> DataFrame:
    """Catalog rows whose course number is in ``courses``."""
    return course.where(F.col("course_id").isin(list(courses)))


def department_catalog_credits(course: DataFrame) -> DataFrame:
    """Total catalog credits offered per department (NULL is one group)."""
    return course.groupBy("dept_name").agg(
        F.sum("credits").cast("bigint").alias("total_credits")
    )


def highest_credit_courses(course: DataFrame) -> DataFrame:
    """All courses tied for the most credits."""
    return rows_at_max(course, "credits")


def course_weighted_credits(course: DataFrame, base: int = 100, rate: int = 25) -> DataFrame:
    """A linear charge per course: ``base + rate * credits``."""
    return course.select(
        "course_id", linear(base, rate, "credits").cast("int").alias("weighted")
    )


# ---------------------------------------------------------------- people


def instructors_in_department(instructor: DataFrame, dept: str = "Biology") -> DataFrame:
    """Names of one department's instructors, one row per instructor."""
    return instructor.where(F.col("dept_name") == F.lit(dept)).select("name")


def instructor_roster(instructor: DataFrame) -> DataFrame:
    """Instructor ids, renamed ``instructor_id``, with their names."""
    return instructor.select(F.col("id").alias("instructor_id"), "name")


def instructor_zero_credits(instructor: DataFrame) -> DataFrame:
    """Instructor ids with a constant zero credit total."""
    return instructor.select("id", F.lit(0).cast("int").alias("tot_cred"))


def salary_range(instructor: DataFrame) -> DataFrame:
    """Largest and smallest known salary."""
    return min_max(instructor, "salary", "max_salary", "min_salary")


def first_instructors(instructor: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` instructors by name (NULL names last), ties by id."""
    return top_n(instructor, n, "name", "id").select("id", "name", "salary")


def distinct_student_names(student: DataFrame) -> DataFrame:
    """Distinct student names; NULL is one value."""
    return student.select("name").distinct()


def student_credits_zero_filled(student: DataFrame) -> DataFrame:
    """Stored credit totals with unknown totals shown as 0."""
    return student.select("id", coalesce_default("tot_cred", 0).cast("int").alias("tot_cred"))


def students_by_credits(student: DataFrame) -> DataFrame:
    """All students by stored total ascending, NULLs last, ties by id."""
    return sort_rows(student, "tot_cred", "id")


def lowest_credit_students(student: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` students by stored total, NULLs last, ties by id."""
    return top_n(student, n, "tot_cred", "id")


def students_credit_not_in_set(
    student: DataFrame, ids: Sequence[str] = ("4", "6", "10")
) -> DataFrame:
    """Students whose total is ``NOT IN`` the totals of the students ``ids``."""
    listed = student.where(F.col("id").isin(list(ids))).select("tot_cred")
    return not_in_anti_join(student, listed, "tot_cred", "tot_cred").select(
        "id", "tot_cred"
    )


def students_who_instruct(student: DataFrame, instructor: DataFrame) -> DataFrame:
    """Students whose id is also an instructor id, each once."""
    return semi_join(student, instructor, ["id"], left_unique=True)


def instructor_student_credits(instructor: DataFrame, student: DataFrame) -> DataFrame:
    """Each instructor's stored total as a student, NULL if not a student."""
    return scalar_lookup(instructor.select("id"), student, ["id"], "tot_cred")


# ---------------------------------------------------------------- enrollments


def graded_enrollments(takes: DataFrame) -> DataFrame:
    """Distinct enrollments that have a grade."""
    return enrollments(takes.where(F.col("grade").isNotNull()))


def passing_enrollments(takes: DataFrame, excluded: Sequence[str] = ("F", "D")) -> DataFrame:
    """Distinct enrollments whose grade is known and not in ``excluded``."""
    return enrollments(
        takes.where(F.col("grade").isNotNull() & ~F.col("grade").isin(list(excluded)))
    )


def top_grades_in_year(takes: DataFrame, year: int = 2009, grade: str = "A+") -> DataFrame:
    """Distinct enrollments of ``year`` with exactly ``grade``."""
    return enrollments(
        takes.where((F.col("year") == F.lit(year)) & (F.col("grade") == F.lit(grade)))
    )


def graded_enrollments_per_year(takes: DataFrame) -> DataFrame:
    """Per year in ``takes``: the number of distinct graded enrollments."""
    return enrollments(takes).groupBy("year").agg(F.count("grade").alias("graded"))


def enrollments_per_year(takes: DataFrame) -> DataFrame:
    """Per year in ``takes``: the number of distinct enrollments."""
    return (
        enrollment_keys(takes).groupBy("year").agg(F.count(F.lit(1)).alias("enrollments"))
    )


def popular_courses(takes: DataFrame, threshold: int = 35) -> DataFrame:
    """Courses with more than ``threshold`` distinct enrollments over all terms."""
    counts = (
        enrollment_keys(takes)
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("enrollments"))
    )
    return counts.where(F.col("enrollments") > F.lit(threshold))


def repeated_enrollments(takes: DataFrame) -> DataFrame:
    """Enrollment keys delivered more than once, with their number of copies."""
    counts = takes.repartition("id").groupBy(*ENROLLMENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > F.lit(1))


def orphan_enrollments(
    takes: DataFrame, student: DataFrame, course_section: DataFrame
) -> DataFrame:
    """Distinct enrollments whose student or section is not in the master tables."""
    # Orphans are few: they are picked out first, and only they are deduplicated.
    rows = match_flag(takes, course_section, list(SECTION_KEY), "__has_section")
    rows = match_flag(rows, student, ["id"], "__has_student", left_unique=True)
    orphans = rows.where(~F.col("__has_student") | ~F.col("__has_section"))
    return orphans.distinct().select(
        *takes.columns,
        (~F.col("__has_student")).alias("missing_student"),
        (~F.col("__has_section")).alias("missing_section"),
    )


def students_without_enrollment(student: DataFrame, takes: DataFrame) -> DataFrame:
    """Students with no enrollment at all."""
    return anti_join(student, takes, ["id"], left_unique=True)


def enrollment_details_for_year(
    student: DataFrame, takes: DataFrame, course: DataFrame, year: int = 2009
) -> DataFrame:
    """A year's distinct enrollments with the student's name and course title."""
    of_year = takes.where(F.col("year") == F.lit(year))
    rows = enrollments(of_year)
    # A student has a few enrollments a year, so no id is hot.
    rows = keyed_join(rows, student.select("id", "name"), ["id"])
    rows = lookup_join(
        rows, course.select("course_id", "title"), ["course_id"], key_source=of_year
    )
    return rows.select(
        "id", "name", "course_id", "title", "sec_id", "semester", "year", "grade"
    )


def enrollments_with_sections(takes: DataFrame, course_section: DataFrame) -> DataFrame:
    """Distinct enrollments whose section exists, joined on the shared columns."""
    sections = course_section.select(*SECTION_KEY).distinct()
    joined = natural_join(enrollments(takes), sections, right_unique=True, key_source=takes)
    return joined.select(*SECTION_KEY, "id", "grade")


def student_courses(takes: DataFrame, course: DataFrame, id: str = "30397") -> DataFrame:
    """The distinct catalog courses one student took, by course number."""
    mine = takes.where(F.col("id") == F.lit(id)).select("course_id").distinct()
    rows = lookup_join(mine, course.select("course_id", "title"), ["course_id"])
    return sort_rows(rows.distinct(), "course_id", "title")


def student_course_credits(
    takes: DataFrame, course: DataFrame, id: str = "30397"
) -> DataFrame:
    """One student's credits per course summed over every attempt."""
    mine = enrollment_keys(takes.where(F.col("id") == F.lit(id)))
    rows = lookup_join(mine, course.select("course_id", "title", "credits"), ["course_id"])
    sums = rows.groupBy("course_id", "title").agg(F.sum("credits").alias("sum"))
    return sort_rows(sums, "course_id", "title")


def course_histories(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Per student and catalog course: attempts, passes and credits summed.

    Enrollments are counted per ``(id, course_id)`` before the catalog join,
    so the join sees one row per student and course.
    """
    per_course = enrollments(takes).groupBy("id", "course_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(earns_credit("grade"), F.lit(1))).alias("passed"),
    )
    rows = lookup_join(
        per_course, course.select("course_id", "title", "credits"), ["course_id"],
        key_source=takes,
    )
    return rows.select(
        "id",
        "course_id",
        "title",
        "attempts",
        "passed",
        (F.col("credits").cast("bigint") * F.col("attempts")).alias("credit_sum"),
    )


def students_with_grade(
    student: DataFrame,
    takes: DataFrame,
    course: DataFrame,
    dept: str = "Languages",
    grade: str = "A+",
) -> DataFrame:
    """Distinct names of students with ``grade`` in a course of ``dept``."""
    graded = takes.where(F.col("grade") == F.lit(grade)).select("id", "course_id")
    in_dept = course.where(F.col("dept_name") == F.lit(dept)).select("course_id")
    ids = semi_join(graded, in_dept, ["course_id"]).select("id").distinct()
    names = keyed_join(ids, student.select("id", "name"), ["id"])
    return sort_rows(names.select("name").distinct(), "name")


# ---------------------------------------------------------------- credits


def students_above_credits(takes: DataFrame, course: DataFrame, threshold: int = 85) -> DataFrame:
    """Students whose attempted credits exceed ``threshold``."""
    return attempted_credits(takes, course).where(F.col("credit_sum") > F.lit(threshold))


def top_attempted_credit_students(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Students tied for the most attempted credits."""
    return rows_at_max(attempted_credits(takes, course), "credit_sum")


def _stored_with(student: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    return keyed_join(student.select("id", "tot_cred"), totals, ["id"], how)


def credits_matching(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """Enrolled students whose stored total equals their attempted credits."""
    rows = _stored_with(student, attempted_credits(takes, course, "c_sum"), "inner")
    return rows.where(F.col("tot_cred") == F.col("c_sum"))


def credit_mismatches_attempted(
    student: DataFrame, takes: DataFrame, course: DataFrame
) -> DataFrame:
    """Enrolled students whose stored total differs from attempted credits."""
    rows = _stored_with(student, attempted_credits(takes, course, "c_sum"), "inner")
    return rows.where(F.col("tot_cred") != F.col("c_sum"))


def earned_credits_or_null(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """Every student with earned credits, NULL where nothing is earned."""
    return _stored_with(student, earned_credits(takes, course), "left")


def earned_credit_mismatches_inner(
    student: DataFrame, takes: DataFrame, course: DataFrame
) -> DataFrame:
    """Students with some earned credits whose stored total differs from them."""
    rows = _stored_with(student, earned_credits(takes, course), "inner")
    return rows.where(F.col("tot_cred") != F.col("earned"))


def credit_mismatches(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """Students whose stored total differs from earned credits (0 if none), by id."""
    return mismatches_against(student, earned_credits(takes, course, "sum"))


def mismatches_against(student: DataFrame, earned: DataFrame) -> DataFrame:
    """Students whose known stored total differs from ``earned.sum`` (NULL as 0), by id.

    ``earned`` holds one row per id with a ``sum`` column.
    """
    rows = _stored_with(student, earned, "left")
    rows = rows.select("id", "tot_cred", coalesce_default("sum", 0).cast("bigint").alias("sum"))
    return sort_rows(rows.where(F.col("tot_cred") != F.col("sum")), "id")


def credit_audit(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """Stored, attempted and earned credits side by side, with both flags."""
    rows = _stored_with(student, credit_totals(takes, course), "left")
    attempted = coalesce_default("attempted", 0).cast("bigint")
    earned = coalesce_default("earned", 0).cast("bigint")
    return rows.select(
        "id",
        "tot_cred",
        attempted.alias("attempted"),
        earned.alias("earned"),
        (F.col("tot_cred") == attempted).alias("matches_attempted"),
        (F.col("tot_cred") == earned).alias("matches_earned"),
    )


def students_in_every_department(
    student: DataFrame, takes: DataFrame, course: DataFrame
) -> DataFrame:
    """Students who took a course of every department that offers courses."""
    pairs = takes.select("id", "course_id").distinct()
    with_dept = lookup_join(
        pairs, course.select("course_id", "dept_name"), ["course_id"], key_source=takes
    )
    return divide(student, with_dept, "id", "dept_name", course.select("dept_name"))


# ---------------------------------------------------------------- sections


def section_enrollment(takes: DataFrame, year: int = 2009) -> DataFrame:
    """Enrollment of each non-empty section of ``year``, by course and section."""
    return year_enrollment(section_counts(takes.where(F.col("year") == F.lit(year))), year)


def year_enrollment(counts: DataFrame, year: int = 2009) -> DataFrame:
    """:func:`section_enrollment` from the ``counts`` of all sections."""
    return sort_rows(counts.where(F.col("year") == F.lit(year)), "course_id", "sec_id", "semester")


def enrollment_range(takes: DataFrame) -> DataFrame:
    """Largest and smallest enrollment over sections with at least one student."""
    return count_range(section_counts(takes))


def count_range(counts: DataFrame) -> DataFrame:
    """:func:`enrollment_range` from the ``counts`` of all sections."""
    return min_max(counts, "student_count", "max", "min")


def enrollment_range_per_year(takes: DataFrame) -> DataFrame:
    """Per year: largest and smallest non-empty section enrollment."""
    return section_counts(takes, "n").groupBy("year").agg(
        F.max("n").alias("max_enrollment"), F.min("n").alias("min_enrollment")
    )


def fullest_sections(takes: DataFrame) -> DataFrame:
    """All sections tied for the largest enrollment."""
    return highest_counts(section_counts(takes))


def highest_counts(counts: DataFrame) -> DataFrame:
    """:func:`fullest_sections` from the ``counts`` of all sections."""
    return rows_at_max(counts.withColumnRenamed("student_count", "enrollment_count"), "enrollment_count")


def section_size_histogram(takes: DataFrame) -> DataFrame:
    """How many sections have each enrollment size."""
    return (
        section_counts(takes, "enrollment")
        .groupBy("enrollment")
        .agg(F.count(F.lit(1)).alias("sections"))
    )


def section_enrollment_all(course_section: DataFrame, takes: DataFrame) -> DataFrame:
    """Every catalog section with its enrollment, empty sections as 0."""
    return with_counts(course_section, section_counts(takes))


def with_counts(course_section: DataFrame, counts: DataFrame) -> DataFrame:
    """:func:`section_enrollment_all` from the ``counts`` of all sections."""
    sections = course_section.select(*SECTION_KEY)
    joined = keyed_join(sections, counts, list(SECTION_KEY), "left")
    return joined.select(
        *SECTION_KEY, coalesce_default("student_count", 0).cast("bigint").alias("student_count")
    )


def year_sections_with_enrollment(
    course_section: DataFrame, takes: DataFrame, year: int = 2009
) -> DataFrame:
    """Every catalog section of ``year`` with its enrollment, empty ones as 0."""
    return section_enrollment_all(
        course_section.where(F.col("year") == F.lit(year)),
        takes.where(F.col("year") == F.lit(year)),
    )


def enrollment_range_all(course_section: DataFrame, takes: DataFrame) -> DataFrame:
    """Largest and smallest enrollment over all catalog sections, empty ones as 0."""
    return count_range_all(course_section, section_counts(takes))


def count_range_all(course_section: DataFrame, counts: DataFrame) -> DataFrame:
    """:func:`enrollment_range_all` from the ``counts`` of all sections."""
    return min_max(
        with_counts(course_section, counts), "student_count", "max_enrollment", "min_enrollment"
    )


def sections_never_enrolled(course_section: DataFrame, takes: DataFrame) -> DataFrame:
    """Section keys of the catalog that no enrollment carries (``EXCEPT``)."""
    return except_distinct(
        course_section.select(*SECTION_KEY), takes.select(*SECTION_KEY)
    )


def unstaffed_sections(course_section: DataFrame, teaches: DataFrame) -> DataFrame:
    """Catalog sections without any named instructor."""
    named = teaches.where(F.col("id").isNotNull())
    return anti_join(
        course_section.select(*SECTION_KEY), named, list(SECTION_KEY), left_unique=True
    )


# ---------------------------------------------------------------- teaching


def instructor_sections(teaches: DataFrame, id: str = "19368") -> DataFrame:
    """One instructor's distinct teaching rows: id and section key."""
    return teaching_assignments(teaches.where(F.col("id") == F.lit(id))).select(
        "id", *SECTION_KEY
    )


def instructor_sections_distinct(teaches: DataFrame, id: str = "19368") -> DataFrame:
    """The distinct sections one instructor taught, without the id."""
    return teaches.where(F.col("id") == F.lit(id)).select(*SECTION_KEY).distinct()


def teaching_with_titles(teaches: DataFrame, course: DataFrame) -> DataFrame:
    """Distinct teaching rows of catalog courses, with the course title."""
    rows = lookup_join(
        teaching_assignments(teaches), course.select("course_id", "title"), ["course_id"],
        key_source=teaches,
    )
    return rows.select("id", *SECTION_KEY, "title")


def sections_taught_per_instructor(instructor: DataFrame, teaches: DataFrame) -> DataFrame:
    """Sections taught per instructor, 0 for those who teach nothing."""
    return count_with_zeros(
        instructor.select("id"),
        teaching_assignments(teaches).where(F.col("id").isNotNull()),
        ["id"],
        "sec_cnt",
    )


def idle_instructors(
    instructor: DataFrame, teaches: DataFrame, dept: str = "Marketing"
) -> DataFrame:
    """A department's instructors who never taught (``NOT EXISTS``): id, name."""
    mine = instructor.where(F.col("dept_name") == F.lit(dept)).select("id", "name")
    return anti_join(mine, teaches, ["id"], left_unique=True)


def idle_instructor_ids(
    instructor: DataFrame, teaches: DataFrame, dept: str = "Marketing"
) -> DataFrame:
    """Ids of a department's instructors who never taught."""
    return idle_instructors(instructor, teaches, dept).select("id")


def idle_instructors_not_in(
    instructor: DataFrame, teaches: DataFrame, dept: str = "Marketing"
) -> DataFrame:
    """As :func:`idle_instructors` with ``NOT IN``: a NULL teaching id empties it."""
    mine = instructor.where(F.col("dept_name") == F.lit(dept)).select("id", "name")
    return not_in_anti_join(mine, teaches, "id", "id", left_unique=True)


def instructors_teaching_all(
    instructor: DataFrame,
    teaches: DataFrame,
    course: DataFrame,
    courses: Sequence[str] = ("581", "545", "591"),
) -> DataFrame:
    """Instructors who taught every listed course that exists in the catalog."""
    listed = course.where(F.col("course_id").isin(list(courses))).select("course_id")
    return divide(instructor, teaches, "id", "course_id", listed)


def preview_salaries(
    instructor: DataFrame, teaches: DataFrame, base: int = 29001, rate: int = 10000
) -> DataFrame:
    """Stored salary beside ``base + rate * sections taught``, by name then id."""
    counted = count_with_zeros(
        instructor.select("id", "name", "salary"),
        teaching_assignments(teaches).where(F.col("id").isNotNull()),
        ["id"],
        "sec_cnt",
    )
    rows = counted.select(
        "id",
        "name",
        "sec_cnt",
        "salary",
        linear(base, rate, "sec_cnt").cast("bigint").alias("new_salary"),
    )
    return sort_rows(rows, "name", "id")


# ---------------------------------------------------------------- trends and advising


def grade_distribution(takes: DataFrame) -> DataFrame:
    """Per course and grade, the number of distinct enrollments.

    Ungraded enrollments form their own group (grade NULL).  Courses missing
    from the catalog are counted too.  Partial aggregation keeps a course
    with a large share of all enrollments as cheap as any other.
    """
    return enrollments(takes).groupBy("course_id", "grade").agg(
        F.count(F.lit(1)).alias("enrollments")
    )


def department_enrollment_trend(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Per offering department and year: distinct enrollments and students.

    Only enrollments in catalog courses count; the department is the
    course's, not the student's.  The distinct student count is planned by
    Spark as two aggregations, the first keyed by department, year and
    student, so no department's students meet in one task.
    """
    rows = lookup_join(
        enrollment_keys(takes), course.select("course_id", "dept_name"), ["course_id"],
        key_source=takes,
    )
    return rows.groupBy("dept_name", "year").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("id").alias("students"),
    )


def instructor_enrollment_load(teaches: DataFrame, takes: DataFrame) -> DataFrame:
    """Per instructor and year: sections taught and enrollments in them.

    ``sections`` counts the distinct sections an instructor taught in the
    year; ``enrollments`` sums their distinct enrollments (0 for empty
    sections).  A co-taught section counts fully for each of its
    instructors.  Unnamed (NULL) instructors are skipped.  Enrollments are
    counted per section before the join, so the join sees one row per
    section and instructor, never one per enrollment.  The counts are
    derived, so they are not measured for a broadcast (that would compute
    them twice); the join is a shuffle join with hot sections of ``teaches``
    salted, and adaptive execution may still broadcast small counts.
    """
    taught = teaching_assignments(teaches.where(F.col("id").isNotNull()))
    sized = salted_join(
        taught, section_counts(takes), list(SECTION_KEY), "left", key_source=teaches
    )
    return sized.groupBy("id", "year").agg(
        F.count(F.lit(1)).alias("sections"),
        F.coalesce(F.sum("student_count"), F.lit(0)).cast("bigint").alias("enrollments"),
    )


def instructor_student_reach(teaches: DataFrame, takes: DataFrame) -> DataFrame:
    """Per instructor and year: the distinct students in the instructor's sections.

    A student in two of an instructor's sections of a year counts once; a
    co-taught section counts for each of its instructors; an instructor-year
    whose sections are all empty gets 0.  Unnamed (NULL) instructors are
    skipped.  Enrollments are joined to the teaching rows on the section
    key, with hot sections of the enrollments salted (counted on the raw
    ``takes``) and their few teaching rows copied to each salt.  The
    distinct count is planned as two aggregations, the first keyed by
    instructor, year and student, and is then joined to every
    instructor-year that taught, both sides unique on that pair.
    """
    taught = teaching_assignments(teaches.where(F.col("id").isNotNull())).select(
        F.col("id").alias("instructor_id"), *SECTION_KEY
    )
    enrolled = enrollment_keys(takes).withColumnRenamed("id", "student_id")
    reached = salted_join(enrolled, taught, list(SECTION_KEY), "inner", key_source=takes)
    counts = reached.groupBy("instructor_id", "year").agg(
        F.count_distinct("student_id").alias("students")
    )
    years = taught.select("instructor_id", "year").distinct()
    joined = keyed_join(years, counts, ["instructor_id", "year"], "left")
    return joined.select(
        F.col("instructor_id").alias("id"),
        "year",
        coalesce_default("students", 0).cast("bigint").alias("students"),
    )


def student_term_load(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Per student and term: distinct enrollments and their attempted credits.

    Every enrollment counts, whatever its grade.  Enrollments in courses
    missing from the catalog, or with unknown credits, count as enrollments
    but add no credits; ``attempted`` is 0 when nothing adds.  The catalog
    is joined through :func:`quadrel.operators.joins.lookup_join` (measured
    broadcast, else salted shuffle), and both counts are partial
    aggregations keyed by student and term.
    """
    rows = lookup_join(
        enrollment_keys(takes), course.select("course_id", "credits"), ["course_id"], "left",
        key_source=takes,
    )
    return rows.groupBy("id", "year", "semester").agg(
        F.count(F.lit(1)).alias("enrollments"),
        coalesce_default(F.sum("credits"), 0).cast("bigint").alias("attempted"),
    )


def retakes_after_pass(takes: DataFrame) -> DataFrame:
    """Enrollments in a course the student had already passed in an earlier term.

    A pass is an enrollment whose grade earns credit.  Terms are ordered by
    year, then semester within the year.  Each distinct enrollment in a term
    strictly after the student's first pass of that course is reported,
    with the year and semester of that first pass.  The first pass is a minimum
    over the student's enrollments in the course, which are a few sections.
    """
    rows = enrollments(takes).withColumn("__term", term_number())
    of_course = Window.partitionBy("id", "course_id")
    passed = F.when(earns_credit("grade"), F.col("__term"))
    joined = rows.withColumn("__first", F.min(passed).over(of_course))
    return joined.where(F.col("__term") > F.col("__first")).select(
        *ENROLLMENT_KEY,
        "grade",
        term_year("__first").alias("first_pass_year"),
        term_semester("__first").alias("first_pass_semester"),
    )


def late_enrollments(delivered: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Validation: enrollment rows delivered after a row of a later year.

    ``delivered`` is ``takes`` with ``file_path`` and ``position`` (see
    :func:`quadrel.sources.tables.read_delivered`).  A row is late when an
    earlier row of the same file has a later year; every delivered row is
    judged, copies included.  Returns the row, where it was delivered, and
    the latest year delivered before it in its file.  ``block_rows`` is
    passed on to :func:`quadrel.operators.ordering.max_before`.
    """
    marked = max_before(
        delivered, "file_path", "position", "year", "latest_year_before", block_rows
    )
    return marked.where(F.col("year") < F.col("latest_year_before")).select(
        *ENROLLMENT_KEY, "grade", "file_path", "position", "latest_year_before"
    )
