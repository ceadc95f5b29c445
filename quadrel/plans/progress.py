"""Reports that follow students over time: progress, ranks, transcripts and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrel.functions.columns import earns_credit
from quadrel.operators.joins import lookup_join
from quadrel.plans.enrollment import enrollments
from quadrel.schemas import SEMESTER_ORDER

#: Tenths of grade points; whole numbers add up exactly.
GRADE_TENTHS = {
    "A+": 40, "A": 40, "A-": 37, "B+": 33, "B": 30, "B-": 27, "C+": 23, "C": 20, "C-": 17, "D": 10, "F": 0,
}


def semester_position(semester: Column | str = "semester") -> Column:
    """Sorts a year's terms by the calendar; unknown ones share the place after the last."""
    order = F.array(*map(F.lit, SEMESTER_ORDER))
    place = F.array_position(order, F.col(semester) if isinstance(semester, str) else semester)
    return F.when(place > 0, place).otherwise(len(SEMESTER_ORDER) + 1)


def _average(points: Column, credits: Column) -> Column:
    """Grade points by credit; null where there are no credits to weigh them with."""
    return F.when(credits != 0, points / (10 * credits)).cast("double")


def _graded(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Enrollments with their credits, grade points in ``tenths`` and the points' ``weight``."""
    tenths = F.create_map(*(F.lit(x) for pair in GRADE_TENTHS.items() for x in pair))[F.col("grade")]
    credits = course.select("course_id", "credits")
    rows = lookup_join(enrollments(takes), credits, ["course_id"], "left", key_source=takes)
    return rows.withColumns({"tenths": tenths, "weight": F.when(tenths.isNotNull(), F.col("credits"))})


def academic_progress(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Credits earned and grade point averages of every student, term by term.

    ``total_earned`` and ``gpa`` cover all terms up to and including the row's own. An
    average weighs each enrollment's points by the course's credits, so ``gpa`` comes
    from running sums and isn't an average of the terms' averages. Enrollments without a
    grade that carries points, or without known credits, don't count in it. A retaken
    course counts each time, and a repeated row once.

    Enrollments are added up by student and term first. The running sums then go over one
    row a term, so no task depends on how many enrollments a student has.
    """
    terms = _graded(takes, course).groupBy("id", "year", "semester").agg(
        F.coalesce(F.sum(F.when(earns_credit("grade"), F.col("credits"))), F.lit(0)).alias("earned"),
        F.coalesce(F.sum(F.col("tenths") * F.col("weight")), F.lit(0)).alias("points"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"),
    )
    so_far = (
        Window.partitionBy("id")
        .orderBy("year", semester_position(), "semester")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return terms.select(
        "id",
        "year",
        "semester",
        "earned",
        F.sum("earned").over(so_far).alias("total_earned"),
        _average(F.col("points"), F.col("weight")).alias("term_gpa"),
        _average(F.sum("points").over(so_far), F.sum("weight").over(so_far)).alias("gpa"),
    )


def class_ranks(takes: DataFrame, course: DataFrame) -> DataFrame:
    """Every enrolled student's grade point average and its rank in the entry year.

    ``gpa`` is the last one of :func:`academic_progress`. Equal averages share a rank. They
    are quotients of whole numbers, which give the same double exactly where they are equal
    (below 30 million credits a student). Students without an average have no rank.

    An entry year may hold a large share of all students, so it is never sorted as a whole.
    Averages are counted by thousandths first. An average's rank is the number of students
    in higher thousandths and of those ahead of it in its own.
    """
    students = (
        _graded(takes, course)
        .groupBy("id")
        .agg(
            F.min("year").alias("class_year"),
            _average(F.sum(F.col("tenths") * F.col("weight")), F.sum("weight")).alias("gpa"),
        )
        # Null matches nothing in a join; no average is as low as -1.
        .withColumn("place", F.coalesce("gpa", F.lit(-1.0)))
    )
    averages = students.groupBy("class_year", "place").agg(F.count("gpa").alias("n"))
    averages = averages.withColumn("band", F.floor(F.col("place") * 1000))
    year, before = Window.partitionBy("class_year"), (Window.unboundedPreceding, -1)
    bands = averages.groupBy("class_year", "band").agg(F.sum("n").alias("n")).select(
        "class_year",
        "band",
        F.sum("n").over(year.orderBy(F.desc("band")).rowsBetween(*before)).alias("above"),
        F.sum("n").over(year).alias("ranked"),
    )
    ahead = Window.partitionBy("class_year", "band").orderBy(F.desc("place")).rowsBetween(*before)
    ranks = averages.withColumn("ahead", F.sum("n").over(ahead)).join(bands, ["class_year", "band"]).select(
        "class_year",
        "place",
        (F.coalesce("above", F.lit(0)) + F.coalesce("ahead", F.lit(0)) + 1).alias("rank"),
        "ranked",
    )
    return students.join(ranks, ["class_year", "place"]).select(
        "id", "class_year", "gpa", F.when(F.col("gpa").isNotNull(), F.col("rank")).alias("class_rank"), "ranked"
    )


TERMS = (
    "array<struct<year: int, semester: string, earned: bigint, courses: array<struct<"
    "course_id: string, sec_id: string, title: string, credits: int, grade: string>>>>"
)


def issue_transcripts(student: DataFrame, takes: DataFrame, course: DataFrame) -> DataFrame:
    """One document per student: the courses of each term in order, with credits earned.

    Students without enrollments get an empty list of terms and a total of 0. Courses
    missing from the catalog are listed without title and credits. Retaken courses are
    listed and count each time, and a repeated row once.
    """
    catalog = course.select("course_id", "title", "credits")
    rows = lookup_join(enrollments(takes), catalog, ["course_id"], "left", key_source=takes)
    entry = F.struct("course_id", "sec_id", "title", "credits", "grade")
    terms = rows.groupBy("id", "year", "semester").agg(
        F.coalesce(F.sum(F.when(earns_credit("grade"), F.col("credits"))), F.lit(0)).alias("earned"),
        F.sort_array(F.collect_list(entry)).alias("courses"),
    )
    place = semester_position().alias("place")
    students = terms.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("year", place, "semester", "earned", "courses"))).alias("terms"),
        F.sum("earned").alias("total_earned"),
    )
    listed = F.transform("terms", lambda t: F.struct(t.year, t.semester, t.earned, t.courses))
    return student.join(students, "id", "left").select(
        "id",
        "name",
        "dept_name",
        F.coalesce(listed.cast(TERMS), F.array().cast(TERMS)).alias("terms"),
        F.coalesce("total_earned", F.lit(0)).alias("total_earned"),
    )


def cohort_retention(takes: DataFrame) -> DataFrame:
    """How many students of each entry year are enrolled in that and every later year.

    A student's cohort is the year of the first enrollment. Each cohort has a row for
    every year that occurs from then on, also where nobody of it was enrolled; a student
    who pauses counts again on return.

    A student is reduced to the set of years, so cohorts need no join. The grid comes from
    the list of all years, which is as short as the university is old.
    """
    known = takes.where(F.col("year").isNotNull() & F.col("id").isNotNull())
    students = known.groupBy("id").agg(F.collect_set("year").alias("years"))
    active = (
        students.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
        .groupBy("cohort_year", "year")
        .agg(F.count("*").alias("enrolled"))
    )
    cohorts = active.groupBy("cohort_year").agg(
        F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("enrolled"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("year", "enrolled"))).alias("enrolled"),
    )
    every_year = known.agg(F.collect_set("year")).scalar()
    grid = cohorts.withColumn("year", F.explode(every_year)).where("year >= cohort_year")
    enrolled = F.coalesce(F.col("enrolled")[F.col("year")], F.lit(0))
    return grid.select(
        "cohort_year",
        "year",
        "cohort_size",
        enrolled.alias("enrolled"),
        (enrolled / F.col("cohort_size")).alias("retention"),
    )
