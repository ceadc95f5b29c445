"""Reports that look beyond single students: enrollment forecasts and records for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrel.plans.enrollment import enrollments

#: What a released record tells, from the value kept longest to the one hidden first.
RELEASED = ["dept_name", "entry_year", "last_year", "failed"]
#: Copies of a released record that one row stands for until they are spread over tasks.
COPIES = 100_000


def forecast_enrollment(course: DataFrame, takes: DataFrame, year: int = 2010) -> DataFrame:
    """Each catalog course's expected enrollment in ``year``, from the years before it.

    A forecast lies between the course's enrollment in the year before and its mean over
    all earlier years. How far it leans to the year before is the same for all courses: it
    is what would have forecast the earlier years best, by least squares. A course that was
    never taken is expected to stay empty.

    ``actual`` is there to judge the forecast by; it is null while nobody has enrolled for
    the year. Enrollments are counted by course and year first, so a large course is no
    slower than others.
    """
    known = enrollments(takes.where(F.col("year") <= year))
    counts = known.groupBy("course_id", "year").agg(F.count("*").alias("n"))
    courses = counts.groupBy("course_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("by_year")
    )
    every_year = F.sequence(counts.agg(F.min("year")).scalar(), F.lit(year))
    grid = courses.withColumn("year", F.explode(every_year)).select(
        "course_id", "year", F.coalesce(F.col("by_year")[F.col("year")], F.lit(0)).alias("n")
    )
    in_order = Window.partitionBy("course_id").orderBy("year")
    history = grid.withColumns(
        {
            "previous": F.lag("n").over(in_order),
            "usual": F.avg("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    change = F.col("previous") - F.col("usual")
    fit = F.try_divide(F.sum(change * (F.col("n") - F.col("usual"))), F.sum(change * change))
    # Rounded, since sums of fractions depend on the order of rows in their last digits.
    lean = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(fit, F.lit(0.0)))), 6)
    lean = history.where(F.col("year") < year).agg(lean).scalar()
    found = history.where(F.col("year") == year).select(
        "course_id", "previous", (F.col("usual") + lean * change).alias("forecast"), F.col("n").alias("actual")
    )
    begun = counts.agg(F.max("year")).scalar() == year
    return course.select("course_id").join(found, "course_id", "left").select(
        "course_id",
        F.coalesce("previous", F.lit(0)).alias("previous"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        F.when(begun, F.coalesce("actual", F.lit(0))).alias("actual"),
    )


def release_student_records(student: DataFrame, takes: DataFrame, k: int = 10) -> DataFrame:
    """Records of enrolled students for research, each alike to at least ``k - 1`` others.

    A record tells department, first and last year, and the number of failed enrollments.
    Where fewer than ``k`` students share all four, the failures are hidden; those who
    still are too few lose the last year too, then the first year. Who isn't among ``k``
    even by department is left out.

    Students are counted by their values at once, and only the counts are grouped anew.
    """
    careers = enrollments(takes).groupBy("id").agg(
        F.min("year").alias("entry_year"),
        F.max("year").alias("last_year"),
        F.count(F.when(F.col("grade") == "F", 1)).alias("failed"),
    )
    groups = student.join(careers, "id").groupBy(*RELEASED).agg(F.count("*").alias("students"))
    groups = groups.withColumn("alike", F.col("students"))
    for kept in range(len(RELEASED) - 1, 0, -1):
        few = F.col("alike") < k
        together = Window.partitionBy(few, *RELEASED[:kept])
        hidden = RELEASED[kept]
        groups = groups.withColumns(
            {
                "alike": F.when(few, F.sum("students").over(together)).otherwise(F.col("alike")),
                hidden: F.when(~few, F.col(hidden)),
            }
        )
    shares = groups.where(F.col("alike") >= k).select(
        *RELEASED, "students", F.explode(F.sequence(F.lit(0), F.col("students") - 1, F.lit(COPIES))).alias("first")
    )
    copies = F.least(F.lit(COPIES), F.col("students") - F.col("first")).cast("int")
    return shares.repartition(*RELEASED, "first").select(
        *RELEASED, F.explode(F.array_repeat(F.lit(0), copies))
    ).select(*RELEASED)
