"""Building blocks that most reports share.

* **enrollments**: the distinct ``takes`` rows.  Delivered copies are exact,
  so a repeated row counts once.
* **attempted credits**: course credits summed per student over every
  enrollment, whatever the grade; a retake counts each time.
* **earned credits**: the same over enrollments whose grade is known and
  not failing.
* **section enrollment**: distinct enrollments counted per section key.

Enrollments are dealt to tasks by student before copies are removed, so no task holds
more than its share of them, and sums by student need no further shuffle.  Counts and
sums use partial (map-side) aggregation, so a section or course with a large share of all
enrollments is no slower than a small one.  Joins to the course catalog go through
:func:`quadrel.operators.joins.lookup_join`, which broadcasts the catalog
only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.columns import earns_credit
from quadrel.operators.joins import lookup_join
from quadrel.operators.setops import distinct_rows
from quadrel.schemas import ENROLLMENT_KEY, SECTION_KEY


def enrollments(takes: DataFrame) -> DataFrame:
    """Distinct enrollment rows, all six columns."""
    return distinct_rows(takes, "id")


def enrollment_keys(takes: DataFrame) -> DataFrame:
    """Distinct enrollment keys (student and section), without the grade."""
    return distinct_rows(takes.select(*ENROLLMENT_KEY), "id")


def teaching_assignments(teaches: DataFrame) -> DataFrame:
    """Distinct ``teaches`` rows."""
    return teaches.distinct()


def _with_credits(rows: DataFrame, course: DataFrame, takes: DataFrame) -> DataFrame:
    """Enrollment rows (derived from ``takes``) joined to their course's credits.

    Should the catalog be too large to broadcast, hot courses are found by
    counting course ids of the raw ``takes``, which only reads that column,
    rather than by computing the distinct ``rows`` twice.
    """
    return lookup_join(
        rows, course.select("course_id", "credits"), ["course_id"], key_source=takes
    )


def attempted_credits(takes: DataFrame, course: DataFrame, name: str = "credit_sum") -> DataFrame:
    """``(id, name)``: credits over all of a student's enrollments.

    One row per ``takes`` id with at least one enrollment in a catalog
    course; NULL credits add nothing, so the sum is NULL when all are NULL.
    """
    rows = _with_credits(enrollment_keys(takes), course, takes)
    return rows.groupBy("id").agg(F.sum("credits").alias(name))


def earned_credits(takes: DataFrame, course: DataFrame, name: str = "earned") -> DataFrame:
    """``(id, name)``: credits over a student's enrollments that earn credit."""
    passed = enrollment_keys(takes.where(earns_credit("grade")))
    rows = _with_credits(passed, course, takes)
    return rows.groupBy("id").agg(F.sum("credits").alias(name))


def credit_totals(takes: DataFrame, course: DataFrame) -> DataFrame:
    """``(id, attempted, earned)`` in one pass over the enrollments."""
    rows = _with_credits(enrollments(takes), course, takes)
    return rows.groupBy("id").agg(
        F.sum("credits").alias("attempted"),
        F.sum(F.when(earns_credit("grade"), F.col("credits"))).alias("earned"),
    )


def section_counts(takes: DataFrame, name: str = "student_count") -> DataFrame:
    """``(section key, name)``: distinct enrollments per section in ``takes``."""
    return (
        enrollment_keys(takes)
        .groupBy(*SECTION_KEY)
        .agg(F.count(F.lit(1)).alias(name))
    )


def sections_taught(teaches: DataFrame, name: str = "sec_cnt") -> DataFrame:
    """``(id, name)``: distinct teaching rows per named instructor."""
    return (
        teaching_assignments(teaches)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias(name))
    )
