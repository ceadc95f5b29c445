"""Declared schemas of the six university tables and their keys.

Ids and course numbers are text made of digits and are compared as text.
Tables are always read with these schemas; types are never inferred.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STUDENT = _schema(
    ("id", StringType()),
    ("name", StringType()),
    ("dept_name", StringType()),
    ("tot_cred", IntegerType()),
)

INSTRUCTOR = _schema(
    ("id", StringType()),
    ("name", StringType()),
    ("dept_name", StringType()),
    ("salary", DecimalType(18, 2)),
)

COURSE = _schema(
    ("course_id", StringType()),
    ("title", StringType()),
    ("dept_name", StringType()),
    ("credits", IntegerType()),
)

COURSE_SECTION = _schema(
    ("course_id", StringType()),
    ("sec_id", StringType()),
    ("semester", StringType()),
    ("year", IntegerType()),
)

TAKES = _schema(
    ("id", StringType()),
    ("course_id", StringType()),
    ("sec_id", StringType()),
    ("semester", StringType()),
    ("year", IntegerType()),
    ("grade", StringType()),
)

TEACHES = _schema(
    ("id", StringType()),
    ("course_id", StringType()),
    ("sec_id", StringType()),
    ("semester", StringType()),
    ("year", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "student": STUDENT,
    "instructor": INSTRUCTOR,
    "course": COURSE,
    "course_section": COURSE_SECTION,
    "takes": TAKES,
    "teaches": TEACHES,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The four columns that identify one offering of a course.
SECTION_KEY: tuple[str, ...] = ("course_id", "sec_id", "semester", "year")

# The five columns that identify one enrollment (or one teaching assignment).
ENROLLMENT_KEY: tuple[str, ...] = ("id",) + SECTION_KEY

# Tables whose exact repeated rows are delivery copies and are stored once.
DEDUPLICATED_TABLES: tuple[str, ...] = ("takes", "teaches")

# Grade that earns no credit; a null grade earns none either.
FAILING_GRADE = "F"

# The terms of one year in calendar order; a term's position orders the
# offerings of a year.
SEMESTER_ORDER: tuple[str, ...] = ("Spring", "Summer", "Fall")
