"""Small column expressions; all stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrel.schemas import FAILING_GRADE, SEMESTER_ORDER


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coalesce_default(c: Column | str, default) -> Column:
    """``COALESCE(c, default)``: replaces NULL with a default."""
    return F.coalesce(col(c), F.lit(default))


def linear(base, rate, c: Column | str) -> Column:
    """``base + rate * c``; NULL when ``c`` is NULL."""
    return F.lit(base) + F.lit(rate) * col(c)


def earns_credit(grade: Column | str = "grade") -> Column:
    """True for a grade that earns credit: known and not failing."""
    g = col(grade)
    return g.isNotNull() & (g != F.lit(FAILING_GRADE))


def term_number(year: Column | str = "year", semester: Column | str = "semester") -> Column:
    """A number that orders terms in time: later terms get larger numbers.

    ``year * terms per year + position of the semester in the year``; NULL
    for a semester outside :data:`quadrel.schemas.SEMESTER_ORDER`.
    """
    sem = col(semester)
    first, *rest = SEMESTER_ORDER
    position = F.when(sem == F.lit(first), F.lit(0))
    for i, name in enumerate(rest, start=1):
        position = position.when(sem == F.lit(name), F.lit(i))
    return col(year) * F.lit(len(SEMESTER_ORDER)) + position


def term_year(term: Column | str) -> Column:
    """The year of a :func:`term_number`."""
    return F.floor(col(term) / F.lit(len(SEMESTER_ORDER))).cast("int")


def term_semester(term: Column | str) -> Column:
    """The semester of a :func:`term_number`."""
    names = F.array(*[F.lit(name) for name in SEMESTER_ORDER])
    position = F.pmod(col(term), F.lit(len(SEMESTER_ORDER))) + F.lit(1)
    return F.element_at(names, position.cast("int"))
