"""Result SQL for the reports, one ``sql/<query>.sql`` file per query.

Each file states in plain SQL (valid in DuckDB, over views named after the
six tables) what the query of the same name returns.  They are written with
correlated subqueries and ``EXISTS`` where the Spark plans use joins, so a
mistake in one formulation does not hide in the other.
"""

from __future__ import annotations

from importlib import resources

# Queries whose rows come in a defined order.
ORDERED_QUERIES = frozenset(
    {
        "first_instructors",
        "students_by_credits",
        "lowest_credit_students",
        "student_courses",
        "student_course_credits",
        "students_with_grade",
        "credit_mismatches",
        "section_enrollment",
        "preview_salaries",
    }
)


def oracle_names() -> list[str]:
    """Names of the queries that have result SQL."""
    folder = resources.files("quadrel.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    """The result SQL of query ``name``."""
    return (resources.files("quadrel.plans") / "sql" / f"{name}.sql").read_text()
