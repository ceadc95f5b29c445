"""Closing a term: load, add the new enrollments, update credit totals, report.

The run works on tables of its own and leaves the export as it is. Every step is marked
when it is done. A run that stopped anywhere is started again with the same folder: it
skips what is done and repeats the step that it stopped in, which ends the same whether
or not part of it had happened.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quadrel.plans.maintenance import recompute_credits
from quadrel.plans.named import run_report
from quadrel.schemas import TABLE_NAMES
from quadrel.sources.incremental import append_enrollments
from quadrel.sources.loading import commit_working, loaded_path, read_working
from quadrel.sources.storage import is_committed, latest_version, mark_committed, stored_step

#: A report's name and its parameters as text.
Request = tuple[str, Mapping[str, str]]


class WorkingTables:
    """The six tables as the last finished step of a run left them."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self._spark, self._root = spark, tables_path(run_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_working(self._spark, self._root, name)


def tables_path(run_dir: str) -> str:
    return f"{run_dir.rstrip('/')}/tables"


def close_term(
    spark: SparkSession, export, batch: DataFrame, run_dir: str, requests: Sequence[Request]
) -> list[DataFrame]:
    """Runs all steps under ``run_dir`` and returns the reports asked for, as stored.

    ``export`` has the six tables as attributes, ``batch`` the new rows of ``takes``. They
    may overlap; an enrollment is added only if it isn't there yet.
    """
    tables = WorkingTables(spark, run_dir)
    root = tables_path(run_dir)
    for name in TABLE_NAMES:
        _once(spark, run_dir, f"load-{name}", lambda: commit_working(spark, root, name, getattr(export, name)))

    def add_enrollments() -> None:
        append_enrollments(spark, latest_version(spark, loaded_path(root, "takes")), batch)

    def update_credits() -> None:
        changed = recompute_credits(tables.student, tables.takes, tables.course)
        commit_working(spark, root, "student", changed)

    _once(spark, run_dir, "enrollments", add_enrollments)
    _once(spark, run_dir, "credits", update_credits)
    return [
        stored_step(spark, f"{run_dir}/reports/{place}-{name}", lambda: run_report(tables, name, options))
        for place, (name, options) in enumerate(requests, 1)
    ]


def _once(spark: SparkSession, run_dir: str, step: str, action: Callable[[], object]) -> None:
    done = f"{run_dir.rstrip('/')}/done/{step}"
    if not is_committed(spark, done):
        action()
        mark_committed(spark, done)
