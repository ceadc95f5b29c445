"""Running jobs, reports and the close of a term by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quadrel import jobs
from quadrel.plans.named import run_report
from quadrel.plans.term_close import WorkingTables, close_term, tables_path
from quadrel.schemas import TAKES
from quadrel.sources.storage import path_exists, write_new
from quadrel.sources.tables import Tables


def job_names() -> list[str]:
    """Names of the runnable jobs: public functions of :mod:`quadrel.jobs`
    whose first two parameters are the session and the export folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "sf_dir"]:
            names.append(name)
    return sorted(names)


def run_job(spark: SparkSession, name: str, export: str, output: str) -> str:
    """Runs job ``name`` on ``export`` and writes its result to ``output``."""
    if name not in job_names():
        raise SystemExit(f"unknown job {name!r}; see --list")
    result = getattr(jobs, name)(spark, export)
    return write_new(result, output)


def options(words: Sequence[str]) -> dict[str, str]:
    """``year=2010`` and the like as a dictionary."""
    pairs = [word.partition("=") for word in words]
    wrong = [name for name, sign, _ in pairs if not sign]
    if wrong:
        raise SystemExit(f"expected PARAMETER=VALUE, not {wrong[0]!r}")
    return {name: value for name, _, value in pairs}


def write_report(spark: SparkSession, folder: str, output: str, name: str, words: Sequence[str]) -> str:
    """Runs a report with parameters on an export, or on the tables of a closed term."""
    closed = path_exists(spark, tables_path(folder))
    tables = WorkingTables(spark, folder) if closed else Tables(spark, folder)
    try:
        return write_new(run_report(tables, name, options(words)), output)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def run_term_close(
    spark: SparkSession, export: str, batch: str, run_dir: str, requests: Sequence[Sequence[str]]
) -> None:
    """Closes a term with the new enrollments in the Parquet table ``batch``."""
    new = spark.read.schema(TAKES).parquet(batch)
    wanted = [(name, options(words)) for name, *words in requests]
    close_term(spark, Tables(spark, export), new, run_dir, wanted)
