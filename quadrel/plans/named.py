"""Reports by name, with parameters given as text."""

from __future__ import annotations

import inspect
from collections.abc import Mapping

from pyspark.sql import DataFrame

from quadrel.plans import planning, progress, reports
from quadrel.schemas import TABLE_NAMES


def _parameters(report) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(report).parameters)


def named_reports() -> dict:
    """Every report that needs nothing but the six tables, by name."""
    found = {}
    for module in (reports, progress, planning):
        for name, report in inspect.getmembers(module, inspect.isfunction):
            needed = [p for p, given in _parameters(report).items() if given.default is given.empty]
            if report.__module__ == module.__name__ and needed and set(needed) <= set(TABLE_NAMES):
                found[name] = report
    return found


def run_report(tables, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Report ``name`` on ``tables``, an object with the six tables as attributes.

    ``options`` are the report's own parameters. Numbers are given in digits and lists
    with commas; what is left out keeps its default.
    """
    report = named_reports().get(name)
    if report is None:
        raise ValueError(f"unknown report {name!r}")
    parameters = _parameters(report)
    values = {p: getattr(tables, p) for p in parameters if p in TABLE_NAMES}
    for option, text in (options or {}).items():
        if option in values or option not in parameters:
            raise ValueError(f"{name} has no parameter {option!r}")
        default = parameters[option].default
        values[option] = text.split(",") if isinstance(default, tuple) else type(default)(text)
    return report(**values)
