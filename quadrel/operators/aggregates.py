"""Counting and extreme-value operators.

All of them aggregate before they join, so every shuffle carries at most one
partial row per key and task: a key holding a large share of the rows costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.operators.joins import keyed_join


def count_with_zeros(
    parent: DataFrame,
    child: DataFrame,
    on: Sequence[str],
    name: str,
    counted: str | None = None,
) -> DataFrame:
    """Every ``parent`` row with the number of matching ``child`` rows, 0 if none.

    ``parent`` must be unique on ``on``.  The child is counted first (counting
    non-NULL ``counted`` values, or rows when it is None) and then joined, so
    a childless parent gets 0 rather than the 1 that counting rows after a
    left join would give.
    """
    on = list(on)
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    counts = child.groupBy(*on).agg(measure.alias(name))
    joined = keyed_join(parent, counts, on, "left")
    return joined.select(
        *parent.columns, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its largest value; all ties are kept.

    The maximum is an uncorrelated scalar subquery, so no window funnels the
    rows into one partition.  NULLs never qualify.
    """
    top = df.select(F.max(F.col(column))).scalar()
    return df.where(F.col(column) == top)


def min_max(df: DataFrame, column: str, max_name: str, min_name: str) -> DataFrame:
    """One row holding the largest and smallest value of ``column``."""
    return df.agg(F.max(column).alias(max_name), F.min(column).alias(min_name))
