"""Sorting with SQL's ascending order (NULLs last, text compared bytewise), and
running values along a delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when a running value is computed along a long order.
BLOCK_ROWS = 100_000


def ascending(*cols: str):
    """Ascending sort expressions with NULLs after every value."""
    return [F.asc_nulls_last(c) for c in cols]


def sort_rows(df: DataFrame, *cols: str) -> DataFrame:
    """All rows ordered by ``cols`` ascending, NULLs last."""
    return df.orderBy(*ascending(*cols))


def top_n(df: DataFrame, n: int, *cols: str) -> DataFrame:
    """The first ``n`` rows in ascending order of ``cols``, NULLs last.

    Spark plans this as a per-task top-n followed by a merge, without a full
    sort.  Callers should end ``cols`` with a unique column so the cut is
    deterministic.
    """
    return df.orderBy(*ascending(*cols)).limit(n)


def max_before(
    df: DataFrame,
    group: str,
    position: str,
    value: str,
    name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``df`` with ``name``: the largest ``value`` among earlier rows of its group.

    Rows are ordered by ``position`` within each ``group`` (for example the
    row index within a delivered file); the first row of a group gets NULL.
    A window over a whole group would sort it in one task however large it
    is, so positions are cut into blocks of ``block_rows``.  The maximum of
    each earlier block comes from a small per-block aggregate; the maximum
    of earlier rows in the row's own block comes from a window over that
    block alone.  No task holds more than one block.
    """
    block = "__block"
    rows = df.withColumn(block, F.floor(F.col(position) / F.lit(block_rows)))
    per_block = rows.groupBy(group, block).agg(F.max(value).alias("__block_max"))
    earlier_blocks = (
        Window.partitionBy(group).orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = per_block.select(
        group, block, F.max("__block_max").over(earlier_blocks).alias("__earlier_blocks")
    )
    earlier_rows = (
        Window.partitionBy(group, block).orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("__earlier_rows", F.max(value).over(earlier_rows))
    # Both sides are keyed by (group, block) and a block holds at most
    # block_rows rows, so this join cannot be skewed.
    joined = rows.join(prefix, [group, block], "left")
    return joined.select(
        *df.columns,
        F.greatest(F.col("__earlier_blocks"), F.col("__earlier_rows")).alias(name),
    )
