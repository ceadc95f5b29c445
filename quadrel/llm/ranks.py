"""Places of rows in an order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrel.llm.stored import stored

#: Spark numbers a partition's rows from its own id times this on.
PARTITION_SPAN = 1 << 33


def ranked(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``rank``, a row's place in its group from 0 on, and the group's ``size``.

    The rows are dealt to tasks by ranges of group and order, so that a group of any
    size is shared by several tasks. What a task holds of a group is counted there, and
    the counts of the tasks before it are added. Rows that the order leaves tied,
    repeated ones included, get different places in no particular order. Nulls sort
    first. ``group`` should be a struct, whose null fields equal each other.
    """
    fixed = stored(rows).withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(group), *(F.col(c) if isinstance(c, str) else c for c in order), F.col("_tie")]
    dealt = fixed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    placed = stored(dealt.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.floor(F.col("_at") / PARTITION_SPAN))
    parts = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        group,
        "_part",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    joined = placed.join(starts, [group, "_part"])
    return joined.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("rank"), "size")
