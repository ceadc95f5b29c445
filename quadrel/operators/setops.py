"""Set difference and relational division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.operators.joins import keyed_join, lookup_join

#: Rows that a task gets on average where it has to hold or sort them.
TASK_ROWS = 1_000_000


def dealt(df: DataFrame, *by: str, ranges: bool = False, source: DataFrame | None = None) -> DataFrame:
    """``df`` dealt to tasks by ``by``, to as many more tasks as it has more rows.

    With ``ranges`` each task gets a range of ``by``, else the rows are dealt by a hash.
    Where ``df`` takes long to compute, pass the ``source`` that it has its rows from, which is
    then counted instead.

    A task that holds or sorts its share then needs the same memory for a table of any
    size, and doesn't spill.  The rows are counted first, which reads few columns or none.
    """
    deal = df.repartitionByRange if ranges else df.repartition
    tasks = -(-(df if source is None else source).count() // TASK_ROWS)
    if tasks <= 1:
        return deal(*by)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return deal(max(tasks, partitions), *by)


def distinct_rows(df: DataFrame, *by: str) -> DataFrame:
    """Distinct rows of a large table in which few rows repeat, dealt to tasks by ``by``.

    Plain ``distinct`` first gathers the different rows of each input file's part in
    memory, which is nearly all of them here.  Dealing the rows out first (see
    :func:`dealt`) leaves each task a bounded share of them.  Steps that group by ``by``
    afterwards move nothing again.  By default rows are dealt by all columns.
    """
    return dealt(df, *(by or df.columns)).distinct()


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right`` (``EXCEPT``).

    Rows compare as in SQL set operations: NULL equals NULL.  Both sides are
    made distinct first, so a row repeated many times in ``right`` reaches
    the anti join once.
    """
    cols = left.columns
    renamed = [f"__r{i}" for i in range(len(cols))]
    r = right.distinct().toDF(*renamed)
    cond = None
    for c, rc in zip(cols, renamed):
        term = F.col(c).eqNullSafe(F.col(rc))
        cond = term if cond is None else cond & term
    return left.distinct().join(r, cond, "left_anti")


def divide(
    candidates: DataFrame,
    links: DataFrame,
    candidate: str,
    member: str,
    members: DataFrame,
) -> DataFrame:
    """Candidates linked to every member of a set (relational division).

    ``candidates`` holds a ``candidate`` column, ``links`` pairs of
    ``candidate`` and ``member``, ``members`` a ``member`` column.  A
    candidate qualifies when the number of distinct members it links to
    equals the size of the set; with an empty set everyone qualifies.  This
    counting form needs no nested ``NOT EXISTS`` and no pairing of every
    candidate with every member.
    """
    wanted = members.select(member).where(F.col(member).isNotNull()).distinct()
    size = wanted.select(F.count(F.lit(1))).scalar()
    pairs = links.select(candidate, member).where(
        F.col(candidate).isNotNull() & F.col(member).isNotNull()
    )
    linked = lookup_join(pairs, wanted, [member], "left_semi")
    reached = linked.groupBy(candidate).agg(
        F.count_distinct(F.col(member)).alias("__reached")
    )
    ids = candidates.select(candidate).distinct()
    joined = keyed_join(ids, reached, [candidate], "left")
    return joined.where(F.coalesce(F.col("__reached"), F.lit(0)) == size).select(
        candidate
    )
