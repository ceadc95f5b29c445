"""Joins that Spark does not offer directly, or that need care at scale.

``lookup_join`` is the workhorse: it joins a large table to one that is unique
on the join key.  The smaller side is broadcast only after its size has been
measured.  Beyond that bound both sides are shuffled, and keys that carry more
rows than one shuffle partition should hold are split over several tasks by
salting, so a single hot key (an introductory course, say) cannot stall the
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Broadcast a side only if it holds at most this many rows ...
BROADCAST_MAX_ROWS = 2_000_000
# ... and its values take at most this many bytes in memory.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

_SALT = "__salt"
_SALTS = "__salts"
_KEY = "__key_"

LOOKUP_HOWS = ("inner", "left", "left_semi", "left_anti")


def _field_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of one row: a header, 8 per field, plus text."""
    total: Column = F.lit(16 + 8 * len(df.schema.fields))
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    return total


def broadcast_size_ok(
    df: DataFrame,
    max_rows: int | None = None,
    max_bytes: int | None = None,
) -> bool:
    """Measures ``df`` and tells whether it is small enough to broadcast.

    This runs one aggregation over ``df`` (partial aggregates per task, one
    row back to the driver), so it is a proof of size, not an estimate.  The
    bounds default to :data:`BROADCAST_MAX_ROWS` and
    :data:`BROADCAST_MAX_BYTES`, read when called.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_field_bytes(df)).alias("bytes")
    ).first()
    return row["rows"] <= max_rows and (row["bytes"] or 0) <= max_bytes


def _hot_keys(source: DataFrame, on: list[str]) -> tuple[list, int]:
    """Keys of ``source`` carrying more rows than one task should, and the tasks to join it in.

    There are as many tasks as shuffle partitions, or more for a large table (see
    :func:`quadrel.operators.setops.dealt`).  A key is hot when it holds more than
    ``rows / tasks`` rows; there can be at most as many hot keys as tasks, so the list
    that comes back to the driver is bounded.  Each hot key comes with the
    number of salt values it needs.  The total is an uncorrelated scalar
    subquery over the same per-key counts, so the counts are shuffled once
    and the whole measurement is one Spark job.
    """
    from quadrel.operators.setops import TASK_ROWS  # setops builds on this module

    spark = source.sparkSession
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    counts = source.groupBy(*on).agg(F.count(F.lit(1)).alias("__rows"))
    total = counts.select(F.sum("__rows")).scalar()
    tasks = F.greatest(F.lit(partitions), F.ceil(total / F.lit(TASK_ROWS)))
    target = F.greatest(F.lit(1), F.floor(total / tasks))
    salts = F.ceil(F.col("__rows") / target).cast("int").alias(_SALTS)
    hot = F.when(F.col("__rows") > target, F.struct(*on, salts))
    found = (
        counts.select("__rows", hot.alias("__hot"))
        .agg(F.sum("__rows").alias("rows"), F.collect_list("__hot").alias("hot"))
        .first()
    )
    return found["hot"], max(partitions, -(-(found["rows"] or 0) // TASK_ROWS))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join of ``fact`` with ``dim``, hot keys salted.

    Each hot key's fact rows are spread over ``n`` salt values by a hash of the
    whole row (deterministic, so a retried task sees the same split); its
    ``dim`` rows are copied ``n`` times, once per salt.  Other keys keep salt
    0.  No row is dropped or duplicated in the result.  ``dim`` is usually
    unique on ``on``; a few rows per key (two instructors of one section, say)
    are fine too, since every copy meets every fact row of its salt.

    Hot keys are found by counting rows per key of ``key_source`` (default
    ``fact``).  Pass a cheaper frame with the same key distribution, such as
    the raw table under a ``distinct``, so that finding them does not compute
    ``fact`` a second time.

    A large ``fact`` is joined in more tasks than there are shuffle partitions, so that
    none has to sort a share that grows with the table.
    """
    on = list(on)
    source = fact if key_source is None else key_source
    hot_rows, tasks = _hot_keys(source.select(*on), on)
    spark = fact.sparkSession
    more = tasks > int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if not hot_rows:
        # The side dealt to more tasks sets their number for both.
        return fact.join(dim.repartition(tasks, *on) if more else dim, on, how)
    key_fields = [fact.schema[c] for c in on]
    hot_schema = StructType(key_fields + [StructField(_SALTS, IntegerType(), False)])
    # Bounded by the number of tasks (see _hot_keys).
    hot = F.broadcast(spark.createDataFrame(hot_rows, hot_schema))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salt = F.coalesce(F.pmod(row_hash, F.col(_SALTS)).cast("int"), F.lit(0))
    # Rows with a NULL in the key match nothing, so any salt will do for them.
    anywhere = F.pmod(row_hash, F.lit(tasks)).cast("int")
    fact_salted = (
        fact.join(hot, on, "left")
        .withColumn(_SALT, F.when(_all_known(on), salt).otherwise(anywhere))
        .drop(_SALTS)
    )
    dim_salted = (
        dim.join(hot, on, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(
                    F.col(_SALTS).isNotNull(),
                    F.sequence(F.lit(0), F.col(_SALTS) - F.lit(1)),
                ).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop(_SALTS)
    )
    if more:
        dim_salted = dim_salted.repartition(tasks, *on, _SALT)
    joined = fact_salted.join(dim_salted, on + [_SALT], how).drop(_SALT)
    if how in ("left_semi", "left_anti"):
        # As in a plain using-column join: the keys first, then the rest.
        return joined.select(*on, *[c for c in fact.columns if c not in on])
    return joined


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int | None = None,
    max_bytes: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Joins ``fact`` to ``dim``, whose rows are unique on ``on``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, with
    ``fact`` on the left.  Output columns are as ``fact.join(dim, on, how)``.
    ``max_rows`` and ``max_bytes`` bound the broadcast as in
    :func:`broadcast_size_ok`.  ``key_source`` is passed on to
    :func:`salted_join` when ``dim`` is too large to broadcast.
    """
    if how not in LOOKUP_HOWS:
        raise ValueError(f"lookup_join supports {LOOKUP_HOWS}, not {how!r}")
    on = list(on)
    if broadcast_size_ok(dim, max_rows, max_bytes):
        return fact.join(F.broadcast(dim), on, how)
    return salted_join(fact, dim, on, how, key_source)


def keyed_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Joins two tables that are both unique on ``on``.

    With at most one row per key on each side no key can be hot, so a plain
    shuffle join is balanced; nothing is measured and Spark's adaptive
    execution may still switch to a broadcast once the shuffle sizes are
    known.
    """
    return left.join(right, list(on), how)


def natural_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    right_unique: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Joins on every column name the two tables share, each emitted once.

    With ``right_unique`` (one row per key on the right) the join is a
    :func:`lookup_join`, which spreads the rows of hot keys; ``key_source`` is
    passed on to it.

    Two tables without a shared column would make a Cartesian product; that
    is refused rather than silently built.
    """
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("natural join of tables without a shared column")
    if right_unique:
        return lookup_join(left, right, shared, how, key_source=key_source)
    return left.join(right, shared, how)


def not_in_anti_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    left_unique: bool = False,
) -> DataFrame:
    """``left WHERE left_col NOT IN (SELECT right_col FROM right)``.

    SQL's ``NOT IN`` keeps every left row if ``right`` is empty, keeps none if
    ``right`` holds a NULL, and otherwise keeps rows whose value is known and
    absent from ``right``.  The two conditions are scalar subqueries over
    ``right``; the membership test is a plain anti join against the distinct
    right values, which shuffles instead of broadcasting a side that grows
    with the data.
    """
    values = right.select(F.col(right_col).alias(left_col))
    is_empty = values.select(F.count(F.lit(1)) == F.lit(0)).scalar()
    has_null = values.select(F.count(F.lit(1)) > F.count(F.col(left_col))).scalar()
    known = values.where(F.col(left_col).isNotNull()).distinct()
    absent = _key_join(left, known, [left_col], "left_anti", left_unique)
    return absent.where(is_empty | (~has_null & F.col(left_col).isNotNull()))


def _key_join(left, keys, on, how, left_unique, key_source=None):
    if left_unique:
        return keyed_join(left, keys, on, how)
    return lookup_join(left, keys, on, how, key_source=key_source)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_unique: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``, each kept once.

    ``right`` is reduced to its distinct keys first.  Pass ``left_unique``
    when ``left`` has one row per key: the join is then a plain shuffle join.
    ``key_source`` is as in :func:`salted_join`.
    """
    on = list(on)
    keys = right.select(*on).where(_all_known(on)).distinct()
    return _key_join(left, keys, on, "left_semi", left_unique, key_source)


def anti_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_unique: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (``NOT EXISTS``).

    NULL keys never match, so a NULL on either side is simply no match.
    ``key_source`` is as in :func:`salted_join`.
    """
    on = list(on)
    keys = right.select(*on).where(_all_known(on)).distinct()
    return _key_join(left, keys, on, "left_anti", left_unique, key_source)


def _all_known(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def match_flag(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    flag: str,
    left_unique: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """``left`` with a boolean column telling whether ``right`` has its key.

    Pass ``left_unique`` also where ``left`` has a few rows per key at most.
    ``key_source`` is as in :func:`salted_join`.
    """
    on = list(on)
    keys = (
        right.select(*on).where(_all_known(on)).distinct().withColumn(flag, F.lit(True))
    )
    joined = _key_join(left, keys, on, "left", left_unique, key_source)
    return joined.select(
        *left.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def scalar_lookup(
    outer: DataFrame, inner: DataFrame, on: Sequence[str], value: str, name: str | None = None
) -> DataFrame:
    """``outer`` with ``(SELECT value FROM inner WHERE inner.key = outer.key)``.

    One value per outer row: NULL when ``inner`` has no row for the key, and
    a failed query when it has several, as a scalar subquery in SQL.  The
    subquery is decorrelated into an aggregation of ``inner`` by key and a
    left join, so it runs as two shuffles however many outer rows there are.
    """
    on = list(on)
    name = name or value
    grouped = inner.groupBy(*on).agg(
        F.count(F.lit(1)).alias("__n"), F.first(F.col(value)).alias("__v")
    )
    checked = grouped.select(
        *on,
        F.when(
            F.col("__n") > 1,
            F.raise_error(F.lit("scalar subquery returned more than one row")),
        )
        .otherwise(F.col("__v"))
        .cast(inner.schema[value].dataType)
        .alias(name),
    )
    return outer.join(checked, on, "left")
