"""Set-based table changes: each returns the whole table after the change.

Parquet tables have no row-level update or delete, so a change is a plan that
produces the new table; saving it is a separate write to a new location
(see :mod:`quadrel.sources.storage`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrel.operators.joins import keyed_join, lookup_join

_MATCHED = "__matched"
_VALUE = "__value"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df``'s columns in ``schema``'s order, cast to its types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def insert_select(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO target SELECT ...``: appends ``rows`` with no key check."""
    return target.unionByName(conform(rows, target.schema))


def insert_missing(
    target: DataFrame, rows: DataFrame, key: Sequence[str], rows_unique: bool = False
) -> DataFrame:
    """Appends the ``rows`` whose key does not yet occur in ``target``.

    Running it again with the same rows adds nothing.  With ``rows_unique``
    (one row per key in ``rows``) the test is a plain shuffle anti join.
    """
    key = list(key)
    existing = target.select(*key).distinct()
    join = keyed_join if rows_unique else lookup_join
    new = join(rows, existing, key, "left_anti")
    return target.unionByName(conform(new, target.schema))


def delete_where(
    target: DataFrame, keys: DataFrame, key: Sequence[str], predicate: Column
) -> DataFrame:
    """``DELETE FROM target WHERE key IN (keys) AND predicate``.

    A row goes only if its key occurs in ``keys`` and ``predicate`` is true;
    a NULL predicate keeps the row, as in SQL.  ``predicate`` refers to
    ``target``'s columns by name.
    """
    key = list(key)
    renamed = [f"__k_{c}" for c in key]
    doomed = keys.select(*key).distinct().toDF(*renamed)
    cond = predicate
    for c, rc in zip(key, renamed):
        cond = cond & (F.col(c) == F.col(rc))
    return target.join(doomed, cond, "left_anti")


def _checked_unique(source: DataFrame, key: list[str], value: Column) -> DataFrame:
    """One value per key; a key carrying several rows fails the query."""
    grouped = source.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"), F.first(value).alias(_VALUE)
    )
    return grouped.select(
        *key,
        F.when(
            F.col("__n") > 1, F.raise_error(F.lit("lookup returned more than one row"))
        )
        .otherwise(F.col(_VALUE))
        .alias(_VALUE),
    )


def update_lookup(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    column: str,
    value: Column | str,
    default=None,
    source_unique: bool = False,
    target_unique: bool = False,
) -> DataFrame:
    """``UPDATE target SET column = COALESCE((SELECT value ...), default)``.

    Every row is rewritten: a matched row gets ``value``, an unmatched row or
    a NULL value gets ``default`` (NULL when ``default`` is None).  Like a
    scalar subquery, a key with several ``source`` rows is an error; pass
    ``source_unique=True`` when ``source`` is unique by construction (a
    ``groupBy`` on ``key``) to skip that check, and ``target_unique=True``
    when ``target`` has one row per key, which makes the join a plain
    shuffle join.
    """
    key = list(key)
    value = F.col(value) if isinstance(value, str) else value
    if source_unique:
        lookup = source.select(*key, value.alias(_VALUE))
    else:
        lookup = _checked_unique(source, key, value)
    join = keyed_join if target_unique else lookup_join
    joined = join(target, lookup, key, "left")
    new = F.col(_VALUE)
    if default is not None:
        new = F.coalesce(new, F.lit(default))
    dtype = target.schema[column].dataType
    return joined.select(
        *[
            new.cast(dtype).alias(c) if c == column else F.col(c)
            for c in target.columns
        ]
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    column: str,
    expression: Column,
    source_unique: bool = False,
    target_unique: bool = False,
) -> DataFrame:
    """``UPDATE target SET column = expression FROM source WHERE keys match``.

    Only matched rows change; the others keep their value.  ``expression`` may use
    columns of both tables.  A key with several ``source`` rows is an error, since
    it would be left open which of them counts; ``source_unique`` and
    ``target_unique`` are as in :func:`update_lookup`.
    """
    key = list(key)
    if not source_unique:
        rest = [c for c in source.columns if c not in key]
        checked = _checked_unique(source, key, F.struct(F.lit(True).alias(_MATCHED), *rest))
        source = checked.select(*key, *(F.col(_VALUE)[c].alias(c) for c in [_MATCHED, *rest]))
    flagged = source if _MATCHED in source.columns else source.withColumn(_MATCHED, F.lit(True))
    join = keyed_join if target_unique else lookup_join
    joined = join(target, flagged, key, "left")
    dtype = target.schema[column].dataType
    changed = F.when(F.col(_MATCHED), expression).otherwise(F.col(column))
    return joined.select(
        *[
            changed.cast(dtype).alias(c) if c == column else F.col(c)
            for c in target.columns
        ]
    )


def version_changes(old: DataFrame, new: DataFrame, key: str, column: str) -> DataFrame:
    """What a change did to one column: a row for every deleted, inserted or updated row.

    ``old`` and ``new`` are two versions of a table that is unique on ``key``. Columns:
    ``key``, ``change``, ``old_<column>`` and ``new_<column>``. From NULL to a value is an
    update, from NULL to NULL is none.
    """
    before = old.select(key, F.struct(column).alias("__old"))
    after = new.select(key, F.struct(column).alias("__new"))
    joined = keyed_join(before, after, [key], "full")
    change = (
        F.when(F.col("__new").isNull(), "deleted")
        .when(F.col("__old").isNull(), "inserted")
        .when(~F.col(f"__old.{column}").eqNullSafe(F.col(f"__new.{column}")), "updated")
    )
    found = joined.select(
        key,
        change.alias("change"),
        F.col(f"__old.{column}").alias(f"old_{column}"),
        F.col(f"__new.{column}").alias(f"new_{column}"),
    )
    return found.where(F.col("change").isNotNull())


def standard_spelling(target: DataFrame, column: str, names: DataFrame, name: str) -> DataFrame:
    """``target`` with ``name``: how ``column`` should be spelled, NULL where it stays.

    ``names`` has one column of standard names. A value that equals just one of them but
    for case, in any alphabet, and white space at its ends is to be spelled like it.
    Standard names themselves, unknown values and those that several names fit stay.
    """
    standard = names.toDF(name).where(F.col(name).isNotNull()).distinct()
    by_form = standard.groupBy(_plain(F.col(name)).alias("__form")).agg(
        F.count("*").alias("__names"), F.min(name).alias(name)
    )
    lookup = by_form.where(F.col("__names") == 1).select("__form", name)
    marked = lookup_join(target.withColumn("__form", _plain(F.col(column))), lookup, ["__form"], "left")
    return marked.select(*target.columns, F.when(F.col(name) != F.col(column), F.col(name)).alias(name))


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
