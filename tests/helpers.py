"""Row comparison and small-table builders for the tests."""

from __future__ import annotations

from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quadrel.schemas import SCHEMAS, TABLE_NAMES
from quadrel.sources.tables import raw_path


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", Decimal(value))
    if value is None:
        return ("", None)
    return ("s", value)


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((kind, "" if v is None else str(v)) for kind, v in row)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = normalize(actual), normalize(expected)
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_path(folder, name)}')"
        )
    return con.execute(sql).fetchall()


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def tables(spark: SparkSession, **rows) -> dict[str, DataFrame]:
    """Small tables in the declared schemas from lists of tuples."""
    return {
        name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
        for name in TABLE_NAMES
    }
