"""Operators on small tables built here, including skewed and NULL keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quadrel.operators.aggregates import count_with_zeros, rows_at_max
from quadrel.operators.changes import delete_where, insert_missing, update_from, update_lookup
from quadrel.operators.joins import (
    broadcast_size_ok,
    lookup_join,
    natural_join,
    not_in_anti_join,
    salted_join,
    scalar_lookup,
)
from quadrel.operators.ordering import max_before, top_n
from quadrel.operators.setops import divide, except_distinct
from tests.helpers import assert_same_rows, spark_rows


def types(df):
    return [(f.name, f.dataType) for f in df.schema.fields]


@pytest.fixture(scope="module")
def skewed(spark):
    # One key carries a third of the fact rows; one fact key is NULL and one
    # has no dimension row.
    fact = [("hot", i) for i in range(600)] + [(f"k{i % 40}", i) for i in range(1200)]
    fact += [(None, -1), ("missing", -2)]
    dim = [("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(40)]
    return (
        spark.createDataFrame(fact, "k string, n int"),
        spark.createDataFrame(dim, "k string, v string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    fact, dim = skewed
    expected = spark_rows(fact.join(dim, "k", how))
    assert_same_rows(spark_rows(salted_join(fact, dim, ["k"], how)), expected)
    forced = lookup_join(fact, dim, ["k"], how, max_rows=0)
    assert_same_rows(spark_rows(forced), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_keys_counted_elsewhere(skewed, how):
    # Hot keys counted on the rows before a distinct, the join run after it.
    fact, dim = skewed
    repeated = fact.unionAll(fact.where(F.col("k") == "hot"))
    expected = spark_rows(repeated.distinct().join(dim, "k", how))
    got = lookup_join(repeated.distinct(), dim, ["k"], how, max_rows=0, key_source=repeated)
    assert_same_rows(spark_rows(got), expected)


def test_salted_join_splits_the_hot_key(spark, skewed):
    fact, dim = skewed
    settings = {"spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(fact, dim, ["k"], "inner").where(F.col("k") == "hot")
        tasks = joined.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1


def test_broadcast_bound_is_measured(skewed):
    _, dim = skewed
    assert broadcast_size_ok(dim)
    assert not broadcast_size_ok(dim, max_rows=10)
    assert not broadcast_size_ok(dim, max_bytes=100)


def test_natural_join_needs_a_shared_column(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "y int")
    with pytest.raises(ValueError):
        natural_join(a, b)
    c = spark.createDataFrame([(1, 2)], "x int, z int")
    assert natural_join(a, c).columns == ["x", "z"]


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v int")


@pytest.mark.parametrize("right,expected", [
    ([], [1, 2, None]),
    ([2], [1]),
    ([2, None], []),
    ([None], []),
])
def test_not_in_semantics(spark, right, expected):
    left = _values(spark, [1, 2, None])
    got = not_in_anti_join(left, _values(spark, right), "v", "v")
    assert_same_rows(spark_rows(got), [(v,) for v in expected])


def test_except_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    b = spark.createDataFrame([(1, None), (3, "y"), (3, "y")], "a int, b string")
    assert spark_rows(except_distinct(a, b)) == [(2, "x")]


def test_divide_counts_distinct_members(spark):
    cands = spark.createDataFrame([("a",), ("b",), ("c",)], "c string")
    links = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 3), (None, 1), ("a", None)],
        "c string, m int")
    members = spark.createDataFrame([(1,), (2,), (2,), (None,)], "m int")
    assert spark_rows(divide(cands, links, "c", "m", members)) == [("a",)]
    none = members.limit(0)
    assert_same_rows(spark_rows(divide(cands, links, "c", "m", none)), [("a",), ("b",), ("c",)])


def test_count_with_zeros_counts_children_not_rows(spark):
    parent = spark.createDataFrame([("p1",), ("p2",)], "k string")
    child = spark.createDataFrame([("p1", 1), ("p1", None), ("p3", 1)], "k string, x int")
    assert_same_rows(spark_rows(count_with_zeros(parent, child, ["k"], "n")),
                     [("p1", 2), ("p2", 0)])
    assert_same_rows(spark_rows(count_with_zeros(parent, child, ["k"], "n", "x")),
                     [("p1", 1), ("p2", 0)])


def test_rows_at_max_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 1), (4, None)], "i int, c int")
    assert_same_rows(spark_rows(rows_at_max(df, "c")), [(1, 5), (2, 5)])


def test_top_n_puts_nulls_last(spark):
    df = spark.createDataFrame([("a", None), ("b", 2), ("c", 1)], "i string, c int")
    assert spark_rows(top_n(df, 2, "c", "i")) == [("c", 1), ("b", 2)]


def test_delete_keeps_rows_whose_predicate_is_null(spark):
    t = spark.createDataFrame([("1", 0), ("2", None), ("3", 0)], "id string, c int")
    keys = spark.createDataFrame([("1",), ("2",), ("1",)], "id string")
    got = delete_where(t, keys, ["id"], F.col("c") == 0)
    assert_same_rows(spark_rows(got), [("2", None), ("3", 0)])


def test_insert_missing_is_idempotent(spark):
    t = spark.createDataFrame([("1", 5)], "id string, c int")
    rows = spark.createDataFrame([("1", 0), ("2", 0)], "id string, c bigint")
    once = insert_missing(t, rows, ["id"])
    assert_same_rows(spark_rows(once), [("1", 5), ("2", 0)])
    assert types(once) == types(t)
    assert_same_rows(spark_rows(insert_missing(once, rows, ["id"])), spark_rows(once))


def test_update_lookup_defaults_and_rejects_several_matches(spark):
    t = spark.createDataFrame([("1", 5), ("2", 6)], "id string, c int")
    src = spark.createDataFrame([("1", 10)], "id string, v bigint")
    got = update_lookup(t, src, ["id"], "c", "v", 0)
    assert_same_rows(spark_rows(got), [("1", 10), ("2", 0)])
    assert types(got) == types(t)
    assert_same_rows(spark_rows(update_lookup(t, src, ["id"], "c", "v")), [("1", 10), ("2", None)])
    twice = src.unionByName(src)
    with pytest.raises(Exception):
        update_lookup(t, twice, ["id"], "c", "v", 0).collect()


def test_update_from_changes_matched_rows_only(spark):
    t = spark.createDataFrame([("1", 5), ("2", 6), ("3", None)], "id string, c int")
    src = spark.createDataFrame([("1", 2), ("3", 1)], "id string, n bigint")
    got = update_from(t, src, ["id"], "c", F.col("c") + 100 * F.col("n"))
    assert_same_rows(spark_rows(got), [("1", 205), ("2", 6), ("3", None)])


def test_scalar_lookup_gives_null_or_fails_on_several(spark):
    outer = spark.createDataFrame([("1",), ("2",), ("2",)], "id string")
    inner = spark.createDataFrame([("1", 7), ("3", 9)], "id string, v int")
    assert_same_rows(spark_rows(scalar_lookup(outer, inner, ["id"], "v")),
                     [("1", 7), ("2", None), ("2", None)])
    with pytest.raises(Exception):
        scalar_lookup(outer, inner.unionByName(inner), ["id"], "v").collect()


@pytest.mark.parametrize("block_rows", [1, 2, 3, 100])
def test_max_before_equals_a_scan_of_earlier_rows(spark, block_rows):
    rows = [("a", i, v) for i, v in enumerate([3, None, 1, 5, 2, 5, 4])]
    rows += [("b", 0, None), ("b", 1, 7), ("b", 2, 6)]
    expected = []
    for group, pos, value in rows:
        earlier = [v for g, p, v in rows if g == group and p < pos and v is not None]
        expected.append((group, pos, value, max(earlier) if earlier else None))
    df = spark.createDataFrame(rows, "g string, pos long, v int")
    got = max_before(df, "g", "pos", "v", "before", block_rows)
    assert got.columns == ["g", "pos", "v", "before"]
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_with_a_repeated_lookup_key(skewed, how):
    # The hot key has two lookup rows, as a section with two instructors does.
    fact, dim = skewed
    dim = dim.unionByName(dim.where(F.col("k") == "hot").withColumn("v", F.lit("H2")))
    expected = spark_rows(fact.join(dim, "k", how))
    assert_same_rows(spark_rows(salted_join(fact, dim, ["k"], how)), expected)


def test_update_from_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, c int")
    source = spark.createDataFrame([("a", 1), ("a", 2)], "id string, n int")
    with pytest.raises(Exception, match="more than one row"):
        update_from(target, source, ["id"], "c", F.col("c") + F.col("n")).collect()


def test_salted_join_spreads_hot_null_keys(spark):
    fact = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id") % 50).alias("k"), "id")
    dim = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = salted_join(fact, dim, ["k"], "left")
    assert_same_rows(spark_rows(joined), spark_rows(fact.join(dim, ["k"], "left")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nulls = salted_join(fact, dim, ["k"], "left").where("k IS NULL")
        tasks = nulls.groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks > 3
