"""Loading, restoring, appending and the enrollment stream, on written tables."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quadrel.plans import maintenance as m
from quadrel.schemas import  TAKES
from quadrel.sources.incremental import append_enrollments, new_enrollments
from quadrel.sources.storage import (
    commit_version,
    latest_version,
    read_latest,
    stored_step,
    write_new,
)
from quadrel.sources.tables import read_raw
from tests.helpers import assert_same_rows, spark_rows


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in row) for row in df.collect())


def test_failed_write_leaves_the_previous_version_readable(spark, scratch):
    table = f"{scratch}/t"
    good = spark.createDataFrame([(1,), (2,)], "x int")
    commit_version(good, table)
    first = latest_version(spark, table)
    bad = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        commit_version(bad, table)
    assert latest_version(spark, table) == first
    assert sorted(r.x for r in read_latest(spark, table, good.schema).collect()) == [1, 2]


def _batches(spark, sf0001):
    takes = read_raw(spark, sf0001, "takes")
    late = takes.where(F.col("year") == 2001).limit(50)
    first = takes.where(F.col("year") >= 2006)
    second = takes.where(F.col("year") < 2006).unionByName(late)
    return takes, first, second


def test_append_adds_only_new_keys_and_reruns_safely(spark, sf0001, scratch):
    takes = read_raw(spark, sf0001, "takes")
    path = f"{scratch}/takes"
    write_new(takes.where(F.col("year") < 2010).distinct(), path, ["year"])
    batch = takes.where(F.col("year") >= 2009)
    grown = append_enrollments(spark, path, batch)
    assert _multiset(grown) == _multiset(takes.distinct())
    again = append_enrollments(spark, path, batch)
    assert _multiset(again) == _multiset(takes.distinct())


_WITHOUT_SHARED_FOLDER = """
import sys
from pyspark.sql import SparkSession
from quadrel.sources.storage import new_location, shared_root
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = shared_root(spark)
assert root == shared_root(spark)
spark.range(3).write.parquet(new_location(spark, "probe"))
print("ROOT", root)
"""


def test_local_session_without_a_shared_folder_gets_its_own(scratch):
    # A separate process whose Spark defaults name no checkpoint folder.
    empty_conf = tempfile.mkdtemp(prefix="conf-", dir=scratch)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": empty_conf, "PYTHONPATH": repo}
    done = subprocess.run([sys.executable, "-c", _WITHOUT_SHARED_FOLDER], env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ROOT file:/" in done.stdout


def test_stream_job_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    # An export whose takes table is a folder of part files, as large exports are.
    from quadrel import jobs

    export = f"{scratch}/export"
    takes = read_raw(spark, sf0001, "takes")
    takes.repartition(3).write.parquet(f"{export}/takes.parquet")
    got = jobs.section_enrollment_stream(spark, export)
    expected = (takes.select("id", "course_id", "sec_id", "semester", "year").distinct()
                .groupBy("course_id", "sec_id", "semester", "year").count())
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(expected))


@pytest.mark.parametrize("left_behind", ["failed", "half-written", "empty"])
def test_a_stopped_step_is_written_anew(spark, scratch, left_behind):
    step = f"{scratch}/step"
    wanted = spark.range(5)
    if left_behind == "failed":
        broken = wanted.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
        with pytest.raises(Exception, match="stopped"):
            stored_step(spark, step, lambda: broken)
    elif left_behind == "half-written":
        commit_version(wanted.limit(2), step)
        (attempt,) = os.listdir(step)
        os.remove(f"{step}/{attempt}/_SUCCESS")
    else:
        os.makedirs(f"{step}/v0")
    assert stored_step(spark, step, lambda: wanted).count() == 5
    assert stored_step(spark, step, lambda: wanted.limit(1)).count() == 5


def test_append_reads_only_the_years_of_the_batch(spark, sf001, scratch):
    takes = spark.read.parquet(f"{sf001}/takes.parquet")
    takes.write.partitionBy("year").parquet(f"{scratch}/takes")
    takes.where("year = 2004").limit(10).write.parquet(f"{scratch}/batch")
    table, batch = (spark.read.parquet(f"{scratch}/{name}") for name in ("takes", "batch"))
    plan = new_enrollments(table, batch)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2004" in plan
