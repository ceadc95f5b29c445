"""Incremental loading of new enrollments into the loaded ``takes`` table.

A batch is appended as new files beside the existing ones, laid out as the
load lays out ``takes``; only rows whose
enrollment key is not yet in the table are added.  Because "already there" is
decided against the table as it is when the load runs, rerunning a batch
(after a stop, or by mistake) adds nothing twice.

The table is partitioned by ``year``; the membership test reads only the
years that occur in the batch, so a yearly load does not rescan history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.operators.joins import keyed_join
from quadrel.operators.setops import distinct_rows
from quadrel.schemas import ENROLLMENT_KEY, TAKES
from quadrel.sources.loading import PARTITION_COLUMNS, laid_out
from quadrel.sources.storage import read_written


def new_enrollments(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows whose enrollment key is not yet in ``table``.

    Copies within the batch are exact and kept once.  The batch's years, a few
    dozen at most, are read first and become a filter on the table's partitions,
    so only those years are scanned.
    """
    rows = distinct_rows(batch.select(*TAKES.fieldNames()), *ENROLLMENT_KEY)
    years = [row["year"] for row in batch.select("year").distinct().collect()]
    present = table.select(*ENROLLMENT_KEY).where(F.col("year").isin(years))
    return keyed_join(rows, present, list(ENROLLMENT_KEY), "left_anti")


def append_enrollments(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Appends the new rows of ``batch`` to the takes table at ``table_path``.

    Returns the grown table, read back from storage.
    """
    table = read_written(spark, table_path, TAKES)
    added = laid_out(new_enrollments(table, batch), "takes", source=batch)
    added.write.mode("append").partitionBy(*PARTITION_COLUMNS["takes"]).parquet(table_path)
    return read_written(spark, table_path, TAKES)
