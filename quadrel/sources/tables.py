"""Reading the six university tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.schemas import SCHEMAS, TABLE_NAMES
from quadrel.sources.storage import is_directory


def raw_path(root: str, name: str) -> str:
    """Where a registrar export keeps table ``name``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads every row and column of one exported table (no type inference)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(raw_path(root, name))


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` with each row's place in the delivery.

    Adds ``file_path`` (the file a row came in) and ``position`` (its index
    within that file, from 0), taken from the Parquet reader's row metadata.
    """
    df = read_raw(spark, root, name)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("position"),
    )


def read_arriving(spark: SparkSession, root: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """Streams table ``name`` of an export folder, some files at a time.

    A table stored as one file is picked out of the export folder by its name, since a
    stream reads folders.
    """
    path = raw_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Registers the six tables of ``root`` as temporary views of the session.

    Each view reads its table lazily with the declared schema, so ad hoc
    queries can name the tables in ``spark.sql``, for example
    ``spark.sql("SELECT name FROM instructor WHERE dept_name = 'Biology'")``.
    Returns the view names.
    """
    for name in TABLE_NAMES:
        read_raw(spark, root, name).createOrReplaceTempView(name)
    return list(TABLE_NAMES)


class Tables:
    """The six tables of one export folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def student(self) -> DataFrame:
        return read_raw(self.spark, self.root, "student")

    @cached_property
    def instructor(self) -> DataFrame:
        return read_raw(self.spark, self.root, "instructor")

    @cached_property
    def course(self) -> DataFrame:
        return read_raw(self.spark, self.root, "course")

    @cached_property
    def course_section(self) -> DataFrame:
        return read_raw(self.spark, self.root, "course_section")

    @cached_property
    def takes(self) -> DataFrame:
        return read_raw(self.spark, self.root, "takes")

    @cached_property
    def teaches(self) -> DataFrame:
        return read_raw(self.spark, self.root, "teaches")
