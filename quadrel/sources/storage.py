"""Where jobs write, and how a table is replaced without ever losing it.

Every write goes to a location that does not exist yet, so no job can delete
the files it is reading.  Tables that must be replaced in place (the working
copy that a reset restores) are kept as numbered versions: a version becomes
visible only after Spark has committed it (its ``_SUCCESS`` marker exists),
and readers take the newest committed version.  A failed write therefore leaves
the previous version readable.

The shared folder comes from the session's ``spark.checkpoint.dir``, which on a
cluster names storage that every executor can reach.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Failing that, the context's checkpoint directory.  Only a local session
    with neither gets a fresh folder of its own, which is then made its
    checkpoint directory (``spark.checkpoint.dir`` itself cannot be changed
    in a running session).  A cluster session with neither is refused,
    because a machine-local folder would not be visible to its executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quadrel-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_location(spark: SparkSession, job: str) -> str:
    """A location under the shared folder that no earlier run has used."""
    return f"{shared_root(spark)}/quadrel/{job}/{_stamp()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a folder (a table of several files)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once Spark has finished writing the table at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Marks a folder of several tables as finished, all at once."""
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(marker).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as Parquet to ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Reads a table written by :func:`write_new`, columns in ``schema`` order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def save_and_reload(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    schema: StructType | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Writes a job's result to a new location and returns it read back.

    Reading the written table cuts the lineage, so later steps start from the
    stored rows instead of recomputing the whole plan.
    """
    path = write_new(df, new_location(spark, job), partition_by)
    return read_written(spark, path, schema or df.schema)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, if any."""
    versions = sorted(
        name
        for name in list_children(spark, table_dir)
        if name.startswith(VERSION_PREFIX)
    )
    for name in reversed(versions):
        path = f"{table_dir.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def new_version(table_dir: str) -> str:
    """Path for the next version of a versioned table."""
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{_stamp()}"


def commit_version(
    df: DataFrame, table_dir: str, partition_by: list[str] | None = None
) -> str:
    """Writes ``df`` as the next version of a versioned table.

    The previous version is left in place; it stays the visible one until the
    new write has committed.
    """
    return write_new(df, new_version(table_dir), partition_by)


def read_latest(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Reads the newest committed version of a versioned table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_written(spark, path, schema)


def stored_step(
    spark: SparkSession,
    table_dir: str,
    build: Callable[[], DataFrame],
    schema: StructType | None = None,
) -> DataFrame:
    """Reads a step's result, computing and storing it first if no attempt has committed.

    Every attempt writes to a folder of its own, so whatever a stopped attempt
    left behind (a half-written or an empty folder) is not in the way.
    """
    path = latest_version(spark, table_dir) or commit_version(build(), table_dir)
    return read_written(spark, path, schema)


def same_or_nested(spark: SparkSession, a: str, b: str) -> bool:
    """True if one path equals the other or lies inside it, however they are written."""
    a, b = (
        fs.makeQualified(path).toString().rstrip("/") + "/"
        for fs, path in (_fs(spark, a), _fs(spark, b))
    )
    return a.startswith(b) or b.startswith(a)
