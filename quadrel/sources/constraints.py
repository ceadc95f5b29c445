"""Loading with the checks that a database makes: repeated rows and broken references.

Tables are loaded in the order in which they refer to each other, so a rejected section
takes its enrollments and teaching rows with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.operators.joins import anti_join, lookup_join, match_flag
from quadrel.operators.setops import dealt
from quadrel.schemas import SCHEMAS, SECTION_KEY, TABLE_NAMES
from quadrel.sources.loading import PARTITION_COLUMNS, laid_out, loaded_path, read_loaded
from quadrel.sources.storage import read_written, write_new

#: The tables that each table's rows refer to, with the columns that do so.
REFERENCES: dict[str, dict[str, tuple[str, ...]]] = {
    "course_section": {"course": ("course_id",)},
    "takes": {"student": ("id",), "course_section": SECTION_KEY},
    "teaches": {"instructor": ("id",), "course_section": SECTION_KEY},
}


def load_with_constraints(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Loads rows whose references hold and sets the others aside with all their reasons.

    Of exact repeats one copy goes on. A row is rejected if it refers to a row that is not
    loaded; a NULL in a reference is rejected too. Under ``out_root``, which must be new,
    ``loaded/<table>`` has the tables with their declared types and ``rejected/<table>``
    the other rows, with ``reasons`` naming the tables where they have no match.

    Returns for each table the rows ``delivered``, the ``repeats`` among them, and the
    rows ``rejected`` and ``loaded``. Loading what was loaded rejects nothing.
    """
    reports = []
    for name in TABLE_NAMES:
        checked = _checked(spark, tables[name], name, out_root)
        accepted = F.size("reasons") == 0
        rows = checked.where(accepted).select(*SCHEMAS[name].fieldNames())
        write_new(laid_out(rows, name), loaded_path(f"{out_root}/loaded", name), PARTITION_COLUMNS.get(name))
        write_new(checked.where(~accepted).drop("copies"), f"{out_root}/rejected/{name}")
        copies = F.coalesce(F.sum("copies"), F.lit(0))
        reports.append(
            checked.agg(
                F.lit(name).alias("table_name"),
                copies.alias("delivered"),
                (copies - F.count("*")).alias("repeats"),
                F.count_if(~accepted).alias("rejected"),
                F.count_if(accepted).alias("loaded"),
            )
        )
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report


def _checked(spark: SparkSession, table: DataFrame, name: str, out_root: str) -> DataFrame:
    """Each different row with its number of ``copies`` and the ``reasons`` to reject it.

    It is stored, since the loaded rows, the rejected ones and the report read it.
    """
    columns = SCHEMAS[name].fieldNames()
    typed = table.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields))
    # Enrollments are dealt out by student, where the join with students needs them.
    by_student = "student" in REFERENCES.get(name, {})
    rows = (dealt(typed, "id") if by_student else typed).groupBy(*columns).agg(F.count("*").alias("copies"))
    reasons = []
    for parent, key in REFERENCES.get(name, {}).items():
        known = read_loaded(spark, f"{out_root}/loaded", parent)
        if parent == "course_section":
            # Few sections are unknown: those are looked up, so that the rows stay in place.
            unknown = anti_join(typed.select(*key).dropna().distinct(), known, key, left_unique=True)
            path = write_new(unknown.withColumn("_unknown", F.lit(True)), f"{out_root}/unknown/{name}")
            rows = lookup_join(rows, read_written(spark, path), key, "left", key_source=typed)
            given = F.lit(True)
            for column in key:
                given = given & F.col(column).isNotNull()
            reasons.append(F.when(~given | F.col("_unknown").isNotNull(), parent))
            continue
        rows = match_flag(rows, known, key, f"_{parent}", left_unique=parent == "student", key_source=typed)
        reasons.append(F.when(~F.col(f"_{parent}"), parent))
    broken = F.array_compact(F.array(*reasons)).cast("array<string>")
    path = write_new(rows.select(*columns, "copies", broken.alias("reasons")), f"{out_root}/checked/{name}")
    return read_written(spark, path)
