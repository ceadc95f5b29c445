"""Exam timetables: sections that share a student get different slots.

Sections are the nodes of a graph, joined where a student is enrolled in both. Slots are
dealt first come, first served: a section gets the earliest slot that none of its
neighbours has. So neighbours differ, and each earlier slot is taken by a neighbour.

That order matters only between neighbours. The sections of each term are dealt into
blocks, which take their turns in all terms at once. A block's sections learn the slots
that earlier blocks took by a join, and settle the rest among themselves. Only clashes
within a block have to be held together. Their number falls with the square of the number
of blocks, so a few blocks do for very large terms.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.operators.joins import lookup_join
from quadrel.plans.enrollment import enrollment_keys
from quadrel.sources.storage import stored_step

TERM = ["year", "semester"]
SECTION = ["course_id", "sec_id"]
#: Sections of a term that are settled in one task at most, on average ...
BLOCK_SECTIONS = 100_000
#: ... and the clashes among them, each counted from both sides.
BLOCK_CLASHES = 8_000_000


def section_number(seed: int) -> Column:
    """A number for an enrollment's section, computed from its key without a join.

    A hash skips nulls, so it is told where one is.
    """
    return F.xxhash64(F.lit(seed), *TERM, *SECTION, F.isnull("course_id"))


def numbered_sections(takes: DataFrame, seed: int) -> DataFrame:
    """The different sections in ``takes`` with their ``section`` number."""
    return takes.dropna(subset=TERM).select(*TERM, *SECTION).distinct().withColumn("section", section_number(seed))


def section_clashes(takes: DataFrame, seed: int = 0) -> DataFrame:
    """Pairs of sections of one term with a student in both, each in both directions.

    ``section`` and ``other`` are numbers from :func:`section_number`. A student's sections
    of a term are listed once, and each is paired with those after it. Pairs are made
    distinct in each task before they are moved.
    """
    rows = enrollment_keys(takes.dropna(subset=["id", *TERM])).select("id", *TERM, section_number(seed).alias("section"))
    lists = rows.groupBy("id", *TERM).agg(F.sort_array(F.collect_list("section")).alias("all")).where(F.size("all") > 1)
    firsts = lists.select("all", F.posexplode("all").alias("place", "section"))
    later = F.slice("all", F.col("place") + 2, F.size("all"))
    once = firsts.select("section", F.explode(later).alias("other")).distinct()
    ends = F.array(F.struct("section", "other"), F.struct(F.col("other").alias("section"), F.col("section").alias("other")))
    return once.select(F.inline(ends))


def exam_timetable(
    spark: SparkSession, takes: DataFrame, run_dir: str, block_sections: int = BLOCK_SECTIONS
) -> DataFrame:
    """Every section in ``takes`` with its number of clashes and its exam slot.

    ``slot`` counts from 1 in each term. No two sections with a common student share one,
    and no section could move to an earlier slot by itself. Where sections clash with many
    others, those go first within their block, which keeps the timetable short.

    The clashes and each block's slots are stored under ``run_dir``; a stopped run resumes
    there.
    """
    seed = 0
    while True:
        numbered = stored_step(spark, f"{run_dir}/numbers/{seed}", lambda: numbered_sections(takes, seed))
        if numbered.groupBy("section").count().where("count > 1").isEmpty():
            break
        seed += 1  # Two sections share a number: others are tried.
    clashes = stored_step(spark, f"{run_dir}/clashes", lambda: section_clashes(takes, seed))

    def counted() -> DataFrame:
        counts = clashes.groupBy("section").agg(F.count("*").alias("clashes"))
        return numbered.join(counts, "section", "left").fillna(0, ["clashes"])

    sections = stored_step(spark, f"{run_dir}/sections", counted)
    blocks = F.greatest(
        F.ceil(F.count("*") / block_sections), F.ceil(F.sqrt(F.sum("clashes") / BLOCK_CLASHES))
    )
    sizes = stored_step(spark, f"{run_dir}/blocks", lambda: sections.groupBy(*TERM).agg(blocks.alias("blocks")))
    # Dealt evenly by the number, so that no order of the sections is needed.
    block = F.pmod("section", "blocks").alias("block")
    waiting = lookup_join(sections, sizes, TERM).select(*sections.columns, block)
    settled = None
    for turn in range(sizes.agg(F.max("blocks")).first()[0] or 1):
        slots = stored_step(
            spark, f"{run_dir}/slots/{turn:06d}", lambda: _settled(waiting, clashes, settled, turn)
        )
        settled = slots if settled is None else settled.unionByName(slots)
    return settled.select(*SECTION, "semester", "year", "clashes", "slot")


SLOTS = "year int, semester string, course_id string, sec_id string, section long, clashes long, slot int"


def _settled(waiting: DataFrame, clashes: DataFrame, settled: DataFrame | None, turn: int) -> DataFrame:
    """The slots of every term's block ``turn``.

    A section clashes once with each other one of its term at most, so none is hot in the
    joins.
    """
    block = waiting.where(F.col("block") == turn)
    known = block.select(F.col("section").alias("other"), F.lit(None).cast("int").alias("slot"))
    if settled is not None:
        known = known.unionByName(settled.select(F.col("section").alias("other"), "slot"))
    mine = clashes.join(block.select("section"), "section", "left_semi").join(known, "other")
    beside = mine.groupBy("section").agg(
        F.collect_set("slot").alias("taken"),
        F.collect_list(F.when(F.col("slot").isNull(), F.col("other"))).alias("neighbours"),
    )
    named = block.join(beside, "section", "left").withColumn("name", F.to_json(F.array(*SECTION))).drop("block")
    return named.groupBy(*TERM).applyInPandas(_first_fit(), SLOTS)


def _first_fit() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Deals slots to the sections of one term's block, those with most clashes first.

    The function is made here so that it travels to the workers as a whole, which need
    not have this package.
    """

    def first_fit(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["clashes", "name"], ascending=[False, True])
        slots: dict[int, int] = {}
        for section, taken, neighbours in zip(block["section"], block["taken"], block["neighbours"]):
            used = set() if taken is None else set(taken.tolist())
            if neighbours is not None:
                used.update(map(slots.get, neighbours.tolist()))
            slots[section] = next(slot for slot in range(1, len(used) + 2) if slot not in used)
        return block.assign(slot=list(slots.values())).drop(columns=["name", "taken", "neighbours"])

    return first_fit
