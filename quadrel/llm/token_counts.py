"""Token totals for every context limit, from one histogram of encoded lengths.

The documents are reduced to how many there are of each length.  What a context limit
keeps and cuts off then follows from sums over the longer ones, whatever the limit is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrel.llm.stored import stored

#: Lengths that are summed together before the sums run over all lengths.
BLOCK = 64


def length_histogram(documents: DataFrame, length: Column) -> DataFrame:
    """``length`` and the number of ``documents`` that have it; null counts as 0."""
    own = F.coalesce(length.cast("long"), F.lit(0)).alias("length")
    return documents.select(own).groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame, limits: Iterable[int] | None = None) -> DataFrame:
    """What each context limit keeps and cuts off; by default, for each length that occurs.

    ``limits`` can be any numbers from 0 on, and each gives one row.  ``documents`` is how
    many documents are exactly as long as the limit.
    ``shorter_share`` is the share of documents that fit into the limit, so the limit
    is that quantile of the lengths.  ``kept_tokens`` is the total after cutting every
    document at the limit, ``cut_tokens`` what is lost by it, and ``longer_documents``
    how many are cut.  An empty histogram gives no rows.
    """
    asked = None if limits is None else sorted(set(limits))
    if asked and asked[0] < 0:
        raise ValueError(f"a context limit can't be negative: {asked[0]}")
    histogram = stored(histogram)
    if asked is not None:
        # As lengths that no document has, they change no sum.
        rows = histogram.sparkSession.createDataFrame([(n, 0) for n in asked], "length long, documents long")
        both = histogram.select("length", "documents").union(rows)
        histogram = both.groupBy("length").agg(F.sum("documents").alias("documents"))
    blocks = histogram.groupBy(F.floor(F.col("length") / BLOCK).alias("block")).agg(
        F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t")
    )
    # A row for each block of lengths: a few, however many documents there are.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sums = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later_n"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
        F.sum("n").over(everything).alias("all_n"),
        F.sum("t").over(everything).alias("all_t"),
    )
    longer = (
        Window.partitionBy("block")
        .orderBy(F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    documents = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_n")
    tokens = F.coalesce(F.sum(F.col("documents") * F.col("length")).over(longer), F.lit(0))
    rows = histogram.withColumn("block", F.floor(F.col("length") / BLOCK)).join(sums, "block")
    rows = rows.withColumns({"longer_documents": documents, "over": tokens + F.col("later_t")})
    if asked is not None:
        rows = rows.where(F.col("length").isin(asked) & (F.col("all_n") > 0))
    cut = F.col("over") - F.col("longer_documents") * F.col("length")
    return rows.select(
        F.col("length").alias("context_limit"),
        "documents",
        "longer_documents",
        (1 - F.col("longer_documents") / F.col("all_n")).alias("shorter_share"),
        (F.col("all_t") - cut).alias("kept_tokens"),
        cut.alias("cut_tokens"),
    )
