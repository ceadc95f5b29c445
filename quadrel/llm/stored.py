"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quadrel.sources.storage import shared_root


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's shared checkpoint folder.

    Later steps read the stored rows.  They neither repeat the work nor depend on
    executors that may be lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
