"""Digests of texts that are too long to be put together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(rows: DataFrame, group: str, order: Sequence[str], text: str) -> DataFrame:
    """``group`` and ``sha256``, the digest of its texts in ``order``, joined by line ends.

    SHA-256 takes its bytes in order, so each group's texts pass through one task. They
    pass by one after the other and are never held together, whatever the group's size.
    A null group is a group, and a null text counts as empty.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch["key"].to_pylist(), batch["line"].to_pylist()):
                if running is not None and key == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256()
                running.update((line or "").encode())
            yield _batch(done, batch.schema.field("key").type)
        if running is not None:
            yield _batch([(current, running.hexdigest())], batch.schema.field("key").type)

    keyed = rows.select(F.col(group).alias("key"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(order)), F.col(text).alias("line"))
    dealt = keyed.repartition("key").sortWithinPartitions("key", *(f"_{i}" for i in range(len(order))))
    schema = f"`{group}` {rows.schema[group].dataType.simpleString()}, sha256 string"
    return dealt.select("key", "line").mapInArrow(digested, schema)


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    keys, digests = pa.array([k for k, _ in rows], key_type), pa.array([d for _, d in rows], pa.string())
    return pa.RecordBatch.from_arrays([keys, digests], names=["key", "sha256"])
