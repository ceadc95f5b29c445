"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most two bits differ in at most one
bit in one of their halves.  So each half is indexed under 32 keys, each leaving out
one of its bits, and fingerprints that share a key are compared.

All documents with the same fingerprint count as one node, so copies cost nothing
here, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.llm.components import connected_components
from quadrel.llm.stored import stored

#: The most bits in which linked fingerprints may differ.
MOST_BITS = 2
#: Fingerprints under one key that are compared with each other in one step.
GROUP = 10_000
HASH_SEED = 42
HALF = 32


def simhash(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    digest, total, counts = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    for start in range(0, max(1, len(found) - words + 1), 100_000):
        part = found[start : start + 100_000 + words - 1]
        if len(found) < words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(words))))
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """SimHash of a text column as a long.

    Texts are lower-cased from A to Z and cut at ASCII white space.  A text with
    fewer words than a shingle is one shingle; a null text or one without words
    has fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashes(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py(), words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return hashes(text)


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3
) -> DataFrame:
    """``id_column``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most two bits.
    ``component_id`` is the smallest id that can be reached over links; it is null
    only where no document of the component has an id.  Rows with the same id are
    kept as separate rows.  Other columns are ignored.
    """
    marked = stored(
        documents.select(
            F.col(id_column).alias("id"), fingerprint(F.col(text_column), words).alias("f")
        )
    )
    nodes = stored(marked.groupBy("f").agg(F.min("id").alias("least")))
    components = connected_components(links(nodes.select("f")))
    labelled = nodes.join(components.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "least", F.coalesce("component", "f").alias("component")
    )
    labelled = stored(labelled)
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = stored(labelled.join(smallest, "component").select("f", "component_id"))
    return marked.join(by_node, "f").select(
        F.col("id").alias(id_column), F.col("f").alias("fingerprint"), "component_id"
    )


def links(nodes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``f`` in reach of each other.

    Not every pair in reach gets a link of its own, but the two are connected.  However
    many fingerprints are alike, a key holds at most one of each one's 64 rows.
    """
    bit = F.col("bit")
    half = F.when(bit < HALF, F.col("f")).otherwise(F.shiftrightunsigned("f", HALF))
    keys = nodes.select("f", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        (
            F.shiftleft(bit.cast("long"), HALF)
            + half.bitwiseAND(F.lit(2**HALF - 1)).bitwiseAND(
                F.expr(f"~shiftleft(1L, bit % {HALF})")
            )
        ).alias("key"),
        "f",
    )
    near = (
        keys.repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(_near, "differing long, common long, f long")
    )
    # At most four fingerprints share all but two bits.
    return (
        near.groupBy("differing", "common")
        .agg(F.collect_set("f").alias("all"))
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints in reach of another one under the same key.

    A fingerprint is given with up to two bits and with what it is without them:
    those that agree in both are in reach.  The fingerprints of a key are compared
    here.  If they are more than a group, they are listed instead, under all bits in
    which a partner under that key can differ.
    """
    rest = np.empty((2, 0), np.int64)
    crowded = None
    for batch in chain(batches, [None]):
        if batch is None:
            # A last row of its own, so that the key before it is complete.
            rows = np.full((2, 1), 2**63 - 1)
        else:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        rows = np.concatenate([rest, rows], axis=1)
        edges = [0, *(np.flatnonzero(np.diff(rows[0])) + 1).tolist()]
        if len(edges) > 1 and rows[0, 0] == crowded:
            yield from _listed(rows[:, : edges[1]])
            edges = edges[1:]
        groups = [_connected(rows[1, a:b]) for a, b in zip(edges, edges[1:]) if b - a > 1]
        if groups:
            yield _batch(np.concatenate(groups, axis=1))
        rest = rows[:, edges[-1] :]
        if rest.shape[1] > GROUP:
            yield from _listed(rest)
            crowded, rest = rest[0, 0], rest[:, :0]


def _connected(group: np.ndarray) -> np.ndarray:
    """Links that connect a key's fingerprints wherever they are in reach."""
    found = [np.empty((3, 0), np.int64)]
    queue, left = [group[0]], group[1:]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        one = queue.pop()
        bits = left ^ one
        near = np.bitwise_count(bits.view(np.uint64)) <= MOST_BITS
        if near.any():
            others, bits, left = left[near], bits[near], left[~near]
            queue.extend(others)
            found += [np.stack([bits, one & ~bits, x]) for x in (others, one | 0 * bits)]
    return np.concatenate(found, axis=1)


def _listed(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under the key's bit and one of the other half, and under two of those."""
    for start in range(0, rows.shape[1], 500):
        keys, prints = rows[:, start : start + 500]
        bits = _PARTNER_BITS[keys >> HALF]
        prints = np.broadcast_to(prints[:, None], bits.shape)
        yield _batch(np.stack([bits.ravel(), (prints & ~bits).ravel(), prints.ravel()]))


def _partner_bits(bit: int) -> list[int]:
    other = range(HALF, 64) if bit < HALF else range(HALF)
    pairs = [(bit, x) for x in other] + list(combinations(other, 2))
    return [(1 << a) | (1 << b) for a, b in pairs]


_PARTNER_BITS = np.array([_partner_bits(bit) for bit in range(64)], np.uint64).view(np.int64)


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(row) for row in rows], names=["differing", "common", "f"]
    )
