"""Exact search for the largest inner products.

Vectors are grouped into buckets of nearly equal length.  A first bucket gives each
query a score that its result must reach.  For every other bucket that score becomes
a bound on the cosine, which is tighter the shorter the bucket's vectors are:

* above one, the bucket holds nothing for the query;
* a high bound leaves only vectors whose coordinate, where the query is largest, lies
  near the query's own, which is worth a look where vectors are long;
* a low bound only leaves out vectors that are too short.

What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a bucket of candidates and in a block of queries.
BUCKET, BLOCK = 2_048, 256
#: The longest vectors, which give the queries their bounds.
FIRST = 1_024
#: From this cosine on, a single coordinate leaves out more than the length does.
COORDINATE_COSINE = 0.5
NO_BOUND = -(2**63)
#: Shorter vectors are multiplied out sooner than a coordinate of each is compared.
LONG = 512

#: Room for rounding in comparisons of lengths.
SLACK = 1e-9

_PACKED = "dimension int, part int, reach double, ids array<long>, numbers array<long>, least array<long>"


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best.

    Both tables hold ids and vectors of type ``array<long>``.  A query is compared with
    all vectors of its dimension but those with its own id, and gets fewer than ``k``
    rows if there are fewer.  Ties go to the smaller id.  Rows without an id, a vector
    or one of its numbers take no part, and rows that repeat an id and its vector count
    once.  Scores are exact as long as they fit a long.  Other columns are ignored.
    """
    candidates = _clean(vectors, id_column, vector_column)
    longest = candidates.orderBy(F.desc("length"), "id").limit(FIRST).select("id", "vector")
    asked = _clean(queries, id_column, vector_column).withColumn(
        "least", _bound([(r["id"], r["vector"]) for r in longest.collect()], k)("id", "vector")
    )
    found = _pairs(candidates, asked)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.mapInArrow(_best(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _pairs(candidates: DataFrame, asked: DataFrame) -> DataFrame:
    """Buckets of candidates with the blocks of queries for which they can hold a result.

    A bucket has a ``reach``, the length of its longest vector, and a block the least length
    that any of its queries needs to get its ``least`` score. Buckets that fall short of a
    block are left out by the join, before any vector is compared or moved on. Queries
    that need about the same length share a block.
    """
    parts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        candidates.select("dimension", "id", "vector", F.col("length").alias("reach"), F.lit(NO_BOUND).alias("least"))
        .repartitionByRange("dimension", F.desc("reach"), "id")
        .sortWithinPartitions("dimension", F.desc("reach"), "id")
        .mapInArrow(_packed(BUCKET, parts, max), _PACKED)
        .select("dimension", "part", F.col("reach").alias("longest"), F.struct("ids", "numbers").alias("bucket"))
    )
    needed = F.when(F.col("least") > 0, F.col("least") / F.col("length")).otherwise(0.0)
    blocks = (
        asked.select("dimension", "id", "vector", needed.alias("reach"), "least")
        .repartitionByRange("dimension", "reach", "id")
        .sortWithinPartitions("dimension", "reach", "id")
        .mapInArrow(_packed(BLOCK, parts, min), _PACKED)
        .select(
            "dimension",
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
            F.col("reach").alias("needed"),
            F.struct("ids", "numbers", "least").alias("block"),
        )
    )
    # Every block meets every part of the candidates, but only buckets within its reach.
    # Merged, since the blocks' copies shrink so well in a shuffle that they pass for small,
    # but no machine need hold them all.
    same_part = (buckets.dimension == blocks.dimension) & (buckets.part == blocks.part)
    return buckets.hint("merge").join(blocks, same_part & (F.col("longest") >= F.col("needed") * (1 - SLACK))).select(
        buckets.dimension, "bucket", "block"
    )


def _clean(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    own = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")
    )
    valid = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", F.isnotnull)
    return (
        own.where(valid)
        .distinct()
        .withColumns({"dimension": F.size("vector"), "length": F.sqrt(squares)})
    )


def _matrix(numbers: pa.ListScalar, rows: int) -> np.ndarray:
    return numbers.values.to_numpy().reshape(rows, -1)


def _quick(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floating point if their inner products are exact in it too."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0))
    if most * rows.shape[1] < 2**53:
        return rows.astype(np.float64), queries.astype(np.float64)
    return rows, queries


def _bound(first: list[tuple[int, list[int]]], k: int):
    """A score that a query's k-th result has at least, from a few long vectors."""
    alike: dict[int, list[tuple[int, list[int]]]] = {}
    for own, vector in first:
        alike.setdefault(len(vector), []).append((own, vector))
    known = {n: (np.array([i for i, _ in of]), np.array([v for _, v in of], np.int64)) for n, of in alike.items()}

    @F.arrow_udf("long")
    def least(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        out = []
        for own, vector in zip(ids.to_pylist(), vectors):
            query = vector.values.to_numpy()
            others, rows = known.get(len(query), (np.empty(0), np.empty((0, len(query)), np.int64)))
            rows, asked = _quick(rows[others != own], query)
            out.append(int(np.sort(rows @ asked)[-k]) if len(rows) >= k else NO_BOUND)
        return pa.array(out, pa.int64())

    return least


def _packed(size: int, parts: int, reached: Callable):
    """Packs rows of one dimension, as they come, into one row for each ``size``.

    ``reached`` tells a pack's ``reach`` from those of its first and last row, which are
    sorted by it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch.column("dimension").to_numpy()
            edges = np.flatnonzero(np.diff(dimensions)) + 1
            for a, b in zip([0, *edges], [*edges, len(dimensions)]):
                for start in range(a, b, size):
                    own = batch.slice(start, min(size, b - start))
                    ids = own.column("id").to_numpy()
                    # Neighbouring buckets go to different parts.
                    part = (int(ids[0]) * 0x9E3779B1 >> 12) % parts
                    numbers = own.column("vector").flatten().to_numpy()
                    reaches = own.column("reach")
                    reach = reached(reaches[0].as_py(), reaches[-1].as_py())
                    columns = [[dimensions[a]], [part], [reach], [ids], [numbers], [own.column("least").to_numpy()]]
                    longs = pa.list_(pa.int64())
                    types = [pa.int32(), pa.int32(), pa.float64(), longs, longs, longs]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)],
                        names=["dimension", "part", "reach", "ids", "numbers", "least"],
                    )

    return pack


def _best(k: int):
    """The k best of a bucket for each query of a block, as far as they reach its bound."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, block in zip(batch.column("bucket"), batch.column("block")):
                ids = bucket["ids"].values.to_numpy()
                asked, least = block["ids"].values.to_numpy(), block["least"].values.to_numpy()
                rows, queries = _quick(_matrix(bucket["numbers"], len(ids)), _matrix(block["numbers"], len(asked)))
                query, row, scores = _reached(rows, queries, least)
                other = ids[row] != asked[query]
                query, found, scores = query[other], ids[row[other]], scores[other].astype(np.int64)
                order = np.lexsort((found, -scores, query))
                query = query[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                columns = [asked[query[first]], found[order][first], scores[order][first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["query_id", "vec_id", "score"]
                )

    return best


def _reached(rows: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and product of every pair that reaches the query's ``least`` score."""
    lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
    most = lengths.max(initial=0) * np.linalg.norm(queries.astype(np.float64), axis=1)
    able = np.flatnonzero(least <= most * (1 + SLACK))
    if rows.shape[1] < LONG:
        scores = queries[able] @ rows.T
        query, row = np.nonzero(scores >= least[able, None])
        return able[query], row, scores[query, row]
    found = [(able[:0], able[:0], queries[:0, 0])]
    for query in able:
        left = _in_reach(rows, lengths, queries[query], int(least[query]))
        scores = rows[left] @ queries[query]
        reached = scores >= least[query]
        found.append((np.full(reached.sum(), query), left[reached], scores[reached]))
    query, row, scores = map(np.concatenate, zip(*found))
    return query, row, scores


def _in_reach(rows: np.ndarray, lengths: np.ndarray, query: np.ndarray, least: int) -> np.ndarray:
    """The bucket's vectors that can score ``least`` or more."""
    length = float(np.linalg.norm(query.astype(np.float64)))
    most = lengths.max(initial=0) * length
    if least <= 0 or not most:
        return np.arange(len(rows)) if least <= 0 else np.arange(0)
    cosine = least / most - SLACK
    if cosine > 1:
        return np.arange(0)
    if cosine < COORDINATE_COSINE:
        return np.flatnonzero(lengths * length >= least * (1 - SLACK))
    # A unit vector at this cosine from the query's has a coordinate near the query's.
    at = int(np.abs(query).argmax())
    own = query[at] / length
    spread = np.sqrt(max(0.0, 1 - own**2) * (1 - cosine**2)) + SLACK
    # Up to the query's own value, a vector may come closer than the bound asks.
    low = own * cosine - spread if own > -cosine else -1.0
    high = own * cosine + spread if own < cosine else 1.0
    unit = rows[:, at] / np.maximum(lengths, 1e-300)
    return np.flatnonzero((unit >= low) & (unit <= high))
