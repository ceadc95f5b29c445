"""Token sequences in training order, in files that a trainer reads one after the other.

Documents are encoded and cut into sequences.  A keyed permutation gives each sequence
its place in the training order, so the order looks random but needs no table and can
be worked out again.  The places are cut into ranges, and each range becomes one file
of records of equal size: what stands at a place is found by multiplication, and a
trainer that stopped goes on from the place it had reached.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrel.sources.storage import new_location

ROUNDS = 6
#: Tokens are stored as unsigned 16-bit numbers; this one fills up a sequence's record.
PADDING = 2**16 - 1

Encoder = Callable[[list[str]], list[list[int]]]


def permuted(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """A keyed permutation of the numbers from 0 to ``size - 1``.

    A Feistel network permutes the next larger square of a power of two.  A number that
    lands outside the range is permuted again until it lies inside (cycle-walking).
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), np.uint64)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        x = out[outside]
        left, right = x >> shift, x & mask
        for turn in range(ROUNDS):
            mixed = (right ^ keys[turn]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[outside] = (left << shift) | right
        outside = out >= size
    return out.astype(np.int64)


def write_shards(
    documents: DataFrame,
    encode: Encoder,
    key: str,
    length: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    folder: str | None = None,
) -> DataFrame:
    """Writes the shards and returns where each sequence is.

    The result has a row for each sequence: ``id_column``, ``part`` (which of the
    document's sequences it is), ``n_tokens``, ``slot`` (its place in the training
    order, from 0 without gaps), ``shard`` (the file's path) and ``record`` (its number
    in the file).  There are as many files as the session has shuffle partitions, or
    fewer.  Null and empty texts have no sequence.  Rows without an id are
    spread by a hash of their text.  Rows that share an id, or have none and share a text,
    have places next to each other.
    """
    spark = documents.sparkSession
    folder = folder or new_location(spark, "shards")
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    bounds = rows.agg(
        F.min("id"), F.max("id"), F.max(F.octet_length("text")), F.count_if(F.col("id").isNull())
    ).first()
    least, most, longest, unnamed = (x or 0 for x in bounds)
    # Rows without an id get numbers after the largest one, by their text.
    number = most + 1 + F.pmod(F.xxhash64("text"), F.lit(max(1, unnamed)))
    rows = rows.withColumn("id", F.coalesce("id", number))
    # No text has more tokens than bytes.
    parts = longest // length + 1
    size = (most - least + 1 + max(1, unnamed)) * parts
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = -(-size // shards)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            found = []
            for own, tokens in zip(ids.tolist(), encode(batch.column("text").to_pylist())):
                data = array("H", tokens).tobytes()
                for part, start in enumerate(range(0, len(data), 2 * length)):
                    found.append((own, part, data[start : start + 2 * length]))
            if found:
                own, part, data = zip(*found)
                place = permuted((np.array(own) - least) * parts + np.array(part), size, key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (place // width, place, own, part, data)],
                    names=["shard", "place", "id", "part", "tokens"],
                )

    schema = "shard long, place long, id long, part long, tokens binary"
    placed = rows.mapInArrow(sequences, schema).select(F.col("shard").cast("int"), "place", "id", "part", "tokens")
    index = new_location(spark, "shard-index")
    (
        placed.repartitionById(shards, "shard")
        .sortWithinPartitions("place", "tokens")
        .mapInArrow(_written(folder, length), "shard int, record long, id long, part long, n_tokens long")
        .write.parquet(index)
    )
    written = spark.read.parquet(index)
    counts = written.groupBy("shard").agg(F.count("*").alias("n"))
    # A row for each file, to number the records through.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return written.join(first, "shard").select(
        F.when(F.col("id") <= most, F.col("id")).alias(id_column),
        "part",
        "n_tokens",
        (F.col("first") + F.col("record")).alias("slot"),
        F.concat(F.lit(f"{folder}/"), _name(F.col("shard"))).alias("shard"),
        "record",
    )


def _name(shard):
    return F.format_string("%06d.tokens", shard)


def _written(folder: str, length: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes a task's shard under a name of its own, then gives it the final name.

        A task that is run again writes the same file.
        """
        store, root = fs.FileSystem.from_uri(folder)
        attempt = f"{root}/attempt-{TaskContext.get().taskAttemptId()}"
        out, shard, record = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                shard = batch.column("shard")[0].as_py()
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(attempt)
            records = np.full((batch.num_rows, length), PADDING, np.uint16)
            sizes = []
            for row, tokens in zip(records, batch.column("tokens")):
                own = np.frombuffer(tokens.as_buffer(), np.uint16)
                row[: len(own)] = own
                sizes.append(len(own))
            out.write(records.tobytes())
            numbers = np.arange(record, record + batch.num_rows)
            record += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), pa.array(numbers), batch.column("id"), batch.column("part"), pa.array(sizes, pa.int64())],
                names=["shard", "record", "id", "part", "n_tokens"],
            )
        if out is not None:
            out.close()
            store.move(attempt, f"{root}/{shard:06d}.tokens")

    return write


def read_sequences(folder: str, length: int = 256, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences from a place in the training order on, without their padding."""
    store, root = fs.FileSystem.from_uri(folder)
    files = store.get_file_info(fs.FileSelector(root))
    stride = 2 * length
    for file in sorted((f for f in files if f.path.endswith(".tokens")), key=lambda f: f.path):
        records = file.size // stride
        if slot >= records:
            slot -= records
            continue
        with store.open_input_file(file.path) as data:
            data.seek(slot * stride)
            slot = 0
            while record := data.read(stride):
                tokens = np.frombuffer(record, np.uint16)
                yield tokens[tokens != PADDING]


def rank_encoder(path: str, pattern: str) -> Encoder:
    """An encoder for a file of byte-pair ranks and its split pattern.

    The file is read here, once, and its ranks travel with the tasks.
    """
    with open(path, encoding="ascii") as file:
        ranks = file.read()

    def encode(texts: list[str]) -> list[list[int]]:
        return _encoding(ranks, pattern).encode_ordinary_batch(texts, num_threads=1)

    return encode


@lru_cache(maxsize=1)
def _encoding(ranks: str, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    own = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=own, special_tokens={})
