"""Removes passages that occur earlier in the corpus, to the byte.

Every string of :data:`LENGTH` bytes that also starts earlier (in a document with a
smaller id, or further up in the same one) is removed, overlapping ones included.

Sorting every suffix of a corpus would move each byte a hundred times.  Instead the
suffixes are moved in *bundles*.  In every string of the length looked for, the
smallest of its short substrings (in an order drawn by hashing) is the string's
anchor; equal strings have equal anchors.  Neighbouring strings mostly share an
anchor, and those that do form a bundle.

1. Anchors that occur once in the corpus have no equal strings.  They are found by a
   count over hashes and left out.
2. The other bundles are range-partitioned by the bytes at their anchor, at splitters
   that Spark samples.  Each bucket sorts the suffixes of its bundles by multikey
   quicksort, and of equal ones all but the first are removed.
3. A passage shared by very many documents is dealt out over several buckets.  What
   is first in a bucket at its edge is compared across the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the strings looked for, and of what stands at an anchor.
LENGTH, ANCHOR = 100, 32
#: String starts looked at in one step.
STEP = 1 << 18
#: From here on stand rows without an id, after all others.
NO_ID = 1 << 62
#: Flags a bundle whose anchor is known to be repeated.
KNOWN = 1 << 14
#: Bytes of a string's digest.
DIGEST = 16
#: Bundles that a task remembers to tell which ones repeat.
REMEMBERED = 250_000
#: Repeated anchors that a task remembers.
SETTLED = 1_000_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

_MARKS = "slot long, id long, place long, span long"
_BUNDLES = "slot binary, id long, place long, start long, end long"
_KEPT = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes``, ``removed`` and ``kept`` of every document.

    ``removed`` lists the removed runs as structs of ``start`` and ``end``, in bytes
    of the UTF-8 text, and ``kept`` holds the bytes that are left.  A null text counts
    as empty.  Documents shorter than the strings looked for stay whole.  Rows without
    an id come after all others.  Rows that repeat both id and text are the same
    document and get the same result; other rows that share an id come in the order
    of a hash.  Other columns are ignored.
    """
    own, data = F.col(id_column).cast("long"), F.coalesce(F.encode(text_column, "UTF-8"), F.lit(b""))
    hashed = F.xxhash64(own, data)
    # Tells apart the few rows that share an id, which takes fewer bits.
    place = F.shiftrightunsigned(hashed, 24)
    texts = documents.select(
        F.coalesce(own, F.shiftrightunsigned(hashed, 2) + NO_ID).alias("id"),
        place.alias("place"),
        data.alias("bytes"),
    )
    same_anchor = Window.partitionBy("slot")
    repeated = (
        texts.select("id", "place", "bytes")
        .where(F.length("bytes") >= LENGTH)
        .mapInArrow(_marked, _MARKS)
        .withColumn("n", F.count("*").over(same_anchor))
        .where((F.col("span").bitwiseAND(F.lit(KNOWN)) > 0) | (F.col("n") > 1))
        .groupBy("id", "place")
        .agg(F.collect_set(F.col("span").bitwiseAND(F.lit(~KNOWN))).alias("spans"))
    )
    # Both joins read the same columns by the same key, so the texts are moved once.
    bundles = (
        texts.join(repeated, ["id", "place"])
        .select("id", "place", "bytes", "spans")
        .mapInArrow(_bundled, _BUNDLES)
    )
    leading = F.substring("slot", 1, ANCHOR)
    found = (
        bundles.repartitionByRange(leading, "id", "place", "start")
        .sortWithinPartitions(leading, "id", "place", "start")
        .mapInArrow(_compared, _BUNDLES)
    )
    same_string = Window.partitionBy("slot")
    where = F.struct("id", "place", "start")
    removed = (
        found.withColumn("first", F.min(where).over(same_string))
        .where((F.length("slot") < DIGEST) | (where > F.col("first")))
        .groupBy("id", "place")
        .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    )
    cut = (
        texts.join(removed, ["id", "place"], "left")
        .select("id", "place", "bytes", "runs")
        .mapInArrow(_cut, _KEPT)
    )
    kind = documents.schema[id_column].dataType
    shown = F.when(F.col("id") < NO_ID, F.col("id")).cast(kind)
    return cut.select(shown.alias(id_column), "n_bytes", "removed", "kept")


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def _anchors(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Hash at the anchor, first string, number of strings and anchor of each bundle.

    ``data`` holds texts one after the other, and no string reaches across their ends.
    """
    for start in range(0, len(data) - LENGTH + 1, STEP):
        part = data[start : start + STEP + LENGTH - 1]
        words = _words(part)
        at = np.arange(len(part) - ANCHOR + 1, dtype=np.uint64)
        hashes = words[: len(at)]
        for i in range(8, ANCHOR, 8):
            hashes = _mixed(hashes) + words[i : i + len(at)]
        hashes = _mixed(hashes)
        # With the position in the low bits, the smallest also tells where it is.
        low = np.uint64((1 << 20) - 1)
        least, width = (hashes & ~low) | at, 1
        window = LENGTH - ANCHOR + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if rest := window - width:
            least = np.minimum(least[:-rest], least[rest:])
        where = (least & low).astype(np.int64)
        near = ends[np.searchsorted(ends, start, "right") :] - start
        for end in near[: np.searchsorted(near, len(where) + LENGTH)].tolist():
            where[max(0, end - LENGTH + 1) : end] = -1
        first = np.flatnonzero(np.diff(where, prepend=-2))
        count = np.diff(first, append=len(where))
        inside = where[first] >= 0
        first, count = first[inside], count[inside]
        anchor = where[first]
        yield np.stack([hashes[anchor].view(np.int64), first + start, count, anchor - first])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bundles of each text, by the hash at their anchor.

    A bundle is told by its first string, its number of strings and its anchor.  Of
    equal anchors in a step only one is sent under its hash; all of them are known to be
    repeated and carry a flag.  The others go under a hash of their text's id.  The same
    holds for anchors that the task has sent twice before, which is enough for those two to
    be found.  So however many documents hold a passage, few rows meet under its hash.
    """
    once, twice = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        column = batch.column("bytes")
        edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[edges[0] : edges[-1]]
        edges = (edges - edges[0]).astype(np.int64)
        ids, places = batch.column("id").to_numpy(), batch.column("place").to_numpy()
        for hashes, first, count, anchor in _anchors(data, edges[1:]):
            text = np.searchsorted(edges, first, "right") - 1
            spans = ((first - edges[text]) << 15) | (count << 7) | anchor
            order = np.argsort(hashes, kind="stable")
            slots, own, spans = hashes[order], ids[text[order]], spans[order]
            again = np.zeros(len(order), bool)
            again[1:] = slots[1:] == slots[:-1]
            known = again.copy()
            known[:-1] |= again[1:]
            sent = np.flatnonzero(~again)
            keys = slots[sent] & ~0xFFFF
            settled, second = _among(keys, twice), _among(keys, once)
            again[sent[settled]] = known[sent[settled]] = True
            twice = _remembered(twice, keys[second & ~settled], SETTLED)
            once = _remembered(once, keys[~second & ~settled], REMEMBERED)
            # These only need to be spread, for which a few bits do.
            slots[again] = _mixed(own.view(np.uint64)).view(np.int64)[again] & ~((1 << 40) - 1)
            spans[known] |= KNOWN
            # Fewer bits of the hash are enough, and zeros take no room when moved.
            slots &= ~0xFFFF
            # In the order of the texts, neighbours share most bytes of id and span.
            back = np.argsort(order)
            yield _record([slots[back], own[back], places[text], spans[back]], ["slot", "id", "place", "span"])


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Tells which keys the sorted array ``known`` has."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _remembered(known: np.ndarray, new: np.ndarray, most: int) -> np.ndarray:
    """The sorted array with new keys, which starts anew when it is full."""
    if len(known) > most:
        known = known[:0]
    return np.sort(np.concatenate([known, new]), kind="stable")


def _record(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names
    )


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the bundles with a repeated anchor, from the anchor on and up to it.

    Where a bundle ends follows from its bytes, so its end is left null.
    A bundle that equals an earlier one of the task is removed as a whole.  Its bytes
    stay behind, and those that follow each other go on as one run.
    """
    names, types = ["slot", "id", "place", "start", "end"], [pa.binary(), *[pa.int64()] * 4]
    seen: dict[bytes, tuple[int, int, int]] = {}
    for batch in batches:
        rows: list[tuple] = []
        ids, places = batch.column("id").to_pylist(), batch.column("place").to_pylist()
        for own, place, text, spans in zip(ids, places, batch.column("bytes"), batch.column("spans")):
            text = text.as_py()
            run: tuple[int, int] | None = None
            for span in np.sort(spans.values.to_numpy()).tolist():
                start, count, anchor = span >> 15, span >> 7 & 127, span & 127
                end, middle = start + count + LENGTH - 1, start + anchor
                slot = text[middle:end] + text[start:middle] + bytes([anchor])
                where = own, place, start
                if seen.setdefault(slot, where) >= where:
                    seen[slot] = where
                    rows.append((slot, own, place, start, None))
                elif run and start <= run[1]:
                    run = run[0], end
                else:
                    if run:
                        rows.append((_own_slot(place, run[0]), own, place, *run))
                    run = start, end
            if run:
                rows.append((_own_slot(place, run[0]), own, place, *run))
            if len(rows) >= 20_000:
                yield _record([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
            if len(seen) > REMEMBERED:
                seen.clear()
        if rows:
            yield _record([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _own_slot(place: int, start: int) -> bytes:
    """A key shorter than a digest, spread evenly, for what needs no more comparing."""
    return ((place ^ start * int(_MIX[1])) & (1 << 64) - 1).to_bytes(8)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs to remove, from bundles that come in the order of their anchors.

    Each batch is a bucket.  Strings that are first in their bucket but whose anchor
    may also be in another one go on under their digest, to be compared with those.
    A repeated row brings the same strings again, with the same id, place and start.
    Those are no later copies.
    """
    for batch in batches:
        slots = batch.column("slot")
        ids, places, starts = (batch.column(c).to_numpy() for c in ("id", "place", "start"))
        sizes = pc.subtract(pc.binary_length(slots), 1).cast(pa.int64())
        ends = pc.coalesce(batch.column("end"), pc.add(batch.column("start"), sizes)).to_numpy()
        counts = ends - starts - LENGTH + 1
        done = pc.binary_length(slots).to_numpy() < LENGTH
        if done.any():
            yield batch.filter(pa.array(done))
        left = np.flatnonzero(~done)
        if not len(left):
            continue
        turned = slots.take(pa.array(left)).to_pylist()
        keys = [t[:ANCHOR] for t in turned]
        texts = [t[-t[-1] - 1 : -1] + t[: -t[-1] - 1] for t in turned]
        group = np.append(0, np.cumsum([a != b for a, b in zip(keys, keys[1:])])).astype(np.int64)
        open_group = (group == 0) | (group == group[-1])
        # Equal bundles: all that stand later than the first go as a whole.
        first_of: dict[bytes, int] = {}
        equal = np.array([first_of.setdefault(t, i) for i, t in enumerate(turned)])
        again = equal != np.arange(len(left))
        x, first = left[again], left[equal[again]]
        x = x[(ids[x] != ids[first]) | (places[x] != places[first]) | (starts[x] != starts[first])]
        if len(x):
            slots = pa.array([_own_slot(p, s) for p, s in zip(places[x].tolist(), starts[x].tolist())], pa.binary())
            yield _runs(slots, ids[x], places[x], starts[x], ends[x])
        # Bundles that stand alone with their anchor have nothing to be compared with.
        different = np.bincount(group[~again], minlength=group[-1] + 1)[group]
        chosen = np.flatnonzero(~again & ((different > 1) | open_group))
        if len(chosen):
            x = left[chosen]
            yield from _strings([texts[i] for i in chosen], group[chosen], open_group[chosen], ids[x], places[x], starts[x], counts[x])


def _strings(texts, group, open_group, ids, places, starts, counts) -> Iterator[pa.RecordBatch]:
    """Compares the strings of bundles, a bounded number of whole groups at a time."""
    bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    total = np.append(0, np.cumsum(counts))
    begin = 0
    for end, following in zip(bounds[1:], np.append(bounds[2:], bounds[-1])):
        if end < len(group) and total[following] - total[begin] < STEP:
            continue
        s = slice(begin, end)
        data = np.frombuffer(b"".join(texts[begin:end]), np.uint8)
        sizes = np.array([len(t) for t in texts[begin:end]])
        bundle = np.repeat(np.arange(end - begin), counts[s])
        offset = np.arange(len(bundle)) - np.repeat(total[begin:end] - total[begin], counts[s])
        at = (np.cumsum(sizes) - sizes)[bundle] + offset
        first = multikey_first(_words(data), at)
        again = np.flatnonzero(first != np.arange(len(at)))
        b, c = bundle[again], bundle[first[again]]
        later = (ids[s][b] != ids[s][c]) | (places[s][b] != places[s][c])
        later |= starts[s][b] + offset[again] != starts[s][c] + offset[first[again]]
        removed = again[later]
        if len(removed):
            b, o = bundle[removed], offset[removed]
            where = starts[s][b] + o
            # Strings that follow each other make one run.
            new = np.append(True, (np.diff(b) != 0) | (np.diff(o) != 1))
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(b)) - 1
            p = places[s][b[heads]]
            slots = pa.array([_own_slot(x, y) for x, y in zip(p.tolist(), where[heads].tolist())], pa.binary())
            yield _runs(slots, ids[s][b[heads]], p, where[heads], where[tails] + LENGTH)
        kept = open_group[s][bundle]
        kept[again] = False
        if kept.any():
            b = bundle[kept]
            where = starts[s][b] + offset[kept]
            yield _runs(_digests(_words(data), at[kept]), ids[s][b], places[s][b], where, where + LENGTH)
        begin = end


def multikey_first(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each string, the index of the first one equal to it.

    Multikey quicksort with eight bytes as one character: the strings are sorted by
    their first character, and those that tie by the next one, until none tie or the
    length is reached.
    """
    order = np.arange(len(at))
    part = np.zeros(len(at), np.int64)
    out = order.copy()
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        character = words[at[order] + depth]
        sort = np.lexsort((order, character, part))
        order, character, part = order[sort], character[sort], part[sort]
        new = np.append(True, (character[1:] != character[:-1]) | (part[1:] != part[:-1]))
        part = np.cumsum(new) - 1
        tied = np.bincount(part)[part] > 1
        order, part = order[tied], part[tied]
        if not len(order):
            return out
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    out[order] = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    return out


def _digests(words: np.ndarray, at: np.ndarray) -> pa.Array:
    """A digest of 128 bits of each string."""
    a, b = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        word = words[at + depth]
        a = _mixed(a ^ word) + _MIX[1]
        b = (_mixed(b + word) ^ _MIX[2]) * _MIX[1]
    both = np.stack([a, b], axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(at), [None, pa.py_buffer(both.tobytes())]).cast(pa.binary())


def _runs(slots: pa.Array, ids, places, starts, ends) -> pa.RecordBatch:
    return _record([slots, ids, places, starts, ends], ["slot", "id", "place", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each document's runs and cuts them out."""
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs in zip(batch.column("bytes"), batch.column("runs")):
            text, merged = text.as_py(), []
            own = ((r["start"], r["end"]) for r in runs.as_py() or ())
            for start, end in sorted(own):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(x for r in merged for x in (r["start"], r["end"])), len(text)]
            sizes.append(len(text))
            removed.append(merged)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield _record(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(run)), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"],
        )
