"""Finds benchmark passages in documents.

A document is looked at in windows as long as the benchmark's items.  Windows and
items get SimHash fingerprints of their five-word shingles.  Fingerprints within
:data:`RADIUS` bits of each other agree up to a few bits in at least one of eight
blocks, so an index over the blocks finds all of them.  Each candidate is then compared
exactly: the weight of the shingles it shares with the item by that of all shingles of
the two, each counting as often as it occurs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of passages with this similarity differ in about ten of 64 bits.
#: More than this many bits is over four standard deviations away.
RADIUS = 22
BLOCKS = 8
#: Items that travel with one search, by characters; more of them make more searches.
SEARCH_CHARS = 16_000_000
#: Windows compared with the items in one step.
STEP = 4_096

MATCHES = "array<struct<item_id: long, start: long, similarity: double>>"
_MATCHES = pa.list_(
    pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("similarity", pa.float64())])
)
_word = re.compile(r"\w+")


def matches(text: Column | str, items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Column:
    """The items found in a text, with the word where each fits best and the similarity.

    A text that is null or has fewer than five words holds none, and an item that is
    null or has fewer than five words is found nowhere.  A text shorter than an item is
    compared with it as a whole.  Items that repeat are all listed.  Case and
    punctuation don't count.
    """
    rows = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    searches = max(1, math.ceil(chars / SEARCH_CHARS))
    found = []
    for i in range(searches):
        share = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(searches)) == i)
        found.append(_search(Items([(r["id"], r["text"]) for r in share.collect()]))(text))
    return F.concat(*found)


def _search(items: Items):
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([items.found_in(t.as_py()) for t in texts], _MATCHES)

    return search


def _shingles(words: list[str]) -> list[str]:
    return [" ".join(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]


def _running_bits(shingles: list[str]) -> np.ndarray:
    """For each bit, by how much ones outweigh zeros in the hashes up to each shingle."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    out = np.zeros((len(shingles) + 1, 64), np.int64)
    np.cumsum(2 * bits.astype(np.int64) - 1, axis=0, out=out[1:])
    return out


def _prints(weights: np.ndarray) -> np.ndarray:
    return np.packbits(weights > 0, axis=1, bitorder="little")


class Items:
    """Benchmark items, indexed by length and by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]]):
        self._items = sorted(items, key=lambda x: (x[0] is None, x[0] or 0, x[1]))

    def __getstate__(self):
        return {"_items": self._items}

    @cached_property
    def _index(self):
        words = {w for _, t in self._items for w in _word.findall(t.lower())}
        numbers = {w: i for i, w in enumerate(sorted(words), 1)}
        known, lengths = [np.empty(0, np.uint64)], {}
        for item, text in self._items:
            words = _word.findall(text.lower())
            if len(words) < SHINGLE:
                continue
            shingles = _shingles(words)
            known.append(self._hashed(np.array([numbers[w] for w in words], np.uint64)))
            fingerprint = _prints(_running_bits(shingles)[-1:])[0]
            lengths.setdefault(len(words), []).append((item, Counter(shingles), fingerprint))
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= RADIUS // BLOCKS
        index = {}
        for length, own in lengths.items():
            prints = np.array([p for *_, p in own])
            # By block and value: which items have nearly that value there.
            index[length] = own, prints, [near[:, prints[:, b]] for b in range(BLOCKS)]
        return numbers, np.unique(np.concatenate(known)), index

    @staticmethod
    def _hashed(numbers: np.ndarray) -> np.ndarray:
        """A hash of each five words in a row, given by their numbers."""
        out = np.zeros(len(numbers) - SHINGLE + 1, np.uint64)
        for i in range(SHINGLE):
            out = (out + numbers[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(31)
        return out

    def found_in(self, text: str | None) -> list[dict]:
        words = _word.findall((text or "").lower())
        if len(words) < SHINGLE or not self._items:
            return []
        numbers, known, index = self._index
        if not index:
            return []
        own = np.fromiter((numbers.get(w, 0) for w in words), np.uint64, len(words))
        # A window without any shingle of the benchmark is like no item.
        hashes = self._hashed(own)
        shared = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        if not shared.any():
            return []
        best: dict[int, tuple[float, int, object]] = {}
        for begin, end in self._regions(np.flatnonzero(shared), max(index), len(words)):
            shingles = _shingles(words[begin:end])
            running = _running_bits(shingles)
            count = np.append(0, np.cumsum(shared[begin : begin + len(shingles)]))
            for length, (items, prints, blocks) in index.items():
                size = min(length, len(words)) - SHINGLE + 1
                if size > len(shingles):
                    continue
                starts = np.flatnonzero(count[size:] > count[:-size])
                for s in np.array_split(starts, 1 + len(starts) // STEP):
                    windows = _prints(running[s + size] - running[s])
                    for w, i in self._candidates(windows, prints, blocks):
                        item, weights, _ = items[i]
                        first = int(s[w])
                        likeness = _likeness(Counter(shingles[first : first + size]), weights)
                        if likeness >= SIMILARITY and likeness > best.get(id(weights), (0,))[0]:
                            best[id(weights)] = likeness, begin + first, item
        found = [{"item_id": i, "start": at, "similarity": x} for x, at, i in best.values()]
        return sorted(found, key=lambda m: (m["start"], m["item_id"] or 0))

    @staticmethod
    def _regions(shared: np.ndarray, longest: int, words: int) -> Iterator[tuple[int, int]]:
        """Runs of words that hold all windows around the shared shingles."""
        breaks = np.flatnonzero(np.diff(shared) > 2 * longest) + 1
        for part in np.split(shared, breaks):
            yield max(0, int(part[0]) - longest), min(words, int(part[-1]) + longest + SHINGLE)

    @staticmethod
    def _candidates(windows: np.ndarray, prints: np.ndarray, blocks: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Windows and items whose fingerprints are within the radius."""
        near = np.zeros((len(windows), len(prints)), bool)
        for b, table in enumerate(blocks):
            near |= table[windows[:, b]]
        w, i = np.nonzero(near)
        differing = np.bitwise_count(windows[w] ^ prints[i]).sum(axis=1)
        yield from zip(w[differing <= RADIUS].tolist(), i[differing <= RADIUS].tolist())


def _likeness(a: Counter, b: Counter) -> float:
    common = (a & b).total()
    return common / (a.total() + b.total() - common)
