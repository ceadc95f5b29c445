"""Byte-pair encoding and decoding with a published vocabulary.

Texts are cut into words, and the words of new chunks of text are encoded together by a
*pair occurrence index*: it maps each pair of symbols, by its rank, to all positions where
the pair stands. Ranks are merged in ascending order. A pair holds only tokens of lower
ranks, so a rank that is done never becomes active again.

The vocabulary file is read once where the query is planned and travels with
the tasks; its size is fixed and does not grow with the data.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Chunks of text kept with their tokens between batches; beyond it the store starts anew.
REMEMBERED_CHUNKS = 400_000
#: Texts are encoded together until they hold so many characters.
GROUP_CHARS = 2_000_000
#: Texts are cut at white space into pieces of about so many characters.
PIECE_CHARS = 1_000_000
#: Marks in the list of symbols: a word's end, and a symbol merged into the one before.
END, TAKEN = -1, -2
#: Words share an index until they have so many letters, which bounds its memory.
MERGED_LETTERS = 200_000


def read_vocabulary(path: str) -> str:
    """The vocabulary file's JSON, checked for the form that :class:`Codec` reads."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    model = json.loads(text)["model"]
    if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
        raise ValueError(f"{path}: expected a BPE vocabulary with word ends")
    return text


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    letters, spare = [], 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class Codec:
    """Encodes and decodes with one vocabulary, remembering the words it has seen."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self._ids = model["vocab"]
        self._specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (self._ids | self._specials).items()}
        self._names = np.array([names.get(i) for i in range(max(names) + 1)], object)
        letters = _byte_letters()
        ends = model["end_of_word_suffix"]
        self._first = np.array([self._ids[letter] for letter in letters])
        self._last = np.array([self._ids[letter + ends] for letter in letters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: By rank: the two tokens of the pair and the one that they form.
        self._merges = np.array([[self._ids[a], self._ids[b], self._ids[a + b]] for a, b in merges])
        made = np.full(max(self._ids.values()) + 1, -1)
        made[self._merges[:, 2]] = np.arange(len(merges))
        if (made[self._merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError("a pair comes before one of its tokens is formed")
        self._triples = list(map(tuple, self._merges.tolist()))
        #: For each token, the ranks of its pairs by the token that follows or goes before.
        self._following: dict[int, dict[int, int]] = {}
        self._leading: dict[int, dict[int, int]] = {}
        for rank, (a, b, _) in enumerate(self._triples):
            self._following.setdefault(a, {})[b] = rank
            self._leading.setdefault(b, {})[a] = rank
        pairs = (self._merges[:, 0] << 32) | self._merges[:, 1]
        self._pair_order = np.argsort(pairs)
        self._pairs = pairs[self._pair_order]
        pattern = next(
            step["pattern"]["Regex"]
            for step in spec["pre_tokenizer"]["pretokenizers"]
            if step["type"] == "Split"
        )
        # The regex module's \s also takes U+001C to U+001F, which aren't white space.
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self._specials, key=len, reverse=True))) + ")"
        )
        self._forget()

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in a row, and how many each text has; null counts as empty."""
        ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for found, lengths in self._looked_up(texts):
            ends = np.cumsum(self._sizes[found])
            shift = self._starts[found] - ends + self._sizes[found]
            at = np.repeat(shift, self._sizes[found]) + np.arange(ends[-1] if len(ends) else 0)
            ids.append(self._tokens[at])
            counts.append(lengths)
        return np.concatenate(ids), np.concatenate(counts)

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """How many tokens each text has."""
        return np.concatenate([np.empty(0, np.int64), *(n for _, n in self._looked_up(texts))])

    def _looked_up(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of texts: the stored chunks they consist of, and their token counts."""
        for group in _groups(texts):
            if len(self._known) > REMEMBERED_CHUNKS:
                self._forget()
            # Looking up a chunk that isn't stored yet gives it the next number.
            number, first = self._known.__getitem__, len(self._known)
            rows = [np.fromiter(map(number, chain(*self._parts(text))), np.int32) for text in group]
            self._learn(list(islice(self._known, first, None)))
            found = np.concatenate([np.empty(0, np.int32), *rows])
            total = np.append(0, np.cumsum(self._sizes[found]))
            ends = np.cumsum([len(row) for row in rows], dtype=np.int64)
            yield found, np.diff(total[ends], prepend=0)

    def _parts(self, text: str | None) -> Iterator[list[str]]:
        """A text's chunks and special tokens, in their order."""
        for i, part in enumerate(self._special.split(text or "")):
            if i % 2:
                yield [part]
            else:
                yield from (_chunks(_normal(piece)) for piece in _pieces(part))

    def _forget(self) -> None:
        """Starts the store of chunks anew, with the special tokens in it."""
        self._known = _Numbers((token, i) for i, token in enumerate(self._specials))
        self._tokens = np.array(list(self._specials.values()), np.int32)
        self._sizes = np.ones(len(self._specials), np.int64)
        self._starts = np.arange(len(self._specials))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names, joined by one space; unknown ids are left out."""
        known = ids[(ids >= 0) & (ids < len(self._names))]
        return " ".join(filter(None, self._names[known].tolist()))

    def _learn(self, chunks: list[str]) -> None:
        """Stores the tokens of new chunks."""
        if not chunks:
            return
        words = [(chunk,) if chunk.isalpha() else self._words.findall(chunk) for chunk in chunks]
        chunk = np.repeat(np.arange(len(chunks)), list(map(len, words)))
        word, tokens = self._merged_words([word.encode() for own in words for word in own])
        sizes = np.bincount(chunk[word], minlength=len(chunks))
        self._starts = np.append(self._starts, len(self._tokens) + np.cumsum(sizes) - sizes)
        self._sizes = np.append(self._sizes, sizes)
        self._tokens = np.append(self._tokens, tokens.astype(np.int32))

    def _merged_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of the word and the token, for all tokens of all words in order."""
        found, start, letters = [], 0, 0
        for end, word in enumerate(words, 1):
            letters += len(word)
            if letters >= MERGED_LETTERS or end == len(words):
                own, tokens = self._merged(words[start:end])
                found.append((own + start, tokens))
                start, letters = end, 0
        return tuple(map(np.concatenate, zip(*found)))

    def _merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merges words by an index from each pair's rank to its positions in all of them.

        A mark ends each word, and no pair holds a mark. Ranks are applied in ascending
        order, each at all its positions from left to right, and the pairs that a merge
        forms on either side go into the index.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes) - 1
        letters = np.frombuffer(b"".join(word + b" " for word in words), np.uint8)
        first = self._first[letters]
        first[ends - 1] = self._last[letters[ends - 1]]
        first[ends] = END
        positions = self._positions(first)
        # Arrays of small integers take an eighth of the memory of lists.
        symbols = array("i", first.astype(np.intc).tobytes())
        after = array("i", range(1, len(symbols) + 1))
        before = array("i", range(-1, len(symbols) - 1))
        active = list(positions)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, token = self._triples[rank]
            following = self._following.get(token, {})
            leading = self._leading.get(token, {})
            starts = positions.pop(rank)
            if len(starts) > 1:
                starts.sort()
            for at in starts:
                second = after[at]
                if symbols[at] != left or symbols[second] != right:
                    continue  # an earlier merge took one of the two
                symbols[at] = token
                symbols[second] = TAKEN
                after[at] = third = after[second]
                before[third] = at
                if symbols[third] in following:
                    formed = following[symbols[third]]
                    if formed in positions:
                        positions[formed].append(at)
                    else:
                        positions[formed] = [at]
                        heappush(active, formed)
                beside = before[at]
                if symbols[beside] in leading:
                    formed = leading[symbols[beside]]
                    if formed in positions:
                        positions[formed].append(beside)
                    else:
                        positions[formed] = [beside]
                        heappush(active, formed)
        tokens = np.frombuffer(symbols, np.intc)
        kept = tokens >= 0
        return np.repeat(np.arange(len(words)), sizes)[kept], tokens[kept]

    def _positions(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """Where each rank's pair starts."""
        pairs = (symbols[:-1] << 32) | symbols[1:]
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        at = np.flatnonzero((self._pairs[found] == pairs) & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
        ranks = self._pair_order[found[at]]
        order = np.argsort(ranks, kind="stable")
        starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        parts = np.split(at[order], starts[1:])
        return {rank: part.tolist() for rank, part in zip(ranks[order][starts].tolist(), parts)}


def _groups(texts: Sequence[str | None]) -> Iterator[Sequence[str | None]]:
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield texts[start:end]
            start, size = end, 0
    yield texts[start:]


def _normal(text: str) -> str:
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    # Letters are lower-cased one by one: a sigma ending a word stays a plain one.
    return text.replace("Σ", "σ").lower()


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _chunks(text: str) -> list[str]:
    """Parts of a text that no word reaches across."""
    if _SEPARATORS.search(text):
        return _WHITE.split(text)
    if b"!!" not in text.encode("latin-1", "replace").translate(_SIGNS):
        # Signs that stand alone are words of their own.
        text = text.replace(",", " , ").replace(".", " . ")
    return text.split()


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces that end before white space, so that no word is cut."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        found = _SPACE.search(text, start + PIECE_CHARS)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:] if start else text


#: Characters that str.split takes for white space and the vocabulary doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Marks what is neither a letter, a number nor white space; two in a row may be one word.
_SIGNS = bytes(
    ord(" " if chr(i).isspace() or unicodedata.category(chr(i))[0] in "LN" else "!")
    for i in range(256)
)
_WHITE = regex.compile(r"\p{White_Space}+")
_SPACE = regex.compile(r"\p{White_Space}(?!\p{M})")


@lru_cache(maxsize=2)
def codec(vocabulary_json: str) -> Codec:
    """The codec of a vocabulary, kept by each worker process between batches."""
    return Codec(vocabulary_json)


def encode(text: Column | str, vocabulary_json: str) -> Column:
    """Token ids of a text column, as ``array<int>``.

    Null and empty texts give an empty array.  Special tokens written out in a
    text are encoded as such, and none is added.  Texts of any length are
    encoded whole.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids, counts = codec(vocabulary_json).encode(texts.to_pylist())
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

    return token_ids(text)


def count_tokens(text: Column | str, vocabulary_json: str) -> Column:
    """Number of tokens of a text column; 0 for null and empty texts."""

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(codec(vocabulary_json).count(texts.to_pylist()))

    return lengths(text)


def decode(token_ids: Column | str, vocabulary_json: str) -> Column:
    """Text of an ``array<int>`` column: the tokens' names joined by one space.

    Names keep the vocabulary's spelling, word ends included.  A null or empty
    array gives an empty text.
    """

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        own = codec(vocabulary_json)
        values = ids.values.to_numpy(zero_copy_only=False)
        ends = ids.offsets.to_pylist()
        found = (own.decode(values[a:b]) for a, b in zip(ends, ends[1:]))
        return pa.array(found, pa.string(), size=len(ids))

    return text(token_ids)
