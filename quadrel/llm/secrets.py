"""Finds secrets in texts: by how they are written, and by how random they look.

Stated patterns find assigned passwords, access keys and long hexadecimal numbers. All
other unbroken strings are candidates. A window slides over each, and the counts of the
characters within, updated by the one that enters and the one that leaves, give its
Shannon entropy. How much is too much depends on the classes of characters in the window:
sixteen digits can't be as surprising as sixty-four letters and signs. Strings that fully
match an allow-list, such as words joined by hyphens, are no candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from math import log2

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of stated patterns with the group that holds the secret and its least length.
#: An assigned name is written in either case.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
ENTROPY = "entropy"

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{WINDOW},}}")
#: Bits a character from which a window is random, by the classes of characters in it.
#: Random windows of these classes have 3.4, 4.0, 4.1 and 4.1 on average, or 3.8 where
#: letters are capitals only.
LEAST_BITS = {"hexadecimal": 3.0, "letters and digits": 3.4, "letters": 3.8, "letters and signs": 3.8}
#: Strings that are harmless however random they look.
ALLOWED = (
    # Words and short numbers, run together or joined by signs: names, paths, addresses.
    r"(?:[A-Z][a-z]++|[a-z]{3,}+|[A-Z]{2,}+(?![0-9])|[0-9]{1,8}+(?![0-9])|[-+/_])++",
    # Identifiers in the 8-4-4-4-12 form.
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    # The alphabet that encodings are defined by.
    r"[A-Z]*ABCDEFGHIJKLMNOPQRSTUVWXYZ[a-z0-9+/_-]*",
)

SPANS = "array<struct<kind:string,start:long,end:long>>"


def secrets(text: Column | str, allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets of a text: ``kind``, ``start`` and ``end``, which is exclusive.

    Places count characters. The spans are sorted by start, then in the order of
    :data:`PATTERNS` with ``entropy`` last. Spans of different kinds may overlap, but a
    random string within another span isn't told twice. ``allowed`` holds patterns of
    strings that no entropy makes a secret; it doesn't affect the stated patterns. A null
    or empty text has no secrets.
    """
    harmless = "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"

    def found(texts: pd.Series) -> pd.Series:
        known = re.compile(harmless)
        return pd.Series([spans(text, known) if text else [] for text in texts])

    return F.pandas_udf(found, SPANS)(text)


def spans(text: str, harmless: re.Pattern) -> list[dict]:
    """All secrets of one text."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), place, kind, match.end()))
    stated = [(start, end) for start, _, _, end in found]
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if any(a <= start and end <= b for a, b in stated) or harmless.fullmatch(match[0]):
            continue
        if is_random(match[0]):
            found.append((start, len(PATTERNS), ENTROPY, end))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def is_random(candidate: str) -> bool:
    """Tells whether any window of the candidate has more entropy than its classes allow for."""
    counts, classes, surplus = Counter(), Counter(), 0.0
    for i, entering in enumerate(candidate):
        surplus += _weight(counts[entering] + 1) - _weight(counts[entering])
        counts[entering] += 1
        classes[_class(entering)] += 1
        if i >= WINDOW:
            leaving = candidate[i - WINDOW]
            surplus += _weight(counts[leaving] - 1) - _weight(counts[leaving])
            counts[leaving] -= 1
            classes[_class(leaving)] -= 1
        if i >= WINDOW - 1 and log2(WINDOW) - surplus / WINDOW >= _least_bits(classes):
            return True
    return False


def _weight(count: int) -> float:
    return count * log2(count) if count else 0.0


def _class(character: str) -> str:
    if character.isdigit():
        return "digit"
    if character in "abcdefABCDEF":
        return "a to f"
    return "letter" if character.isalpha() else "sign"


def _least_bits(classes: Counter) -> float:
    """Numbers alone are no secrets: they are amounts, times and identifiers."""
    if classes["sign"]:
        return LEAST_BITS["letters and signs"] if classes["letter"] else float("inf")
    if not classes["digit"]:
        return LEAST_BITS["letters"]
    if classes["letter"]:
        return LEAST_BITS["letters and digits"]
    return LEAST_BITS["hexadecimal"] if classes["a to f"] else float("inf")
