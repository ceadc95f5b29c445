"""Finds broken turns in conversations and repairs each with the fewest changes.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant, as ``(s?(ua)+)?`` says of the roles' initials.
Turns can be kept, given another role or deleted, and empty ones can be inserted.

What an edit costs depends only on the turn's initial and fault, its *symbol*, and on
which of four states the repaired part before it ends in. So each symbol is a small
matrix of costs from state to state, where adding takes the place of multiplying and the
minimum that of adding. A run of equal symbols is a power of that matrix, put together
from cached powers of two; going through the runs backwards gives what is left to pay
from each state. The choices are then unrolled from the front.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.llm.manifest import fields_digest
from quadrel.llm.ranks import ranked
from quadrel.llm.stored import stored

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Roles' initials, and the symbols of turns with these initials by fault; "o" is any other.
INITIALS, CUT_OFF, BLANK, REPEATED = "suao", "SUAO", "0123", "4567"
#: Where each initial leads from the start, a system, a user and an assistant turn.
STATES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: What is left to insert after the last turn, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Symbols of a conversation that are gathered into one text at a time.
BLOCK = 65_536

REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, edits string"
Costs = tuple[int, ...]


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each conversation's faults and edits, and the turns after the repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns are
    taken in the order of ``turn``, nulls first. Tied turns follow their role and then a
    digest of their text. A null role or text counts as one space, a null ``conv_id`` is a
    conversation, and other columns are ignored.

    The first result has a row for each ``conv_id``:

    * ``gaps``: numbers missing between the lowest and the highest ``turn``;
    * ``blank``, ``duplicate`` and ``truncated``: turns by their first fault, which is to
      hold white space only, to repeat an earlier turn's role and text, or not to end
      with a full stop, exclamation or question mark;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` of the repair, and its ``audit``: Keep, Rerole, Delete and Insert by their
      initials. Of several cheapest repairs it is the one whose audit sorts first.

    The second has the repaired turns: ``conv_id``, ``rank`` and ``step``, which order
    them, ``role`` and ``text``.

    No text is gathered. An audit is one value with a letter for each turn, so each
    conversation's symbols, a byte a turn, meet in one task.
    """
    told = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    told = told.withColumn("same", F.unhex(fields_digest(F.col("conversation.conv_id"), "role", "text")))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.substring("role", 1, 1)
    signs = told.select(
        "conversation",
        "turn",
        "role",
        "same",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (last == "").alias("is_blank"),
        (~last.isin(*SENTENCE_ENDS)).alias("is_cut_off"),
    )
    placed = ranked(signs, "conversation", ["turn", "role", "same"])
    first = placed.groupBy("same").agg(F.min("rank").alias("rank")).withColumn("is_first", F.lit(True))
    placed = stored(placed.join(first, ["same", "rank"], "left").withColumn("symbol", _symbol()))
    audits = _audits(placed)
    return audits.select("conversation.conv_id", *AUDIT), _repaired_turns(told, placed, audits)


AUDIT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _symbol() -> Column:
    initial = F.col("initial")
    return (
        F.when(F.col("is_blank"), F.translate(initial, INITIALS, BLANK))
        .when(F.col("is_first").isNull(), F.translate(initial, INITIALS, REPEATED))
        .when(F.col("is_cut_off"), F.translate(initial, INITIALS, CUT_OFF))
        .otherwise(initial)
    )


def _audits(placed: DataFrame) -> DataFrame:
    """Gathers each conversation's symbols, block by block, and works out its repair."""
    block = F.floor(F.col("rank") / BLOCK).alias("rank")
    blocks = placed.groupBy("conversation", block).agg(_in_order("symbol").alias("symbols"))
    whole = blocks.groupBy("conversation").agg(_in_order("symbols").alias("symbols"))
    spans = placed.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    repair = F.pandas_udf(_repairs, REPAIR)
    found = whole.join(spans, "conversation").select("conversation", "gaps", repair("symbols").alias("repair"))
    found = stored(found.select("conversation", "gaps", "repair.*"))
    return found.withColumn("audit", F.translate("edits", "UAua", "RRII"))


def _in_order(column: str) -> Column:
    pieces = F.array_sort(F.collect_list(F.struct("rank", column)))
    return F.array_join(F.transform(pieces, lambda piece: piece[column]), "")


def _repaired_turns(told: DataFrame, placed: DataFrame, audits: DataFrame) -> DataFrame:
    """Applies the edits. The turns that stay have different texts, which identify them."""
    of_each_turn = F.regexp_extract_all("edits", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))
    edits = audits.select("conversation", F.posexplode(of_each_turn).alias("rank", "edits"))
    edited = edits.join(placed.select("conversation", "rank", "same"), ["conversation", "rank"], "left")
    steps = edited.select("conversation", "rank", "same", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    old = steps.where(F.col("edit").isin("K", "U", "A"))
    texts = told.groupBy("same").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
    kept = old.join(texts, "same").select(
        "conversation.conv_id", "rank", "step", F.coalesce(new_role, "role").alias("role"), "text"
    )
    new = steps.where(F.col("edit").isin("u", "a"))
    return kept.unionByName(
        new.select("conversation.conv_id", "rank", "step", new_role.alias("role"), F.lit("").alias("text"))
    )


def _repairs(symbols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair(text) for text in symbols], columns=[c.split()[0] for c in REPAIR.split(", ")])


def repair(symbols: str) -> tuple:
    """Counts a conversation's faults and finds its cheapest repair.

    The edits are K to keep a turn, D to delete it, U and A to give it to the user or the
    assistant, u and a to insert one of theirs.
    """
    roles = symbols.translate(str.maketrans(CUT_OFF + BLANK + REPEATED, INITIALS * 3))
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    counts = [sum(map(symbols.count, kind)) for kind in (BLANK, REPEATED, CUT_OFF)]
    to_delete = symbols.translate(str.maketrans(BLANK + REPEATED, "x" * 8))
    runs = [(symbol, len(list(run))) for symbol, run in groupby(to_delete)]
    left = [AT_END]
    for symbol, length in reversed(runs):
        left.append(_before(symbol, length, left[-1]))
    cost, state, edits = left.pop()[0], 0, []
    for symbol, length in runs:
        letters, state = _choices(symbol, length, state, _relative(left.pop()))
        edits.append(letters)
    edits.append({0: "", 1: "ua", 2: "a", 3: ""}[state])
    return (*counts, illegal, cost, "".join(edits))


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and the state that it leads to."""
    found = [("D", DELETE, state)]
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        if symbol.lower() in STATES[state]:
            found.append(("K", extra, STATES[state][symbol.lower()]))
        found += [(r.upper(), REROLE + extra, to) for r, to in STATES[state].items() if r != "s"]
    return found


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs from state to state over ``2 ** exponent`` equal turns."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*half)) for row in half)
    never = 1 << 60
    rows = []
    for state in range(len(STATES)):
        row, paid = [never] * len(STATES), 0
        for _ in STATES:
            for _, cost, to in _edits(symbol, state):
                row[to] = min(row[to], paid + cost)
            state, paid = _inserted(state)[1], paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _inserted(state: int) -> tuple[str, int]:
    return next((role, to) for role, to in STATES[state].items() if role != "s")


def _before(symbol: str, length: int, after: Costs) -> Costs:
    """What is left to pay before a run, given what is left after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, exponent))
    return after


@lru_cache(maxsize=1024)
def _choices(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a run from ``state`` on, and the state that they end in."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        first, state = _choices(symbol, half, state, _relative(_before(symbol, length - half, after)))
        second, state = _choices(symbol, length - half, state, after)
        return first + second, state
    left, letters = _before(symbol, 1, after), ""
    while True:
        role, to = _inserted(state)
        ways = {"I": (INSERT + left[to], role, to)}
        for letter, cost, to in _edits(symbol, state):
            ways["R" if letter in "UA" else letter] = (cost + after[to], letter, to)
        chosen = min(way for way, (cost, _, _) in ways.items() if cost == left[state])
        letters, state = letters + ways[chosen][1], ways[chosen][2]
        if chosen != "I":
            return letters, state


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)
