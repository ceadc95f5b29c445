"""The dataset manifest, conversation repair and the secret scan.

All texts, chat turns and credentials are made up for the tests.
"""

import hashlib
import heapq
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from quadrel.llm import conversations, digests, manifest, ranks, secrets
from quadrel.llm.shipping import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- manifest


def levels_above(leaves, arity):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i : i + arity]) for i in range(0, len(below), arity)])
    return levels


def path_from(levels, place, arity):
    path = []
    for level in levels[:-1]:
        start = place - place % arity
        path.append(("".join(level[start:place]), "".join(level[place + 1 : start + arity])))
        place //= arity
    return path


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_trees_built_in_memory(spark, arity):
    sizes = {None: 1, "": 3, "a": 4, "b": 100, "z": 2, "é": 260}
    rows = [(source, i, f"old {i}", sha(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    shuffled = random.Random(3).sample(rows, len(rows))
    df = spark.createDataFrame(shuffled, "source string, n int, root string, leaf string")
    trees = {s: levels_above([r[3] for r in rows if r[0] == s], arity) for s in sizes}
    top = levels_above([trees[s][-1][0] for s in sizes], arity)
    found = manifest.with_proofs(df, "source", ["n"], arity)
    found = found.withColumns(
        {
            "right": manifest.folded("leaf", "path"),
            "wrong": manifest.folded(F.lit("x"), "path"),
            "beside": manifest.siblings("path"),
        }
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        path = path_from(trees[r.source], r.n, arity) + path_from(top, list(sizes).index(r.source), arity)
        assert [tuple(step) for step in r.path] == path
        assert r.subroot == trees[r.source][-1][0]
        assert r.root == r.right == top[-1][0] != r.wrong
        assert r.beside == "".join(before + after for before, after in path)


def test_manifest_of_repeated_rows_and_of_none(spark):
    df = spark.createDataFrame([(None, None, sha("x"))] * 5, "source string, n int, leaf string")
    found = manifest.with_proofs(df, "source", ["n"]).collect()
    assert [r.root for r in found] == [levels_above([sha("x")] * 5, 3)[-1][0]] * 5
    assert manifest.with_proofs(df.limit(0), "source", ["n"]).collect() == []


def test_fields_are_told_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    found = [r[0] for r in df.select(manifest.fields_digest("a", "b")).collect()]
    assert found == [sha("2:ab1:c"), sha("1:a2:bc"), sha("-1:-"), sha("1:--"), sha("2:é0:")]


def test_ranks_of_a_group_over_many_tasks(spark):
    rows = [("big", i % 700) for i in range(2000)] + [(None, None), (None, 3), ("small", 1)]
    df = spark.createDataFrame(rows, "g string, n int").repartition(7).select(F.struct("g").alias("g"), "n")
    groups = {}
    for r in ranks.ranked(df, "g", ["n"]).collect():
        groups.setdefault(r.g.g, []).append((r["rank"], r.n, r.size))
    for name, found in groups.items():
        values = sorted((n for g, n in rows if g == name), key=lambda n: (n is not None, n))
        assert sorted(found) == [(i, n, len(values)) for i, n in enumerate(values)]


# ---------------------------------------------------------------- conversations

NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def cheapest(turns):
    """The cheapest edits of ``(initial, fault)`` turns by trying all, least audit first."""
    waiting, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(waiting)
        if i == len(turns) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        role = "a" if state == 2 else "u"
        heapq.heappush(waiting, (cost + 3, audit + "I", i, NEXT[state][role]))
        if i == len(turns):
            continue
        initial, fault = turns[i]
        heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, state))
        if fault in ("", "truncated"):
            extra = 3 if fault else 0
            heapq.heappush(waiting, (cost + extra + 3, audit + "R", i + 1, NEXT[state][role]))
            if initial in NEXT[state]:
                heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, NEXT[state][initial]))


def test_repairs_match_trying_all_edits():
    choose = random.Random(5)
    letters = {
        "": conversations.INITIALS,
        "truncated": conversations.CUT_OFF,
        "blank": conversations.BLANK,
        "duplicate": conversations.REPEATED,
    }
    for _ in range(1500):
        turns = []
        for _ in range(choose.randint(0, 8)):
            turns += [(choose.choice("suauao"), choose.choice(["", "", *letters]))] * choose.choice([1, 1, 2, 5])
        found = conversations.repair("".join(letters[f]["suao".index(i)] for i, f in turns))
        assert (found[4], found[5].translate(str.maketrans("UAua", "RRII"))) == cheapest(turns)
        faults = [f for _, f in turns]
        assert list(found[:3]) == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_a_very_long_run_is_repaired():
    found = conversations.repair("u" * 100_001)
    assert found[4] == 3 * 50_000 + 3
    assert len(found[5]) == 100_002


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 1, "user", "One."), (2, 2, "user", "Two"), (2, 5, "user", " \n"), (2, 6, "user", "One."),
        (None, None, None, "Lost."), (None, 1, "assistant", None),
        (4, 1, "assistant", "Yes."), (4, 1, "assistant", "Yes."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("rank", F.lit(9))
    audits, turns = conversations.repaired(df)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 3, 14, "KRDD"),
        None: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 1, 0, 1, 7, "IKD"),
    }
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: (r["rank"], r.step)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines[1] == [(r[2], r[3]) for r in rows[:3]]
    assert lines[2] == [("user", "One."), ("assistant", "Two")]
    assert None not in lines
    assert lines[4] == [("user", ""), ("assistant", "Yes.")]
    audits, turns = conversations.repaired(df.limit(0))
    assert audits.collect() == turns.collect() == []


def test_digests_of_joined_texts(spark):
    rows = [("a", i, f"line {i}é") for i in range(30_000)] + [(None, 2, None), (None, 1, "x"), ("b", 1, "")]
    df = spark.createDataFrame(rows, "g string, n int, line string").repartition(5)
    found = {r.g: r.sha256 for r in digests.joined_digests(df, "g", ["n"], "line").collect()}
    assert found == {"a": sha("\n".join(r[2] for r in rows[:30_000])), None: sha("x\n"), "b": sha("")}


# ---------------------------------------------------------------- secrets


def test_stated_patterns(spark):
    cases = {
        'say API_KEY = "abcd.efgh_ijk=" now': ["assign:4:29"],
        "token=secret:abcdefghijklmnop": [],
        "xAKIA0123456789ABCD and AKIA0123456789ABC": ["access:1:19"],
        "é 0123456789abcdef0 0123456789ABCDEF": ["hex:2:19"],
        "password: 0123456789abcdef": ["assign:0:26", "hex:10:26"],
        "": [],
        None: [],
        "prose " * 50_000 + "0123456789abcdef": ["hex:300000:300016"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    for r in df.select("text", secrets.secrets("text").alias("found")).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.found] == cases[r.text]
    assert df.limit(0).select(secrets.secrets("text")).collect() == []


def found_entropy(text, allowed=secrets.ALLOWED):
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or "(?!)")
    return [text[s["start"] : s["end"]] for s in secrets.spans(text, harmless) if s["kind"] == secrets.ENTROPY]


def test_random_strings_are_found_and_words_are_not():
    choose = random.Random(7)
    for alphabet in (string.ascii_letters + string.digits, string.ascii_uppercase + "234567"):
        keys = ["".join(choose.choices(alphabet, k=40)) for _ in range(200)]
        assert sum(found_entropy(f"see {key}.") == [key] for key in keys) >= 195
    harmless = [
        "getElementsByTagName", "/usr/local/lib/python3/site-packages", "123e4567-e89b-12d3-a456-426614174000",
        "Donaudampfschifffahrtsgesellschaft", "=" * 80, "4012888888881881401288888888", "a-slug-of-words-2024-01-02",
    ]
    assert [text for text in harmless if found_entropy(text)] == []


def test_entropy_follows_the_window():
    """Counts kept up to date give the same answer as counting every window anew."""
    choose = random.Random(9)
    for _ in range(300):
        text = "".join(choose.choices("abcxyzAB01-", k=choose.randint(20, 40)))
        windows = [text[i : i + secrets.WINDOW] for i in range(len(text) - secrets.WINDOW + 1)]
        assert secrets.is_random(text) == any(map(secrets.is_random, windows))


def test_allow_list_does_not_hide_stated_secrets(spark):
    key = "Zq8xW2kLp9vR4tYb7NmC"
    assert found_entropy(key) == [key]
    assert found_entropy(key, [r"Zq8.*"]) == []
    df = spark.createDataFrame([(f"token={key}",)], "text string")
    assert len(df.select(secrets.secrets("text", [".*"])).first()[0]) == 1
