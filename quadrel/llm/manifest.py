"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Each group of rows is a tree, and the groups' roots are the leaves of one more tree. A
node is labelled with the interval of leaf ranks that it covers, so that an ancestor is
a node whose interval holds that of its descendant, and a node's siblings are what its
parent's interval covers beside it.

The levels of all trees are handled in buckets of :data:`LEVELS`. On the way up, nodes
meet in one row per subtree of a bucket, which has a fixed greatest size. On the way
down, the subtrees of a bucket are joined to the nodes above that cover them, and every
node takes over the path of the one above. So the number of shuffles grows with the
logarithm of the largest group, and no task depends on a group's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.llm.ranks import ranked
from quadrel.llm.stored import stored

#: Levels of a tree that are built in one step.
LEVELS = 4


def fields_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and itself.

    A null is written as ``-``, so that it differs from every text, and the lengths keep
    ``("ab", "c")`` and ``("a", "bc")`` apart.
    """
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    written = (F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts)
    return F.sha2(F.concat(*(F.coalesce(w, F.lit("-")) for w in written)), 256)


def with_proofs(leaves: DataFrame, group: str, order: Sequence[str], arity: int = 3) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    ``leaf`` holds a row's digest. The leaves of a group follow ``order``, and the groups
    follow ``group``; nulls come first, texts compare by bytes, and rows that are tied
    follow their digests. As long as a tree has several nodes, every ``arity``
    neighbours (the last ones may be fewer) become the digest of their joined digests.

    ``path`` has an entry for each digest between leaf and root, from the leaf up:
    ``before`` and ``after`` join the digests of the siblings on either side. Both are
    empty where a node has no siblings. See :func:`folded` and :func:`siblings`.

    Other columns stay, but for those with a name of the three. Repeated rows are leaves
    of their own. An empty table gives an empty one.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(
        F.struct(group).alias("tree"), F.col("leaf").alias("digest"), F.struct(*kept).alias("item")
    )
    lower, subroots = _grown(ranked(rows, "tree", [*(f"item.{c}" for c in order), "digest"]), arity)
    tops = subroots.select(F.struct(F.lit(0)).alias("tree"), "digest", F.struct("tree", "size", "digest").alias("item"))
    upper, roots = _grown(ranked(tops, "tree", ["item.tree"]), arity)
    ends = roots.select(
        "tree", "size", F.struct(F.col("digest").alias("root")).alias("top"), F.lit(None).cast(PATH).alias("path")
    )
    found = _attached(upper, ends, arity).select(
        "item.tree", "item.size", F.struct("item.digest", "top.root").alias("top"), "path"
    )
    every = _attached(lower, found, arity)
    return every.select("item.*", F.col("top.digest").alias("subroot"), "top.root", "path")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that ``leaf`` leads to along ``path``: the true one only if the leaf is."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def siblings(path: Column | str) -> Column:
    """All siblings' digests along a path as one text, from the leaf up and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


#: Type of a path.
PATH = "array<struct<before:string,after:string>>"


def _grown(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The subtrees of each bucket of levels, lowest first, and every tree's root."""
    nodes = leaves.select("tree", "size", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "digest", "item")
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    buckets, roots, width = [], [], 1
    while not buckets or width < tallest:
        width *= arity**LEVELS
        buckets.append(stored(_subtrees(nodes, width, arity)))
        tops = buckets[-1].select("tree", "size", F.inline(f"level{LEVELS}"), F.lit(None).alias("item"))
        roots.append(tops.where(F.col("size") <= width).select("tree", "size", "digest"))
        nodes = tops.where(F.col("size") > width)
    return buckets, reduce(DataFrame.union, roots)


def _subtrees(nodes: DataFrame, width: int, arity: int) -> DataFrame:
    """One row for each ``width`` leaf ranks, with the nodes of every level within."""
    start = (F.col("lo") - F.col("lo") % width).alias("start")
    run = F.collect_list(F.struct("lo", "hi", "digest", "item"))
    found = nodes.groupBy("tree", "size", start).agg(run.alias("nodes"))
    by_place = F.array_sort("nodes", lambda a, b: F.signum(a["lo"] - b["lo"]).cast("int"))
    found = found.withColumn("nodes", by_place).withColumn(
        "level0", F.transform("nodes", lambda n: F.struct(n["lo"], n["hi"], n["digest"]))
    )
    for k in range(LEVELS):
        found = found.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}"), arity))
    return found


def _is_root(level: Column) -> Column:
    return (level[0]["hi"] - level[0]["lo"]) == F.col("size")


def _parents(level: Column, arity: int) -> Column:
    """The nodes above a level's nodes; a tree's root stays as it is."""

    def parent(i: Column) -> Column:
        run = F.slice(level, i * arity + 1, F.lit(arity))
        digest = F.sha2(F.array_join(F.transform(run, lambda n: n["digest"]), ""), 256)
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"), digest.alias("digest"))

    last = F.floor((F.size(level) - 1) / arity).cast("int")
    return F.when(_is_root(level), level).otherwise(F.transform(F.sequence(F.lit(0), last), parent))


def _attached(buckets: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Every leaf's ``item`` with its tree's ``top`` and the path from the leaf on.

    ``tops`` has a row for each tree: its size, ``top`` and the path from its root on.
    """
    width = (arity**LEVELS) ** len(buckets)
    above = None
    for bucket in reversed(buckets):
        below = width // arity**LEVELS
        own = (F.col("size") <= width) & ((F.col("size") > below) | F.lit(below == 1))
        starting = tops.where(own).select("tree", F.lit(0).cast("long").alias("start"), "top", "path")
        above = starting if above is None else above.union(starting)
        nodes = bucket.join(above, ["tree", "start"]).select(
            "tree", "top", F.col("path").alias("rest"), F.inline(F.transform("nodes", _with_steps))
        )
        path = F.concat("steps", F.coalesce("rest", F.array().cast(PATH)))
        above = nodes.select("tree", F.col("lo").alias("start"), "top", path.alias("path"))
        width = below
    return nodes.select("item", "top", path.alias("path"))


def _with_steps(node: Column) -> Column:
    """A subtree's node with its siblings on each level up to the subtree's top."""
    steps = [_step(F.col(f"level{k}"), F.col(f"level{k + 1}"), node) for k in range(LEVELS)]
    return F.struct(node["lo"].alias("lo"), node["item"].alias("item"), F.array_compact(F.array(*steps)).alias("steps"))


def _step(level: Column, parents: Column, node: Column) -> Column:
    """What the interval of the parent above ``node`` covers left and right of the level's own node."""

    def covers(outer: Column, inner: Column) -> Column:
        return (outer["lo"] <= inner["lo"]) & (inner["hi"] <= outer["hi"])

    def joined(chosen) -> Column:
        return F.array_join(F.transform(F.filter(level, chosen), lambda n: n["digest"]), "")

    def beside(parent: Column) -> Column:
        before = joined(lambda n: covers(parent, n) & (n["hi"] <= node["lo"]))
        after = joined(lambda n: covers(parent, n) & (n["lo"] >= node["hi"]))
        return F.struct(before.alias("before"), after.alias("after"))

    found = F.transform(F.filter(parents, lambda p: covers(p, node)), beside)
    return F.when(~_is_root(level), found[0])
