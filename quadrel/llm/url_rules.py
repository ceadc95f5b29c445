"""Filters pages by their address.

Stated rules for hosts and paths come first.  Addresses that none of them fits are
judged by association rules: Spark's FP-growth mines which combinations of address
tokens go with which verdict, and the rules with enough confidence and support are
looked up through an index over their rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks the items of a transaction that are verdicts.
VERDICT = "verdict="
#: What is added to pages.
ADDED = ("host", "path", "rule", "verdict")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts like this."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, lower-cased; empty for null or without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    cases = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host) - len(r.path), r))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def tokens(url: Column) -> Column:
    """The distinct parts of an address that can tell pages apart, sorted.

    Host names count from the right, so that a domain is told from a subdomain.
    Numbers and the query's values are left out.  A null address has no tokens.
    """
    names = F.reverse(F.split(host_of(url), r"\."))
    hosts = F.transform(names, lambda name, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), name))
    steps = F.transform(F.split(path_of(url), "[/.]"), lambda x: F.concat(F.lit("path="), x))
    asked = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    found = F.concat(hosts, steps, F.transform(asked, lambda x: F.concat(F.lit("query="), x)))
    telling = F.filter(found, lambda x: ~x.rlike(r"=\d*$"))
    return F.coalesce(F.array_sort(F.array_distinct(telling)), F.array().cast("array<string>"))


def mined_rules(judged: DataFrame, support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """Association rules from a table of ``tokens`` and ``verdict``.

    Returns ``needed`` (the tokens that must all be there), ``verdict``, ``confidence``
    and ``support`` of the rules with at least the given support and confidence.  Rows
    without a verdict teach nothing, and an empty table gives no rules.
    """
    rows = judged.where("verdict IS NOT NULL").select(
        F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows)
    return (
        model.associationRules.withColumn("verdict", F.element_at("consequent", 1))
        .where(F.col("verdict").startswith(VERDICT) & ~F.exists("antecedent", lambda x: x.startswith(VERDICT)))
        .select(
            F.col("antecedent").alias("needed"),
            F.substring_index("verdict", "=", -1).alias("verdict"),
            "confidence",
            "support",
        )
    )


def mined_verdicts(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest rule that fits, for each distinct ``tokens`` array.

    Of equally sure rules the one with more support counts, then the verdict that comes
    first.  Arrays that no rule fits have no row.
    """
    known = addresses.select("tokens").distinct()
    counts = known.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    numbered = rules.withColumn("rule", F.struct("confidence", "support", F.col("verdict"), "needed"))
    index = (
        numbered.select("rule", F.explode("needed").alias("token"))
        .join(counts, "token")
        .groupBy("rule")
        .agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    )
    fitting = (
        known.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("rule.needed", "tokens")) == 0)
    )
    surest = F.struct(-F.col("rule.confidence"), -F.col("rule.support"), F.col("rule.verdict").alias("verdict"))
    return fitting.groupBy("tokens").agg(F.min(surest)["verdict"].alias("mined"))


def judged(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    default: str = "allow",
    support: float = 0.005,
    confidence: float = 0.8,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    ``rule`` is the stated rule that fits, or null.  Addresses without one get the
    verdict of the mined rules, which learn from those with one, and the default where
    no mined rule fits.  Columns of these names are replaced; all others are kept.
    """
    url = F.col(url_column)
    host, path = host_of(url), path_of(url)
    marked = pages.select(
        F.struct("*").alias("page"),
        tokens(url).alias("tokens"),
        host.alias("host"),
        path.alias("path"),
        stated_rule(host, path, rules).alias("stated"),
    )
    learned = mined_rules(marked.select("tokens", "stated.verdict"), support, confidence)
    found = marked.join(mined_verdicts(marked.where("stated IS NULL"), learned), "tokens", "left")
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c not in ADDED]
    verdict = F.coalesce("stated.verdict", "mined", F.lit(default)).alias("verdict")
    return found.select(*kept, "host", "path", "stated.rule", verdict)
