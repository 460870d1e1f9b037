"""Allow and block rules for page addresses, looked up in a trie."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundingspark.llm.common import BROADCAST_LIMIT



class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) on a host, its subdomains, and paths that begin alike."""

    host: str
    path: str
    verdict: str


class RuleTrie:
    """Rules under their host labels from right to left, then their path segments.

    The last segment of a rule's path may be cut anywhere, as a path only has to begin with it.
    """

    def __init__(self, rules: list[Rule]):
        self.root: dict = {}
        for rule in sorted(rules, key=lambda r: r.verdict, reverse=True):
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, rest = rule.path.split("/")
            node = node.setdefault("/", {})
            for segment in whole:
                node = node.setdefault("/" + segment, {})
            node.setdefault("", {})[rest] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host, and of these the longest path; ``allow`` wins ties."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            best = self._longest_path(node.get("/"), segments) or best
        return best

    @staticmethod
    def _longest_path(node: dict | None, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            if node is None:
                break
            fits = [rest for rest in node.get("", ()) if segment.startswith(rest)]
            if fits:
                best = node[""][max(fits, key=len)]
            node = node.get("/" + segment)
        return best


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to the path, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _blocks(rules: DataFrame, limit: int) -> Iterator[list[Rule]]:
    rules = rules.where("host is not null").select("host", F.coalesce("path", F.lit("")), "verdict").distinct()
    size = rules.agg(F.sum(400 + 4 * F.length(F.concat_ws("", *rules.columns)))).first()[0] or 0
    blocks = size // limit + 1
    for i in range(blocks):
        part = rules.where(F.pmod(F.xxhash64(*rules.columns), F.lit(blocks)) == i)
        yield [Rule(*r) for r in part.collect()]


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """The verdict on each page's ``url``, by the most specific rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Returns ``page_id``, ``host``, ``path``,
    ``rule`` (host and path, null if none fits) and ``verdict`` (then ``default``).  Null
    addresses and those without ``://`` have an empty host and path and fit no rule.  A rule
    with a longer host wins, then one with a longer path, then ``allow``.  Rules go to the tasks
    in blocks of at most ``limit`` bytes, of which the most specific find counts.
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    finds = [_finder(spark, block)("host", "path") for block in _blocks(rules, limit)]
    best = F.sort_array(F.filter(F.array(*(_rank(f) for f in finds)), lambda r: r.isNotNull()), asc=False)
    found = parsed.withColumn("best", F.get(best, F.lit(0)))
    return found.select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _finder(spark: SparkSession, rules: list[Rule]) -> Callable[..., Column]:
    sent, ready = spark.sparkContext.broadcast([tuple(r) for r in rules]), []

    @F.arrow_udf("struct<host: string, path: string, verdict: string>")
    def find(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if not ready:
            ready.append(RuleTrie([Rule(*r) for r in sent.value]))
        found = (ready[0].find(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
        return pa.array([r and r._asdict() for r in found], pa.struct([(x, pa.string()) for x in Rule._fields]))

    return find


def _rank(found: Column) -> Column:
    """Sorts the most specific find last, and ``allow`` after ``block``."""
    host, path, verdict = (found.getField(x) for x in Rule._fields)
    return F.when(
        found.isNotNull(),
        F.struct(
            F.length(host).alias("host_size"),
            F.length(path).alias("path_size"),
            (verdict == "allow").alias("allowed"),
            F.concat(host, path).alias("rule"),
            verdict.alias("verdict"),
        ),
    )
