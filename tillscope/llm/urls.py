"""Allow or block web addresses: by rules where one fits, else by the host's place in the link graph.

Trust flows along links from hosts that rules allow, distrust flows against them from hosts that
rules block: a host that trusted ones link to gains trust, a host that links to blocked ones loses it.
Both are personalised PageRanks over links between hosts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import written

DAMPING = 0.85
#: Ranks have settled when the rounds between two written tables change them by no more in all; trust and distrust add up to 1 each at most.
SETTLED = 1e-4
#: Rounds between two written tables.
ROUNDS_AT_ONCE = 6
#: Distrust over trust from which a host is blocked.
MAX_DISTRUST = 2.0


class Rule(NamedTuple):
    """verdict: allow or block. host: also fits its subdomains. path: how the address's path must begin."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both are empty if it is NULL or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: str, path: str, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Addresses that pages link to in full, as (source, target)."""
    targets = F.regexp_extract_all(html_column, F.lit(r"(?i)\bhref\s*=\s*[\"']?(https?://[^\"'\s>]+)"), 1)
    return pages.select(F.col(url_column).alias("source"), F.explode(targets).alias("target"))


def host_ranks(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``hosts`` (host, allowed, blocked: pages by rule) and ``links`` (source, target: addresses).

    Rounds are repeated until the ranks have settled. Links inside a host don't count. A rank that a host without further links holds isn't handed on.
    """
    pairs = links.select(host_and_path("source")[0].alias("a"), host_and_path("target")[0].alias("b")).where("a <> b AND a <> '' AND b <> ''")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n"))
    flows = pairs.select(F.lit("trust").alias("kind"), "a", "b", "n").union(pairs.select(F.lit("distrust"), F.col("b"), F.col("a"), "n"))
    out = flows.groupBy("kind", "a").agg(F.sum("n").alias("all"))
    flows = written(flows.join(out, ["kind", "a"]).select("kind", "a", "b", (F.lit(DAMPING) * F.col("n") / F.col("all")).alias("share")), "host-links")
    seeds = hosts.select(F.lit("trust").alias("kind"), "host", F.col("allowed").alias("n")).union(hosts.select(F.lit("distrust"), "host", "blocked")).where("n > 0")
    total = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = written(seeds.join(total, "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("rank")), "seed-hosts")
    fixed = seeds.select("kind", "host", (F.lit(1 - DAMPING) * F.col("rank")).alias("rank"))
    ranks, change = seeds, 1.0
    while change > SETTLED:
        before = ranks
        for _ in range(ROUNDS_AT_ONCE):
            moved = ranks.withColumnRenamed("host", "a").join(flows, ["kind", "a"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = moved.union(fixed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = written(ranks, "host-ranks")
        moves = ranks.union(before.select("kind", "host", -F.col("rank"))).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("move"))
        change = moves.agg(F.coalesce(F.sum("move"), F.lit(0.0))).first()[0]
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, rule and verdict of every page's address.

    Where no rule fits, the host's distrust decides against its trust; a host that neither reaches is
    allowed. ``links`` are (source, target) addresses; NULLs in them are left out. Repeated rows each give a row.
    """
    host, path = host_and_path(url_column)
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule("host", "path", rules)
    judged = parts.withColumns({"rule": rule, "by_rule": verdict})
    hosts = judged.groupBy("host").agg(F.count_if(F.col("by_rule") == "allow").alias("allowed"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    by_link = F.when(F.col("distrust") > MAX_DISTRUST * F.col("trust"), "block").otherwise("allow")
    return (judged.join(host_ranks(hosts, links), "host", "left")
            .select(id_column, "host", "path", "rule", F.coalesce("by_rule", by_link).alias("verdict"), "trust", "distrust"))
