"""Allow or block pages by rules on their urls and, where no rule fits, by the company their host keeps.

Hosts form a graph: a link on a page joins two hosts, and so does a subdomain whose parent domain has pages too.
Hosts whose pages the rules mostly allow are trusted seeds; hosts whose pages they mostly block are blocked
seeds.  Two personalised PageRanks run over the graph.  Trust follows the links;
distrust runs against them, to the hosts that link to blocked ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minekit.llm.skew import join_hot, stored

DAMPING = 0.85
STEPS = 12
# A host is blocked if distrust exceeds both its trust and this share of what a lone blocked seed has.
THRESHOLD = 0.25
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(src, dst)``: hosts joined by a link in a page's markup, or as parent domain and subdomain that both have pages."""
    there = pages.select(host_of(F.col(url)).alias("src"), F.col(html).alias("_html"))
    targets = F.regexp_extract_all("_html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    links = there.select("src", F.explode(F.array_distinct(targets)).alias("dst"))
    links = links.select("src", F.translate("dst", CAPITALS, SMALL).alias("dst")).distinct()
    hosts = there.select("src").distinct()
    parent = hosts.select("src", F.regexp_extract("src", r"^[^.]+\.(.+)$", 1).alias("dst"))
    related = parent.join(hosts.withColumnRenamed("src", "dst"), "dst", "left_semi").select("src", "dst")
    both = links.union(related).union(related.select("dst", "src"))
    return both.where("src <> '' and dst <> '' and src <> dst").distinct()


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(kind, host, rank)`` from ``seeds (kind, host, weight)``: what each host receives over ``links (kind, src, dst)``.

    In every step a host passes DAMPING of its rank on, in equal parts over its links, and seeds
    get the rest of their weight anew.
    """
    degree = links.groupBy("kind", "src").agg(F.count("*").alias("_n"))
    links = stored(links.join(degree, ["kind", "src"]).withColumn("host", F.concat("kind", F.lit(" "), "src")))
    start = stored(seeds.select("kind", "host", (F.col("weight") * (1 - DAMPING)).alias("rank")))
    ranks = start
    if links.isEmpty():
        return ranks
    for _ in range(STEPS):
        given = ranks.select(F.concat("kind", F.lit(" "), "host").alias("host"), "rank")
        passed = join_hot(links, given, "host", "dst", "inner")
        passed = passed.select("kind", F.col("dst").alias("host"), (F.col("rank") * DAMPING / F.col("_n")).alias("rank"))
        ranks = stored(start.union(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
    return ranks


def judge_pages(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    Of the rules that fit, the one with the longest name wins and ``rule`` names it.  Elsewhere ``rule``
    is null, and the page is blocked if its host has more distrust than trust
    and at least THRESHOLD of a blocked seed's.  A url that is null or has no ``://`` has an empty host and path and is allowed.
    """
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.name))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    ruled = parsed.withColumn("_by", F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>"))
    share = {v: F.avg(F.coalesce((F.col("_by.verdict") == v).cast("double"), F.lit(0.0))) for v in ("allow", "block")}
    hosts = stored(ruled.where("host <> ''").groupBy("host").agg(share["allow"].alias("allow"), share["block"].alias("block")))
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("allow"), "allow", F.lit("block"), "block")).alias("kind", "share"))
    seeds = seeds.where("share > 0.5").select("kind", "host", F.lit(1.0).alias("weight"))
    links = stored(host_links(pages, url, html))
    forward = links.select(F.lit("allow").alias("kind"), "src", "dst")
    backward = links.select(F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    ranks = propagate(forward.union(backward), seeds).groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("allow", "block"))
    )
    blocked = ranks.where((F.col("block") > F.col("allow")) & (F.col("block") >= THRESHOLD * (1 - DAMPING)))
    judged = join_hot(ruled.withColumn("_row", F.xxhash64("page_id", "path")), blocked.select("host", F.lit("block").alias("_host")), "host", "_row")
    return judged.select(
        "page_id", "host", "path", F.col("_by.rule").alias("rule"), F.coalesce("_by.verdict", "_host", F.lit("allow")).alias("verdict")
    )
