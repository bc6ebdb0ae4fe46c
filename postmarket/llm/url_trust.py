"""URL verdicts from host and path rules, and from link trust where no rule fits.

Hosts with pages that a rule allows are trusted seeds, hosts with blocked pages distrusted
ones. Trust flows along links (personalised PageRank), distrust against them: who links to
blocked hosts is suspect. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from postmarket.llm.stored import stored

LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without one."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct of the longest fitting rule and its verdict, or null. Rules of equal length: the first given."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) hosts of the links in ``pages`` (url, html), without links inside a host."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))))
    return (pages.select(url_host(F.col("url")).alias("source"), targets.alias("target"))
            .select("source", _lower(F.col("target")).alias("target")).filter("source != '' and source != target").distinct())


def host_standing(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """(host, trust, distrust) of every host that seeds reach.

    ``seeds`` has host, allowed and blocked (their weight). Each round passes the share ``damping`` of what
    arrived in the last one on to the neighbours, in equal parts. Rounds end when what arrives is so little of
    the standing of every single host that all later rounds together add about ``tolerance`` of it, so seeds
    elsewhere never cut a host off. Hosts without links keep what arrives.
    """
    forth = links.select(F.col("source").alias("host"), F.col("target").alias("to"), F.lit("trust").alias("kind"))
    back = links.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit("distrust").alias("kind"))
    arcs = stored(forth.union(back), "host-arcs")
    degree = stored(arcs.groupBy("host", "kind").agg(F.count("*").alias("links")), "host-degrees")
    standing = stored(
        seeds.select("host", F.explode(F.array(
            F.struct(F.lit("trust").alias("kind"), F.col("allowed").cast("double").alias("weight")),
            F.struct(F.lit("distrust").alias("kind"), F.col("blocked").cast("double").alias("weight")))).alias("s"))
        .select("host", "s.kind", "s.weight", F.col("s.weight").alias("arrived")).filter("weight > 0"), "host-seeds")
    least = tolerance * (1 - damping) / damping
    while not standing.filter(F.col("arrived") > least * F.col("weight")).isEmpty():
        share = (standing.filter("arrived > 0").join(degree, ["host", "kind"])
                 .select("host", "kind", (damping * F.col("arrived") / F.col("links")).alias("share")))
        arriving = stored(share, "host-shares").join(arcs, ["host", "kind"]).select(F.col("to").alias("host"), "kind", F.col("share").alias("weight"), "share")
        standing = stored(standing.select("host", "kind", "weight", F.lit(0.0).alias("share")).union(arriving).groupBy("host", "kind")
                          .agg(F.sum("weight").alias("weight"), F.sum("share").alias("arrived")).filter("weight > 0"), "host-arrivals")

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0.0)).alias(kind)

    return standing.groupBy("host").agg(total("trust"), total("distrust"))


def url_verdicts(pages: DataFrame, rules: list[UrlRule], most_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) of every page.

    A url that no rule fits is blocked if distrust is over ``most_distrust`` of its host's standing.
    Hosts that nothing speaks for or against, null urls and urls without a host are allowed.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = located.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("found.verdict")
    seeds = judged.filter("found is not null").groupBy("host").agg(
        F.count(F.when(verdict == "allow", 1)).alias("allowed"), F.count(F.when(verdict == "block", 1)).alias("blocked"))
    standing = stored(host_standing(host_links(pages), seeds)
                      .select("host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust")), "host-standing")
    by_links = F.when(F.col("distrust") > most_distrust, "block").otherwise("allow")
    return judged.join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(verdict, by_links).alias("verdict"), "distrust")
