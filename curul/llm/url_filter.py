"""Judging URLs by rules, and other hosts by whom they are linked with.

A rule allows or blocks a host, its subdomains and the paths under it. Where no
rule fits, the host's links decide. Trust starts at hosts with allowed pages and
follows links forward: trusted sites link to good ones. Distrust starts at hosts
with blocked pages and follows links backward: those who link to bad sites are
suspect. Both are personalised PageRank over host edges. A host is blocked where
its distrust outweighs its trust.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.llm.common import stored
from curul.session import shared_dir

LINK = r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/\"'?#\s>]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domains(host: Column) -> Column:
    """A host and all domains above it: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_edges(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``(src, dst, weight)``: links between hosts. Links in pages count once
    each. A host and the domain above it (of two labels at least) are linked both
    ways with the weight of one page, since they have the same owner."""
    links = pages.select(
        url_host(F.col(url_col)).alias("src"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1))).alias("dst")
    ).select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
    links = links.filter("src <> '' AND dst <> '' AND src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    hosts = pages.select(url_host(F.col(url_col)).alias("host")).distinct().unionByName(links.select(F.col("dst").alias("host"))).distinct()
    owned = hosts.select(F.filter(domains(F.col("host")), lambda d: d.contains(".")).alias("d")).filter(F.size("d") > 1)
    steps = F.transform(F.sequence(F.lit(1), F.size("d") - 1), lambda i: F.struct(F.get("d", i - 1).alias("src"), F.get("d", i).alias("dst")))
    up = owned.select(F.explode(steps).alias("e")).select("e.*").distinct()
    both = up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("weight", F.lit(1).cast("long"))
    return links.unionByName(both).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def propagate(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01, block: int = 7
) -> DataFrame:
    """``(host, trust, distrust)`` by personalised PageRank.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``, each column summing to
    1 or 0. Ranks are computed until less than ``tolerance`` of all rank can
    still move. Rank that reaches a host without links ends there. Hosts that are
    more links away from every seed than passes were made, 35 by default, have none.
    """
    shared_dir(edges.sparkSession)
    ways = edges.select("src", "dst", "weight", F.lit(True).alias("good")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit(False).alias("good"))
    )
    out = ways.groupBy("good", "src").agg(F.sum("weight").alias("all"))
    ways = ways.join(out, ["good", "src"]).select("good", "src", "dst", (F.col("weight") / F.col("all")).alias("p")).checkpoint()
    start = seeds.select(F.lit(True).alias("good"), "host", F.col("trust").alias("rank")).unionByName(
        seeds.select(F.lit(False).alias("good"), "host", F.col("distrust").alias("rank"))
    ).filter("rank > 0").checkpoint()
    base = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks, moving = start, 1.0
    while moving > tolerance:
        for _ in range(block):
            sent = ways.join(ranks.withColumnRenamed("host", "src"), ["good", "src"])
            sent = sent.select("good", F.col("dst").alias("host"), (F.col("rank") * F.col("p") * damping).alias("rank"))
            ranks = sent.unionByName(base).groupBy("good", "host").agg(F.sum("rank").alias("rank"))
            moving *= damping
        ranks = ranks.checkpoint()
    side = lambda good: F.coalesce(F.sum(F.when(F.col("good") == good, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy("host").agg(side(True).alias("trust"), side(False).alias("distrust"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = 1.0
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` holds ``host``, ``path`` (starting with ``/``) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest wins, ``block`` on a tie.
    Without a rule the verdict is ``block`` if the host's distrust exceeds
    ``threshold`` times its trust, else ``allow``, also for hosts that nothing is
    known about and URLs without a host. Repeated rows and null ids stay.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.col("verdict"), F.concat("host", "path").alias("rule"), F.col("path")
    )
    known = rules.select(F.col("host").alias("domain"), rule.alias("r")).groupBy("domain").agg(F.collect_set("r").alias("r"))
    hosts = urls.select("host").distinct()
    fitting = hosts.select("host", F.explode(domains(F.col("host"))).alias("domain")).join(known, "domain")
    fitting = fitting.groupBy("host").agg(F.flatten(F.collect_list("r")).alias("rules"))
    chosen = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = urls.join(fitting, "host", "left").select("id", "host", "path", chosen.alias("r"))

    counts = ruled.filter("r IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("r.verdict") == "allow").alias("good"), F.count_if(F.col("r.verdict") == "block").alias("bad")
    )
    counts = stored(counts, "judged-hosts")
    totals = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    share = lambda c: (F.col(c) / F.lit(totals[c] or 1)).cast("double")
    seeds = counts.select("host", share("good").alias("trust"), share("bad").alias("distrust"))
    ranks = propagate(host_edges(pages, url_col, html_col), seeds)
    bad = F.coalesce(F.col("distrust") > threshold * F.col("trust"), F.lit(False))
    return ruled.join(ranks, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce(F.col("r.verdict"), F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
