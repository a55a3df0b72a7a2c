"""URL filters: rules for hosts and paths, and trust that spreads over the links between hosts.

A rule such as ``example.org/news/`` covers its host, all subdomains, and the
paths that start with its own. Where no rule fits, links decide. Random walks
start on all pages and follow links between hosts, ending after each step
with a fixed chance. The share of the walks reaching a host that began on
allowed pages is its trust. Walks against the links, begun on blocked pages,
give its distrust: a host that leads to bad ones is bad itself. Both are
personalised PageRanks, divided by the PageRank with starts everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.work import BROADCAST_ROWS, ROW, stored

#: Chance that a walk goes on after a step, and steps followed: 1.4% of the walks are longer.
GOES_ON, WALKED = 0.7, 12
#: Hosts that at least this share of the walks reaches from blocked pages are blocked.
DISTRUSTED = 0.5
_LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?((?:https?:)?//[^\s"'<>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else ``''``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; ``''`` without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _small(df: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules that cover each host, the longest first."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cut = F.locate("/", F.col("rule"))
    parts = rules.select(
        F.when(cut > 0, F.substr("rule", F.lit(1), cut - 1)).otherwise(F.col("rule")).alias("parent"),
        F.struct((-F.length("rule")).alias("order"), F.col("verdict") == "allow", "rule", "verdict",
                 F.when(cut > 0, F.substr("rule", cut)).otherwise("").alias("path")).alias("r"))
    covered = hosts.select("host", F.explode(parents).alias("parent")).join(parts, "parent")
    return covered.groupBy("host").agg(F.sort_array(F.collect_set("r")).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: how many links of ``pages`` (``host, html``) lead to which other host."""
    found = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("url")
    target = host_of(F.regexp_replace("url", "^//", "http://"))
    return pages.select(F.col("host").alias("source"), found).select("source", target.alias("target")).filter(
        "source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` of all hosts that walks reach.

    ``hosts`` has ``host`` and its numbers of ``pages``, and of those
    ``allowed`` and ``blocked``.
    """
    ways = links.select(F.lit(True).alias("onward"), "source", "target", "links").unionByName(
        links.select(F.lit(False).alias("onward"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    totals = ways.groupBy("onward", "source").agg(F.sum("links").alias("total"))
    ways = stored(ways.join(totals, ["onward", "source"]).select(
        "onward", "source", "target", (GOES_ON * F.col("links") / F.col("total")).alias("chance")))
    start = hosts.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("onward"), "host", "pages", "allowed", "blocked").select(
        "onward", "host", F.col("pages").cast("double").alias("all"),
        F.when(F.col("onward"), F.col("allowed")).otherwise(F.col("blocked")).cast("double").alias("marked"))
    now = reached = stored(start.filter("all > 0"))
    for _ in range(WALKED if not ways.isEmpty() else 0):
        now = stored(ways.join(now.withColumnRenamed("host", "source"), ["onward", "source"]).groupBy(
            "onward", F.col("target").alias("host")).agg(
                F.sum(F.col("chance") * F.col("all")).alias("all"), F.sum(F.col("chance") * F.col("marked")).alias("marked")))
        reached = reached.unionByName(now)
    share = lambda onward: F.coalesce(F.try_divide(
        F.sum(F.when(F.col("onward") == onward, F.col("marked"))), F.sum(F.when(F.col("onward") == onward, F.col("all")))), F.lit(0.0))
    return reached.groupBy("host").agg(share(True).alias("trust"), share(False).alias("distrust"))


def judge(pages: DataFrame, allow: Sequence[str] | DataFrame, block: Sequence[str] | DataFrame) -> DataFrame:
    """``__row, host, path, rule, verdict, trust, distrust`` of ``pages`` (``__row, url, html``).

    ``allow`` and ``block`` are rules, as lists or as tables with a column
    ``rule``. The longest rule that fits decides; of equally long ones a
    blocking rule. Without one, a page is blocked if its host's distrust is
    at least ``DISTRUSTED`` and above its trust. A page without a host, as
    of a NULL url, is allowed.
    """
    spark = pages.sparkSession
    table = lambda given: given if isinstance(given, DataFrame) else spark.createDataFrame([(r,) for r in given], "rule string")
    rules = table(allow).select("rule", F.lit("allow").alias("verdict")).unionByName(
        table(block).select("rule", F.lit("block").alias("verdict"))).filter("rule != ''").distinct()

    parts = stored(pages.select(ROW, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    covered = stored(_rules_by_host(parts.select("host").filter("host != ''").distinct(), rules))
    fits = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = stored(parts.join(_small(covered), "host", "left").withColumn("fits", fits).select(
        ROW, "host", "path", F.col("fits.rule").alias("rule"), F.col("fits.verdict").alias("verdict")))

    counts = ruled.filter("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked"))
    links = stored(host_links(pages.select(host_of(F.col("url")).alias("host"), "html")))
    known = stored(spread(stored(counts), links))
    bad = (F.col("distrust") >= DISTRUSTED) & (F.col("distrust") > F.col("trust"))
    return ruled.join(_small(known), "host", "left").select(
        ROW, "host", "path", "rule", F.coalesce("verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")
