"""Allowing and blocking web pages by url rules and by the company their hosts keep.

Rules name a host with all its subdomains and the beginning of a path.  Pages without a
rule are judged by their host's place in the link graph.  Trust starts at hosts whose
pages the rules allow and follows links; distrust starts at hosts whose pages they block
and runs against the links, since those who link to bad hosts are suspect.  Both are
personalised PageRanks, computed by pushing ever smaller remainders along the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.storage import staged

#: Verdict, host and path of the rules in use.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Share of a host's trust or distrust that it passes on.
DAMPING = 0.85
#: Distrust from which a host is blocked: half of what a host has whose pages are all blocked.
BLOCK_FROM = (1 - DAMPING) / 2
#: Remainders below this are not passed on.
TOLERANCE = 1e-4
#: A host name has at most 253 characters, so no more labels than these.
_MOST_LABELS = 127

#: The host of an absolute link in a page's source.
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>\\]+)"""
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII capitals made small) and path; both empty if the url is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def enclosing_hosts(host: Column) -> Column:
    """A host name, and what is left of it without its first labels."""
    labels = F.split(host, r"\.")
    starts = F.sequence(F.greatest(F.lit(1), F.size(labels) - _MOST_LABELS + 1), F.size(labels))
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, _MOST_LABELS), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``host`` that has any, the array ``rules`` of those that name it or a host around it."""
    listed = rules.select(
        F.col("host").alias("__at"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict", "path").alias("rule"),
    )
    around = hosts.select("host", F.explode(enclosing_hosts(F.col("host"))).alias("__at"))
    return around.join(listed, "__at").groupBy("host").agg(F.collect_set("rule").alias("rules"))


def with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled`` (its verdict): the longest rule that fits ``host`` and ``path``, else null.

    Of two verdicts for the same rule, block wins.
    """
    found = staged(host_rules(pages.select("host").distinct(), rules), "host-rules").withColumnRenamed("host", "__host")
    fitting = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
    joined = pages.join(found, F.col("host") == F.col("__host"), "left").withColumn("__rule", F.array_max(fitting))
    return joined.select(*pages.columns, F.col("__rule.rule").alias("rule"), F.col("__rule.verdict").alias("ruled"))


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of pages that have them.

    A subdomain counts as linking to the host it belongs to, top-level domains aside.
    """
    targets = F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(_LINK), 1))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", F.translate("target", _CAPITALS, _SMALL))
    links = links.groupBy("source", "target").agg(F.count("*").alias("pages"))
    hosts = links.select("source").union(links.select("target")).union(pages.select("host").distinct()).toDF("host")
    parts = hosts.distinct().select(enclosing_hosts(F.col("host")).alias("around"))
    steps = F.arrays_zip(F.col("around").alias("source"), F.slice("around", 2, _MOST_LABELS).alias("target"))
    owned = parts.select(F.inline(steps)).where("contains(target, '.')").distinct().withColumn("pages", F.lit(1).cast("long"))
    both = links.union(owned).where("source <> target and source <> '' and target <> ''")
    return both.groupBy("source", "target").agg(F.sum("pages").alias("pages"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` for every host that some of either reaches.

    ``seeds`` has host, kind ('trust' or 'distrust') and amount from 0 to 1.  A host keeps
    1 - ``damping`` of the amount it starts with and passes the rest on in proportion to the
    pages of its links: trust to the hosts it links to, distrust to those that link to it.
    """
    edges = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "pages")
    edges = edges.union(links.select(F.lit("distrust"), "target", "source", "pages"))
    totals = edges.groupBy("kind", "host").agg(F.sum("pages").alias("total"))
    edges = staged(edges.join(totals, ["kind", "host"]).select("kind", "host", "next", (F.col("pages") / F.col("total")).alias("share")), "host-edges")
    moving = staged(seeds.select("kind", "host", (F.col("amount") * (1 - damping)).alias("amount")), "host-scores")
    parts = [moving]
    while not (moving := moving.where(F.col("amount") > tolerance)).isEmpty():
        passed = moving.join(edges, ["kind", "host"]).groupBy("kind", "next").agg((F.sum(F.col("amount") * F.col("share")) * damping).alias("amount"))
        moving = staged(passed.withColumnRenamed("next", "host"), "host-scores")
        parts.append(moving)
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    amount = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)).alias(kind)
    return every.groupBy("host").agg(amount("trust"), amount("distrust"))


def rule_seeds(judged: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Where trust and distrust start: the shares of a host's pages that the rules allow and block.

    Linked hosts without pages start with the verdict on their whole host, if there is one.
    """
    share = lambda verdict: (F.count_if(F.col("ruled") == verdict) / F.count("*")).alias(verdict)
    seen = judged.where("host <> ''").groupBy("host").agg(share("allow"), share("block"))
    linked = links.select(F.col("source").alias("host")).union(links.select("target")).distinct().join(seen, "host", "left_anti")
    whole = with_rules(linked.withColumn("path", F.lit("/")), rules).where("ruled is not null")
    whole = whole.select("host", (F.col("ruled") == "allow").cast("double").alias("allow"), (F.col("ruled") == "block").cast("double").alias("block"))
    kinds = F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("allow").alias("amount")), F.struct(F.lit("distrust").alias("kind"), F.col("block").alias("amount"))
    ))
    return seen.union(whole).select("host", kinds).where("amount > 0")


def with_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``; the column ``html`` is dropped.

    ``rules`` has verdict ('allow' or 'block'), host and path.  A page without a rule is
    blocked if its host has more distrust than trust, and at least ``BLOCK_FROM`` of it.
    A url that is null or has no host gets no rule and is allowed.  Repeated rows are
    judged alike, and new columns replace old ones of the same name.
    """
    added = ("host", "path", "rule", "ruled", "verdict", "trust", "distrust")
    host, path = url_parts(F.col(url))
    pages = pages.select(*[c for c in pages.columns if c.lower() not in added], host.alias("host"), path.alias("path"))
    judged = staged(with_rules(pages.drop(html), rules), "ruled-pages")
    links = staged(host_links(pages, html), "host-links")
    scores = staged(spread(links, rule_seeds(judged, links, rules)), "host-trust").withColumnRenamed("host", "__host")
    joined = judged.join(scores, F.col("host") == F.col("__host"), "left").drop("__host").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= BLOCK_FROM)
    return joined.withColumn("verdict", F.coalesce("ruled", F.when(bad, "block").otherwise("allow"))).drop("ruled")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the rules, or else of the link graph, on each row of ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return with_verdicts(pages, rules).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
