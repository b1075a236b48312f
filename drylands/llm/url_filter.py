"""Judge web pages by URL rules, and by the link graph where no rule fits.

Trust starts from hosts with allowed pages and follows links; distrust starts
from hosts with blocked pages and runs against them, to whoever links there.
Both are personalised PageRanks over edges between hosts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drylands.llm.common import materialise, read_table

#: (host, path prefix, verdict); a rule fits its host and all subdomains, and the longest fitting rule wins.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
#: How much of a score follows the links, how much all scores may still change at the end, and the distrust per trust
#: that blocks a host.
DAMPING, RESIDUAL, THRESHOLD = 0.85, 1e-2, 1.0


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        out = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """Rows (source, target, weight) from pages with (host, links): pages that link, and ties of a domain to its parent."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct("links")).alias("target")).where(
        "source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(
        F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct().union(linked.select("target")).distinct()
    labels = F.split("host", r"\.")
    chain = hosts.select(F.explode(F.transform(F.sequence(F.lit(0), F.size(labels) - 1), lambda i: F.array_join(
        F.slice(labels, i + 1, F.size(labels)), "."))).alias("child")).distinct()
    parent = chain.withColumn("parent", F.regexp_extract("child", r"^[^.]*\.(.+)$", 1)).where("parent <> ''")
    return (linked.union(parent.select("child", "parent", F.lit(1.0)))
            .union(parent.select("parent", "child", F.lit(1.0)))
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, residual: float = RESIDUAL) -> DataFrame:
    """Rows (host, trust, distrust); ``seeds`` (host, good, bad) share out one unit of each.

    Each round changes all scores together by at most ``damping`` times what the
    last one did, so it is known beforehand when less than ``residual`` is left.
    """
    total = F.broadcast(seeds.agg(F.greatest(F.sum("good"), F.lit(1.0)).alias("all_good"),
                                  F.greatest(F.sum("bad"), F.lit(1.0)).alias("all_bad")))
    seeds = materialise(seeds.crossJoin(total).select(
        "host", (F.col("good") / F.col("all_good")).alias("trust"), (F.col("bad") / F.col("all_bad")).alias("distrust")),
        "seeds")
    out = edges.groupBy(F.col("source").alias("s")).agg(F.sum("weight").alias("out"))
    into = edges.groupBy(F.col("target").alias("t")).agg(F.sum("weight").alias("into"))
    none = F.lit(0.0)
    ways = materialise(
        edges.join(out, F.col("source") == F.col("s")).select(
            F.col("source").alias("host"), F.col("target").alias("to"),
            (damping * F.col("weight") / F.col("out")).alias("forward"), none.alias("backward"))
        .union(edges.join(into, F.col("target") == F.col("t")).select(
            "target", "source", none, damping * F.col("weight") / F.col("into"))), "ways")
    state = seeds
    for i in range(math.ceil(math.log(residual / 2) / math.log(damping))):
        moved = state.join(ways, "host").select(
            F.col("to").alias("host"), (F.col("trust") * F.col("forward")).alias("trust"),
            (F.col("distrust") * F.col("backward")).alias("distrust"))
        fresh = seeds.select("host", *[((1 - damping) * F.col(c)).alias(c) for c in ("trust", "distrust")])
        state = moved.union(fresh).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if i % 4 == 3:
            state = materialise(state, "ranks")
    return state


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, key: str = "page_id", url: str = "url",
               html: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """Rows (key, host, path, rule, verdict), one per input row.

    Without a fitting rule, a host is blocked if its distrust exceeds
    ``threshold`` times its trust; hosts that neither reaches are allowed.  A
    null URL, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows are repeated; null pages have no links; an empty
    table gives an empty one.  Other columns are not read, whatever their names.
    """
    parts = F.coalesce(F.col(url), F.lit(""))
    pages = pages.select(
        F.col(key).alias("id"), lower_ascii(F.regexp_extract(parts, URL, 1)).alias("host"),
        F.regexp_extract(parts, URL, 2).alias("path"),
        F.transform(F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(LINK), F.lit(1)), lower_ascii).alias("links"))
    pages = materialise(pages.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules)), "pages")
    verdict = F.col("ruled.verdict")
    seeds = pages.where("host <> ''").groupBy("host").agg(
        F.count(F.when(verdict == "allow", 1)).cast("double").alias("good"),
        F.count(F.when(verdict == "block", 1)).cast("double").alias("bad"))
    ranks = propagate(host_edges(pages), seeds).select(F.col("host").alias("h"), (
        F.col("distrust") > threshold * F.col("trust")).alias("shady"))
    return pages.drop("links").join(ranks, F.col("host") == F.col("h"), "left").select(
        F.col("id").alias(key), "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("shady"), "block").otherwise("allow")).alias("verdict"))


def url_report(spark, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
