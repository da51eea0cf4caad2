"""URL filtering by a tree of path templates per host.

Explicit rules decide first and label the URLs they fit. For all other URLs, each host's paths form
a tree of templates: segments that vary (numbers, or many different values in one place) become
wildcards. Branches of different hosts that look alike, having the same template and a similar share
of blocked URLs, are merged, so that what is known of one host helps with the next. A template is rejected
when its smoothed share of blocked URLs, drawn towards that of its parents, reaches ``threshold``. The tree grows
as deep as labels tell branches apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://`` or for NULL."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL. ``rules`` holds pairs like
    ``("example.net/en/", "allow")``; a rule fits its host and all subdomains, and every path that
    starts with its own. Rules are part of the query plan: meant for lists of up to some hundreds."""
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _one_level(tree: DataFrame, own: Column, on: bool, weight: float, variable: int) -> DataFrame:
    """Branches one segment longer, with their purity. ``open``: whether they are to grow further, which ``on`` says
    for all of them."""
    places = tree.groupBy("host", "template").agg(
        ((F.approx_count_distinct(own) >= variable) & (F.approx_count_distinct(own) * 2 > F.sum("n"))).alias("varies"))
    segment = F.when(F.col("varies"), F.lit("*")).otherwise(own)
    tree = (tree.join(places, ["host", "template"]).withColumn("template", F.concat("template", F.lit("/"), segment)).drop("varies"))
    # A host's branch joins the branches of the same template unless its labels differ from theirs.
    branches = tree.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
    merged = branches.groupBy("template").agg(F.sum("b").alias("all_b"), F.sum("l").alias("all_l"))
    smoothed = lambda b, l: (F.col(b) + weight * F.col("purity")) / (F.col(l) + weight)
    tree = tree.join(branches, ["host", "template"]).join(merged, "template").withColumn("purity", smoothed("all_b", "all_l"))
    spread = F.sqrt(F.col("purity") * (1 - F.col("purity")) / F.greatest("l", F.lit(1)))
    differs = F.abs(F.col("b") - F.col("purity") * F.col("l")) > 2 * spread * F.col("l")
    disagree = (F.col("all_b") > 0) & (F.col("all_b") < F.col("all_l")) & (F.col("all_l") >= weight)
    return (tree.withColumn("purity", F.when(differs, smoothed("b", "l")).otherwise(F.col("purity")))
            .withColumn("open", F.lit(on) | disagree).drop("b", "l", "all_b", "all_l"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               depth: int = 2, threshold: float = 0.8, weight: float = 5.0, variable: int = 50) -> DataFrame:
    """(id, host, path, template, purity, rule, verdict) for every row; verdict is allow or block.

    ``depth``: path segments that every template has; a branch goes on to the next segment while its labelled URLs,
    ``weight`` or more, disagree. ``weight``: how many labelled URLs a parent's share
    counts for. ``variable``: a segment with at least so many values, most of them rare, in one place is a
    wildcard. Rows with a NULL or odd URL have an empty host and path and are judged like a host of
    that name; repeated rows are returned as often as they occur. Without any labelled URL nothing is
    blocked. Other columns of ``pages`` are not read.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    # Numbers always vary. What remains is few distinct shapes, on which the tree is built.
    urls = urls.select("*", F.regexp_replace("path", "[0-9]+", "*").alias("shape"),
                       longest_rule(F.col("host"), F.col("path"), rules).alias("by_rule"))
    tree = (urls.groupBy("host", "shape")
            .agg(F.count("*").alias("n"), F.count("by_rule").alias("labelled"),
                 F.count_if(F.col("by_rule.verdict") == "block").alias("blocked"))
            .withColumn("segments", F.split(F.expr("substring(shape, 2)"), "/")))
    tree = stored(tree, "url-shapes")
    total = tree.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
    tree = tree.crossJoin(F.broadcast(total)).select(  # one row
        "*", F.lit("").alias("template"), F.coalesce(F.col("b") / (F.col("l") + weight), F.lit(0.0)).alias("purity"),
        F.lit(True).alias("open")).drop("b", "l")
    level, done = 0, None
    while True:
        own = F.get("segments", F.lit(level))
        growing = tree.where(F.col("open") & own.isNotNull())
        ended = tree.where(~F.col("open") | own.isNull())
        done = ended if done is None else done.unionByName(ended)
        if growing.isEmpty():
            break
        level += 1
        tree = stored(_one_level(growing, own, level < depth, weight, variable), "url-tree")
    judged = done.select("host", "shape", "template", "purity")
    learned = F.when(F.col("purity") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(judged, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", "template", "purity", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", learned).alias("verdict"))
