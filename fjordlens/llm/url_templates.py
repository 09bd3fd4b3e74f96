"""URL verdicts from explicit rules and from templates learned per host.

Every host has a tree of path segments.  From the root on, segments that vary under their
node, such as numbers and titles, become a wildcard.  Branches that have labels and
whose smoothed share of blocked URLs falls into the same band are statistically alike
and merge.  A branch with enough labels never joins the wildcard, whose other URLs its
labels would speak for.  What remains of a path is its template.  A template is rejected when its
smoothed share of blocked URLs is high; without labels that share is one half.

Everything is DataFrame work on counts of different paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEPTH = 8
BANDS = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (host and path in one string) that fits: its host or a subdomain, and a path that starts alike."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    return F.coalesce(*(F.when(fits(rule), rule) for rule in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def _end_settled(paths: DataFrame, level: int) -> DataFrame:
    """End paths before ``level`` with ``**`` wherever all labels of the longer paths under a node are alike."""
    longer = F.size("segments") >= level
    mixed = (paths.where(longer).groupBy("host", "template").agg(F.sum("bad").alias("blocked"), F.sum("known").alias("labelled"))
             .where((F.col("blocked") > 0) & (F.col("blocked") < F.col("labelled"))).select("host", "template", F.lit(True).alias("mixed")))
    ends = longer & F.col("mixed").isNull()
    return (paths.join(mixed, ["host", "template"], "left")
            .withColumn("template", F.when(ends, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
            .withColumn("segments", F.when(ends, F.slice("segments", 1, level - 1)).otherwise(F.col("segments"))).select(paths.columns))


def path_templates(urls: DataFrame, depth: int = DEPTH, min_share: float = 0.05, min_urls: int = 5,
                   smoothing: float = 5.0) -> DataFrame:
    """Templates of all paths and how often they are blocked.

    ``urls`` has ``host``, ``path`` and ``blocked`` (null where unknown).  Returns ``host``, ``path``,
    ``template`` and ``purity``, one row per different path.  A segment becomes ``*`` if it has fewer than ``min_urls``
    labels and is rare: fewer than ``min_urls`` URLs have it, or less than ``min_share`` of those under its node while more
    than ``1 / min_share`` segments there have ``min_urls``.  After ``depth`` segments, the rest
    is ``**`` as soon as the labels under a node are all alike.
    """
    blocked = F.col("blocked").cast("int")
    paths = materialize(urls.groupBy("host", "path").agg(
        F.count("*").alias("urls"), F.count("blocked").alias("known"), F.coalesce(F.sum(blocked), F.lit(0)).alias("bad"))
        .withColumn("segments", F.filter(F.split("path", "/", -1), lambda segment: segment != ""))
        .withColumn("template", F.lit("")))
    deepest = paths.agg(F.max(F.size("segments"))).first()[0]
    share = (F.sum("bad") + F.lit(smoothing / 2)) / (F.sum("known") + F.lit(smoothing))
    for level in range(1, (deepest or 0) + 1):
        if level > depth:
            ended = materialize(_end_settled(paths, level))
            release(paths)
            paths = ended
            if paths.where(F.size("segments") >= level).isEmpty():
                break
        inner = paths.where(F.size("segments") >= level).withColumn("segment", F.element_at("segments", level))
        branches = inner.groupBy("host", "template", "segment").agg(
            F.sum("urls").alias("here"), F.sum("known").alias("labelled"), share.alias("share"))
        nodes = branches.groupBy("host", "template").agg(
            F.sum("here").alias("all"), F.count_if(F.col("here") >= min_urls).alias("recurring"))
        rare = (F.col("here") < min_urls) | ((F.col("here") < F.col("all") * min_share) & (F.col("recurring") * min_share > 1))
        band = F.concat(F.lit("{"), F.least(F.floor(F.col("share") * BANDS), F.lit(BANDS - 1)).cast("string"), F.lit("}"))
        name = F.when(rare & (F.col("labelled") < min_urls), "*").when(F.col("labelled") > 0, band).otherwise(F.col("segment"))
        named = branches.join(nodes, ["host", "template"]).select("host", "template", "segment", name.alias("name"))
        longer = (inner.join(named, ["host", "template", "segment"])
                  .withColumn("template", F.concat("template", F.lit("/"), "name")).select(paths.columns))
        deeper = materialize(longer.unionByName(paths.where(F.size("segments") < level)))
        release(paths)
        paths = deeper
    purity = paths.groupBy("host", "template").agg(share.alias("purity"))
    return paths.join(purity, ["host", "template"]).select("host", "path", "template", "purity")


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], reject_from: float = 0.9,
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    The longest fitting rule decides.  URLs that rules decide are the labels from which templates learn, and a page
    without a rule is blocked if its template's purity is at least ``reject_from``.  Returns the id,
    ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``, one row per page.
    """
    host, path = host_and_path(F.col(url_column))
    found = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    found = materialize(found.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
                        .withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block))))
    decision = F.coalesce("blocked", F.col("purity") >= reject_from)
    return (found.join(path_templates(found), ["host", "path"])
            .select(F.col("id").alias(id_column), "host", "path", "rule",
                    F.when(decision, "block").otherwise("allow").alias("verdict"), "template", "purity"))
