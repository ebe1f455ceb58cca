"""Judge web pages by their url, from analysts' rules and what those imply for other paths.

A rule names a domain and a path prefix, and fits that host with its subdomains; the longest fitting
rule decides.  Pages with a rule are also examples for the others.  Their paths form a template tree
per host: segments that vary (numbers, hex strings, long or rare names) become wildcards at any level, and
sibling branches merge unless their examples differ from those of their parent by more than chance.  A branch
without examples takes its evidence from its parent, up to the whole host.  A template is rejected when the
smoothed share of blocked pages among these examples is high.  Only where a host has no examples at all, the
same template over all hosts decides.

All counts are sums per template, combined before any shuffle, so a host with a third of all pages is
a few rows by the time rows of a host meet.

Defined results: a null url, or one without ``://``, has an empty host and path and is judged like any
other host.  Repeated pages are all judged.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table


class Rule(NamedTuple):
    verdict: str
    domain: str
    path: str

    @property
    def name(self) -> str:
        return self.domain + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
REJECT_FROM = 0.8
PRIOR_PAGES = 5.0
DIFFERENT_Z = 3.0
RARE_SHARE = 0.01


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def ruled(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = ((host == rule.domain) | F.endswith(host, F.lit("." + rule.domain))) & F.startswith(path, F.lit(rule.path))
        fitting.append(F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def template(path: Column) -> Column:
    """The path with numbers, hex strings and long names as ``*``, and without a page suffix."""
    plain = F.regexp_replace(path, r"(?<=/)(?:[0-9]+|[0-9a-fA-F-]{8,}|[^/]{32,})(?:\.[A-Za-z]{1,5})?(?=/|$)", "*")
    return F.regexp_replace(plain, r"/+$", "")


def smoothed(blocked: Column, pages: Column, prior: Column) -> Column:
    return (blocked + PRIOR_PAGES * prior) / (pages + PRIOR_PAGES)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: ``host``, ``path``, its ``rule`` and ``verdict``, and the ``template`` with its ``purity``."""
    url = F.coalesce(quoted(url_col), F.lit(""))
    host, path = host_and_path(url)
    parts = pages.select(quoted(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    parts = stored(parts.withColumn("ruled", ruled(F.col("host"), F.col("path"), rules)).withColumn(
        "shape", template(F.col("path"))))

    blocked = F.sum(F.when(F.col("ruled.verdict") == "block", 1).otherwise(0))
    counted = parts.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("ruled").alias("known"),
                                                 blocked.alias("blocked"))
    counted = stored(counted)

    # names that few of a host's pages have at one level vary too: they become wildcards
    hosts = counted.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    segments = counted.select("host", "shape", "pages", F.posexplode(F.split("shape", "/")).alias("level", "name"))
    names = segments.groupBy("host", "level", "name").agg(F.sum("pages").alias("named")).join(hosts, "host").select(
        "host", "level", "name", F.when((F.col("name") != "") & (F.col("named") < F.col("host_pages") * RARE_SHARE), "*").otherwise(
            F.col("name")).alias("general"))
    shapes = segments.join(names, ["host", "level", "name"]).groupBy("host", "shape").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("level", "general")))["general"], "/").alias("template"))
    tree = stored(counted.join(shapes, ["host", "shape"]))
    merged = tree.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("blocked").alias("blocked"))
    everywhere = merged.groupBy("template").agg(F.sum("known").alias("all_known"), F.sum("blocked").alias("all_blocked"))
    total = merged.agg((F.sum("blocked") + 1) / (F.sum("known") + 2)).first()[0]
    total = F.lit(0.5 if total is None else float(total))

    # the examples of every branch from the host down to the template
    names = F.split("template", "/")
    branches = merged.withColumn("level", F.explode(F.sequence(F.lit(1), F.size(names)))).withColumn(
        "branch", F.array_join(F.slice(names, F.lit(1), F.col("level")), "/"))
    held = branches.groupBy("host", "level", "branch").agg(F.sum("known").alias("known"), F.sum("blocked").alias("blocked"))
    lines = branches.select("host", "template", "level", "branch").join(held, ["host", "level", "branch"]).groupBy(
        "host", "template").agg(F.sort_array(F.collect_list(F.struct(
            "level", F.col("known").cast("double").alias("known"), F.col("blocked").cast("double").alias("blocked")))).alias("line"))

    def narrowed(above: Column, branch: Column) -> Column:
        """The evidence for a branch: its parent's, unless its own examples differ by more than chance."""
        share = (above["blocked"] + 1) / (above["known"] + 2)
        gap = F.abs(branch["blocked"] - branch["known"] * share) / F.sqrt(F.greatest(branch["known"], F.lit(1.0)) * share * (1 - share))
        own = F.struct(branch["known"].alias("known"), branch["blocked"].alias("blocked"),
                       smoothed(branch["blocked"], branch["known"], above["purity"]).alias("purity"))
        return F.when((branch["known"] > 0) & (gap >= DIFFERENT_Z), own).otherwise(above)

    host_line = F.col("line")[0]
    elsewhere = smoothed(F.col("all_blocked"), F.col("all_known"), total)
    start = F.struct(host_line["known"].alias("known"), host_line["blocked"].alias("blocked"), F.when(
        host_line["known"] > 0, smoothed(host_line["blocked"], host_line["known"], total)).otherwise(elsewhere).alias("purity"))
    judged = lines.join(everywhere, "template").select(
        "host", "template", F.aggregate("line", start, narrowed)["purity"].alias("purity"))
    shapes = stored(tree.select("host", "shape", "template").join(judged, ["host", "template"]))

    verdict = F.coalesce("ruled.verdict", F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow"))
    return parts.join(shapes, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge(table(spark, data_dir, "pages"))
