"""URL filtering by rules and by a path-template tree, in built-in functions only.

Each host's paths form a tree of segments. Segment values with few pages at
their place (page numbers, titles) become a wildcard, so a path falls to one of
the host's templates. A branch of the tree whose share of bad labels does not
differ from that of the branch above is merged with it, which pools their
evidence. A template is rejected when the purity of its branch, the smoothed
share of good labels, is too low. How many pages the rest of the host has plays
no part in what counts as few. Explicit rules come first.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import written

# A segment value stays in the template if its place has this many pages with it.
MIN_PAGES = 5
LEAST_PURITY = 0.5
# Every branch starts with this many imagined labels, of which PRESUMED are good.
SMOOTHING = 10.0
PRESUMED = 0.8
# Difference, in standard errors, up to which a branch counts as similar.
SIMILAR = 2.0


@dataclass(frozen=True)
class UrlRule:
    """``address`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    address: str


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def host_of(url: str) -> Column:
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[UrlRule, ...]) -> Column:
    """The rule that fits columns ``host`` and ``path``, as a struct; null if none does."""
    fits = []
    for r in sorted(rules, key=lambda r: -len(r.address)):
        host, slash, path = r.address.partition("/")
        under = F.concat(F.lit("."), F.col("host")).endswith("." + host)
        fits.append(F.when(under & F.col("path").startswith(slash + path), F.struct(F.lit(r.address).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_template(pages: DataFrame, least_pages: int = MIN_PAGES) -> DataFrame:
    """``pages(host, path)`` with ``template``: the path, values with under ``least_pages`` pages at their place as ``*``.

    The place of a value is the path before it. From the first wildcard on, it
    is the path before that wildcard and the value's depth.
    """
    parts = F.split("path", "/")
    addresses = pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))

    def frequent(values: DataFrame) -> DataFrame:
        # Places are told apart by a hash; values of one that collides may stay in a template, no more.
        return values.join(values.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least_pages).select("place"), "place")

    starts = addresses.select("host", "path", "n", F.posexplode(parts).alias("depth", "part")).where("depth > 0")
    starts = starts.select("host", "path", "n", "depth", F.expr("xxhash64(host, substring_index(path, '/', depth + 1))").alias("place"))
    fixed = frequent(starts).groupBy("host", "path").agg(F.max("depth").alias("fixed"))
    addresses = addresses.join(fixed, ["host", "path"], "left").withColumn("fixed", F.coalesce("fixed", F.lit(0)))

    later = addresses.select("host", "path", "n", "fixed", F.posexplode(parts).alias("depth", "part")).where("depth > fixed + 1")
    later = later.select("host", "path", "n", "depth", F.expr("xxhash64(host, substring_index(path, '/', fixed + 1), depth, part)").alias("place"))
    common = frequent(later).groupBy("host", "path").agg(F.collect_set("depth").alias("common"))

    part = F.transform(parts, lambda p, i: F.when((i <= F.col("fixed")) | F.array_contains("common", i), p).otherwise("*"))
    templates = addresses.join(common, ["host", "path"], "left").select("host", "path", F.array_join(part, "/").alias("template"))
    return pages.join(templates, ["host", "path"])


def template_purity(templates: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """``host, template, purity`` from counts ``host, template, good, bad``.

    A template counts with the deepest branch above it, or itself, whose share
    of bad labels differs from that of the next branch up; if none does, with
    the host. Branches that differ leave the count of those above. A branch
    without labels of its own is presumed good.
    """
    steps = templates.select("*", F.posexplode(F.split("template", "/")).alias("depth", "part")).select(
        "host", "template", "good", "bad", "depth",
        F.expr("substring_index(template, '/', depth + 1)").alias("branch"), F.expr("substring_index(template, '/', depth)").alias("above"),
    )
    sums = steps.groupBy("host", "depth", "branch", "above").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    over = sums.select("host", (F.col("depth") + 1).alias("depth"), F.col("branch").alias("above"), (F.col("bad") / F.greatest(F.col("good") + F.col("bad"), F.lit(1))).alias("rate"))
    n, rate = F.col("good") + F.col("bad"), F.col("rate")
    near = F.abs(F.col("bad") - n * rate) <= SIMILAR * F.sqrt(F.greatest(n * rate * (1 - rate), F.lit(0.25)))
    apart = sums.join(over, ["host", "depth", "above"]).where(~near).select("host", "depth", "branch")
    deepest = steps.join(apart, ["host", "depth", "branch"]).groupBy("host", "template").agg(F.max_by("branch", "depth").alias("branch"))
    branches = templates.join(deepest, ["host", "template"], "left").withColumn("branch", F.coalesce("branch", F.lit("")))
    merged = branches.groupBy("host", "branch").agg(F.sum("good").alias("g"), F.sum("bad").alias("b"))
    purity = (F.col("g") + smoothing * PRESUMED) / (F.col("g") + F.col("b") + smoothing)
    return branches.join(merged, ["host", "branch"]).select("host", "template", purity.alias("purity"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[UrlRule, ...] = RULES, least_purity: float = LEAST_PURITY) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``pages(page_id, url)``.

    ``labelled(page_id, bad)`` marks known pages; others count as unlabelled.
    ``rule`` is null where no rule fits. Null urls and urls without ``://``
    have an empty host and path and are judged like others.
    """
    pages = written(with_template(pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))), "page_templates")
    known = labelled.where("bad IS NOT NULL").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    counts = pages.join(known, "page_id", "left").groupBy("host", "template").agg(
        F.count_if(F.col("bad") == 0).alias("good"), F.count_if(F.col("bad") == 1).alias("bad")
    )
    judged = pages.join(template_purity(counts), ["host", "template"], "left").withColumn("r", longest_rule(rules))
    verdict = F.coalesce("r.verdict", F.when(F.col("purity") < least_purity, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "r.rule", verdict.alias("verdict"), "template", "purity")
