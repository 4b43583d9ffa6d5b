"""Pages allowed or blocked by URL: given rules first, then the record of their URL template.

A template is a host with the shape of its path. Segments with digits are wildcards,
and so are the many values of a variable segment: each has few pages, and a
record that does not differ from its branch's. The pages that rules
decide label the templates. Down the tree from all pages over the host to the
full template, a branch whose share of allowed pages does not differ
significantly from its parent's is merged with it; any other branch gets its own
share, smoothed towards the parent's. A branch's share counts for sections without labelled pages
only if at least two labelled sections agree. A template is rejected if less than half of it is clean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, "host/path")`` rules that fits ``host`` and ``path``, as a struct, or null."""
    choices = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], few_pages: int = 5, many_values: int = 20,
               weight: float = 4.0, z: float = 2.0) -> DataFrame:
    """``(page_id, host, path, rule, template, purity, verdict)`` for every row of ``pages(page_id, url)``.

    ``rule`` is null where no rule fits; the verdict is then that of the
    template. A segment is variable if at least ``many_values`` of its values have
    ``few_pages`` pages at most. A null or
    malformed url has an empty host and path and belongs to the template of
    such pages. Without any labelled page the purity is one half, which allows.
    Repeated rows stay; other columns are ignored.

    Everything but the last join works on one row per host and path shape. This
    table is stored after each level of the tree, because every level reads it several times.
    """
    shared_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("match", matching_rule(rules))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    parsed = parsed.withColumn("shape", F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)))
    allowed = F.coalesce((F.col("match.verdict") == "allow").cast("long"), F.lit(0))
    tree = parsed.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("match.verdict").alias("labelled"), F.sum(allowed).alias("clean"))
    tree = tree.withColumn("template", F.array().cast("array<string>")).checkpoint()
    depth = 0
    # Below a template with a single path there is nothing left to tell apart.
    while not tree.filter(F.size("shape") > depth).groupBy("host", "template").count().filter("count > 1").isEmpty():
        tree = tree.withColumn("segment", F.get("shape", F.lit(depth)))
        branch = (tree.filter(F.col("segment").isNotNull()).groupBy("host", "template", "segment")
                  .agg(F.sum("n").alias("branch_n"), F.sum("labelled").alias("seen"), F.sum("clean").alias("good")))
        parent = branch.groupBy("host", "template").agg(F.count_if(F.col("branch_n") <= few_pages).alias("small"),
                                                        ((F.sum("good") + 1) / (F.sum("seen") + 2)).alias("p"))
        p, seen = F.col("p"), F.col("seen")
        differs = F.abs(F.col("good") - seen * p) > z * F.sqrt(seen * p * (1 - p))
        fixed = branch.join(parent, ["host", "template"]).filter((F.col("branch_n") > few_pages) | (F.col("small") < many_values) | differs)
        tree = tree.join(fixed.select("host", "template", "segment", F.lit(True).alias("fixed")), ["host", "template", "segment"], "left")
        tree = tree.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
            F.concat("template", F.array(F.when(F.col("fixed"), F.col("segment")).otherwise("*"))))).drop("fixed", "segment").checkpoint()
        depth += 1
    tree = tree.withColumn("template", F.concat("template", F.slice("shape", F.lit(depth + 1), F.greatest(F.size("shape") - depth, F.lit(0)))))
    whole = tree.agg(((F.coalesce(F.sum("clean"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("p")).first().p
    tree = tree.withColumn("purity", F.lit(whole))
    for level in range(depth + 1):
        tree = tree.withColumn("node", F.slice("template", 1, level))
        sections = tree.groupBy("host", "node", F.get("template", F.lit(level)).alias("section")).agg(F.sum("labelled").alias("n"), F.sum("clean").alias("clean"))
        labelled = F.col("section").isNotNull() & (F.col("n") > 0)
        rejected = 2 * F.col("clean") < F.col("n")
        record = sections.groupBy("host", "node").agg(
            F.sum("n").alias("node_n"), F.sum("clean").alias("node_clean"),
            F.count_if(labelled & rejected).alias("bad"), F.count_if(labelled & ~rejected).alias("fine"))
        # One section's record says nothing about its siblings; several that agree do. At the last level a node is a template of its own.
        speaks = F.lit(level == depth) | (F.least("bad", "fine") == 0) & (F.greatest("bad", "fine") > 1)
        p, n, good = F.col("purity"), F.col("node_n"), F.col("node_clean")
        similar = F.abs(good - n * p) <= z * F.sqrt(n * p * (1 - p))
        tree = tree.join(record, ["host", "node"]).withColumn(
            "purity", F.when(similar | ~speaks, p).otherwise((good + weight * p) / (n + weight))).drop("node", "node_n", "node_clean", "bad", "fine").checkpoint()
    judged = parsed.join(tree.select("host", "shape", "template", "purity"), ["host", "shape"])
    own = F.when(F.col("purity") >= 0.5, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.concat_ws("/", "host", F.array_join("template", "/")).alias("template"), "purity",
                         F.coalesce("match.verdict", own).alias("verdict"))
