"""Judging web addresses: fixed host and path rules first, path templates learned from them for the rest.

Per host, every path is a branch of a tree.  A segment that too few of the host's pages have at its place is variable
and becomes a wildcard, so each place has a bounded number of branches and article numbers or titles share one.  Pages with a
known verdict label the tree.  Sibling branches whose blocked shares don't differ by more than chance are merged and
share their evidence.  From the root down, each branch's blocked share is smoothed towards its parent's, hosts' towards that of
all pages; templates that reach ``BLOCK_AT`` are rejected.  Everything is built of SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import read_table
from strata.session import cut_lineage

LITERAL_SHARE = 0.02  # of a host's pages; a place thus has at most 50 literal branches
LITERAL_PAGES = 5
SIMILAR_Z = 1.96
PRIOR_PAGES = 4.0  # a parent counts as this many labelled pages of its branch
BLOCK_AT = 0.75
HOT_SHARE = 0.001  # keys with at least this share of the rows number 1000 at most
WILDCARD = "*"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end; A-Z lower-cased, NULL is empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def join_by_key(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a table with one row per key and, as ``pages``, the number of ``rows`` of that key.

    Keys with a thousandth of all rows or more, of which there are at most a thousand, are looked up in a broadcast
    table.  Their rows are then spread over all tasks, while those of other keys meet their key's values by a shuffle.
    """
    values = [c for c in table.columns if c not in keys and c != "pages"]
    packed = table.select(*keys, F.struct(*values).alias("_cold"), "pages")
    is_hot = F.col("pages") >= table.agg(F.sum("pages")).scalar() * HOT_SHARE
    hot = packed.where(is_hot).select(*keys, F.col("_cold").alias("_hot"))
    cold = packed.where(~is_hot).select(*keys, "_cold", F.xxhash64(*keys).alias("_spread"))
    spread = F.when(F.col("_hot").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64(*rows.columns))
    found = rows.join(F.broadcast(hot), keys, "left").withColumn("_spread", spread).join(cold, [*keys, "_spread"], "left")
    return found.withColumn("_found", F.coalesce("_hot", "_cold")).select(*rows.columns, "_found.*")


def literal_segments(pages: DataFrame) -> DataFrame:
    """(host, pages, literals): the segments that enough of a host's pages share, with their places."""
    counts = pages.select("host", F.posexplode_outer("segments").alias("place", "segment")).groupBy(
        "host", "place", "segment"
    ).agg(F.count("*").alias("n"))
    hosts = counts.where("coalesce(place, 0) = 0").groupBy("host").agg(F.sum("n").alias("pages"))
    sized = join_by_key(counts.where(F.col("n") >= LITERAL_PAGES), hosts.withColumn("of", F.col("pages")), ["host"])
    literals = sized.where(F.col("segment").isNotNull() & (F.col("n") >= F.col("of") * LITERAL_SHARE)).groupBy("host").agg(
        F.collect_list(F.struct("place", "segment")).alias("literals")
    )
    return hosts.join(literals, "host", "left")


def with_template(pages: DataFrame) -> DataFrame:
    """Add ``template``: the path's segments, variable ones as wildcards."""
    kept = F.transform(
        "segments",
        lambda s, i: F.when(F.array_contains("literals", F.struct(i.alias("place"), s.alias("segment"))), s).otherwise(WILDCARD),
    )
    found = join_by_key(pages, literal_segments(pages), ["host"])
    return found.withColumn("template", kept).drop("segments", "literals")


def merged_branches(branches: DataFrame) -> DataFrame:
    """Give sibling branches whose blocked shares differ by chance only their common counts.

    Siblings are lined up by blocked share; a group ends where the next one differs significantly from the one before.
    A parent has a bounded number of branches, so a window over its children stays small.
    """
    siblings = "partition by host, parent order by blocked / labelled, branch"
    pooled = "((blocked + last_blocked + 1) / (labelled + last_labelled + 2))"
    gap = f"""abs(blocked / labelled - last_blocked / last_labelled)
              > {SIMILAR_Z} * sqrt({pooled} * (1 - {pooled}) * (1 / labelled + 1 / last_labelled))"""
    lined = branches.where("labelled > 0").selectExpr(
        "*", f"lag(blocked) over ({siblings}) AS last_blocked", f"lag(labelled) over ({siblings}) AS last_labelled"
    )
    groups = lined.selectExpr("*", f"sum(int(coalesce({gap}, false))) over ({siblings}) AS alike")
    return groups.selectExpr(
        "host", "branch", "sum(blocked) over (partition by host, parent, alike) AS blocked",
        "sum(labelled) over (partition by host, parent, alike) AS labelled",
    )


def template_verdicts(pages: DataFrame) -> DataFrame:
    """(host, template, pages, blocked_share) of every template; ``blocked`` labels pages and is NULL where unknown."""
    templates = pages.groupBy("host", "template").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked")
    )
    path = F.transform(F.sequence(F.lit(0), F.size("template")), lambda k: F.xxhash64(F.slice("template", 1, k), k))
    nodes = templates.withColumn("path", path)
    branches = nodes.select(
        "host", "labelled", "blocked", F.posexplode("path").alias("depth", "branch"), F.col("path")
    ).withColumn("parent", F.when(F.col("depth") > 0, F.expr("path[depth - 1]"))).groupBy("host", "parent", "branch").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    )
    evidence = nodes.select("host", "template", "pages", F.posexplode("path").alias("depth", "branch")).join(
        merged_branches(branches), ["host", "branch"], "left"
    ).groupBy("host", "template", "pages").agg(
        F.array_sort(F.collect_list(F.struct("depth", "blocked", "labelled"))).alias("evidence")
    )
    overall = templates.agg((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).scalar()
    smoothed = F.aggregate(
        "evidence", F.col("overall"),
        lambda above, own: (F.coalesce(own["blocked"], F.lit(0)) + above * PRIOR_PAGES)
        / (F.coalesce(own["labelled"], F.lit(0)) + PRIOR_PAGES),
    )
    return evidence.withColumn("overall", overall).select("host", "template", "pages", smoothed.alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of (page_id, url) with host, path, the rule that fits, and the verdict: the rule's, else its template's.

    A rule's verdict labels its page for the templates.  NULL urls and those without ``://`` have an empty host and path
    and share one template.  Repeated rows are judged and returned each.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumn("found", found).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"),
        (F.col("found.verdict") == "block").alias("blocked"),
        F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"),
    )
    shaped = cut_lineage(with_template(ruled))
    judged = join_by_key(shaped, template_verdicts(shaped), ["host", "template"])
    learned = F.when(F.col("blocked_share") >= BLOCK_AT, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "blocked_share")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every web page's address."""
    return judge_urls(read_table(spark, data_dir, "pages"))
