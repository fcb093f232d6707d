"""Allow or block page addresses by rules and, where no rule fits, by the company their hosts keep.

The hosts of pages form a graph: an edge for every pair of hosts where one links to the other, and one between a host and
its parent domain.  Hosts start with the share of their pages that rules allow or block.  Trust flows along links as in
personalised PageRank, since good sites seldom link to bad ones; distrust flows against them, from blocked hosts to those
that link there.  Each of these gets the distrust of the worst host it links to, however many others link there as well.
Hosts that are trusted more than distrusted pass no distrust on, nor do subdomains to their parent, which others may run.
A host is blocked where distrust outweighs trust and is more than incidental.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentistream.llm.line_dedup import lower_ascii
from sentistream.session import cut_lineage

DAMPING = 0.85
ROUNDS = 8
LEAST_DISTRUST = 0.5 * (1 - DAMPING)  # what half of a host's pages give when blocked, without any links
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/"'\s>?#]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first "://" up to / ? or #, with A-Z lower-cased, and what then follows up to ? or #."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_standing(pages: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``pages`` with host, verdict of the rules (or null) and html."""
    seeds = cut_lineage(pages.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("verdict", F.lit("")) == "allow").cast("double")).alias("good"),
        F.avg((F.coalesce("verdict", F.lit("")) == "block").cast("double")).alias("bad")))
    linked = pages.where("host <> ''").select("host", F.explode(F.array_distinct(F.regexp_extract_all(
        "html", F.lit(_LINK), 1))).alias("to")).select("host", lower_ascii(F.col("to")).alias("to"))
    parent = seeds.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("to"))
    family = parent.join(seeds.select(F.col("host").alias("to")), "to", "left_semi").select("host", "to")
    against = linked.unionByName(family).where("host <> to").distinct()
    links = cut_lineage(against.withColumn("d", F.lit(DAMPING)).unionByName(
        family.select(F.col("to").alias("host"), F.col("host").alias("to"), F.lit(0.0).alias("d")))
        .groupBy("host", "to").agg(F.max("d").alias("d")))
    out = links.groupBy("host").agg(F.count(F.lit(1)).alias("n_out"))
    # one list of flows: trust goes host -> to, distrust to -> host
    flows = cut_lineage(
        links.join(out, "host").select("host", "to", (DAMPING / F.col("n_out")).alias("t"), F.lit(0.0).alias("d")).unionByName(
            links.where("d > 0").select(F.col("to").alias("host"), F.col("host").alias("to"), F.lit(0.0).alias("t"), "d")))
    start = seeds.select("host", ((1 - DAMPING) * F.col("good")).alias("trust"), ((1 - DAMPING) * F.col("bad")).alias("distrust"))
    standing = start
    for turn in range(1, ROUNDS + 1):
        moved = flows.join(standing, "host").groupBy(F.col("to").alias("host")).agg(
            F.sum(F.col("trust") * F.col("t")).alias("trust"),
            F.max(F.when(F.col("distrust") > F.col("trust"), F.col("distrust") * F.col("d")).otherwise(0.0)).alias("distrust"))
        standing = start.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if turn % 4 == 0:
            standing = cut_lineage(standing)
    return standing


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id") -> DataFrame:
    """Per page: ``key``, host, path, the rule that decided (or null) and the verdict, allow or block.

    ``pages`` has url and html.  A null address or one without "://" has neither host nor path and is allowed, as nothing
    speaks against it.  Repeated rows are judged alike, each in a row of its own.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    named = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.col("html"))
    ruled = named.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    standing = host_standing(ruled.select("host", "found.verdict", "html"))
    bad = standing.where((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LEAST_DISTRUST)).select(
        "host", F.lit("block").alias("by_host"))
    return ruled.drop("html").join(bad, "host", "left").select(
        key, "host", "path", "found.rule", F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"))
