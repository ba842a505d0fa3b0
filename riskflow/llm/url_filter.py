"""URL filters: explicit host and path rules, and for all other pages the link graph.

Trust starts at hosts that the rules mostly allow and flows along links: a site that good
sites link to is probably good. Distrust starts at hosts that the rules mostly block and
flows against links: a site that links to bad sites is probably bad. Both spread over distinct
host-to-host links, each step a join and a sum. Trust is a personalised PageRank; distrust
is the mean over a host's own links, so it doesn't depend on how many others link to the
same bad site. Each is then taken as a share of what the host would have if all hosts were
seeds, so both lie between 0 and 1 and can be compared, however many links a site has. A host
is blocked if its distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.tables import cut_lineage
from riskflow.session import materialize

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
STRIDE = 4  # steps between two looks at the changes
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def first_fit(rules: Sequence[UrlRule], host: Column, path: Column, give) -> Column:
    """``give(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(str(r))):
        found = F.when(rule.fits(host, path), F.lit(give(rule))).otherwise(found)
    return found


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Distinct links ``(source, target)`` between different hosts, from absolute addresses
    in the pages' link, source and form attributes."""
    targets = F.array_distinct(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(_LINKED_HOST), F.lit(1)))
    found = pages.select(url_host(F.col(url_col)).alias("source"), F.explode(targets).alias("target"))
    return found.select("source", F.translate("target", _CAPITALS, _SMALL).alias("target")).filter("source != '' AND source != target").distinct()


def spread(
    links: DataFrame, hosts: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, mean: bool = False, most_steps: int = 1000
) -> DataFrame:
    """Personalised PageRank along ``links(source, target)`` from the ``hosts(host, seed)`` whose seed is 1:
    ``(host, score, total)``. ``total`` is the score with all hosts as seeds.

    Each seed gives ``1 - damping`` in every step, and every host passes ``damping`` of its
    score on, in equal parts. With ``mean``, scores are not divided among targets: each target
    gets ``damping`` of its sources' mean score. Stops when ``STRIDE`` more steps change no host's
    scores by more than ``tolerance`` of its total, and fails if that takes over ``most_steps``, which
    no damping below 0.98 does. ``hosts`` holds both ends of every link.
    """
    gives = 1 - damping
    base = hosts.select("host", (F.lit(gives) * F.col("seed")).alias("score"), F.lit(gives).alias("total"))
    if links.isEmpty():
        return base
    end = "target" if mean else "source"
    degree = links.groupBy(end).agg(F.count(F.lit(1)).alias("degree"))
    parts = cut_lineage(links.join(degree, end).select("source", "target", (F.lit(damping) / F.col("degree")).alias("part")))
    base = scores = materialize(base, "link-seeds")
    for _ in range(0, most_steps, STRIDE):
        after = scores
        for _ in range(STRIDE):
            passed = parts.join(after.select(F.col("host").alias("source"), "score", "total"), "source").select(
                F.col("target").alias("host"), (F.col("score") * F.col("part")).alias("score"), (F.col("total") * F.col("part")).alias("total"))
            after = base.union(passed).groupBy("host").agg(F.sum("score").alias("score"), F.sum("total").alias("total"))
        after = cut_lineage(after)
        # Totals change by no less than scores do.
        change = after.join(scores.select("host", F.col("total").alias("before")), "host").agg(F.max(F.abs(F.col("total") - F.col("before")) / F.col("total"))).first()[0]
        scores = after
        if change <= tolerance:
            return scores
    raise RuntimeError(f"scores still change after {most_steps} steps")


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.01,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html", **spreading,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every page.

    ``rule`` is the longest rule that fits, and ``verdict`` is its own. Pages without one are
    blocked if their host's distrust exceeds its trust by ``threshold``, else allowed; for a host
    without trust, 0.01 means that about one in 46 of its links leads to a blocked host. Null
    urls, and those without ``://``, have an empty host and path and are allowed. Of equally long
    rules the first counts. Repeated rows stay repeated, other columns are left out, and an
    empty table gives an empty result.
    """
    url = F.col(url_col)
    places = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    fit = lambda give: first_fit(rules, F.col("host"), F.col("path"), give)
    ruled = places.select("*", fit(str).alias("rule"), fit(lambda r: r.verdict).alias("ruled"))
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    hosts = cut_lineage(ruled.filter("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    links = cut_lineage(host_links(pages, url_col, html_col))
    # Hosts that are only linked to have no pages to judge by, but rules for whole hosts cover them.
    whole = first_fit([r for r in rules if r.path == "/"], F.col("host"), F.lit("/"), lambda r: r.verdict)
    linked = links.select(F.col("target").alias("host")).distinct().join(hosts, "host", "left_anti").withColumn("ruled", whole)
    known = cut_lineage(hosts.union(linked.select("host", (F.col("ruled") == "allow").cast("double"), (F.col("ruled") == "block").cast("double"))))
    seeds = lambda share: known.select("host", (F.col(share) > 0.5).cast("double").alias("seed"))
    share = lambda scores, name: scores.select("host", (F.col("score") / F.col("total")).alias(name))
    trust = share(spread(links, seeds("allowed"), **spreading), "trust")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = share(spread(back, seeds("blocked"), mean=True, **spreading), "distrust")
    # Stored, so that Spark knows its size: if it is small, a popular host's pages stay where they are.
    scores = materialize(hosts.select("host").join(trust, "host").join(distrust, "host"), "host-scores")
    judged = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
