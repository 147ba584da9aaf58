"""Allow or block pages by rules, and by the company their host keeps.

Rules name hosts and paths.  Pages that no rule fits are judged by their host:
personalised PageRank carries trust from hosts that rules allow along their
links (Gyongyi et al., "Combating Web Spam with TrustRank", 2004), and distrust
from blocked hosts backwards, to the hosts that link to them (Krishnan and Raj,
"Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, work_root
from tessera.sources.tables import read_table

# host, path, verdict
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# A host is blocked from this share of distrust on, against all hosts as seeds.
LEAST_BAD = 0.5
DAMPING = 0.85
# Rounds end when all scores together change by less than this share of the
# seeds, which takes 57 rounds at most.
TOLERANCE = 1e-4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The host in a link to a named host, with or without a scheme.
_LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end,
    with A to Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for null or
    without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled`` (its verdict) to ``host, path`` rows; both are
    null where no rule fits.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  The longest rule wins; of equally long ones the longer host, then
    block before allow.  Rules are looked up once for each different host.
    """
    hosts = pages.select("host").where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = rules.select(
        F.col("host").alias("parent"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
            F.col("verdict"), F.concat("host", "path").alias("rule"), F.col("path").alias("start"),
        ).alias("fitting"),
    ).where("fitting.rule is not null")
    by_host = (
        hosts.select("host", F.explode(parents).alias("parent"))
        .join(broadcast_if_small(known), "parent")
        .groupBy("host")
        .agg(F.collect_set("fitting").alias("fitting"))
    )
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["start"])))
    return (
        pages.join(broadcast_if_small(by_host), "host", "left")
        .withColumn("best", best)
        .select(*pages.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: links between different hosts in the pages'
    html, from ``host, html`` rows."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    return (
        pages.where("host <> ''")
        .select(F.col("host").alias("source"), linked.alias("target"))
        .withColumn("target", F.translate("target", _UPPER, _LOWER))
        .where("source <> target")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust, usual`` for every host that any of them reaches.

    ``links``: ``source, target, links``.  ``seeds``: ``host, kind`` with kind
    ``trust`` or ``distrust``.  Trust follows links and splits by their number;
    distrust follows them backwards.  Each seed brings the same amount, so the
    two compare.  ``usual`` is the distrust that the host's links would bring it if
    every host were a seed.  Every round is checkpointed.
    """
    work_root(links.sparkSession)
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
    backward = links.select(
        F.explode(F.array(F.lit("distrust"), F.lit("usual"))).alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links"
    )
    ways = forward.unionByName(backward)
    totals = ways.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    ways = ways.join(totals, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all")).alias("share")).checkpoint()
    everyone = links.select(F.explode(F.array("source", "target")).alias("host"), F.lit("usual").alias("kind"))
    start = seeds.select("host", "kind").unionByName(everyone).distinct().select("kind", "host", F.lit(1 - DAMPING).alias("score")).checkpoint()
    amounts = {row["kind"]: row["amount"] for row in start.groupBy("kind").agg(F.sum("score").alias("amount")).collect()}
    scores = start
    while amounts:
        moved = ways.join(scores, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        new = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
        before = scores.select("kind", "host", (-F.col("score")).alias("score"))
        by_host = new.unionByName(before).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("change"))
        changes = by_host.groupBy("kind").agg(F.sum("change").alias("change")).collect()
        scores = new
        if all(row["change"] < TOLERANCE * amounts[row["kind"]] for row in changes):
            break
    trust, distrust, usual = (F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) for kind in ("trust", "distrust", "usual"))
    brought = F.greatest(usual - (1 - DAMPING), F.lit(0.0))  # without what the host has as a seed
    return scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"), brought.alias("usual"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of
    ``pages`` (``page_id, url, html``).

    A page that a rule fits gets the rule's verdict.  Hosts with most pages
    allowed by rules are trusted seeds, those with most pages blocked are
    distrusted ones.  A page without a rule is blocked if its host has more
    distrust than trust, and at least half of what its links would bring it if every
    host were distrusted.  A blocked host's distrust is split over all that link to
    it, so members of a large link farm have little of both and are blocked, while
    a host with one of many links leading to a blocked one in the end is not.
    Otherwise, and without a host or any evidence, it is allowed.  Null html has no
    links.
    """
    ruled = match_rules(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), rules)
    allowed, blocked = (F.avg(F.coalesce(F.col("ruled") == verdict, F.lit(False)).cast("int")) for verdict in ("allow", "block"))
    kind = F.when(allowed > 0.5, "trust").when(blocked > 0.5, "distrust")
    seeds = ruled.where("host <> ''").groupBy("host").agg(kind.alias("kind")).where("kind is not null")
    links = host_links(pages.select(url_host(F.col("url")).alias("host"), "html"))
    scores = propagate(links, seeds)
    mostly_bad = F.col("distrust") >= LEAST_BAD * F.col("usual")
    by_host = F.when((F.col("distrust") > F.col("trust")) & mostly_bad, "block").otherwise("allow")
    return ruled.join(broadcast_if_small(scores), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every row of ``pages`` under :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(read_table(spark, tables_dir, "pages"), rules)
