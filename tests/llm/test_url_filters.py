from __future__ import annotations

import re

import numpy as np

from tessera.llm.url_filters import DAMPING, RULES, host_links, judge_pages, match_rules, propagate

URLS = [
    "http://Example.com/en/a?x#y", "http://www.EXAMPLE.com/en/", "https://a.www.example.com/en/b", "http://example.com", "http://x.net/es/1",
    "http://x.net/esp/", "http://xnet/es/", "net://net/fr/", "x://y://z.com/", "no scheme", "", None, "://#frag", "http://a.com?q=/en/", "http://É.com/\n/en/",
]


def plain(url):
    """Host, path and winning rule of a URL, by plain string work."""
    _, mark, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if mark else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0] if mark else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, html string, rule string")
    got = {r["page_id"]: r for r in judge_pages(pages, rules(spark)).collect()}
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert got[i]["verdict"] == (verdict or "allow")


def test_company_decides_without_a_rule(spark):
    pages = [
        (1, "http://good.com/", '<a class="x" href="https://Friend.org/x">'),
        (2, "http://friend.org/", "<a href=//far.org/>"),
        (3, "http://bad.net/es/", "<a href='/home'>"),
        (4, "http://farm.org/", '<A HREF="http://bad.net/es/"> text http://good.com'),
        (5, "http://far.org", None),
        (5, "http://far.org", None),
        (6, None, "<a href='http://bad.net'>"),
    ]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = [(r["page_id"], r["verdict"]) for r in judge_pages(table, rules(spark)).orderBy("page_id").collect()]
    assert got == [(1, "allow"), (2, "allow"), (3, "block"), (4, "block"), (5, "allow"), (5, "allow"), (6, "allow")]


def test_large_link_farms_are_blocked(spark):
    pages = [(0, "http://bad.net/es/", None), (1, "http://other.org/", "<a href='http://far.org/'>")]
    pages += [(i, f"http://farm{i}.org/", "<a href='http://bad.net/es/'>") for i in range(2, 202)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge_pages(table, rules(spark)).collect()}
    assert got == {i: "allow" if i == 1 else "block" for i in range(202)}


def test_hosts_far_from_a_blocked_one_are_allowed(spark):
    link = lambda *hosts: "".join(f"<a href='http://{host}/'>" for host in hosts)
    pages = [
        (0, "http://bad.net/es/", None), (1, "http://near.org/", link("bad.net")), (2, "http://between.org/", link("near.org", "fine1.org")),
        (3, "http://far.org/", link("between.org", "fine1.org", "fine2.org")), (4, "http://fine1.org/", None), (5, "http://fine2.org/", None),
    ]
    got = judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules(spark)).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {0, 1}


def test_scores_equal_power_iteration(spark):
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 4, (8, 8)) * (rng.random((8, 8)) < 0.4)
    np.fill_diagonal(counts, 0)
    links = spark.createDataFrame([(f"h{a}", f"h{b}", int(counts[a, b])) for a, b in zip(*counts.nonzero())], "source string, target string, links bigint")
    seeds = spark.createDataFrame([("h0", "trust"), ("h1", "trust"), ("h2", "distrust")], "host string, kind string")
    got = {r["host"]: (r["trust"], r["distrust"], r["usual"]) for r in propagate(links, seeds).collect()}
    linked = np.flatnonzero(counts.any(axis=0) | counts.any(axis=1))
    for column, (matrix, start) in enumerate([(counts, [0, 1]), (counts.T, [2]), (counts.T, linked)]):
        steps = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        seed = np.isin(np.arange(8), start) * (1 - DAMPING)
        expected = np.linalg.solve(np.eye(8) - DAMPING * steps.T, seed) - (seed if column == 2 else 0)
        assert np.allclose([got.get(f"h{i}", (0, 0, 0))[column] for i in range(8)], expected, atol=1e-3)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert judge_pages(pages, rules(spark)).collect() == []
    hosts = spark.createDataFrame([("a.com", "/")], "host string, path string")
    assert match_rules(hosts, rules(spark).limit(0)).collect()[0]["rule"] is None
    assert host_links(spark.createDataFrame([], "host string, html string")).collect() == []
