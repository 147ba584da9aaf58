from __future__ import annotations

from collections import Counter

import pytest

from tessera.operators import graph as g

# Crawl-like lines made up for the test: a repeated line, a second line for a
# source, a blank line, a leading space, a tab, a trailing CR, doubled and
# trailing spaces, self-links and repeated targets.
LINES = [
    "a b c b",
    "a b c b",
    "a d",
    "b a a",
    "",
    " c",
    "c\td",
    "d x\r",
    "e  f ",
    "f f",
    "g",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")


@pytest.fixture()
def adjacency(lines):
    return g.adjacency_rows(lines)


def python_rows():
    return [(t[0], t[1:]) for t in (line.split(" ") for line in LINES)]


def test_adjacency_law(adjacency):
    rows = adjacency.orderBy("line_id").collect()
    assert [(r.node, r.out_links) for r in rows] == python_rows()
    for r, line in zip(rows, LINES):
        assert len(r.out_links) + 1 == line.count(" ") + 1


def test_line_edges(adjacency):
    edges = g.line_edges(adjacency).collect()
    expect = [(i, p + 1, node, dst, len(links)) for i, (node, links) in enumerate(python_rows())
              for p, dst in enumerate(links)]
    assert sorted(tuple(e) for e in edges) == sorted(expect)


def test_merge_by_source(adjacency):
    merged = {r.node: (r.lines, r.out_links) for r in g.merge_by_source(adjacency).collect()}
    expect = {}
    for node, links in python_rows():
        n, got = expect.get(node, (0, []))
        expect[node] = (n + 1, got + links)
    assert merged == {k: (n, sorted(v)) for k, (n, v) in expect.items()}


def test_node_degrees_law(adjacency):
    rows = g.node_degrees(adjacency).collect()
    out = {r.node: (r.lines, r.out_degree, r.in_degree) for r in rows}
    lines_of = Counter(node for node, _ in python_rows())
    tokens_in = Counter(t for _, links in python_rows() for t in links)
    out_of = Counter()
    for node, links in python_rows():
        out_of[node] += len(links)
    names = set(lines_of) | set(tokens_in)
    assert out == {n: (lines_of[n], out_of[n], tokens_in[n]) for n in names}
    assert sum(v[1] for v in out.values()) == sum(v[2] for v in out.values())


def test_dangling_and_target_only(adjacency):
    dangling = {r.node: r.lines for r in g.dangling_nodes(adjacency).collect()}
    assert dangling == {"c\td": 1, "g": 1}
    target_only = {r.node: r.in_links for r in g.target_only_nodes(adjacency).collect()}
    assert target_only == {"x\r": 1, "c": 3}


def test_empty_target_listed_only_without_blank_source(spark):
    df = spark.createDataFrame([(0, "a  b")], "line_id long, line string")
    out = {r.node: r.in_links for r in g.target_only_nodes(g.adjacency_rows(df)).collect()}
    assert out == {"": 1, "b": 1}


def test_line_quality(lines):
    q = g.line_quality(lines).first().asDict()
    assert q == {
        "lines": 11,
        "blank_lines": 1,
        "lines_without_links": 3,
        "repeated_lines": 1,
        "repeated_source_nodes": 2,
        "empty_links": 2,
        "self_links": 1,
        "lines_with_tab": 1,
        "lines_with_cr": 1,
    }


def test_node_count(adjacency):
    assert g.node_count(adjacency).first().n == len(LINES)
