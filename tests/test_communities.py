"""Communities against moving one node at a time, in plain Python."""

from __future__ import annotations

import random

import pytest

from tessera.operators.communities import communities


def modularity(links, community):
    total = sum(w for *_, w in links)
    score = sum(w for a, b, w in links if community[a] == community[b]) / total
    degrees: dict = {}
    for a, b, w in links:
        for node in (a, b):
            degrees[community[node]] = degrees.get(community[node], 0) + w
    return score - sum(d * d for d in degrees.values()) / (2 * total) ** 2


def one_at_a_time(links):
    """Each node in turn goes where modularity is highest, until none moves; then
    communities do the same as wholes."""
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    groups = {n: [n] for n in nodes}
    community = {n: n for n in nodes}
    while True:
        before = dict(community)
        moved = True
        while moved:
            moved = False
            for members in groups.values():
                inside = set(members)
                near = {community[b if a in inside else a] for a, b, _ in links if (a in inside) != (b in inside)}
                scores = {c: modularity(links, community | dict.fromkeys(members, c)) for c in near}
                now = modularity(links, community)
                if scores and max(scores.values()) > now + 1e-12:
                    community |= dict.fromkeys(members, max(scores, key=scores.get))
                    moved = True
        if community == before:
            return modularity(links, community)
        groups = {}
        for node, c in community.items():
            groups.setdefault(c, []).append(node)


def planted(seed, groups, size, inside, across):
    rng = random.Random(seed)
    nodes = range(groups * size)
    pairs = [(a, b) for a in nodes for b in nodes if a < b]
    return [(a, b, rng.randint(1, 3)) for a, b in pairs if rng.random() < (inside if a % groups == b % groups else across)]


@pytest.mark.parametrize("links", [planted(1, 4, 8, 0.7, 0.05), planted(2, 3, 12, 0.3, 0.12)], ids=["clear", "blurred"])
def test_modularity_is_near_that_of_single_moves(spark, links):
    found, score = communities(spark.createDataFrame(links, "a bigint, b bigint, weight bigint"))
    community = {r["id"]: r["community"] for r in found.collect()}
    assert set(community) == {n for a, b, _ in links for n in (a, b)}
    assert score == pytest.approx(modularity(links, community))
    assert score >= 0.9 * one_at_a_time(links)
    reached = {(c, c) for c in community.values()}
    for _ in community:
        reached |= {(y, community[y]) for a, b, _ in links for x, y in ((a, b), (b, a)) if community[a] == community[b] and (x, community[x]) in reached}
    assert reached == set(community.items()), "each is named by a member that links reach from"
    assert all(c == min(n for n in community if community[n] == c) for c in community.values())


def test_one_pair(spark):
    """However the coins fall, two linked nodes find together."""
    found, score = communities(spark.createDataFrame([(3, 8, 1), (20, 21, 1)], "a bigint, b bigint, weight bigint"))
    assert sorted(map(tuple, found.collect())) == [(3, 3), (8, 3), (20, 20), (21, 20)] and score == 0.5


def test_no_links(spark):
    found, score = communities(spark.createDataFrame([], "a bigint, b bigint, weight bigint"))
    assert found.collect() == [] and score == 0
