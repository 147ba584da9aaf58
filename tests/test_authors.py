from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tessera.plans import authors
from tessera.sources.tables import TWEETS_SCHEMA


def post(tweet_id, user, text, hour=0, received=1):
    moment = dt.datetime(2026, 3, 1, hour, 30)
    return (tweet_id, len(user) * 100 + ord(user[-1]), user, None, text, "en", moment, dt.datetime(2026, 3, received))


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up posts, with a redelivery, self-mentions and unknown names."""
    rows = [
        post(1, "ann", "@bob @bob\t@cy, @Ann hello", 1), post(1, "ann", "@bob @bob\t@cy, @Ann hello", 1, received=2),
        post(2, "bob", "@ann\n@bob @nobody", 1), post(3, "cy", None, 13), post(4, "cy", "a@ann @", 14), post(5, "dee", "@cy", 13),
        post(6, "ann", "", 2),
    ]
    spark.createDataFrame(rows, TWEETS_SCHEMA).write.parquet(os.path.join(str(tmp_path), "tweets.parquet"))
    return str(tmp_path)


def test_influence_equals_power_iteration(spark, tables):
    names = ["ann", "bob", "cy", "dee"]
    links = np.array([[0, 2, 0, 0], [1, 1, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0]], float)
    rank = np.full(4, 0.25)
    for _ in range(30):
        shares = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        rank = 0.15 / 4 + 0.85 * (rank @ shares + rank[links.sum(axis=1) == 0].sum() / 4)
    got = {r["user_name"]: (r["mentions"], r["rank"]) for r in authors.author_influence(spark, tables).collect()}
    assert {n: m for n, (m, _) in got.items()} == dict(zip(names, links.sum(axis=0)))
    np.testing.assert_allclose([got[n][1] for n in names], rank, rtol=1e-9)


def test_communities_of_authors(spark, tables):
    """ann and bob mention each other three times, dee mentions cy."""
    rows = authors.author_communities(spark, tables).collect()
    assert {r["user_name"]: r["community"] for r in rows} == {"ann": "ann", "bob": "ann", "cy": "cy", "dee": "cy"}
    assert all(r["modularity"] == pytest.approx(1 - (6 / 8) ** 2 - (2 / 8) ** 2) for r in rows)


def test_segments_group_authors_by_hour(spark, tables):
    rows = authors.author_segments(spark, tables).collect()
    assert sorted(r["authors"] for r in rows) == [2, 2]
    assert all(len(r["center"]) == 24 and sum(r["center"]) == pytest.approx(1) for r in rows)
    morning = max(rows, key=lambda r: r["center"][1])
    assert morning["center"][1] == pytest.approx(0.75) and morning["center"][2] == pytest.approx(0.25)
