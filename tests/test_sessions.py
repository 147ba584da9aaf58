"""Author sessions from made-up batches of posts."""

from __future__ import annotations

import datetime as dt

from tessera.config import new_attempt
from tessera.streaming import sessions

POSTS = "tweet_id bigint, user_id bigint, created_at timestamp, received_at timestamp"
START = dt.datetime(2026, 3, 1)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_batches_late_posts_and_a_stop(spark, scratch):
    batches = [
        [(1, 7, 0, 1), (2, 7, 50, 51), (1, 7, 0, 2), (3, 8, 10, 5), (4, 9, 0, 60)],
        # 5 joins 1 and 2; 3 came before it was written at first; 1 comes again
        [(5, 7, 25, 70), (3, 8, 10, 71), (1, 7, 0, 72), (6, 9, 30, 73)],
        [(7, 7, 60, 1501), (2, 7, 50, 1502), (8, 8, 1500, 1503), (9, 7, 70, 1503)],
        [(10, 8, 1529, 4000)],
    ]

    def add(number):
        rows = [(i, user, at(made), at(got)) for i, user, made, got in batches[number]]
        sessions.add_posts(spark, spark.createDataFrame(rows, POSTS), number, scratch)

    def rows(table):
        return sorted((r["user_id"], r["started_at"], r["ended_at"], r["posts"]) for r in table.collect())

    add(0)
    add(1)
    assert rows(sessions.delivered_sessions(spark, scratch)) == []
    # a run that stopped between its two tables, and batches that come again
    spark.createDataFrame([], sessions._STORED_POSTS).drop("day").write.parquet(new_attempt(f"{scratch}/posts/version=000000000009"))
    add(1)
    add(2)
    # received at 1503: nothing written before minute 63 can still come in time
    assert rows(sessions.delivered_sessions(spark, scratch)) == [(9, at(0), at(0), 1), (9, at(30), at(30), 1)]
    assert rows(sessions.open_sessions(spark, scratch)) == [(7, at(0), at(70), 4), (8, at(1500), at(1500), 1)]
    add(3)
    assert rows(sessions.delivered_sessions(spark, scratch)) == [
        (7, at(0), at(70), 4), (8, at(1500), at(1500), 1), (9, at(0), at(0), 1), (9, at(30), at(30), 1)
    ]
    assert rows(sessions.open_sessions(spark, scratch)) == []
    assert sorted(r["tweet_id"] for r in sessions.posts_set_aside(spark, scratch).collect()) == [3, 7, 10]
