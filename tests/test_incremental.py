from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.config import session_setting
from tessera.operators import incremental as inc
from tessera.plans import posts
from tessera.sources.tables import CITY_STATES_SCHEMA, TWEETS_SCHEMA


def ts(day, hour=12, micro=0):
    return dt.datetime(2026, 3, day, hour, 0, 0, micro)


@pytest.fixture()
def tables(spark, tmp_path):
    """A small made-up feed: redeliveries on later days, an exact repeat, a
    late post, null and unmatched cities, and a city listed in two states."""
    rows = [
        (1, 10, "u10", "A", "t1", "en", ts(1), ts(1, 13)),
        (1, 10, "u10", "A", "t1", "en", ts(1), ts(3, 9)),        # redelivered two days later
        (2, 11, "u11", "B", "t2", "es", ts(1, 22), ts(2, 1)),     # received the next day
        (2, 11, "u11", "B", "t2", "es", ts(1, 22), ts(2, 1)),     # exact repeat
        (3, 12, "u12", None, "t3", None, ts(2), ts(2, 12, 5)),
        (4, 10, "u10", "C", "", "und", ts(2), ts(2, 14)),
        (5, 13, "u13", "a", "t5", "en", ts(3), ts(3, 12)),        # case differs: no match
        (6, 14, "u14", "A", "t6", "en", ts(3), ts(3, 23, 999999)),
    ]
    cities = [("A", "S1"), ("B", "S1"), ("C", "S2"), ("C", None), ("A", "S1")]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, TWEETS_SCHEMA).write.parquet(os.path.join(folder, "tweets.parquet"))
    spark.createDataFrame(cities, CITY_STATES_SCHEMA).write.parquet(os.path.join(folder, "city_states.parquet"))
    return folder


def counts(df):
    return {r["state"]: r["count"] for r in df.collect()}


def test_receipt_days_and_batches(spark, tables):
    feed = spark.read.parquet(os.path.join(tables, "tweets.parquet"))
    batches = posts.ReceivedBatches(feed)
    assert batches.days == ["2026-03-01", "2026-03-02", "2026-03-03"]
    assert batches.on("2026-03-02").count() == 4


def test_incremental_counts_resume_and_rerun(spark, tables, tmp_path):
    expected = counts(posts.tweets_by_state(spark, tables))
    assert expected == {"S1": 8, "S2": 1, None: 1}
    store = str(tmp_path / "store")
    partial = counts(posts.count_by_state_in_batches(spark, tables, store, stop_after=1))
    assert partial == {"S1": 2}
    assert counts(posts.count_by_state_in_batches(spark, tables, store)) == expected
    assert counts(posts.count_by_state_in_batches(spark, tables, store)) == expected


def test_daily_upsert_resume_and_rerun(spark, tables, tmp_path):
    store = str(tmp_path / "posts")
    first = posts.upsert_posts_by_day(spark, tables, store, stop_after=2)
    assert sorted(r.tweet_id for r in first.collect()) == [1, 2, 3, 4]
    final = posts.upsert_posts_by_day(spark, tables, store)
    again = posts.upsert_posts_by_day(spark, tables, store)
    expected = sorted(tuple(r) for r in posts.tweets_dedup(spark, tables).collect())
    got = sorted(tuple(r)[:-1] for r in final.collect())
    assert got == expected
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in final.collect())
    days = {r.tweet_id: r.day for r in final.collect()}
    assert days[2] == dt.date(2026, 3, 1)
    folders = sorted(n for n in os.listdir(os.path.join(store, "posts")) if n.startswith("day="))
    assert folders == ["day=2026-03-01", "day=2026-03-02", "day=2026-03-03"]


def without(tables, days, folder):
    """The same tables without the posts received on ``days`` of March."""
    feed = SparkSession.getActiveSession().read.parquet(os.path.join(tables, "tweets.parquet"))
    feed.where(~F.dayofmonth("received_at").isin(days)).write.parquet(os.path.join(folder, "tweets.parquet"))
    shutil.copytree(os.path.join(tables, "city_states.parquet"), os.path.join(folder, "city_states.parquet"))
    return folder


def test_a_day_that_arrives_after_later_days(spark, tables, tmp_path):
    early = without(tables, [2], str(tmp_path / "early"))
    store, stored_posts = str(tmp_path / "store"), str(tmp_path / "posts")
    assert counts(posts.count_by_state_in_batches(spark, early, store)) == counts(posts.tweets_by_state(spark, early))
    posts.upsert_posts_by_day(spark, early, stored_posts)
    assert counts(posts.count_by_state_in_batches(spark, tables, store)) == counts(posts.tweets_by_state(spark, tables))
    got = posts.upsert_posts_by_day(spark, tables, stored_posts)
    assert sorted(r.tweet_id for r in got.collect()) == [1, 2, 3, 4, 5, 6]


def test_stop_between_a_batch_and_its_marker(spark, tables, tmp_path):
    """The first batch's files are in place, but neither the committer's
    ``_SUCCESS`` nor the batch's marker was written."""
    store, stored_posts = tmp_path / "store", tmp_path / "posts"
    posts.count_by_state_in_batches(spark, tables, str(store), stop_after=1)
    posts.upsert_posts_by_day(spark, tables, str(stored_posts), stop_after=1)
    for folder in (store, stored_posts):
        for marker in (folder / "_batches").iterdir():
            marker.unlink()
    for name in ("_SUCCESS", "._SUCCESS.crc"):
        (stored_posts / "posts" / name).unlink(missing_ok=True)
    assert counts(posts.count_by_state_in_batches(spark, tables, str(store))) == counts(posts.tweets_by_state(spark, tables))
    got = posts.upsert_posts_by_day(spark, tables, str(stored_posts))
    assert sorted(r.tweet_id for r in got.collect()) == [1, 2, 3, 4, 5, 6]


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(40_000).selectExpr("id", "sha2(string(id), 256) AS text", "if(id < 10, 'small', 'large') AS part").repartition(8)
    with session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(512 << 10)):
        inc.insert_new(f"{scratch}/store", spark, rows, "id", "part", "id bigint, text string, part string")
    assert len(list(Path(scratch, "store", "part=large").glob("*.parquet"))) > 2
    assert len(list(Path(scratch, "store", "part=small").glob("*.parquet"))) == 1
    assert spark.read.parquet(f"{scratch}/store").count() == 40_000
