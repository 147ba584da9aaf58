"""Physical plans: what reaches the scans, which joins run, and no Python."""

from __future__ import annotations

import os
import re

from tessera.operators import graph as g
from tessera.plans import links, posts


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_count_sql_plan(spark, data_dir):
    plan = executed(posts.tweets_by_state_sql(spark, os.path.join(data_dir, "sf0.01")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan


def test_state_count_reads_only_the_city_of_posts(spark, data_dir):
    plan = executed(posts.tweets_by_state(spark, os.path.join(data_dir, "sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<geo:string>" in schemas
    assert "PushedFilters: [IsNotNull(geo)]" in plan


def test_batch_reads_only_its_own_folder(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "tweets.parquet"))
    batches = posts.ReceivedBatches(feed.select("tweet_id", "received_at"))
    batch = batches.on("2026-03-02").select("tweet_id")
    assert all("/received=2026-03-02/" in path for path in batch.inputFiles())
    assert "ReadSchema: struct<tweet_id:bigint>" in executed(batch)


def test_no_python_in_graph_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for job in (links.node_degrees, links.link_lines_quality, links.adjacency_to_edges):
        assert "Python" not in executed(job(spark, folder))
