from __future__ import annotations

from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tessera.config import session_setting
from tessera.operators.skew import join_group_values
from tessera.plans import links


@pytest.fixture()
def low_limits(spark):
    """Makes a partition of a few kilobytes count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def tasks_of(joined, key, value) -> int:
    """In how many tasks of the join rows of this key come out."""
    rows = joined.groupBy(F.spark_partition_id()).agg(F.max(F.col(key) == value).alias("has"), *[F.max(c) for c in joined.columns if c != key])
    return sum(r["has"] for r in rows.collect())


def test_a_hot_key_is_spread_over_tasks(spark, low_limits):
    rows = spark.range(0, 200_000, numPartitions=8).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key"), "id")
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    joined = join_group_values(rows, counts, ["key"])
    assert joined.columns == ["key", "id", "n"] and joined.count() == 200_000
    assert tasks_of(rows.join(counts, "key"), "key", -1) == 1
    assert tasks_of(joined, "key", -1) > 2


def test_a_node_with_very_many_lines_is_spread_over_tasks(spark, low_limits):
    """Most lines name one page; pairing it with its rank entries takes several tasks."""
    lines = spark.range(0, 60_000, numPartitions=8).select(
        F.concat_ws(" ", F.when(F.col("id") % 20 > 0, F.lit("7")).otherwise(F.col("id")), F.col("id") + 1, F.col("id") + 2).alias("line"),
        F.col("id").alias("line_id"),
    )
    entries = links._with_entries(links.g.adjacency_rows(lines))
    assert tasks_of(entries, "node", "7") > 2
    found = Counter({r["entries"]: r["count"] for r in entries.groupBy("entries").count().collect()})
    assert found == {57_000: 57_000, 1: 3_000}
