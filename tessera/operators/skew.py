"""Joins that stay spread over many tasks when one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_values(rows: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined on ``keys`` with ``values``, an aggregate that has one row
    for each key.

    An aggregate is already partitioned by its keys.  Joined on just these,
    Spark sends the rows to where the aggregate lies, and adaptive execution
    cannot split a hot key there.  With a hash of the keys as a further join key
    both sides are shuffled for the join itself, and it can.
    """
    mark = "_key_hash"
    return (
        rows.withColumn(mark, F.xxhash64(*keys))
        .join(values.withColumn(mark, F.xxhash64(*keys)), [*keys, mark], how)
        .drop(mark)
    )
