"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order``.

    Written as ``row_number() == 1`` over a window so that Spark's
    window-group-limit rule keeps only the current best row per key inside
    each task before the shuffle; copies of a key therefore cost nothing on
    the network beyond one row per task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
