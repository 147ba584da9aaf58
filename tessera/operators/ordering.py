"""Ordered output: bounded previews, top-n reports and globally numbered rows."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import work_root


def top_n(
    df: DataFrame, order: Sequence[Column], n: int, position_col: str = "position"
) -> DataFrame:
    """The first ``n`` rows under ``order`` (which must be total, or tie only
    identical rows), numbered 1..n in ``position_col`` as the first column.

    ``orderBy().limit()`` plans as a per-task top-n followed by a merge, so at
    most ``n`` rows per task ever leave a task; numbering happens on those.
    """
    first = df.orderBy(*order).limit(n)
    numbered = first.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position_col, *df.columns)


def number_rows(
    df: DataFrame, order: Sequence[Column], position_col: str = "position"
) -> DataFrame:
    """All rows of ``df`` sorted by ``order`` and numbered 1, 2, ... in that
    order (``bigint``), without moving every row into one task.

    The sort range-partitions the rows, so partition i holds an interval of
    the order.  Each row's index inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    number in the lower 33), and the partitions' row counts -- one number per
    partition -- give each partition's starting offset.  The sorted rows are
    checkpointed so both passes see the same partitioning.
    """
    work_root(df.sparkSession)  # the checkpoint below needs the shared folder
    ordered = df.orderBy(*order).select(
        *df.columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_rowid"),
    )
    ordered = ordered.checkpoint(eager=True)
    counts = sorted(
        (r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    if not counts:
        return ordered.select(F.lit(0).cast("bigint").alias(position_col), *df.columns).limit(0)
    offsets = [0] * (counts[-1][0] + 1)
    running = 0
    for part, n in counts:
        offsets[part] = running
        running += n
    # one constant, looked up by position
    start = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_part"))
    local = F.col("_rowid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    position = (start + local + F.lit(1)).cast("bigint").alias(position_col)
    return ordered.select(position, *df.columns)
