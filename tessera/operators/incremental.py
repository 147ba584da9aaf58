"""Stored tables maintained one input batch at a time.

A batch is identified by a key (here a day).  After a batch's effect is
completely written, an empty marker file ``_batches/<key>.done`` is created; a
batch with a marker is never applied again, so rerunning a batch is a no-op
and a stopped run resumes with the first batch that has no marker.  Both
stores below are also idempotent on their own: if a run stops between
writing a batch and writing its marker, applying the batch again yields the
same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import complete_attempt, list_folders, new_attempt, path_exists, touch


@dataclass
class BatchLog:
    """The committed-batch markers of the store at ``path``."""

    spark: SparkSession
    path: str

    def _marker(self, key: str) -> str:
        return f"{self.path}/_batches/{key}.done"

    def committed(self, key: str) -> bool:
        return path_exists(self.spark, self._marker(key))

    def commit(self, key: str) -> None:
        touch(self.spark, self._marker(key))


def apply_batches(
    spark: SparkSession, path: str, keys: Sequence[str], apply: Callable[[str], None], stop_after: int | None = None
) -> int:
    """Apply the batches ``keys`` in order, skipping committed ones and
    committing each after ``apply(key)`` returns.  ``stop_after`` ends the call
    after that many newly applied batches (as an interrupted run would).
    Returns the number of batches applied."""
    log = BatchLog(spark, path)
    applied = 0
    for key in keys:
        if log.committed(key):
            continue
        if stop_after is not None and applied >= stop_after:
            break
        apply(key)
        log.commit(key)
        applied += 1
    return applied


# ---------------------------------------------------------------------------
# Counts per key, merged batch by batch


class CountStore:
    """A table ``<keys>, count`` stored under ``path``, one complete version
    per batch (``counts/version=<n>/batch=<key>``).

    Versions are numbered in the order of their commits, whatever the batches'
    own order, so a batch that arrives late is added like any other.  Merging
    writes the last committed version plus the batch's counts as the next one:
    a half-written merge never damages the version it started from, and a merge
    that is repeated writes a new attempt.  Null key values are a group of
    their own.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str):
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema

    def _last(self) -> tuple[int, str | None]:
        """Number and folder of the last committed version (0 and None before
        the first).  A version whose batch was never committed is passed over."""
        log, folder = BatchLog(self.spark, self.path), f"{self.path}/counts"
        numbers = sorted((int(name.removeprefix("version=")) for name in list_folders(self.spark, folder)), reverse=True)
        for number in numbers:
            version = f"{folder}/version={number}"
            for batch in list_folders(self.spark, version):
                if log.committed(batch.removeprefix("batch=")):
                    return number, complete_attempt(self.spark, f"{version}/{batch}")
        return 0, None

    def table(self) -> DataFrame:
        _, stored = self._last()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(stored)

    def merge(self, key: str, batch_counts: DataFrame) -> None:
        merged = (
            self.table()
            .unionByName(batch_counts.select(*self.keys, "count"))
            .groupBy(*self.keys)
            .agg(F.sum("count").alias("count"))
        )
        number, _ = self._last()
        merged.write.parquet(new_attempt(f"{self.path}/counts/version={number + 1}/batch={key}"))


# ---------------------------------------------------------------------------
# Rows keyed by id, new ids inserted


def has_partitions(spark: SparkSession, stored_path: str) -> bool:
    """Whether the partitioned table at ``stored_path`` holds any files."""
    return any("=" in name for name in list_folders(spark, stored_path))


def insert_new(
    stored_path: str,
    spark: SparkSession,
    batch: DataFrame,
    id_col: str,
    partition_col: str,
    schema: str,
) -> None:
    """Append the rows of ``batch`` whose ``id_col`` is not stored yet to the
    table at ``stored_path``, partitioned by ``partition_col``.

    A stored row and its redelivery agree on ``partition_col``, so the
    anti-join matches on (partition, id) and reads only the stored partitions
    that occur in the batch: their values (a few days for a day of receipt)
    are listed first and become a partition filter on the stored table.  What a
    stopped write left in the partitions counts as stored.
    """
    stored = None
    if has_partitions(spark, stored_path):
        present = [r[0] for r in batch.select(partition_col).distinct().collect()]
        stored = (
            spark.read.schema(schema)
            .parquet(stored_path)
            .where(F.col(partition_col).isin(present))
            .select(partition_col, id_col)
        )
    new_rows = batch if stored is None else batch.join(stored, [partition_col, id_col], "left_anti")
    # a file or few for each partition value; a value with very many rows is split
    new_rows.hint("rebalance", F.col(partition_col)).write.mode("append").partitionBy(partition_col).parquet(stored_path)
