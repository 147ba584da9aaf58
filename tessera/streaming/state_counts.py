"""Running counts through a lookup table over a stream of fact files.

The stream is joined to the static lookup (broadcast after its row count is
checked, so the skewed fact key never shuffles) and counted by the looked-up
columns.  Partial counts are combined inside each task before the state
store's shuffle, and the state holds one row per group.

Durability comes from the checkpoint folder: offsets, state and committed
batches are recorded there, so a query stopped at any point and started
again with the same checkpoint neither loses nor double-counts a file.  The
sink writes each batch's complete counts as a new version folder named by the
batch id (a replayed batch writes another attempt of the same version, with
the same rows); readers take the highest version with a complete attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.config import (
    BROADCAST_MAX_ROWS,
    broadcast_if_small,
    complete_attempt,
    list_folders,
    new_attempt,
    session_setting,
)


def _version(output: str, batch_id: int) -> str:
    return f"{output}/counts/version={batch_id:012d}"


def start_counts_by_lookup(
    spark: SparkSession,
    source: str,
    schema: str,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    by: Sequence[str],
    checkpoint: str,
    output: str,
    files_per_batch: int = 1,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start counting the parquet files arriving under ``source`` by the
    lookup columns ``by`` and process what is there now, in batches of
    ``files_per_batch`` files taken oldest first (the order of receipt).
    Call ``awaitTermination()`` on the result to wait for it.

    The state holds one row per group, and counts are summed inside each
    task before they reach it, so it needs few partitions:
    ``state_partitions`` (default: the number of cores).  The count is fixed
    when a checkpoint is first used; a restart keeps it.
    """
    facts = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source)
    )
    right = broadcast_if_small(lookup.where(F.col(lookup_key).isNotNull()).select(lookup_key, *by), max_broadcast_rows)
    matched = facts.where(F.col(fact_key).isNotNull()).join(right, facts[fact_key] == right[lookup_key], "inner")
    counts = matched.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(_version(output, batch_id)))

    if state_partitions is None:
        state_partitions = spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
        return (
            counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_version)
            .trigger(availableNow=True)
            .start()
        )


def latest_counts(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The complete counts written by the newest finished batch under
    ``output`` (empty when none has finished)."""
    folder = f"{output}/counts"
    for name in sorted(list_folders(spark, folder), reverse=True):
        done = complete_attempt(spark, f"{folder}/{name}")
        if done is not None:
            return spark.read.schema(schema).parquet(done)
    return spark.createDataFrame([], schema)
