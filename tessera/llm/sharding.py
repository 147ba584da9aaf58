"""Shards that all hold the same mixture of sources.

Every source is shuffled by a seed and its rows are spaced evenly over the
interval from 0 to 1.  Sorted by that place, the sources interleave in
proportion to their sizes, so equal cuts of the order are equal mixtures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import new_work_path
from tessera.sources.tables import read_table

SHARDS = 24
# Rows are numbered in so many buckets of equal expected size, whatever the
# source, so a source holding most rows is the work of many tasks.
BUCKET_BITS = 10


def _numbered(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``rows`` with ``before``, the rows of its group in earlier places, and
    ``total``, the rows of its group.  ``bucket`` must follow ``order``."""
    counts = rows.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    starts = counts.select(
        *group,
        "bucket",
        F.coalesce(F.sum("n").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.sum("n").over(whole).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order))
    return rows.join(starts, [*group, "bucket"]).withColumn("before", F.col("start") + inside - 1).drop("start")


def interleaved_shards(
    rows: DataFrame,
    shards: int = SHARDS,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its gapless place there.

    Row counts of shards differ by one at most, and every shard holds each
    source's share of rows, but for a few.  The same rows, seed and number of
    shards always give the same result, in whatever order or files rows come.

    Null is a source like any other.  ``key_cols`` tell rows apart; rows equal
    in them may be null or repeated, each gets a slot of its own, and which of
    them gets which is open.  All columns are kept; existing ones named
    ``shard`` or ``slot`` are replaced.  No rows give no shards.
    """
    draw = F.xxhash64(F.lit(seed), *key_cols)
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    drawn = rows.select(F.struct(*rows.columns).alias("row"), source.alias("source"), draw.alias("draw")).withColumn(
        "bucket", F.shiftrightunsigned("draw", 64 - BUCKET_BITS)
    )
    keys = [F.col("row").getField(name) for name in key_cols]
    # each source starts at a place of its own, lest all small ones meet in the middle
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(2.0**53)
    path = new_work_path(rows.sparkSession, "interleaved-rows")
    _numbered(drawn, ["source"], [F.col("draw"), *keys]).select(
        "row", "source", ((F.col("before") + phase) / F.col("total")).alias("place")
    ).write.parquet(path)

    placed = rows.sparkSession.read.parquet(path).select(
        "*", F.lit(0).alias("all"), F.floor(F.col("place") * 2**BUCKET_BITS).alias("bucket")
    )
    shard = F.expr(f"before * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        _numbered(placed, ["all"], [F.col("place"), F.col("source")])
        .withColumn("shard", shard)
        .withColumn("slot", F.col("before") - first)
        .select(
            *[F.col("row").getField(name).alias(name) for name in rows.columns if name not in ("shard", "slot")],
            F.col("shard").cast("int").alias("shard"),
            "slot",
        )
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write ``docs`` to the new folder ``folder``, a sub-folder for each
    shard; its files hold the rows in order of their slots."""
    placed = interleaved_shards(docs, shards, seed=seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every row of ``documents`` goes, with the size and checksum of its
    text.  Shards have equal row counts; one more shard would deal all anew."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(rows, key_cols=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
