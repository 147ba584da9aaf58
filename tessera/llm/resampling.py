"""Draw the documents that look most like a target, by importance resampling.

Words are hashed into buckets, and a document's weight is how much likelier its
buckets are in the target than in the corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).  Gumbel noise on top of the
weights turns "the highest scores" into a random draw by weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, new_work_path
from tessera.llm.span_checksums import span_crc32
from tessera.operators.ordering import number_rows
from tessera.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Bytes of text that are hashed at once in a task.
PIECE = 1 << 20

# ASCII letters in lower case, digits and all beyond ASCII; the rest separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _word_runs(texts: Iterable[bytes], longest: int) -> Iterator[tuple[int, list[bytes], int]]:
    """``(text's number, words, words repeated)``: a long text comes in several
    runs, each beginning with the last ``longest - 1`` words of the one before."""
    for number, text in enumerate(texts):
        line, start, words = text.translate(_WORD_BYTES), 0, []
        while start < len(line):
            end = line.find(b" ", start + PIECE)
            end = len(line) if end < 0 else end
            known = words[max(0, len(words) - longest + 1) :]
            words = known + line[start:end].split()
            yield number, words, len(known)
            start = end


def feature_buckets(texts: Iterable[bytes], longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(words in a feature, text's number, bucket)`` of all features: the runs
    of 1 to ``longest`` words, joined by single spaces."""
    runs: list[tuple[int, list[bytes], int]] = []
    size = 0

    def hashed() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        words = [word for _, run, _ in runs for word in run]
        data = np.frombuffer(b" ".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths - 1
        counts = np.array([len(run) for _, run, _ in runs])
        run_of = np.repeat(np.arange(len(runs)), counts)
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        fresh = place >= np.array([known for _, _, known in runs])[run_of]
        text_of = np.array([number for number, _, _ in runs])[run_of]
        for n in range(1, longest + 1):
            last = np.flatnonzero(fresh & (place >= n - 1))
            first = last - n + 1
            yield n, text_of[last], span_crc32(data, starts[first], starts[last] + lengths[last] - starts[first]) % np.uint32(buckets)

    for run in _word_runs(texts, longest):
        runs.append(run)
        size += sum(map(len, run[1])) + len(run[1])
        if size >= PIECE:
            yield from hashed()
            runs, size = [], 0
    if size:
        yield from hashed()


def _bucket_counts(longest: int, buckets: int) -> Callable:
    """``side, bucket, n`` of the task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            side = batch.column(0).to_numpy()
            for _, text, bucket in feature_buckets(_texts(batch.column(1)), longest, buckets):
                counts += np.bincount(side[text] * buckets + bucket, minlength=2 * buckets).reshape(2, buckets)
        side, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(side.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[side, bucket])], names=["side", "bucket", "n"]
        )

    return run


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in column.cast(pa.binary()))


def _weights(gains: np.ndarray, longest: int) -> Callable:
    """``id, words, n_features, weight`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for n, text, bucket in feature_buckets(_texts(batch.column(1)), longest, len(gains)):
                found = np.bincount(text, minlength=batch.num_rows)
                features += found
                if n == 1:
                    words += found
                np.add.at(weight, text, gains[bucket])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(weight)], names=["id", "words", "n_features", "weight"]
            )

    return run


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of how much likelier it
    is in the ``text`` of ``target`` than in that of ``docs``, rounded down."""
    both = docs.select(F.lit(0).alias("side"), "text").unionByName(target.select(F.lit(1).alias("side"), "text"))
    counted = both.mapInArrow(_bucket_counts(longest, buckets), "side int, bucket int, n bigint")
    held = np.zeros((2, buckets))
    for side, bucket, n in counted.groupBy("side", "bucket").agg(F.sum("n")).collect():
        held[side, bucket] = n
    (s, t), (all_s, all_t) = held, held.sum(axis=1)
    ratios = (t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 1,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """``<id_col>, n_features, weight, score, rank``: a row for each of ``docs``.

    ``rank`` numbers the documents drawn, ``percent`` of those with at least
    ``min_words`` words, and is null for all others.  Features are runs of 1 to
    ``longest`` words.  Noise depends on the id and ``seed`` only.

    A null text has no words; its weight is 0.  Rows with equal ids are scored
    each by their own text, with the same noise; null ids are one id.  An empty
    target makes rare words count most.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(rows, target.select(F.col(text_col).alias("text")), longest, buckets)
    path = new_work_path(spark, "importance-weights")
    kind = rows.schema["id"].dataType.simpleString()
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / F.lit(2.0**32))))
    rows.mapInArrow(_weights(gains, longest), f"id {kind}, words bigint, n_features bigint, weight bigint").withColumn(
        "score", F.col("weight") + noise
    ).write.parquet(path)
    scored = spark.read.parquet(path)

    able = F.col("words") >= min_words
    ranked = number_rows(scored.where(able), [F.desc("score"), F.asc("id"), F.desc("weight"), F.asc("n_features")], "rank")
    drawn = scored.where(able).count() * percent // 100
    return (
        ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        .unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("bigint")))
        .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
    )


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id is drawn by :func:`importance_scores`."""
    drawn = importance_scores(docs, target, id_col, **options).where("rank is not null").select(id_col).distinct()
    return docs.join(broadcast_if_small(drawn), id_col, "left_semi").select(*docs.columns)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each row of ``documents`` reads like ``benchmark``, and the
    tenth of them that is drawn."""
    return importance_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
