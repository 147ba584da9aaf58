"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Every document is a set of word shingles.  ProbMinHash (Ertl, "ProbMinHash -- A
Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", 2020) lets each shingle arrive at random times, at a rate given by
its weight; a register keeps the shingle that reached it first.  All shingles
weigh the same, however often they occur, so that two documents agree in a
register about as often as their shingle sets are alike.  Documents that agree
on a whole band of registers meet in a bucket, where pairs are verified on
their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, new_work_path
from tessera.llm.shingles import mix, shingle_hashes, word_line
from tessera.llm.workers import free_memory
from tessera.operators.components import connected_components
from tessera.operators.skew import join_group_values
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at similarity 0.8 misses all 24 bands of 5 registers once in 14,000.
BANDS, BAND_ROWS = 24, 5
# Pairs whose registers agree this much less than the threshold (over four
# standard deviations of the estimate) are not verified.
MARGIN = 0.17
# A bucket is compared in blocks of so many documents or shingle bytes.
BLOCK_DOCS, BLOCK_BYTES = 2048, 16 << 20
# Characters hashed at once in a task.
SLICE_CHARS = 1_000_000

_HASH_BITS = np.uint64(44)
_SKETCH = "id bigint, word_hash bigint, word_hash2 bigint, registers binary, shingles binary, bytes bigint"


def prob_minhash(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, docs: int, registers: int) -> np.ndarray:
    """Registers (``docs`` x ``registers``, 16-bit shingle fingerprints) of the
    weighted elements ``(doc, key, weight)``.

    Round r draws every live element's r-th arrival of a Poisson process with
    its weight as rate.  An element stops as soon as its arrival is later than
    all that its document's registers hold, since later ones cannot win.
    """
    best = np.full(docs * registers, np.iinfo(np.uint64).max, dtype=np.uint64)
    time = np.zeros(len(doc))
    turn = 0
    while len(doc):
        turn += 1
        draw = mix(key + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        order = time.astype(np.float32).view(np.uint32)
        slot = doc * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, slot, (order.astype(np.uint64) << np.uint64(32)) | (key & np.uint64(0xFFFFFFFF)))
        latest = (best.reshape(docs, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        live = order <= latest[doc]
        doc, key, weight, time = doc[live], key[live], weight[live], time[live]
    return (best & np.uint64(0xFFFF)).astype(np.uint16).reshape(docs, registers)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Word lines of consecutive texts, about ``SLICE_CHARS`` at a time."""
    start, lines, size = 0, [], 0
    for place, text in enumerate(texts):
        lines.append(word_line(text.as_py()))
        size += len(lines[-1])
        if size >= SLICE_CHARS:
            yield start, lines
            start, lines, size = place + 1, [], 0
    if lines:
        yield start, lines


def _sketches(words: int, registers: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, lines in _slices(batch.column(1)):
                doc, value = shingle_hashes(lines, words)
                ordered = np.sort((doc.astype(np.uint64) << _HASH_BITS) | (value >> (np.uint64(64) - _HASH_BITS)))
                first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0)
                distinct = ordered[first]
                doc = (distinct >> _HASH_BITS).astype(np.int64)
                found = prob_minhash(doc, mix(distinct & np.uint64(2**44 - 1)), np.ones(len(doc)), len(lines), registers)
                short = ((distinct >> np.uint64(12)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                ends = np.searchsorted(doc, np.arange(len(lines) + 1))
                digest = np.frombuffer(
                    b"".join(blake2b(x.encode("utf-8", "surrogatepass"), digest_size=16).digest() for x in lines), dtype=np.int64
                ).reshape(-1, 2)
                filled = np.array([bool(x) for x in lines])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, len(lines)).cast(pa.int64()),
                        pa.array(digest[:, 0], mask=~filled),
                        pa.array(digest[:, 1], mask=~filled),
                        pa.array([x.tobytes() for x in found], pa.binary()),
                        pa.array([short[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                        pa.array(np.diff(ends) * 4),
                    ],
                    names=["id", "word_hash", "word_hash2", "registers", "shingles", "bytes"],
                )
        free_memory()

    return run


def _band_keys(bands: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(_matrix(batch.column(1), bands * band_rows), bands, band_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(), bands)),
                    pa.array(np.tile(np.arange(bands, dtype=np.int32), batch.num_rows)),
                    pa.array(keys.astype(np.int64).ravel()),
                    pa.array(np.repeat(batch.column(2).to_numpy(), bands)),
                ],
                names=["id", "band", "bucket", "bytes"],
            )

    return run


def _matrix(column: pa.Array, registers: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, registers)


def _keys(registers: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """One 64-bit key for each row and band of registers."""
    parts = registers.reshape(len(registers), bands, band_rows).astype(np.uint64)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(registers), 1))
    for column in range(band_rows):
        keys = mix(keys * np.uint64(0x100000001B3) + parts[:, :, column] + np.uint64(1))
    return keys


def _shared(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(both) - common)


def bucket_links(
    registers: np.ndarray, sets: list[np.ndarray], block: np.ndarray, band: int, bands: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Verified pairs of one bucket that connect all its similar documents.

    Pairs already connected through verified ones are passed over, so a group
    of near copies yields one pair fewer than it has documents.  A pair is
    looked at only in the first band it shares, and between blocks only when
    the rows come from two.
    """
    n = len(sets)
    group = np.arange(n)
    two = block.min() != block.max()
    for row in range(1, n):
        same = registers[:row] == registers[row]
        shared = same.reshape(row, bands, -1).all(axis=2)
        alike = same.mean(axis=1)
        open_ = (shared.argmax(axis=1) == band) & (alike >= threshold - MARGIN)
        if two:
            open_ &= block[:row] != block[row]
        for other in np.flatnonzero(open_)[np.argsort(-alike[open_], kind="stable")]:
            if group[other] != group[row] and _shared(sets[other], sets[row]) >= threshold:
                group[group == group[other]] = group[row]
                yield int(other), row


def _links(bands: int, band_rows: int, threshold: float):
    names = ["bucket", "low", "high", "band", "block", "id", "registers", "shingles"]

    def flush(rows: list[dict]) -> Iterator[tuple[int, int]]:
        if len(rows) > 1:
            registers = np.frombuffer(b"".join(r["registers"] for r in rows), dtype=np.uint16)
            sets = [np.frombuffer(r["shingles"], dtype=np.uint32) for r in rows]
            block = np.array([r["block"] for r in rows])
            for a, b in bucket_links(
                registers.reshape(len(rows), bands * band_rows), sets, block, rows[0]["band"], bands, threshold
            ):
                yield rows[a]["id"], rows[b]["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.select(names).to_pylist():
                if held and any(row[k] != held[0][k] for k in ("bucket", "low", "high")):
                    found += flush(held)
                    held = []
                held.append(row)
            yield _pairs(found)
        yield _pairs(list(flush(held)))
        held = []
        free_memory()

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], names=["a", "b"]
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """``<id_col>, class_id``: one row for each id, with the smallest id of its
    class of near duplicates.

    Documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of ``threshold`` or more; classes are what links
    connect.  Case and punctuation do not count.  A text shorter than a
    shingle is one shingle.  Null texts and texts without words are a class of
    their own each.  Rows with a null id are left out; an id on several rows
    gets one row, in the class of all its texts.  Other columns are ignored.

    Equal texts are folded to one before any pair is formed, and buckets hold
    one row for each different text, so copies cost one aggregation.  Crowded
    buckets are compared in blocks of bounded size.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "near-duplicate-sketches")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), F.col(text_col))
    texts.mapInArrow(_sketches(shingle_words, bands * band_rows), _SKETCH).write.parquet(path)
    sketches = spark.read.parquet(path)

    words = sketches.where("word_hash is not null")
    keepers = words.groupBy("word_hash", "word_hash2").agg(F.min("id").alias("keeper"))
    copies = join_group_values(words.select("id", "word_hash", "word_hash2"), keepers, ["word_hash", "word_hash2"]).select(
        F.col("id").alias("a"), F.col("keeper").alias("b")
    )

    places = (
        words.select("id", "registers", "bytes")
        .join(keepers.select(F.col("keeper").alias("id")), "id", "left_semi")
        .mapInArrow(_band_keys(bands, band_rows), "id bigint, band int, bucket bigint, bytes bigint")
        .checkpoint()
    )
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("size") / BLOCK_BYTES)).cast("int")
    crowded = (
        places.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size"))
        .where("n > 1")
        .select("bucket", blocks.alias("blocks"))
    )
    meetings = (
        places.join(crowded, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "band", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    meetings = meetings.checkpoint()
    # the large columns travel only for documents that meet another
    needed = broadcast_if_small(meetings.select("id").distinct())
    links = (
        meetings.join(words.select("id", "registers", "shingles").join(needed, "id", "left_semi"), "id")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "id")
        .mapInArrow(_links(bands, band_rows, threshold), "a bigint, b bigint")
        .checkpoint()
    )
    similar = connected_components(links)
    # a copy follows its keeper; an id with several texts joins their classes
    classes = copies.join(similar, copies.b == similar.node, "left").select(
        F.col("a").alias("id"), F.coalesce("component", "b").alias("class_id")
    )
    alone = sketches.where("word_hash is null").select("id", F.col("id").alias("class_id"))
    return (
        classes.unionByName(alone).groupBy("id").agg(F.min("class_id").alias("class_id")).withColumnRenamed("id", id_col)
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one
    with the smallest id.  Rows with a null id stay, as do all rows that share
    a kept id."""
    dropped = near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id")).select(id_col)
    dropped = dropped.checkpoint()
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
