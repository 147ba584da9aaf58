"""Mix documents from many sources to target shares of words.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words.  The mix is a set of output shards with slots for blocks; the
slots each source fills in each shard are drawn at random.  A source's slots go
through its blocks in a pseudorandom order, and start over in a new order when
all were used, so no block is used twice before every block was used once.
Slots and blocks meet in a join on the block's index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, work_root
from tessera.llm.workers import free_memory
from tessera.sources.tables import read_table

# Words are what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code point order, repeating; a null source is last.
WEIGHTS = (3, 1, 2)
# Words of the mix against all words, and of a source at most against its own.
MIX_SHARE, MOST_REPEATS = 1.5, 2.0
# A block has 1024 words, or fewer where a source would have under 256 blocks:
# with so many, whole blocks come within half a percent of any target.
BLOCK_WORDS, LEAST_BLOCKS = 1024, 256
SHARD_SLOTS = 4096
SEED = 7

# What tells documents apart.
DOCUMENT = ["doc", "version", "copy"]
_LOWEST = -(2**63)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, repeats: float = MOST_REPEATS
) -> DataFrame:
    """``source_no, source, source_size, target`` from ``source, size`` rows.

    ``share`` times all words are dealt out by weight.  A source takes at most
    ``repeats`` times its size; what it cannot take goes to the others by
    weight.  So every source's target is its weight times one common level, or
    its limit if that is less.  Sources that reach their limit first come first
    when sorted by limit over weight, which gives the level in one pass.  There
    is one row for each source here, not for each document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no"), F.lit(len(weights))) + 1)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "open", F.col("limit") > F.col("level") * F.col("weight")
    )
    # the level of the first source that stays below its limit holds for all
    level = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)
    target = F.least("limit", F.coalesce(level["level"] * F.col("weight"), F.col("limit")))
    return levels.select("source_no", "source", "source_size", target.alias("target"))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where the pseudorandom permutation ``key`` of ``0 .. size - 1`` takes
    ``index``, element by element.

    A Feistel network permutes the next larger power of four; values that land
    outside go through it again until they are inside.
    """
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            x = (right + key[todo].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _draw(shards: int, seed: int):
    """For each source, how many of its slots each shard gets: every slot falls
    into a shard at random, a multinomial draw that keeps the source's total."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                counts = np.random.default_rng([seed, row.source_no]).multinomial(row.slots, np.full(shards, 1 / shards))
                shard = np.flatnonzero(counts)
                yield pd.DataFrame(
                    {"source_no": row.source_no, "shard": shard, "first": (np.cumsum(counts) - counts)[shard], "slots": counts[shard]}
                )

    return run


def _order(seed: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            slot, blocks = frame["slot"].to_numpy(), frame["blocks"].to_numpy()
            key = frame["source_no"].to_numpy() * 1_000_003 + slot // blocks + seed
            yield frame[["source_no", "shard", "slot"]].assign(block=permute(slot % blocks, blocks, key))

    return run


class Mix:
    """The plan of a mix: which parts of which documents go where.

    * ``documents``: ``doc, version, copy, source_no, size, start`` -- each
      document with its words and its first word's place in its source
    * ``sources``: ``source_no, source, source_size, target, block_words, blocks``
    * ``slots``: ``source_no, shard, slot, block`` -- the mix, block by block

    A document is told apart by id (``doc``, the smallest integer for null), by a
    hash of source and text (``version``) and, among repeated rows, by a number
    (``copy``); each of them has words of its own in the mix.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED):
        spark = docs.sparkSession
        work_root(spark)
        self._names = (id_col, text_col, source_col)
        sizes = (
            docs.select(
                *self._keys(),
                F.monotonically_increasing_id().alias("copy"),
                F.col(source_col).alias("source"),
                F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            )
            .checkpoint()
        )
        block_words = F.least(F.lit(BLOCK_WORDS), F.greatest(F.lit(1), F.floor(F.col("source_size") / LEAST_BLOCKS)))
        self.sources = (
            source_targets(sizes)
            .withColumn("block_words", block_words)
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
            .checkpoint()
        )
        known = broadcast_if_small(self.sources.select("source_no", "source"))
        numbered = sizes.join(known, sizes.source.eqNullSafe(known.source)).select(*DOCUMENT, "source_no", "size")
        self.documents = _with_starts(numbered)
        self.slots = self._slots(seed)

    def _keys(self) -> list:
        id_col, text_col, source_col = self._names
        key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LOWEST)).alias("doc")
        return [key, F.xxhash64(F.col(text_col), F.col(source_col)).alias("version")]

    def _slots(self, seed: int) -> DataFrame:
        wanted = self.sources.where("source_size > 0").select(
            "source_no", "blocks", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint").alias("slots")
        )
        total = wanted.agg(F.sum("slots")).first()[0] or 0
        draws = wanted.select("source_no", "slots").mapInPandas(
            _draw(total // SHARD_SLOTS + 1, seed), "source_no int, shard bigint, first bigint, slots bigint"
        )
        slots = (
            draws.repartition("source_no", "shard")
            .join(broadcast_if_small(wanted.select("source_no", "blocks")), "source_no")
            .select("source_no", "blocks", "shard", F.explode(F.sequence("first", F.expr("first + slots - 1"))).alias("slot"))
        )
        return slots.mapInPandas(_order(seed), "source_no int, shard bigint, slot bigint, block bigint")

    def parts(self) -> DataFrame:
        """``doc, version, copy, first, last, times``: runs of a document's words, from
        0, that the mix takes and how often."""
        lengths = broadcast_if_small(self.sources.select("source_no", "block_words"))
        end = F.col("start") + F.col("size")
        pieces = (
            self.documents.where("size > 0")
            .join(lengths, "source_no")
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("block_words")), F.floor((end - 1) / F.col("block_words")))))
            .withColumn("first", F.greatest(F.col("block") * F.col("block_words") - F.col("start"), F.lit(0)))
            .withColumn("last", F.least((F.col("block") + 1) * F.col("block_words"), end) - F.col("start") - 1)
        )
        times = self.slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
        return pieces.join(times, ["source_no", "block"]).select(*DOCUMENT, "first", "last", "times")

    def taken(self) -> DataFrame:
        """One row for each document: ``doc, size, source, source_size,
        target, taken`` (words that the mix takes from it, repeats counted)."""
        words = self.parts().groupBy(*DOCUMENT).agg(F.sum(F.expr("(last - first + 1) * times")).alias("taken"))
        about = broadcast_if_small(self.sources.select("source_no", "source", "source_size", "target"))
        return (
            self.documents.join(words, DOCUMENT, "left")
            .join(about, "source_no")
            .select(
                F.when(F.col("doc") != _LOWEST, F.col("doc")).alias("doc"),
                "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source",
            )
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """The mixed documents, with the columns of ``docs``: a row for each
        time the mix uses a document, with the words it takes then.  Unused
        documents, and those without words, have no row.  Rows that repeat id,
        source and text take their other columns from one of them."""
        text_col = self._names[1]
        uses = (
            self.parts()
            .select(*DOCUMENT, "first", "last", F.explode(F.expr("sequence(1, int(times))")).alias("use"))
            .groupBy(*DOCUMENT, "use")
            .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
        )
        keyed = docs.select(F.struct(*docs.columns).alias("row"), *self._keys()).dropDuplicates(["doc", "version"])
        cut = F.pandas_udf(_cut, "string")(F.col("row")[text_col], F.to_json("runs"))
        mixed = keyed.join(uses, ["doc", "version"]).withColumn("cut", cut)
        return mixed.select(*[(F.col("cut") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The given runs of each text's words, with the white space inside them."""
    for texts, runs in batches:
        yield pd.Series([_cut_text(text, run) for text, run in zip(texts, runs)], dtype=object)
    free_memory()


def _cut_text(text: str, runs: str) -> str:
    spans = [m.span() for m in re.finditer(WORD, text)]
    joined: list[list[int]] = []
    for first, last in (map(int, re.findall(r"\d+", part)) for part in runs.split("}") if part.strip("],")):
        if joined and joined[-1][1] + 1 == first:
            joined[-1][1] = last
        else:
            joined.append([first, last])
    whole = joined == [[0, len(spans) - 1]]
    return text if whole else "\n".join(text[spans[a][0] : spans[b][1]] for a, b in joined)


def _with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``: the words of all documents before it in its source.

    Rows are dealt out in ranges, so even one huge source is spread; sums run
    inside each range, and each range starts from the sums of those before it.
    """
    ranged = documents.repartitionByRange("source_no", *DOCUMENT).withColumn("range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("range", "source_no").orderBy(*DOCUMENT).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("range", "source_no")
        .agg(F.sum("size").alias("words"))
        .select("range", "source_no", F.coalesce(F.sum("words").over(ranges), F.lit(0)).alias("offset"))
    )
    return (
        ranged.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["range", "source_no"])
        .select(*DOCUMENT, "source_no", "size", (F.col("offset") + F.col("inside")).alias("start"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``<id_col>, size, source_size, target, taken, source`` for every row of
    ``docs`` (see :class:`Mix`), repeated rows and rows with null ids too.

    Null texts have no words and none are taken; a null source is a source of
    its own.  The same rows give the same mix, however they are partitioned.
    """
    return Mix(docs, id_col, text_col, source_col).taken().withColumnRenamed("doc", id_col)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all ``documents`` takes from each."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
