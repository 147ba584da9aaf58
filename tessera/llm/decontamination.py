"""Benchmark items inside documents, by size-partitioned MinHash containment.

A document that contains at least the share ``t`` of an item's q shingles
misses at most ``q - ceil(t * q)`` of them.  So among any one more than that,
the document has at least one.  Each item therefore enters the index with its
smallest hashes, its MinHash sketch, as many as its size partition needs: every
document that contains the item holds one of them, however long it is.
Documents found this way are checked shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-case runs of letters, digits and underscores."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"), "")


def shingles(
    df: DataFrame, id_name: str, id_col: str, text_col: str, words: int = SHINGLE_WORDS, shorter: Sequence[int] = (), hashed: bool = False
) -> DataFrame:
    """``<id_name>, shingles``: each text's runs of ``words`` words in order,
    repeats included, then its runs of each length in ``shorter``.  A text with
    fewer words is one shingle; texts without words and rows with a null id are
    left out.  ``hashed`` gives :func:`shingle_hash` in place of each shingle."""
    # a generator's output is computed once, while a plain column would be
    # computed again for every element the lambda below reads it for
    split = df.select(F.col(id_col).alias(id_name), F.explode(F.array(_words(F.col(text_col)))).alias("words"))

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(1)))
        if hashed:  # without ever joining the words to texts
            return F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, length)))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))

    return split.where(F.col(id_name).isNotNull() & (F.size("words") > 0)).select(
        id_name, F.concat(*[runs(length) for length in (words, *shorter)]).alias("shingles")
    )


def shingle_hash(shingle: Column) -> Column:
    """The hash of a shingle, made of its words."""
    return F.xxhash64(F.split(shingle, " "))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id, hash`` from ``item_id, shingle`` rows: the sketch of each item.

    Items are partitioned by size, in powers of two; the partition's largest
    item sets how many of its smallest hashes every member brings.
    """
    sized = (
        items.groupBy("item_id")
        .agg(F.array_sort(F.collect_set(shingle_hash(F.col("shingle")))).alias("hashes"))
        .withColumn("size", F.size("hashes"))
        .withColumn("partition", F.floor(F.log2("size")))
    )
    limits = sized.groupBy("partition").agg(F.max("size").alias("largest"))
    # the small term keeps a whole product, such as 0.8 * 15, from rounding up
    length = F.col("largest") - F.ceil(F.col("largest") * F.lit(containment) - 1e-9) + 1
    return (
        sized.join(F.broadcast(limits), "partition")  # at most 32 partitions
        .select("item_id", F.explode(F.slice("hashes", F.lit(1), length.cast("int"))).alias("hash"))
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``<id_col>, item_id, containment``: every document that holds at least
    the share ``containment`` of an item's distinct shingles.

    Case and punctuation do not count.  An item shorter than a shingle matches
    documents that hold its words in a row.  Null texts, texts without words and
    rows with a null id match nothing.  An id on several rows stands for all
    their texts together.  Other columns are ignored.
    """
    items = shingles(benchmark, "item_id", item_col, item_text_col, shingle_words)
    items = items.select("item_id", F.explode(F.array_distinct("shingles")).alias("shingle")).distinct()
    sizes = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))

    length = F.size(F.split("shingle", " "))
    shorter = sorted(row[0] for row in items.select(length.alias("length")).where(F.col("length") < shingle_words).distinct().collect())

    held = shingles(docs, "doc", id_col, text_col, shingle_words, shorter, hashed=True)
    hashes = held.select("doc", F.explode("shingles").alias("hash"))
    candidates = (
        hashes.join(broadcast_if_small(item_sketches(items, containment)), "hash").select("doc", "item_id").distinct().checkpoint()
    )

    # only documents with a candidate are split into words again
    found = broadcast_if_small(candidates.select(F.col("doc").alias(id_col)).distinct())
    suspects = shingles(docs.select(id_col, text_col).join(found, id_col, "left_semi"), "doc", id_col, text_col, shingle_words, shorter)
    common = (
        suspects.select("doc", F.explode(F.array_distinct("shingles")).alias("shingle"))
        .join(broadcast_if_small(items), "shingle")
        .join(candidates, ["doc", "item_id"], "left_semi")
        .distinct()
        .groupBy("doc", "item_id")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    share = F.col("common") / F.col("size")
    return (
        common.join(sizes, "item_id")
        .where(share >= containment)
        .select(F.col("doc").alias(id_col), "item_id", share.alias("containment"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item.  Rows with a null
    id stay."""
    matches = benchmark_matches(docs, benchmark, id_col, text_col).select(id_col).distinct().checkpoint()
    return docs.join(broadcast_if_small(matches), id_col, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` that contains an item of ``benchmark``, with
    the item."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
