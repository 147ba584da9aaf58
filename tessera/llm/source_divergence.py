"""How the words of each source differ from those of others in its language.

Two passes over the texts.  The first counts in how many documents a term
occurs and keeps the frequent ones.  They are put into minimal perfect hashes,
a shard for each part of the vocabulary, which every task gets; the second pass
then counts the kept terms of each source in plain arrays.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, new_work_path
from tessera.llm.perfect_hash import PerfectHash
from tessera.sources.tables import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Terms of one perfect hash, and the most bytes of them that tasks hold at once.
# A larger vocabulary is counted in several passes over the texts.
SHARD_TERMS, PASS_BYTES = 250_000, 64 << 20
# Terms or counters a task gathers before it hands them on.
HELD_TERMS, HELD_SLOTS = 400_000, 8_000_000
# Bytes of a long text that are split into terms at once.
PIECE = 4 << 20

# ASCII letters in lower case; all beyond ASCII stays; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, those of a long one in several lists."""
    line, start = text.translate(_TERM_BYTES), 0
    while start < len(line):
        end = line.find(b" ", start + PIECE)
        end = len(line) if end < 0 else end
        yield line[start:end].split()
        start = end


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, term, n``: in how many documents of the task a term occurs."""
    held: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, terms in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array(list(terms.values()), pa.int64())],
                names=["lang", "term", "n"],
            )
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            held[lang].update(set().union(*_term_lists(text.as_py())))
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from flush()
    yield from flush()


def _build(rows: pa.Table) -> pa.Table:
    """One shard's perfect hash, as a row."""
    made = PerfectHash.build(rows.column("term").combine_chunks())
    return pa.table({
        "lang": rows.column("lang").slice(0, 1),
        "shard": rows.column("shard").slice(0, 1),
        "seed": [made.seed],
        "sizes": pa.array([made.sizes], pa.list_(pa.int64())),
        "bits": [made.bits.tobytes()],
        "terms": pa.array([made.keys.to_pylist()], pa.list_(pa.binary())),
    })


def _term_counts(hashes, shards: dict[str, int]) -> Callable:
    """``lang, source, term, n``: how often the task's documents hold each term
    of the broadcast ``hashes``, by language and shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # by language, shard and source: a counter for each slot
        slots: dict[tuple[str, int, str], np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, shard, source), counts in slots.items():
                filled = np.flatnonzero(counts)
                terms = hashes.value[lang, shard].keys.take(pa.array(filled)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(filled)), pa.repeat(source, len(filled)), terms, pa.array(counts[filled])],
                    names=["lang", "source", "term", "n"],
                )
            slots.clear()

        def count(lang: str, source: str, found: Counter) -> None:
            terms, n = pa.array(list(found), pa.binary()), np.fromiter(found.values(), np.int64, len(found))
            home = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % shards[lang]
            for shard in range(shards[lang]):
                known = hashes.value.get((lang, shard))
                if known:
                    here = np.flatnonzero(home == shard)
                    slot = known.find(terms.take(pa.array(here)))
                    counts = slots.setdefault((lang, shard, source), np.zeros(len(known.keys), np.int64))
                    counts[slot[slot >= 0]] += n[here[slot >= 0]]

        for batch in batches:
            groups: dict[tuple[str, str], Counter] = defaultdict(Counter)
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                if lang in shards:
                    for terms in _term_lists(text.as_py()):
                        groups[lang, source].update(terms)
                        if len(groups[lang, source]) > HELD_TERMS:
                            count(lang, source, groups.pop((lang, source)))
            for (lang, source), terms in groups.items():
                count(lang, source, terms)
                if sum(map(len, slots.values())) > HELD_SLOTS:
                    yield from flush()
        yield from flush()

    return run


def count_kept_terms(
    docs: DataFrame, min_docs: int = MIN_DOCUMENTS, pass_bytes: int = PASS_BYTES, shard_terms: int = SHARD_TERMS
) -> tuple[DataFrame, DataFrame]:
    """The terms that at least ``min_docs`` documents of a language hold
    (``lang, term``), and how often each source uses them (``lang, source, term,
    n``).  ``docs`` has the columns ``lang, source, text``, none of them null."""
    spark = docs.sparkSession
    path = new_work_path(spark, "term-counts")
    docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n bigint").groupBy("lang", "term").agg(
        F.sum("n").alias("n")
    ).where(F.col("n") >= min_docs).select("lang", "term").write.parquet(f"{path}/vocabulary")
    kept = spark.read.parquet(f"{path}/vocabulary")
    parts = broadcast_if_small(kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / shard_terms).alias("shards")))
    kept.join(parts, "lang").select(
        "lang", (F.crc32("term") % F.col("shards")).cast("int").alias("shard"), F.col("term").cast("binary").alias("term")
    ).groupBy("lang", "shard").applyInArrow(
        _build, "lang string, shard int, seed bigint, sizes array<bigint>, bits binary, terms array<binary>"
    ).write.parquet(f"{path}/hashes")
    built = spark.read.parquet(f"{path}/hashes")

    # shards that fit together make a pass
    held = F.octet_length("bits") + F.aggregate("terms", F.lit(0), lambda total, term: total + F.octet_length(term) + 4)
    passes: list[list[str]] = []
    room = 0
    for lang, shard, size in built.select("lang", "shard", held).orderBy("lang", "shard").collect():
        if not passes or size > room:
            passes.append([])
            room = pass_bytes
        passes[-1].append(f"{shard} {lang}")
        room -= size
    shards = {r["lang"]: r["shards"] for r in parts.collect()}
    for number, members in enumerate(passes):
        hashes = spark.sparkContext.broadcast({
            (r["lang"], r["shard"]): PerfectHash(r["seed"], r["sizes"], np.frombuffer(r["bits"], np.uint64), pa.array(map(bytes, r["terms"]), pa.binary()))
            for r in built.where(F.concat_ws(" ", "shard", "lang").isin(members)).collect()
        })
        counted = docs.select("lang", "source", "text").mapInArrow(_term_counts(hashes, shards), "lang string, source string, term string, n bigint")
        counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts/pass={number}")
        hashes.unpersist()
    if not passes:
        return kept, spark.createDataFrame([], "lang string, source string, term string, n bigint")
    return kept, spark.read.parquet(f"{path}/counts").drop("pass")


def _share(n: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of a term in thousand millionths, rounded down, and 1."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, words + terms) + 1


def _gap(p: Column, q: Column) -> Column:
    """How far ``p`` lies from ``q``, squared and measured in ``q``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, a, b, value``: the gaps between the ``a``-th and ``b``-th share of
    each term, summed over the task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column(0).unique():
            of_lang = batch.column(1).filter(pc.equal(batch.column(0), lang))
            shares = of_lang.flatten().to_numpy().reshape(len(of_lang), -1)
            gaps = np.array([((own[:, None] - shares) ** 2 // shares).sum(axis=0) for own in shares.T])
            sums[lang.as_py()] = sums.get(lang.as_py(), 0) + gaps
    for lang, gaps in sums.items():
        a, b = np.indices(gaps.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, gaps.size), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(gaps.ravel())], names=["lang", "a", "b", "value"]
        )


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang, source, part, item, value, rank``, exact whole numbers.

    Each (language, source) is compared with every other source of the language
    (``part`` is ``pair``) by the chi-square distance of their shares of the kept
    terms, and with the whole language (``term``), whose ``top_terms`` terms are
    those that the source uses more than the language does.  Terms are runs of
    letters and of characters beyond ASCII; only A to Z are lower-cased.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    each time.  A source without kept terms still has its pairs, at distance 0
    if the language has none at all.  Other columns are ignored; no rows give
    no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in [(lang_col, "lang"), (source_col, "source"), (text_col, "text")]])
    kept, counts = count_kept_terms(docs, min_docs)
    groups = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left"
    )
    langs = (
        groups.groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("source", F.coalesce("words", F.lit(0)).alias("words")))).alias("members"),
            F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
        )
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    )
    path = new_work_path(docs.sparkSession, "term-shares")
    langs.write.parquet(f"{path}/langs")
    langs = broadcast_if_small(docs.sparkSession.read.parquet(f"{path}/langs"))

    # a row for each term, with its share in every source of the language
    terms = counts.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("used"), F.sum("n").alias("n")
    )
    shares = F.transform("members", lambda m: _share(F.coalesce(F.element_at("used", m.source), F.lit(0)), m.words, F.col("terms")))
    terms.join(langs, "lang").select(
        "lang", "term", _share(F.col("n"), F.col("words"), F.col("terms")).alias("q"), shares.alias("shares"),
        F.transform("members", lambda m: F.map_contains_key("used", m.source)).alias("used"),
    ).write.parquet(f"{path}/terms")
    terms = docs.sparkSession.read.parquet(f"{path}/terms")

    summed = terms.select("lang", "shares").mapInArrow(_pair_sums, "lang string, a int, b int, value bigint")
    pairs = (
        langs.select("lang", "members", F.posexplode("members.source").alias("a", "source"))
        .select("lang", "a", "source", F.posexplode("members.source").alias("b", "item"))
        .where("a <> b")
        .join(summed.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    above = (
        terms.select("lang", "term", "q", F.posexplode(F.arrays_zip("shares", "used")).alias("a", "own"))
        .where("own.used and own.shares > q")
        .join(langs, "lang")
        .select("lang", F.get("members", F.col("a")).source.alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                _gap(F.col("own.shares"), F.col("q")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
