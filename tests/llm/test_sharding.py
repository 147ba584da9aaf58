from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.sharding import document_shards, interleaved_shards, write_shards

SCHEMA = "doc_id bigint, text string, source string, shard string, place double"


def corpus(spark, sizes):
    rows = [(None if i % 50 == 7 else i, None if i % 9 == 0 else "a b " * (i % 5), source, "old", 0.5)
            for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_shard_holds_the_mixture(spark):
    sizes = {"big": 700, "mid": 240, "": 48, None: 24, **{f"site{i}": 1 for i in range(60)}}
    rows = interleaved_shards(corpus(spark, sizes), shards=12).collect()
    assert len(rows) == sum(sizes.values())
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(12)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
        for source in ("big", "mid", "", None):
            found = sum(r["shard"] == shard and r["source"] == source for r in rows)
            assert abs(found - sizes[source] / 12) <= 6
        # sources of one document are spread as well
        assert sum(r["shard"] == shard and (r["source"] or "").startswith("site") for r in rows) <= 15


def test_equals_a_plain_sort(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"))
    got = {r["doc_id"]: (r["shard"], r["slot"]) for r in interleaved_shards(docs, shards=7, seed=5).collect()}
    draws = docs.select("doc_id", "source", F.xxhash64(F.lit(5), "doc_id", "text").alias("draw"),
                        F.xxhash64(F.lit(5), F.concat(F.lit("="), "source")).alias("phase")).collect()
    placed = []
    for source in "ab":
        own = sorted((r for r in draws if r["source"] == source), key=lambda r: r["draw"] % 2**64)
        placed += [((i + (r["phase"] % 2**64 >> 11) / 2**53) / len(own), r["doc_id"]) for i, r in enumerate(own)]
    expected, slots = {}, Counter()
    for position, (_, doc_id) in enumerate(sorted(placed)):
        shard = position * 7 // 500
        expected[doc_id] = (shard, slots[shard])
        slots[shard] += 1
    assert got == expected


def test_same_result_from_other_partitions_and_none_from_none(spark):
    docs = corpus(spark, {"a": 90, "b": 30}).where("doc_id is not null")
    first = sorted(map(str, interleaved_shards(docs, 5).collect()))
    assert first == sorted(map(str, interleaved_shards(docs.repartition(7), 5).collect()))
    assert first != sorted(map(str, interleaved_shards(docs, 5, seed=1).collect()))
    assert interleaved_shards(docs.limit(0), 5).collect() == []


def test_written_shards_hold_all_rows_in_order(spark, scratch):
    docs = corpus(spark, {"a": 90, "b": 30})
    write_shards(docs, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards").collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in back) == Counter((r["doc_id"], r["text"], r["source"]) for r in docs.collect())
    assert Counter(r["shard"] for r in back) == {0: 30, 1: 30, 2: 30, 3: 30}


def test_documents_with_nulls(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    out = document_shards(spark, f"{data_dir}/odd")
    assert out.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = out.collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == 8 and r["text_crc32"] == 0 for r in rows if r["doc_id"] in {d["doc_id"] for d in docs.where("text is null").collect()})
