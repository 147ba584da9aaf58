from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np

from tessera.llm import resampling as rs
from tessera.llm.span_checksums import REACH, span_crc32

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain_scores(docs, target, longest=1, buckets=10_000, min_words=20, percent=10, seed=2024):
    """The same draw with dictionaries, over (id, text)."""
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = Counter(bucket(f) for _, text in docs for f in plain_features(text, longest)[0])
    t = Counter(bucket(f) for text in target for f in plain_features(text, longest)[0])
    all_s, all_t, rows = s.total(), t.total(), []
    for doc_id, text in docs:
        features, words = plain_features(text, longest)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in map(bucket, features)
        )
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, None, words >= min_words])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_checksums_of_spans():
    data = np.random.default_rng(1).integers(0, 256, 9000).astype(np.uint8)
    lengths = np.array([1, 2, REACH - 1, REACH, REACH + 1, 2 * REACH, 2 * REACH + 1, 5000, 8000, 3])
    starts = np.arange(len(lengths)) * 100
    assert span_crc32(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]


def test_long_texts_in_pieces_have_the_same_features(monkeypatch):
    texts = ["One two, three 4été  five" * 9, "", "x", "Ä-B c_d " * 30]
    for longest in (1, 3):
        expected = Counter((i, zlib.crc32(f.encode()) % 97) for i, text in enumerate(texts) for f in plain_features(text, longest)[0])
        for piece in (3, 40, 1 << 20):
            monkeypatch.setattr(rs, "PIECE", piece)
            found = rs.feature_buckets([t.encode() for t in texts], longest, 97)
            assert Counter((int(i), int(b)) for _, text, bucket in found for i, b in zip(text, bucket)) == expected


def test_documents_equal_plain_scores(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    out = rs.benchmark_like_documents(spark, folder)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, out.collect()), key=str) == plain_scores(docs, target)


def test_odd_rows_and_longer_features(spark):
    # made-up rows; scores and ranks are also names of columns here
    texts = [None, "", "!?", "alpha beta gamma " * 3, "Alpha, beta", "日本語の長い文" * 40, "beta " * 5]
    docs = [(None if i == 30 else i % 28, texts[i % 7]) for i in range(35)]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, score string, rank int")
    target = spark.createDataFrame([("alpha beta",), (None,)], "text string")
    got = rs.importance_scores(rows, target, longest=2, buckets=50, min_words=2, percent=50, seed=7)
    assert sorted(map(tuple, got.collect()), key=str) == plain_scores(docs, ["alpha beta", None], 2, 50, 2, 50, 7)
    drawn = rs.resample(rows, target, longest=2, buckets=50, min_words=2, percent=50, seed=7)
    assert drawn.columns == rows.columns and 0 < drawn.count() < 35
    assert rs.importance_scores(rows.limit(0), target).collect() == []
    assert rs.importance_scores(rows, target.limit(0)).count() == 35
