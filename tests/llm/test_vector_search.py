from __future__ import annotations

import numpy as np

from tessera.llm import vector_search
from tessera.llm.vector_search import nearest_neighbours, search_block

SCHEMA = "id bigint, vector array<float>, length int, block string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)


def exact(vectors, query_id, query, k=10):
    away = sorted((float(np.sqrt(((np.array(v, np.float32).astype(float) - query) ** 2).sum())), i) for i, v in vectors if i != query_id)
    return [i for _, i in away[:k]]


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 1500)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 48))
    data = [(i, (centres[i % 20] + rng.normal(size=48) * 0.8).tolist()) for i in range(4000)]
    table = frame(spark, data)
    got: dict = {}
    for row in nearest_neighbours(table, table.where("id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row)
    assert len(got) == 40 and all([r["rank"] for r in rows] == list(range(1, 11)) for rows in got.values())
    hits = 0
    for query_id, rows in got.items():
        query = np.array(data[query_id][1], np.float32).astype(float)
        hits += len({r["vec_id"] for r in rows} & set(exact(data, query_id, query)))
        for row in rows:
            other = np.array(data[row["vec_id"]][1], np.float32).astype(float)
            assert abs(row["score"] - np.sqrt(((query - other) ** 2).sum())) < 1e-12
    assert hits / 400 >= 0.9


def test_recall_in_sparse_regions():
    """A fifth of the vectors lie farther out, and farther apart."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(8000)
    vectors[ids % 5 == 0] *= 1.6
    usual = np.quantile([np.sort(np.linalg.norm(vectors - vectors[i], axis=1))[10] for i in range(200)], 0.75)
    for asked in (ids[ids % 5 == 0][:40], ids[ids % 5 == 1][:40]):
        found = {(q, v) for q, v, _ in search_block(ids, vectors, asked, vectors[asked], 10, usual)}
        true = {(q, v) for q in asked.tolist() for v in np.argsort(np.linalg.norm(vectors - vectors[q], axis=1))[1:11].tolist()}
        assert len(found & true) / len(true) >= 0.9


def test_odd_vectors_and_ties(spark):
    good = [(i, [1.0, float(i // 3)]) for i in range(9)]
    bad = [(20, None), (21, []), (22, [0.0, 0.0]), (23, [1.0, None]), (24, [float("nan"), 1.0]), (25, [float("inf"), 1.0]), (None, [1.0, 1.0]), (26, [1.0, 0.0, 0.0])]
    table = frame(spark, good + bad)
    rows = nearest_neighbours(table, table.where("id in (0, 20, 22, 24, 26)")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in rows] == [
        (0, k, i, float(i // 3)) for k, i in enumerate([1, 2, 3, 4, 5, 6, 7, 8], 1)
    ]


def test_empty_tables(spark):
    none, some = frame(spark, []), frame(spark, [(1, [1.0])])
    assert nearest_neighbours(none, none).collect() == []
    assert nearest_neighbours(some, none).collect() == []
    assert nearest_neighbours(none, some).collect() == []
    assert nearest_neighbours(some, some).collect() == []
