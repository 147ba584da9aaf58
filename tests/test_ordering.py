from __future__ import annotations

import random

import pyspark.sql.functions as F

from tessera.operators.dedup import first_per_key
from tessera.operators.ordering import number_rows, top_n


def test_number_rows_is_global_and_consecutive(spark):
    rng = random.Random(5)
    values = [(str(rng.randint(0, 10**6)), i) for i in range(2000)]
    df = spark.createDataFrame(values, "node string, i int").repartition(7)
    out = number_rows(df, [F.col("node"), F.col("i")]).collect()
    assert [r.position for r in sorted(out, key=lambda r: r.position)] == list(range(1, 2001))
    ordered = [(r.node, r.i) for r in sorted(out, key=lambda r: r.position)]
    assert ordered == sorted(values)


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "node string")
    assert number_rows(df, [F.col("node")]).count() == 0


def test_top_n_positions_and_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "k string, v int")
    out = top_n(df, [F.col("v").desc(), F.col("k")], 3).collect()
    assert [(r.position, r.k) for r in out] == [(1, "d"), (2, "a"), (3, "b")]


def test_first_per_key_keeps_earliest(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 3, "y"), (2, 9, "z"), (1, 3, "y")], "id int, t int, v string")
    out = sorted(tuple(r) for r in first_per_key(df, ["id"], [F.col("t")]).collect())
    assert out == [(1, 3, "y"), (2, 9, "z")]
