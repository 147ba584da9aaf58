from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from tessera.operators import lookup as lk

FACTS = [(1, "p"), (2, "p"), (3, "q"), (4, "P"), (5, None), (6, "z"), (7, "r")]
LOOKUP = [("p", "A"), ("q", "A"), ("q", "B"), ("r", None), ("s", "C"), (None, "D")]


@pytest.fixture()
def facts(spark):
    return spark.createDataFrame(FACTS, "id int, place string")


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "place_key string, area string")


def as_dict(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_count_by_lookup_keeps_null_group_and_multiplicity(facts, lookup):
    out = lk.count_by_lookup(facts, lookup, "place", "place_key", ["area"]).collect()
    assert as_dict(out, "area", "count") == {"A": 3, "B": 1, None: 1}


def test_count_by_lookup_equals_join_then_count(facts, lookup):
    joined = lk.lookup_join(facts, lookup, "place", "place_key")
    direct = joined.groupBy("area").count().collect()
    pre = lk.count_by_lookup(facts, lookup, "place", "place_key", ["area"]).collect()
    assert as_dict(direct, "area", "count") == as_dict(pre, "area", "count")


def test_lookup_join_drops_lookup_key_and_multiplies(facts, lookup):
    joined = lk.lookup_join(facts, lookup, "place", "place_key")
    assert joined.columns == ["id", "place", "area"]
    rows = sorted((r.id, r.area or "") for r in joined.collect())
    assert rows == [(1, "A"), (2, "A"), (3, "A"), (3, "B"), (7, "")]


def test_lookup_join_without_broadcast_gives_same_rows(facts, lookup):
    a = lk.lookup_join(facts, lookup, "place", "place_key", max_broadcast_rows=0)
    b = lk.lookup_join(facts, lookup, "place", "place_key")
    assert sorted(a.collect()) == sorted(b.collect())


def test_unmatched_includes_null_and_case_variants(facts, lookup):
    out = lk.unmatched(facts, lookup, "place", "place_key")
    assert sorted(r.id for r in out.collect()) == [4, 5, 6]


def test_fact_groups_come_first(spark, lookup):
    facts = spark.createDataFrame([(1, "p"), (2, "p"), (1, "q")], "g int, place string")
    out = lk.count_by_lookup(facts, lookup, "place", "place_key", ["area"], fact_groups={"g": F.col("g")})
    assert out.columns == ["g", "area", "count"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", 2), (1, "B", 1), (2, "A", 1)]


def test_distinct_by_lookup_ignores_repeats(spark):
    facts = spark.createDataFrame(
        [("p", 1), ("p", 1), ("p", 2), ("q", 1), ("x", 9)], "place string, user int"
    )
    lookup = spark.createDataFrame([("p", "A"), ("p", "A"), ("q", "A"), ("q", "B")], "k string, area string")
    out = lk.distinct_by_lookup(facts, lookup, "place", "k", ["area"], "user", "users")
    assert as_dict(out.collect(), "area", "users") == {"A": 2, "B": 1}
    approx = lk.approx_distinct_by_lookup(facts, lookup, "place", "k", ["area"], "user", "est")
    assert as_dict(approx.collect(), "area", "est") == {"A": 2.0, "B": 1.0}


def test_approx_distinct_within_ten_percent(spark):
    facts = spark.range(0, 50_000).select(
        (F.col("id") % 7).cast("string").alias("place"), (F.col("id") % 20_011).alias("user")
    )
    lookup = spark.createDataFrame([(str(i), "even" if i % 2 == 0 else "odd") for i in range(7)], "k string, s string")
    exact = as_dict(lk.distinct_by_lookup(facts, lookup, "place", "k", ["s"], "user", "n").collect(), "s", "n")
    est = as_dict(lk.approx_distinct_by_lookup(facts, lookup, "place", "k", ["s"], "user", "n").collect(), "s", "n")
    for key, value in exact.items():
        assert abs(est[key] - value) <= 0.1 * value


def test_repeated_keys(spark):
    lookup = spark.createDataFrame(
        [("a", "X"), ("a", "Y"), ("a", None), ("b", "X"), ("b", "X"), ("c", "Z"), (None, "Q"), (None, "Q")],
        "city string, state string",
    )
    out = {r.city: (r.rows, r.values, r.has_null_value) for r in lk.repeated_keys(lookup, "city", "state").collect()}
    assert out == {"a": (3, 2, True), "b": (2, 1, False)}


def test_keys_with_counts_counts_each_fact_once(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "geo string")
    lookup = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", "X")], "city string, state string")
    out = lk.keys_with_counts(facts, lookup, "geo", "city", "posts")
    assert as_dict(out.collect(), "city", "posts") == {"a": 2, "b": 1}


def test_near_misses_fold_spaces_and_case_only(spark):
    facts = spark.createDataFrame(
        [("Athens",), ("athens",), ("athens",), (" Athens ",), ("Rome",), (None,), ("Miami",)], "geo string"
    )
    lookup = spark.createDataFrame([("Athens", "GA"), ("Athens", "OH"), ("Miami", "FL")], "city string, state string")
    out = sorted(tuple(r) for r in lk.near_misses(facts, lookup, "geo", "city").collect())
    assert out == [(" Athens ", "Athens", 1), ("athens", "Athens", 2)]
