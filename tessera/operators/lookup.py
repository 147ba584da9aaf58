"""Joining fact rows to a lookup table and counting them by a looked-up value.

Keys match by plain equality: case, spaces and Unicode form all matter and a
null key never matches.  A fact row matching m lookup rows counts m times,
exactly as an inner join would produce it.

Scale notes.  The lookup is small and does not grow with the facts, but the
fact key is skewed (one value may hold a large share of all rows).  Counting
jobs therefore aggregate the facts by key first -- partial aggregation runs
before any shuffle, so a hot key collapses to one row per task -- and only the
per-key counts meet the lookup.  Row-level joins broadcast the lookup after
measuring its row count, so the skewed fact side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.config import BROADCAST_MAX_ROWS, broadcast_if_small


def _keyed(lookup: DataFrame, lookup_key: str) -> DataFrame:
    return lookup.where(F.col(lookup_key).isNotNull())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner equi-join of ``facts`` to ``lookup`` on ``fact_key == lookup_key``.

    Keeps every fact column and every lookup column except its key (dropped
    by column reference, so a fact column of the same name survives).
    """
    right = broadcast_if_small(_keyed(lookup, lookup_key), max_broadcast_rows)
    joined = facts.join(right, facts[fact_key] == right[lookup_key], "inner")
    return joined.drop(right[lookup_key])


def unmatched(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fact rows with no lookup row of an equal key (null keys included)."""
    keys = _keyed(lookup, lookup_key).select(F.col(lookup_key).alias("_lookup_key")).distinct()
    keys = broadcast_if_small(keys, max_broadcast_rows)
    return facts.join(keys, facts[fact_key] == keys["_lookup_key"], "left_anti")


def count_by_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    by: Sequence[str],
    fact_groups: Mapping[str, Column] | None = None,
    count_col: str = "count",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Number of matching (fact row, lookup row) pairs per value of the lookup
    columns ``by``, optionally also per named fact-side expression
    (``fact_groups``, output first).

    Equal to ``lookup_join(...).groupBy(*fact_groups, *by).count()``, but the
    facts are first reduced to one row per (group, key) so that only per-key
    counts meet the lookup.  ``broadcast`` records a size check the caller
    already made (None: measure the lookup here).
    """
    groups = dict(fact_groups or {})
    per_key = (
        facts.where(F.col(fact_key).isNotNull())
        .groupBy(*[expr.alias(name) for name, expr in groups.items()], F.col(fact_key).alias("_key"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    right = _keyed(lookup, lookup_key).select(lookup_key, *by)
    if broadcast is None:
        right = broadcast_if_small(right, max_broadcast_rows)
    elif broadcast:
        right = F.broadcast(right)
    joined = per_key.join(right, per_key["_key"] == right[lookup_key], "inner")
    return joined.groupBy(*groups, *by).agg(F.sum("_n").alias(count_col))


def distinct_by_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    by: Sequence[str],
    distinct_col: str,
    out_col: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Exact number of distinct ``distinct_col`` values among fact rows that
    match at least one lookup row, per value of the lookup columns ``by``.

    Repeated facts and repeated lookup rows cannot raise the count, so both
    sides are made distinct before the join; the (key, value) pairs are
    reduced map-side, which also flattens a hot key.
    """
    pairs = facts.where(F.col(fact_key).isNotNull()).select(
        F.col(fact_key).alias("_key"), F.col(distinct_col).alias("_v")
    ).distinct()
    right = _keyed(lookup, lookup_key).select(lookup_key, *by).distinct()
    right = broadcast_if_small(right, max_broadcast_rows)
    matched = pairs.join(right, pairs["_key"] == right[lookup_key], "inner").select(*by, "_v").distinct()
    return matched.groupBy(*by).agg(F.count("_v").alias(out_col))


def approx_distinct_by_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    by: Sequence[str],
    distinct_col: str,
    out_col: str,
    lg_config_k: int = 14,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Estimated distinct ``distinct_col`` values per value of ``by``.

    Facts meet the (broadcast) lookup first, then each task builds one
    HyperLogLog sketch per group (``lg_config_k`` 14 gives a relative standard
    error near 0.8%, and small sets are counted exactly).  Only sketches cross
    the shuffle, and sketches are insensitive to repeated rows.
    """
    values = facts.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("_key"), F.col(distinct_col).alias("_value"))
    right = _keyed(lookup, lookup_key).select(lookup_key, *by).distinct()
    right = broadcast_if_small(right, max_broadcast_rows)
    joined = values.join(right, values["_key"] == right[lookup_key], "inner")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("_value", lg_config_k))
    return joined.groupBy(*by).agg(estimate.cast("double").alias(out_col))


def keys_with_counts(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    count_col: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fact rows per distinct non-null lookup key (each fact row once, however
    often its key is listed); keys with no facts are left out."""
    per_key = (
        facts.where(F.col(fact_key).isNotNull())
        .groupBy(F.col(fact_key).alias(lookup_key))
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    keys = _keyed(lookup, lookup_key).select(lookup_key).distinct()
    keys = broadcast_if_small(keys, max_broadcast_rows)
    return per_key.join(keys, lookup_key, "left_semi")


def repeated_keys(
    lookup: DataFrame,
    key: str,
    value: str,
    rows_col: str = "rows",
    values_col: str = "values",
    null_col: str = "has_null_value",
) -> DataFrame:
    """Lookup keys listed on two or more rows: how many rows, how many
    distinct non-null values, and whether one of the rows has a null value."""
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(rows_col),
            F.count_distinct(value).alias(values_col),
            F.max(F.col(value).isNull()).alias(null_col),
        )
        .where(F.col(rows_col) >= 2)
    )


def near_misses(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    count_col: str = "rows",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fact key values that match no lookup key exactly but equal one after
    trimming spaces and folding case: ``<fact_key>, <lookup_key>`` (the
    listed spelling) and how many fact rows carry the value.

    Facts are first reduced to one row per distinct key value, so only the
    distinct values meet the (broadcast) lookup keys.
    """
    def fold(c):
        return F.lower(F.trim(c))

    per_value = (
        facts.where(F.col(fact_key).isNotNull())
        .groupBy(F.col(fact_key).alias("_value"))
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    keys = _keyed(lookup, lookup_key).select(F.col(lookup_key).alias("_listed")).distinct()
    keys = broadcast_if_small(keys, max_broadcast_rows)
    missed = per_value.join(keys, per_value["_value"] == keys["_listed"], "left_anti")
    folded = keys.select("_listed", fold(F.col("_listed")).alias("_folded"))
    near = missed.join(folded, fold(missed["_value"]) == folded["_folded"], "inner")
    return near.select(
        F.col("_value").alias(fact_key), F.col("_listed").alias(lookup_key), F.col(count_col)
    )
