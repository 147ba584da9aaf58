"""Which listed name a misspelt one most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.skew import join_group_values

MAX_DISTANCE = 2


def compared(name: Column) -> Column:
    """A name as it is compared: lower case, without spaces at either end."""
    return F.lower(F.trim(name))


def _one_less(word: Column) -> Column:
    """``word`` without one of its characters, for each of them."""
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
        lambda at: F.concat(F.substr(word, F.lit(1), at - 1), F.substr(word, at + 1)),
    )
    return F.when(F.length(word) > 0, cut).otherwise(F.array().cast("array<string>"))


def _shortened(word: Column) -> Column:
    """Hashes of ``word`` and of what is left of it without one or two of its
    characters."""
    once = _one_less(word)
    words = F.concat(F.array(word), once, F.flatten(F.transform(once, _one_less)))
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def nearest_listed(values: DataFrame, listed: DataFrame, value: str, name: str) -> DataFrame:
    """The rows of ``values`` whose ``value`` is no listed name but one or two
    characters away from one: a row with ``name`` and ``distance`` for each of the
    nearest listed names.

    Distance is the number of characters to insert, delete or replace.  Names are
    compared by :func:`compared`; null and empty ones are left out, and listed
    names that compare equal count as the first of them.  Two words at most two
    apart are equal after deleting at most two characters from each, so candidates
    meet in a join on shortened words instead of in a cross join.
    """
    names = listed.select(name, compared(F.col(name)).alias("_listed")).where("_listed <> ''").groupBy("_listed").agg(F.min(name).alias(name))
    longest = names.agg(F.max(F.length("_listed"))).first()[0] or 0
    values = values.withColumn("_word", compared(F.col(value)))
    # a word more than two characters longer than every name is near none of them
    words = (
        values.where((F.col("_word") != "") & (F.length("_word") <= longest + MAX_DISTANCE))
        .select("_word")
        .distinct()
        .join(names, F.col("_word") == F.col("_listed"), "left_anti")
    )
    met = (
        words.select("_word", F.explode(_shortened(F.col("_word"))).alias("_key"))
        .join(names.select("_listed", F.explode(_shortened(F.col("_listed"))).alias("_key")), "_key")
        .select("_word", "_listed")
        .distinct()
        .withColumn("distance", F.levenshtein("_word", "_listed"))
        .where(F.col("distance") <= MAX_DISTANCE)
    )
    closest = F.rank().over(Window.partitionBy("_word").orderBy("distance"))
    found = met.withColumn("_rank", closest).where("_rank = 1").join(names, "_listed")
    return join_group_values(values, found.select("_word", name, "distance"), ["_word"]).drop("_word")
