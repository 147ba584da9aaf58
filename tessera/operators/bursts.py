"""Days on which a term was used unusually often."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small

_RUN = "struct<first_day:date,last_day:date,posts:bigint,gain:double>"
_RUNS = f"struct<total:double,spared:bigint,runs:array<{_RUN}>>"


def bursts(uses: DataFrame, totals: DataFrame, term: str) -> DataFrame:
    """``term, first_day, last_day, posts, gain`` for every burst of a term.

    ``uses`` has the posts with each term by day (``term, day, posts``), and
    ``totals`` all posts by day (``day, posts``).  A day's gain is the log
    likelihood ratio of doubled odds against the term's share of all posts.  The
    bursts are the separate runs of days with the largest total gain, less ln(n)
    for each run, n being the days from the first post to the last; among equals
    those with the fewest days.  (Kleinberg, "Bursty and hierarchical structure in
    streams", 2003, with two states.)

    A run of an optimal choice starts and ends on days with the term, as others
    gain nothing.  So one pass over these days is enough: it keeps the best choice
    so far, and the best whose last run ends today.  A term has one row for each
    day at most, so its days fit one array.
    """
    span = totals.agg(F.sum("posts"), F.datediff(F.max("day"), F.min("day"))).first()
    if not span[0]:
        return uses.select(term, F.col("day").alias("first_day"), F.col("day").alias("last_day"), "posts", F.lit(0.0).alias("gain")).limit(0)
    price = math.log(span[1] + 1)
    through = F.sum("posts").over(Window.orderBy("day"))  # one row for each day of the calendar
    days = totals.select("day", through.alias("through"), (through - F.col("posts")).alias("before"))
    by_term = (
        uses.join(broadcast_if_small(days), "day")
        .groupBy(term)
        .agg(F.sum("posts").alias("_all"), F.array_sort(F.collect_list(F.struct("day", "posts", "before", "through"))).alias("_days"))
        .withColumn("_loss", F.log1p(F.col("_all") / F.lit(span[0])))
    )

    def gain(posts: Column, of: Column) -> Column:
        return posts * math.log(2) - of * F.col("_loss")

    def step(state: Column, day: Column) -> Column:
        today = gain(day.posts, day.through - day.before)
        begun = F.struct(
            state.best.total - price + today,
            state.best.spared - 1,
            F.concat(state.best.runs, F.array(F.struct(day.day, day.day, day.posts, today).cast(_RUN))),
        ).cast(_RUNS)
        last = F.element_at(state.open.runs, -1)
        more = today - (day.before - state.through) * F.col("_loss")
        longer = F.struct(last.first_day, day.day, last.posts + day.posts, last.gain + more).cast(_RUN)
        kept = F.slice(state.open.runs, 1, F.size(state.open.runs) - 1)
        extended = F.struct(
            state.open.total + more,
            state.open.spared - F.datediff(day.day, last.last_day),
            F.concat(kept, F.array(longer)),
        ).cast(_RUNS)
        # structs compare by total, then by the days spared
        opened = F.when(state.open.isNull(), begun).otherwise(F.greatest(begun, extended))
        return F.struct(F.greatest(state.best, opened), opened, day.through).cast(state_type)

    state_type = f"struct<best:{_RUNS},open:{_RUNS},through:bigint>"
    start = F.struct(F.struct(F.lit(0.0), F.lit(0), F.array()).cast(_RUNS), F.lit(None).cast(_RUNS), F.lit(0)).cast(state_type)
    chosen = by_term.select(term, F.aggregate("_days", start, step).alias("state"))
    return chosen.select(term, F.inline("state.best.runs"))
