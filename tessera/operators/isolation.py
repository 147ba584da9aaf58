"""How unusual a point is: the fewer random cuts set it apart, the more."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points drawn for a tree, and cuts from its top to its deepest part.
DRAWN = 256
DEPTH = 8
# A mean path over so many trees is off by about 0.2 cuts, a score by 1 to 2%.
TREES = 128


def further_cuts(points: np.ndarray) -> np.ndarray:
    """The mean number of cuts that would set apart one of ``points`` drawn points:
    that of a failed search in a random binary search tree."""
    m = np.atleast_1d(points).astype(int)
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, max(m.max(), 2)))])
    return np.where(m > 1, 2 * harmonic[np.maximum(m, 1) - 1] - 2 * (m - 1) / np.maximum(m, 1), 0.0)


def grow_tree(drawn: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``feature, cut, path`` of a tree over the drawn points: part i's cut sends
    points to part 2i + 1 below it and 2i + 2 above; ``path`` is for the parts of
    the last level.  An uncut part passes everything down to the lower side."""
    feature = np.zeros(2**DEPTH - 1, np.int32)
    cut = np.full(2**DEPTH - 1, np.inf)
    path = np.zeros(2**DEPTH)
    parts = [(0, 0, drawn)]
    while parts:
        part, level, inside = parts.pop()
        low, high = inside.min(axis=0), inside.max(axis=0)
        differing = np.flatnonzero(low < high)
        if level == DEPTH or not len(differing):
            lowest = (part + 1) * 2 ** (DEPTH - level) - 2**DEPTH
            path[lowest] = level + further_cuts(len(inside))[0]
            continue
        chosen = rng.choice(differing)
        # never the least value itself, so both sides keep a point
        at = high[chosen] - rng.random() * (high[chosen] - low[chosen])
        above = inside[:, chosen] >= at
        if above.all():
            at, above = high[chosen], inside[:, chosen] >= high[chosen]
        feature[part], cut[part] = chosen, at
        parts += [(2 * part + 1, level + 1, inside[~above]), (2 * part + 2, level + 1, inside[above])]
    return feature, cut, path


def score_unusual(points: DataFrame, id_col: str = "line_id", seed: int = 1, trees: int = TREES) -> DataFrame:
    """``id_col, score`` for every point: 2^(-E/c), E being its mean path over
    random trees and c the mean path among drawn points; near 1 is most unusual
    (Liu, Ting and Zhou, "Isolation forest", 2008).

    The trees grow on a sample of at most ``trees * DRAWN`` points, whatever the
    number of points, and every point is scored where it lies.  With fewer than two
    points there is nothing to compare, and the score is null.
    """
    order = F.xxhash64(F.lit(seed), id_col, "features")
    pool = [row["features"] for row in points.select("features", order.alias("_order")).orderBy("_order").limit(trees * DRAWN).collect()]
    if len(pool) < 2:
        return points.select(id_col, F.lit(None).cast("double").alias("score"))
    pool, rng = np.array(pool, float), np.random.default_rng(seed)
    drawn = min(DRAWN, len(pool))
    forest = [grow_tree(pool[rng.choice(len(pool), drawn, replace=False)], rng) for _ in range(trees)]
    usual = float(further_cuts(drawn)[0])

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series(dtype=float)
        values = np.stack(features.to_numpy())
        if not values.shape[1]:  # points without any feature are all equal
            values = np.zeros((len(values), 1))
        rows, total = np.arange(len(values)), np.zeros(len(values))
        for feature, cut, path in forest:
            part = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                part = 2 * part + 1 + (values[rows, feature[part]] >= cut[part])
            total += path[part - len(cut)]
        return pd.Series(2.0 ** (-total / trees / usual))

    return points.select(id_col, score("features").alias("score"))
