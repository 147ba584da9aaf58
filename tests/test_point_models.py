"""Label models and unusual points, on made-up groups of points."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.operators import isolation
from tessera.plans import points


def write_points(spark, folder, rows, extra=()):
    text = [(i, f"{label} " + " ".join(f"{j}:{v}" for j, v in enumerate(x, 1))) for i, (label, x) in enumerate(rows)]
    spark.createDataFrame(text + list(extra), "line_id bigint, line string").write.parquet(os.path.join(folder, "point_lines.parquet"))
    return folder


def groups(seed=2, n=600):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [3, 1, 0], [0, 4, 2]])
    labels = rng.integers(0, 3, n)
    return labels, centres[labels] + rng.normal(size=(n, 3)) * (1 + labels[:, None] / 2)


def test_label_model_beats_nearest_mean(spark, scratch):
    labels, x = groups(n=6000)  # enough for a difference of 0.01 to mean something
    tables = write_points(spark, scratch, [(f"{k + 1}.0", row) for k, row in zip(labels, x)], [(1_000_001, "1 x:1")])
    out = os.path.join(scratch, "model-run")
    rows = sorted(points.label_model(spark, tables, out).collect())
    held = np.arange(len(labels)) % points.HELD_OUT == 0
    means = np.stack([x[~held & (labels == k)].mean(axis=0) for k in range(3)])
    nearest = np.argmin(((x[held][:, None] - means) ** 2).sum(axis=2), axis=1)
    right = np.mean([r["label"] == r["predicted"] for r in rows])
    assert [r["line_id"] for r in rows] == list(np.flatnonzero(held))
    assert right >= np.mean(nearest == labels[held]) - 0.01 and {r["predicted"] for r in rows} <= {1.0, 2.0, 3.0}
    assert spark.read.parquet(f"{out}/report").first()["right"] == pytest.approx(right)
    assert spark.read.parquet(f"{out}/rejected").count() == 1
    again = points.predict_labels(spark, f"{out}/model", points.parse(spark, tables).points.where("line_id % 5 = 0"))
    assert sorted((r["line_id"], r["label"], r["predicted"]) for r in again.collect()) == [tuple(r) for r in rows]


def test_one_label_and_none(spark, scratch):
    one = write_points(spark, os.path.join(scratch, "one"), [("7", [i, 1]) for i in range(10)])
    assert {r["predicted"] for r in points.point_label_model(spark, one).collect()} == {7.0}
    none = write_points(spark, os.path.join(scratch, "none"), [("7", [1, 1])])
    assert [tuple(r) for r in points.point_label_model(spark, none).collect()] == [(0, 7.0, None)]


def path_in_one_tree(point, drawn, rng, level=0):
    """A random tree grown along the point's way only."""
    differing = np.flatnonzero(drawn.min(axis=0) < drawn.max(axis=0))
    if level == 8 or not len(differing):
        m = len(drawn)
        return level + (2 * sum(1 / i for i in range(1, m)) - 2 * (m - 1) / m if m > 1 else 0)
    f = rng.choice(differing)
    cut = rng.uniform(drawn[:, f].min(), drawn[:, f].max())
    return path_in_one_tree(point, drawn[(drawn[:, f] < cut) == (point[f] < cut)], rng, level + 1)


def test_unusual_points(spark, scratch):
    _, x = groups(n=300)
    x[7] = [40, -30, 25]
    x[20:60] = x[20]
    tables = write_points(spark, scratch, [("1", row) for row in x])
    scores = {r["line_id"]: r["score"] for r in points.unusual_points(spark, tables).collect()}
    assert len(scores) == 300 and max(scores, key=scores.get) == 7
    rng, usual = np.random.default_rng(0), isolation.further_cuts(256)[0]
    for i in (7, 20, 100, 200):
        mean = np.mean([path_in_one_tree(x[i], x[rng.choice(300, 256, replace=False)], rng) for _ in range(400)])
        assert scores[i] == pytest.approx(2 ** (-mean / usual), rel=0.05)


def test_too_few_points_are_not_scored(spark, scratch):
    tables = write_points(spark, scratch, [("1", [2.0])])
    assert [tuple(r) for r in points.unusual_points(spark, tables).collect()] == [(0, None)]
