from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from tessera.operators import kmeans as km
from tessera.sources.libsvm import parse_points


def points_frame(spark, xs, clusters=None):
    rows = [(i, float(clusters[i]) if clusters else 0.0, [float(v) for v in x]) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "line_id long, label double, features array<double>")


def brute_silhouette(xs, labels):
    xs = np.asarray(xs, dtype=float)
    labels = np.asarray(labels)
    d = ((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(xs)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouette_fixture_two_clusters(spark):
    df = points_frame(spark, [(0, 0), (10, 0), (0, 2), (10, 2)], [0, 1, 0, 1])
    got = km.silhouette(df, cluster_col="label").first().silhouette
    assert got == pytest.approx(49 / 51, abs=1e-12)


def test_silhouette_singleton_scores_zero(spark):
    df = points_frame(spark, [(0,), (2,), (10,)], [0, 0, 1])
    got = km.silhouette(df, cluster_col="label").first().silhouette
    assert got == pytest.approx(brute_silhouette([(0,), (2,), (10,)], [0, 0, 1]), abs=1e-12)
    assert got == pytest.approx(0.6325, abs=1e-4)


def test_silhouette_of_very_many_clusters(spark):
    xs = [(float(i * i % 97), float(i % 13)) for i in range(120)]
    for labels in ([i % 50 for i in range(120)], list(range(120)), [0] * 60 + list(range(60))):
        rows = [(float(label), list(x)) for x, label in zip(xs, labels)] + [(None, [5.0, 5.0])]
        got = km.silhouette(spark.createDataFrame(rows, "label double, features array<double>"), cluster_col="label", few=10)
        assert got.first().silhouette == pytest.approx(brute_silhouette(xs, labels), abs=1e-12)


def test_silhouette_needs_two_clusters(spark):
    df = points_frame(spark, [(0,), (2,)], [0, 0])
    assert km.silhouette(df, cluster_col="label").count() == 0


def test_silhouette_matches_brute_force_and_mllib(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.normal(c, 1.0, size=(40, 3)) for c in (0.0, 3.0, 8.0)])
    xs = np.concatenate([xs, xs[:5]])  # repeated points count separately
    labels = [i % 3 for i in range(len(xs))]
    df = points_frame(spark, xs.tolist(), labels)
    got = km.silhouette(df, cluster_col="label").first().silhouette
    assert got == pytest.approx(brute_silhouette(xs, labels), abs=1e-9)
    evaluator = ClusteringEvaluator(featuresCol="vec", predictionCol="label")
    assert got == pytest.approx(evaluator.evaluate(km.with_vectors(df)), abs=1e-9)


def test_assign_nearest_with_ties_to_smaller(spark):
    df = points_frame(spark, [(0, 0), (10, 0), (5, 0), (0, 2), (10, 2)])
    out = {r.line_id: (r.prediction, r.distance) for r in km.assign(df, [[0.0, 1.0], [10.0, 1.0]]).collect()}
    assert out[2] == (0, 26.0)
    assert out[1] == (1, 1.0)
    assert km.cost(df, [[0.0, 1.0], [10.0, 1.0]]) == pytest.approx(1 + 1 + 26 + 1 + 1)


def test_first_points_and_lloyd_from_poor_start(spark):
    xs = [(0, 0), (10, 0), (0, 2), (10, 2)]
    df = points_frame(spark, xs)
    assert km.first_points(df, 2) == [[0.0, 0.0], [10.0, 0.0]]
    result = km.lloyd(df, [[5.0, 0.0], [5.0, 2.0]], updates=20)
    assert sorted(map(tuple, result.centres)) == [(5.0, 0.0), (5.0, 2.0)]
    good = km.lloyd(df, km.first_points(df, 2), updates=20)
    assert sorted(map(tuple, good.centres)) == [(0.0, 1.0), (10.0, 1.0)]


def numpy_lloyd(xs, start, updates):
    xs = np.asarray(xs, float)
    c = np.asarray(start, float)
    for _ in range(updates):
        d = ((xs[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        for j in range(len(c)):
            if (a == j).any():
                c[j] = xs[a == j].mean(0)
    d = ((xs[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return c, d.argmin(1), d.min(1)


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.normal(c, 1.5, size=(50, 4)) for c in (0.0, 4.0, 9.0)]).round(3)
    df = points_frame(spark, xs.tolist())
    start = km.first_points(df, 3)
    result = km.lloyd(df, start, updates=20)
    centres, labels, dist = numpy_lloyd(xs, start, 20)
    np.testing.assert_allclose(np.asarray(result.centres), centres, atol=1e-9)
    rows = {r.line_id: (r.prediction, r.distance) for r in result.assigned.collect()}
    assert [rows[i][0] for i in range(len(xs))] == labels.tolist()
    np.testing.assert_allclose([rows[i][1] for i in range(len(xs))], dist, atol=1e-9)


def test_mllib_fit_recovers_separated_blobs(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [50.0, 0.0], [0.0, 50.0]])
    xs = np.concatenate([rng.normal(c, 0.5, size=(30, 2)) for c in centres])
    df = points_frame(spark, xs.tolist())
    model = km.fit(df, k=3, seed=1)
    for centre in centres:
        nearest_found = min(km.centres(model), key=lambda c: float(((np.asarray(c) - centre) ** 2).sum()))
        np.testing.assert_allclose(nearest_found, centre, atol=0.5)
    predicted = km.predict(model, df)
    sizes = sorted(r["count"] for r in predicted.groupBy("prediction").count().collect())
    assert sizes == [30, 30, 30]
    assert km.cost_of(predicted, km.centres(model)) == pytest.approx(
        sum(np.min(((x - np.asarray(km.centres(model))) ** 2).sum(-1)) for x in xs), rel=1e-9
    )


def test_centres_frame(spark):
    df = km.centres_frame(spark, [[1.0, 2.0], [3.0, 4.0]])
    assert [(r.cluster, r.center) for r in df.collect()] == [(0, [1.0, 2.0]), (1, [3.0, 4.0])]
    assert df.schema.simpleString() == "struct<cluster:int,center:array<double>>"


def test_assign_has_no_python_in_plan(spark):
    df = points_frame(spark, [(0, 0), (1, 1)])
    plan = km.assign(df, [[0.0, 0.0], [1.0, 1.0]]).select(F.col("prediction"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "Python" not in text


def test_wide_points(spark):
    """Two million coordinates: centres enter the plan as one constant."""
    wide = 2_100_000
    lines = spark.createDataFrame([(i, f"1 1:{i} {wide}:{i % 2}") for i in range(6)], "line_id long, line string")
    points = parse_points(lines).points
    rows = km.assign(points, km.first_points(points, 2)).select("line_id", "prediction", "distance").collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0.0), (1, 1, 0.0), (2, 1, 2.0), (3, 1, 4.0), (4, 1, 10.0), (5, 1, 16.0)]
