"""K-means clustering of dense points and silhouette scoring.

Points are rows with a ``features`` column of ``array<double>``.  Fitting
with a seed uses MLlib's ``KMeans`` (k-means|| initialisation, at most 20
updates); the other operators start from given centres and are exactly
reproducible.

Only per-cluster summaries ever reach the driver: k centres of D values, or k
counts.  Per-point work (distances to every centre, nearest centre, silhouette
terms) runs as column expressions with the centres as one constant, so no join
is needed and no point moves.  A silhouette of very many given clusters keeps
their means in a table instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import new_work_path
from tessera.functions.vectors import centres_literal, distances_to, nearest, squared_distance
from tessera.operators.skew import join_group_values

# The means of so many clusters enter a plan as constants.
FEW_CLUSTERS = 1000
# Clusters that a point is measured against at once where there are more.
CLUSTER_BLOCK = 500


def with_vectors(points: DataFrame, features_col: str = "features", vector_col: str = "vec") -> DataFrame:
    """Add an MLlib vector column built from the ``array<double>`` features."""
    return points.withColumn(vector_col, array_to_vector(F.col(features_col)))


# ---------------------------------------------------------------------------
# Seeded fit (MLlib)


def fit(points: DataFrame, k: int = 2, seed: int = 1, features_col: str = "features") -> KMeansModel:
    """Fit k-means with MLlib on unscaled features (``k`` clusters, ``seed``).

    Cache ``points`` first when it is used again afterwards; MLlib makes
    several passes over it.
    """
    estimator = KMeans(k=k, seed=seed, featuresCol="vec", predictionCol="prediction")
    return estimator.fit(with_vectors(points, features_col))


def predict(model: KMeansModel, points: DataFrame, features_col: str = "features") -> DataFrame:
    """``points`` with ``prediction``: the number of the nearest centre."""
    return model.transform(with_vectors(points, features_col)).drop("vec")


def centres(model: KMeansModel) -> list[list[float]]:
    """The k centres of a fitted model (k x D numbers on the driver)."""
    return [c.tolist() for c in model.clusterCenters()]


def centres_frame(spark: SparkSession, model_centres: Sequence[Sequence[float]]) -> DataFrame:
    """``cluster int, center array<double>``, one row per centre."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model_centres)]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


# ---------------------------------------------------------------------------
# Given centres


def first_points(points: DataFrame, k: int, order_col: str = "line_id") -> list[list[float]]:
    """Features of the ``k`` points with the smallest ``order_col``."""
    rows = points.orderBy(order_col).limit(k).select("features").collect()
    return [list(r["features"]) for r in rows]


def assign(points: DataFrame, given: Sequence[Sequence[float]], features_col: str = "features") -> DataFrame:
    """``points`` with ``prediction`` (nearest given centre, ties to the
    smaller number) and ``distance`` (squared Euclidean, to that centre)."""
    best = nearest(F.col(features_col), given)
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.cluster").cast("int").alias("prediction"),
        F.col("_best.distance").alias("distance"),
    )


def cost(points: DataFrame, given: Sequence[Sequence[float]], features_col: str = "features") -> float:
    """Sum over points of the squared distance to the nearest given centre."""
    total = assign(points, given, features_col).agg(F.sum("distance")).first()[0]
    return float(total or 0.0)


def cost_of(assigned: DataFrame, model_centres: Sequence[Sequence[float]], cluster_col: str = "prediction",
            features_col: str = "features") -> float:
    """Sum over points of the squared distance to the centre of their cluster."""
    own = F.element_at(centres_literal(model_centres), F.col(cluster_col) + 1)
    total = assigned.agg(F.sum(squared_distance(F.col(features_col), own))).first()[0]
    return float(total or 0.0)


def _summaries(assigned: DataFrame, cluster_col: str, features_col: str) -> DataFrame:
    """``<cluster_col>, mean, count`` of every cluster."""
    summary = Summarizer.metrics("mean", "count")
    return (
        with_vectors(assigned, features_col)
        .groupBy(cluster_col)
        .agg(summary.summary(F.col("vec")).alias("s"))
        .select(cluster_col, vector_to_array("s.mean").alias("mean"), "s.count")
    )


def _means(summaries: DataFrame) -> list:
    return [(r[0], list(r["mean"]), int(r["count"])) for r in summaries.collect()]


@dataclass
class LloydResult:
    centres: list
    assigned: DataFrame


def lloyd(
    points: DataFrame, start: Sequence[Sequence[float]], updates: int = 20, features_col: str = "features"
) -> LloydResult:
    """Lloyd's algorithm from ``start``: each update assigns every point to
    its nearest centre (ties to the smaller number) and moves each centre to
    the mean of its points; a centre without points stays.  Returns the
    centres after ``updates`` updates and the points assigned to them.

    Each update is one pass with map-side partial means; k means of D values
    come back to the driver.  Cache ``points`` first.
    """
    current = [list(map(float, c)) for c in start]
    for _ in range(updates):
        for cluster, mean, _count in _means(_summaries(assign(points, current, features_col), "prediction", features_col)):
            current[cluster] = mean
    return LloydResult(centres=current, assigned=assign(points, current, features_col))


# ---------------------------------------------------------------------------
# Silhouette


def silhouette(
    assigned: DataFrame, cluster_col: str = "prediction", features_col: str = "features", few: int = FEW_CLUSTERS
) -> DataFrame:
    """Mean silhouette of a clustering under squared Euclidean distance, as a
    one-row DataFrame (``silhouette``); no row when fewer than two clusters
    are non-empty.

    For a point x in cluster o, with the mean squared distance from x to the
    points of cluster c written D(x, c):  a = D(x, o) * n_o / (n_o - 1) (the
    mean over the *other* points of o), b = min over c != o of D(x, c),
    s = (b - a) / max(a, b), and s = 0 when x is alone in o or max(a, b) = 0.
    D(x, c) = |x - mu_c|^2 + var_c, where var_c is the mean squared distance of
    c's points to their centroid mu_c; both are computed in two passes (means,
    then spreads), which avoids the cancellation of the one-pass form.

    Rows without a cluster are left out.  There may be as many clusters as
    points: above ``few`` of them, no mean reaches the driver.
    """
    spark = assigned.sparkSession
    assigned = assigned.where(F.col(cluster_col).isNotNull())
    stats = _means(_summaries(assigned, cluster_col, features_col).limit(few + 1))
    if len(stats) < 2:
        return spark.createDataFrame([], "silhouette double")
    if len(stats) > few:
        return _silhouette_of_many(assigned, cluster_col, features_col)
    ids = [s[0] for s in stats]
    mus = [s[1] for s in stats]
    sizes = [s[2] for s in stats]
    x = F.col(features_col)
    index = F.array_position(F.array(*[F.lit(i) for i in ids]), F.col(cluster_col)).cast("int")
    own_mu = F.element_at(centres_literal(mus), index)
    spread_rows = (
        assigned.select(index.alias("_i"), squared_distance(x, own_mu).alias("_d"))
        .groupBy("_i")
        .agg(F.avg("_d").alias("var"))
        .collect()
    )
    spreads = [0.0] * len(ids)
    for r in spread_rows:
        spreads[r["_i"] - 1] = float(r["var"])

    to_all = F.zip_with(distances_to(x, mus), F.array(*[F.lit(v) for v in spreads]), lambda d, v: d + v)
    size_of = F.element_at(F.array(*[F.lit(n) for n in sizes]), index)
    scored = assigned.select(
        index.alias("_i"), size_of.alias("_n"), to_all.alias("_D")
    ).select(
        "_n",
        F.when(F.col("_n") > 1, F.element_at("_D", F.col("_i")) * F.col("_n") / (F.col("_n") - 1)).alias("_a"),
        F.array_min(
            F.concat(F.slice("_D", 1, F.col("_i") - 1), F.slice("_D", F.col("_i") + 1, F.lit(len(ids)) - F.col("_i")))
        ).alias("_b"),
    )
    return scored.agg(F.avg(_score("_n", "_a", "_b")).alias("silhouette"))


def _score(n: str, a: str, b: str) -> Column:
    """A point's silhouette from its cluster's size and its two distances."""
    top = F.greatest(a, b)
    return F.when(F.col(n) <= 1, 0.0).when(top == 0, 0.0).otherwise((F.col(b) - F.col(a)) / top)


def _silhouette_of_many(assigned: DataFrame, cluster_col: str, features_col: str) -> DataFrame:
    """:func:`silhouette` with the clusters in a table.

    Every point is measured against the clusters block by block and keeps the
    nearest other one of each block, so a point costs one row for each block.
    """
    spark = assigned.sparkSession
    path = new_work_path(spark, "silhouette")
    assigned.select(
        F.monotonically_increasing_id().alias("point"), F.col(cluster_col).alias("cluster"), F.col(features_col).alias("x")
    ).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")

    own = join_group_values(points, _summaries(points, "cluster", "x"), ["cluster"])
    own = own.select("point", "cluster", "count", squared_distance(F.col("x"), F.col("mean")).alias("d"), "mean")
    own.groupBy("cluster").agg(F.avg("d").alias("var"), F.first("mean").alias("mean")).write.parquet(f"{path}/clusters")
    clusters = spark.read.parquet(f"{path}/clusters")

    blocks = (
        clusters.groupBy(F.pmod(F.xxhash64("cluster"), F.lit(clusters.count() // CLUSTER_BLOCK + 1)).alias("block"))
        .agg(F.collect_list(F.struct(F.col("cluster").alias("other"), "mean", "var")).alias("others"))
    )
    nearest_others = (
        points.crossJoin(blocks)
        .select(
            "point",
            F.array_min(
                F.zip_with(
                    "others",
                    F.array_repeat(F.struct("cluster", "x"), F.size("others")),
                    lambda c, p: F.when(c["other"] != p["cluster"], squared_distance(p["x"], c["mean"]) + c["var"]),
                )
            ).alias("d"),
        )
        .groupBy("point")
        .agg(F.min("d").alias("b"))
    )
    n = F.col("count")
    scored = (
        join_group_values(own.select("point", "cluster", "count", "d"), clusters.select("cluster", "var"), ["cluster"])
        .select("point", "count", ((F.col("d") + F.col("var")) * n / F.when(n > 1, n - 1)).alias("a"))
        .join(nearest_others, "point")
    )
    return scored.agg(F.avg(_score("count", "a", "b")).alias("silhouette"))
