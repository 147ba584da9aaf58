"""Jobs over labelled feature vectors given as LIBSVM text (table
``point_lines``).

Every job is ``job(spark, tables_dir) -> DataFrame``.  Points are the valid
lines (see :mod:`tessera.sources.libsvm`), repeats included, with features as
D doubles.  Jobs that fit k-means use ``k`` = 2 and seed 1 unless given.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import new_work_path
from tessera.operators import kmeans as km
from tessera.operators import labels as lb
from tessera.operators.isolation import score_unusual
from tessera.operators.ordering import top_n
from tessera.sources import libsvm
from tessera.sources.tables import read_table

K = 2
SEED = 1


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_lines")


def parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> libsvm.ParsedPoints:
    """Parse ``point_lines``; with ``quarantine``, malformed lines are also
    written there (a new folder) as a parquet table."""
    return libsvm.parse_points(_lines(spark, tables_dir), quarantine=quarantine)


def points_to_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points, dealt out so that a seeded fit gives the same clusters on a
    cluster of any size."""
    return libsvm.parse_points(libsvm.spread(_lines(spark, tables_dir))).points


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` cached (memory, then disk) for the block."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def parse_libsvm_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, label, features`` for every valid line; malformed lines go
    to a quarantine table in the work folder."""
    return parse(spark, tables_dir, quarantine=new_work_path(spark, "libsvm-rejected")).points


def point_lines_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed lines, unchanged, as written to the quarantine table."""
    folder = new_work_path(spark, "libsvm-rejected")
    parse(spark, tables_dir, quarantine=folder)
    return spark.read.parquet(folder).select("line_id", "line")


def libsvm_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the dimension and the number of point, rejected and skipped
    lines."""
    return libsvm.dimension_and_counts(libsvm.classify_lines(_lines(spark, tables_dir)))


def points_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 valid points with the smallest line ids.  The lines are chosen
    before any dense vector is built."""
    return top_n(parse(spark, tables_dir).first(20), [F.col("line_id")], 20)


def duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors found on two or more valid lines.  Counting is partial
    per task before the shuffle, so one vector repeated very often costs one
    row per task."""
    points = parse(spark, tables_dir).points
    return (
        points.groupBy("features")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))
        .where(F.col("lines") >= 2)
    )


# ---------------------------------------------------------------------------
# Given centres: the first k points


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Each point's nearest centre among the first k points, with the squared
    distance to it."""
    points = parse(spark, tables_dir).points
    start = km.first_points(points, k)
    return km.assign(points, start).select("line_id", "prediction", "distance")


def kmeans_cost(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """One row: k and the total squared distance to the nearest of the first
    k points."""
    points = parse(spark, tables_dir).points
    start = km.first_points(points, k)
    total = km.assign(points, start).agg(F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"))
    return total.select(F.lit(k).alias("k"), "cost")


def silhouette_of_assignment(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Mean silhouette of the nearest-centre assignment to the first k points."""
    points = parse(spark, tables_dir).points
    with cached(points):
        assigned = km.assign(points, km.first_points(points, k))
        return spark.createDataFrame(km.silhouette(assigned).collect(), "silhouette double")


def silhouette_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the given labels as clusters."""
    points = parse(spark, tables_dir).points
    with cached(points):
        return spark.createDataFrame(km.silhouette(points, cluster_col="label").collect(), "silhouette double")


def kmeans_lloyd(spark: SparkSession, tables_dir: str, k: int = K, updates: int = 20) -> DataFrame:
    """Lloyd's k-means from the first k points: per cluster its size, sum of
    squared distances and final centre."""
    points = parse(spark, tables_dir).points
    with cached(points):
        result = km.lloyd(points, km.first_points(points, k), updates)
        per_cluster = {
            r["prediction"]: (int(r["size"]), float(r["sse"]))
            for r in result.assigned.groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("sse"))
            .collect()
        }
    rows = [
        (c, *per_cluster.get(c, (0, 0.0)), [float(v) for v in centre])
        for c, centre in enumerate(result.centres)
    ]
    return spark.createDataFrame(rows, "cluster int, size bigint, sse double, center array<double>")


# ---------------------------------------------------------------------------
# Seeded MLlib fits


def _sizes(predicted: DataFrame) -> dict:
    return {r[0]: int(r[1]) for r in predicted.groupBy("prediction").count().collect()}


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Cluster sizes of the seeded k-means fit."""
    points = points_to_fit(spark, tables_dir)
    with cached(points):
        model = km.fit(points, k, SEED)
        sizes = _sizes(km.predict(model, points))
    return spark.createDataFrame(sorted(sizes.items()), "cluster int, size bigint")


def kmeans_centers(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Centre vectors of the seeded k-means fit."""
    points = points_to_fit(spark, tables_dir)
    with cached(points):
        model = km.fit(points, k, SEED)
    return km.centres_frame(spark, km.centres(model))


def cluster_label_crosstab(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Points per (cluster of the seeded fit, given label)."""
    points = points_to_fit(spark, tables_dir)
    with cached(points):
        model = km.fit(points, k, SEED)
    predicted = km.predict(model, points).select(F.col("prediction").alias("cluster"), "label")
    return predicted.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("points"))


def kmeans_report(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """:func:`cluster_lines` over ``point_lines``."""
    return cluster_lines(_lines(spark, tables_dir), k)


def kmeans_from_libsvm(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """:func:`cluster_lines` over a folder of LIBSVM text files."""
    return cluster_lines(libsvm.read_libsvm_text(spark, folder), k)


def cluster_lines(lines: DataFrame, k: int = K) -> DataFrame:
    """Whole job: parse the lines (quarantining malformed ones), fit once,
    assign, score by silhouette; one row per cluster with size, centre and the
    silhouette of the whole fit."""
    spark = lines.sparkSession
    parsed = libsvm.parse_points(libsvm.spread(lines), quarantine=new_work_path(spark, "libsvm-rejected"))
    with cached(parsed.points) as points:
        model = km.fit(points, k, SEED)
        predicted = km.predict(model, points).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sizes = _sizes(predicted)
            score_rows = km.silhouette(predicted).collect()
        finally:
            predicted.unpersist()
    score = score_rows[0]["silhouette"] if score_rows else None
    rows = [(c, sizes.get(c, 0), [float(v) for v in centre], score) for c, centre in enumerate(km.centres(model))]
    return spark.createDataFrame(rows, "cluster int, size bigint, center array<double>, silhouette double")


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 11)) -> DataFrame:
    """For each k: silhouette and cost of the seeded fit, to choose k."""
    points = points_to_fit(spark, tables_dir)
    rows = []
    with cached(points):
        for k in ks:
            model = km.fit(points, k, SEED)
            predicted = km.predict(model, points).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                score = km.silhouette(predicted).collect()
                rows.append((k, score[0][0] if score else None, km.cost_of(predicted, km.centres(model))))
            finally:
                predicted.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double, cost double")


def save_model(model: KMeansModel, path: str) -> None:
    """Save a fitted model to the new folder ``path``."""
    model.write().save(path)


def load_and_assign(spark: SparkSession, path: str, points: DataFrame) -> DataFrame:
    """Load a saved model and assign ``points`` without refitting."""
    return km.predict(KMeansModel.load(path), points)


def kmeans_model_persist(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Fit once and save the model; then load it back and assign every
    point with the loaded model."""
    folder = new_work_path(spark, "kmeans-model")
    points = points_to_fit(spark, tables_dir)
    with cached(points):
        save_model(km.fit(points, k, SEED), folder)
    return load_and_assign(spark, folder, points).select("line_id", "prediction")


# ---------------------------------------------------------------------------
# Labels and unusual points

# One line in so many is held out from learning, by its id.
HELD_OUT = 5


def label_model(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Learn to predict a point's label from four fifths of the points, and judge
    the model on the rest: ``line_id, label, predicted`` for the held-out points.

    The new folder ``folder`` gets ``model`` (see :func:`predict_labels`), ``held_out``
    with these rows, ``report`` with their number and the share predicted right,
    and ``rejected`` with the malformed lines.  Without any point to learn from
    there is no model, and predictions are null.
    """
    points = parse(spark, tables_dir, quarantine=f"{folder}/rejected").points
    held_out = F.pmod("line_id", F.lit(HELD_OUT)) == 0
    judged = points.where(held_out)
    with cached(points.where(~held_out)) as known:
        if known.isEmpty():
            predicted = judged.withColumn("predicted", F.lit(None).cast("double"))
        else:
            lb.fit(known).write().save(f"{folder}/model")
            predicted = predict_labels(spark, f"{folder}/model", judged)
    predicted.select("line_id", "label", "predicted").write.parquet(f"{folder}/held_out")
    result = spark.read.parquet(f"{folder}/held_out")
    right = F.avg((F.col("label") == F.col("predicted")).cast("double"))
    result.agg(F.count(F.lit(1)).alias("points"), right.alias("right")).write.parquet(f"{folder}/report")
    return result


def predict_labels(spark: SparkSession, model: str, points: DataFrame) -> DataFrame:
    """``points`` with the label that the model saved under ``model`` predicts."""
    return lb.predict(PipelineModel.load(model), points)


def point_label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`label_model` in a new work folder."""
    return label_model(spark, tables_dir, new_work_path(spark, "label-model"))


def unusual_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each point is, to find measurements worth checking: near 1 for
    a point that a few random cuts set apart, about 0.5 or less for usual ones."""
    return score_unusual(parse(spark, tables_dir).points)


# Jobs whose result is also written as plain SQL in sql/<name>.sql (job name
# -> file name); the tests compare the two.
REFERENCE_SQL = {
    "parse_libsvm_points": "valid_points",
    "point_lines_rejected": "rejected_lines",
    "libsvm_dimension": "libsvm_counts",
    "points_preview": "first_points_preview",
    "duplicate_points": "repeated_vectors",
    "kmeans_assign": "nearest_of_first_two",
    "kmeans_cost": "cost_of_first_two",
    "silhouette_by_label": "silhouette_of_labels",
    "silhouette_of_assignment": "silhouette_of_first_two",
}
