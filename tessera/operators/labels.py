"""Models that predict a point's label from its features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.kmeans import with_vectors

# One distinct point in so many compares the kinds of model.
COMPARED = 4
_COLUMNS = {"featuresCol": "vec", "labelCol": "label_number", "predictionCol": "predicted_number"}


def fit(points: DataFrame) -> PipelineModel:
    """Learn the labels of ``points`` (``label, features``); the model predicts only
    labels that it learned from.

    Logistic regression suits groups that a plane separates, Gaussian naive Bayes
    groups of different spread.  The kind that is right more often on a part of the
    points, without having learned from it, then learns from all of them.  Cache
    ``points`` first; the fits pass over them many times.
    """
    named = with_vectors(points.withColumn("label_name", F.col("label").cast("string")))
    names = StringIndexer(inputCol="label_name", outputCol="label_number").fit(named)
    numbered = names.transform(named)
    kinds = [LogisticRegression(family="multinomial", **_COLUMNS), NaiveBayes(modelType="gaussian", **_COLUMNS)]
    apart = F.pmod(F.xxhash64("features"), F.lit(COMPARED)) == 0
    learned, judged = numbered.where(~apart), numbered.where(apart)
    if len(names.labels) > 1 and not learned.isEmpty():
        best = max(kinds, key=lambda kind: _share_right(kind.fit(learned).transform(judged)))
    else:
        best = kinds[0]
    return PipelineModel(
        [best.fit(numbered), IndexToString(inputCol="predicted_number", outputCol="predicted_name", labels=names.labels)]
    )


def _share_right(predicted: DataFrame) -> float:
    right = F.avg((F.col("label_number") == F.col("predicted_number")).cast("double"))
    return predicted.agg(right).first()[0] or 0.0


def predict(model: PipelineModel, points: DataFrame) -> DataFrame:
    """``points`` with ``predicted``, the label that the model gives them."""
    predicted = F.col("predicted_name").cast("double").alias("predicted")
    return model.transform(with_vectors(points)).select(*points.columns, predicted)
