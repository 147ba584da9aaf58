"""Expressions over dense vectors held as ``array<double>`` columns.

Centres that a job has already reduced to a few rows on the driver (k of
them) are passed in as array literals, so per-point distances stay inside
generated code with no join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equally long arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    """An ``array<array<double>>`` constant of the given centres.

    They enter the plan as one text, which Spark folds into one constant, so
    the plan has the same size for any number of coordinates.
    """
    text = json.dumps([[float(v) for v in c] for c in centres])
    return F.from_json(F.lit(text), "array<array<double>>")


def distances_to(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Array of squared distances from ``features`` to each centre.

    ``features`` enters as an argument (repeated once per centre) rather than
    inside the lambda body, where it would be evaluated once per centre.
    """
    return F.zip_with(
        centres_literal(centres),
        F.array_repeat(features, len(centres)),
        lambda c, x: squared_distance(x, c),
    )


def nearest(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centre; ties go to the
    smaller cluster number because structs compare field by field."""
    pairs = F.transform(
        distances_to(features, centres),
        lambda d, i: F.struct(d.alias("distance"), i.alias("cluster")),
    )
    return F.array_min(pairs)
