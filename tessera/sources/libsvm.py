"""LIBSVM text (``label index:value index:value ...``) to dense points.

Parsing is done with column expressions on rows of text (``line_id, line``),
so it runs inside generated code and malformed lines are kept and reported
rather than failing the read (Spark's built-in ``libsvm`` source stops at the
first bad line).

Rules.  A line that, trimmed of spaces, is empty or starts with ``#`` is
*skipped*.  Any other line is split on runs of spaces; it is *valid* when the
first token is a finite number (the label) and every other token is
``i:v`` with ``i`` a positive integer, indices strictly ascending, and ``v``
a finite number (exponent allowed).  Otherwise it is *malformed*.  The
dimension D is the largest index on valid lines; a point's features are D
doubles, ``v`` at position ``i`` and 0 elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

LARGEST_INDEX = 2**63 - 1
# Spark's arrays hold at most about so many elements.
MAX_DIMENSION = 2**31 - 16

# Partitions of parsed lines: one for each 2,500 up to 32, which lets a small
# input use several cores, then one for each million.
SMALL_PARTITION, LARGE_PARTITION, FEW_PARTITIONS = 2_500, 1_000_000, 32

SKIPPED, POINT, REJECTED = "skipped", "point", "rejected"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (skipped / point / rejected), ``label``, ``indices`` and
    ``values`` (the last three set on points only) to each line row.

    Every lambda below reads only its own arguments: an outer expression used
    inside a lambda body would be evaluated again for every array element.
    """
    trimmed = F.trim(F.col(line_col))
    tokens = F.split(trimmed, " +", -1)
    label_text = F.get(tokens, 0)
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    parsed = F.transform(
        pairs,
        lambda p: F.struct(
            p.rlike(rf"^[0-9]+:{NUMBER_PATTERN}\z").alias("ok"),
            # digits that overflow are an index too large for any dimension
            F.coalesce(F.substring_index(p, ":", 1).try_cast("bigint"), F.lit(LARGEST_INDEX)).alias("i"),
            F.substring_index(p, ":", -1).try_cast("double").alias("v"),
        ),
    )
    label = label_text.try_cast("double")
    # The parse is the one output row of a generator, which evaluates it once
    # per line; the checks and columns below read its output instead of
    # re-parsing the text for each of them.
    parse = F.struct(
        ((trimmed == "") | trimmed.startswith("#")).alias("_skip"),
        (label_text.rlike(rf"^{NUMBER_PATTERN}\z") & _finite(label)).alias("_label_ok"),
        label.alias("_label"),
        parsed.alias("_pairs"),
    )
    staged = lines.select("*", F.inline(F.array(parse)))
    indices = F.col("_pairs.i")
    pairs_ok = F.forall("_pairs", lambda e: e["ok"] & (e["i"] > 0) & _finite(e["v"]))
    ascending = (F.array_sort(indices) == indices) & (F.size(F.array_distinct(indices)) == F.size(indices))
    valid = F.col("_label_ok") & pairs_ok & F.coalesce(ascending, F.lit(False))
    kind = F.when(F.col("_skip"), F.lit(SKIPPED)).when(valid, F.lit(POINT)).otherwise(F.lit(REJECTED))
    classified = staged.select("*", kind.alias("kind"))
    is_point = F.col("kind") == F.lit(POINT)
    return classified.select(
        *lines.columns,
        "kind",
        F.when(is_point, F.col("_label")).alias("label"),
        F.when(is_point, F.col("_pairs.i")).alias("indices"),
        F.when(is_point, F.col("_pairs.v")).alias("values"),
    )


def dimension_and_counts(classified: DataFrame) -> DataFrame:
    """One row: ``dimension`` (largest index on valid lines, 0 if none) and
    the number of ``points``, ``rejected`` and ``skipped`` lines."""
    return classified.agg(
        F.coalesce(F.max(F.array_max("indices")), F.lit(0)).cast("int").alias("dimension"),
        F.count(F.when(F.col("kind") == POINT, 1)).alias("points"),
        F.count(F.when(F.col("kind") == REJECTED, 1)).alias("rejected"),
        F.count(F.when(F.col("kind") == SKIPPED, 1)).alias("skipped"),
    )


def _zeros(count: Column) -> Column:
    return F.array_repeat(F.lit(0.0), count.cast("int"))


def dense_features(indices: Column, values: Column, dimension: int) -> Column:
    """``array<double>`` of length ``dimension`` with ``values`` at the 1-based
    ascending ``indices`` and 0.0 elsewhere.

    Each value brings the zeros between it and the one before, and the last
    ones follow, so a line is built in one pass.
    """
    before = F.concat(F.array(F.lit(0).cast("bigint")), indices)
    runs = F.transform(
        F.arrays_zip(F.slice(before, 1, F.size(indices)).alias("before"), indices.alias("i"), values.alias("v")),
        lambda e: F.concat(_zeros(e["i"] - e["before"] - 1), F.array(e["v"])),
    )
    return F.concat(F.flatten(runs), _zeros(F.lit(dimension) - F.element_at(before, -1)))


@dataclass
class ParsedPoints:
    """Result of parsing LIBSVM lines.

    ``points``: ``line_id, label, features`` for every valid line.
    ``sparse``: the same with ``indices, values`` in place of ``features``.
    ``rejected``: the malformed input rows, unchanged.
    ``dimension``: D, measured over all valid lines.
    """

    points: DataFrame
    sparse: DataFrame
    rejected: DataFrame
    dimension: int

    def first(self, n: int, id_col: str = "line_id") -> DataFrame:
        """The ``n`` points with the smallest ids; only these become dense."""
        return with_features(self.sparse.orderBy(id_col).limit(n), self.dimension)


def with_features(sparse: DataFrame, dimension: int) -> DataFrame:
    """Replace ``indices, values`` by dense ``features``."""
    if dimension > MAX_DIMENSION:
        raise ValueError(f"a line has index {dimension}; a dense vector holds at most {MAX_DIMENSION} values")
    features = dense_features(F.col("indices"), F.col("values"), dimension)
    return sparse.withColumn("features", features).drop("indices", "values")


def spread(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``lines`` dealt out by id into a number of partitions that depends on
    their number alone.  Seeded fits depend on the partitioning, so the same
    lines give the same clusters on a cluster of any size."""
    count = lines.count()
    partitions = max(min(count // SMALL_PARTITION + 1, FEW_PARTITIONS), count // LARGE_PARTITION + 1)
    return lines.repartition(partitions, id_col).sortWithinPartitions(id_col)


def parse_points(
    lines: DataFrame,
    line_col: str = "line",
    id_col: str = "line_id",
    dimension: int | None = None,
    quarantine: str | None = None,
) -> ParsedPoints:
    """Parse LIBSVM lines into dense points.

    The dimension is measured over all valid lines unless given (a given
    dimension smaller than an index on some line is an error at use); only
    that one number reaches the driver.  With ``quarantine``, malformed lines
    are written there (a new folder) as a parquet table, and the dimension is
    measured in the same pass.  Lines stay in their partitions; :func:`spread`
    them first if a seeded fit follows.
    """
    from pyspark.sql import Observation

    classified = classify_lines(lines, line_col)
    widest = F.coalesce(F.max(F.array_max("indices")), F.lit(0)).alias("dimension")
    rejected = classified.where(F.col("kind") == REJECTED).select(*lines.columns)
    if quarantine is not None:
        seen = Observation("libsvm_dimension")
        observed = classified.observe(seen, widest)
        observed.where(F.col("kind") == REJECTED).select(*lines.columns).write.mode("errorifexists").parquet(
            quarantine
        )
        measured = int(seen.get["dimension"])
        dimension = measured if dimension is None else dimension
    elif dimension is None:
        dimension = int(classified.agg(widest).first()["dimension"])
    sparse = classified.where(F.col("kind") == POINT).select(id_col, "label", "indices", "values")
    return ParsedPoints(points=with_features(sparse, dimension), sparse=sparse, rejected=rejected, dimension=dimension)


def read_libsvm_text(spark: SparkSession, path: str) -> DataFrame:
    """LIBSVM text files as ``line_id, line`` rows ready for :func:`parse_points`.

    Line ids increase with the order of lines within each file split; they
    are unique but not consecutive.  A line feed, a carriage return or the two
    together end a line.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def read_libsvm_files(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Well-formed LIBSVM files through Spark's own ``libsvm`` source, as
    ``label double, features array<double>``.

    This reader fails on the first malformed line; use :func:`read_libsvm_text`
    with :func:`parse_points` for input that must be checked.  Giving
    ``num_features`` saves the pass that finds the dimension.
    """
    from pyspark.ml.functions import vector_to_array

    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    loaded = reader.load(path)
    return loaded.select("label", vector_to_array("features").alias("features"))
