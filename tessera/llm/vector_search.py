"""Nearest neighbours of vectors by multiprobe p-stable hashing.

A hash is a random projection cut into slots of equal width.  Several hashes
make a table's bucket.  A neighbour often falls into a slot beside the query's,
so buckets are visited in the order of the estimated chance that a neighbour at
the usual distance lies there, as far as a table has to go to hold it with the
wanted probability.  The candidates of all tables are ranked by their exact
distance.  Where the last wanted one is farther away than usual, the buckets are
visited again for its distance, so that sparse regions are searched as well as
dense ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

NEIGHBOURS = 10
# Hash tables, hashes in each, and the slots' width against the usual distance
# of the last wanted neighbour.
TABLES, HASHES, WIDTH = 3, 24, 0.9
# Wanted probability that a neighbour is in a visited bucket of some table.
RECALL = 0.97
# The usual distance is measured on about so many vectors.
SAMPLE_VECTORS = 5000
# Vectors, and queries, that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 8192
SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them numbers and finite, and is
    not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """The normal distribution function (Abramowitz and Stegun, 7.1.26)."""
    t = 1 / (1 + 0.3275911 * np.abs(z) / np.sqrt(2))
    tail = ((((1.061405429 * t - 1.453152027) * t + 1.421413741) * t - 0.284496736) * t + 0.254829592) * t
    return 0.5 * (1 + np.sign(z) * (1 - tail * np.exp(-z * z / 2)))


def _usual_distance(neighbours: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [v for batch in batches for v in batch.column(0).to_pylist()]
        found = []
        for size in {len(v) for v in rows}:
            sample = np.array([v for v in rows if len(v) == size], dtype=np.float64)
            for row in sample[:: len(sample) // 250 + 1]:
                near = np.sort(np.sqrt(((sample - row) ** 2).sum(axis=1)))
                found.append(near[min(neighbours, len(near) - 1)])
        found = [d for d in found if d > 0]
        yield pa.RecordBatch.from_arrays([pa.array([float(np.quantile(found, 0.75)) if found else 1.0])], names=["distance"])

    return run


def usual_distance(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> float:
    """A distance within which most vectors have ``neighbours`` others, from a
    sample of ``vectors`` (``id, vector``).  All vectors are denser than the
    sample, so the figure errs on the side of more buckets."""
    chosen = F.pmod(F.xxhash64("id"), F.lit(max(vectors.count(), 1))) < SAMPLE_VECTORS
    found = vectors.where(chosen).select("vector").repartition(1).mapInArrow(_usual_distance(neighbours), "distance double").first()
    return found["distance"] if found else 1.0


class HashTable:
    """The buckets of one table over a block of vectors."""

    def __init__(self, vectors: np.ndarray, distance: float, reach: float, seed: int):
        random = np.random.default_rng(seed)
        self._axes = random.normal(size=(vectors.shape[1], HASHES))
        self._width = WIDTH * distance
        self._shift = random.uniform(0, self._width, HASHES)
        self._steps = random.normal(size=(400, HASHES))
        self._reach = reach
        slots = np.floor(self._project(vectors) / self._width)
        self._low = slots.min(axis=0)
        slots = (slots - self._low).astype(np.int64)
        self._count = int(slots.max()) + 1
        self._buckets, self.bucket_of = np.unique(slots, axis=0, return_inverse=True)
        self.bucket_of = self.bucket_of.ravel()

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self._axes + self._shift

    def visited(self, query: np.ndarray, distance: float) -> np.ndarray:
        """Whether each bucket is visited for neighbours of ``query`` at
        ``distance``.

        A neighbour's projections are normally distributed around the query's,
        which gives each slot's chance; a bucket's is their product.  Buckets
        are visited down to the chance that the wanted share of simulated
        neighbours' own buckets reaches.
        """
        place = self._project(query[None, :])[0]
        every = np.arange(HASHES)
        width = self._width / distance
        # the slots from the lowest to the highest in use, in units of distance
        border = ((self._low[:, None] + np.arange(self._count + 1)) * self._width - place[:, None]) / distance
        chance = np.log(np.maximum(np.diff(_normal_cdf(border), axis=1), 1e-300))
        slot = np.floor((place + self._steps * distance) / self._width)
        left = (slot * self._width - place) / distance
        own = np.log(np.maximum(_normal_cdf(left + width) - _normal_cdf(left), 1e-300)).sum(axis=1)
        return chance[every, self._buckets].sum(axis=1) >= np.quantile(own, 1 - self._reach)


def _candidates(
    tables: list[HashTable], vectors: np.ndarray, query: np.ndarray, others: np.ndarray, neighbours: int, distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the vectors among ``others`` in visited buckets,
    or of all others if those are too few."""
    candidate = np.zeros(len(vectors), dtype=bool)
    for table in tables:
        candidate |= table.visited(query, distance)[table.bucket_of]
    candidate &= others
    chosen = np.flatnonzero(candidate if np.count_nonzero(candidate) >= neighbours else others)
    return chosen, np.sqrt(((vectors[chosen] - query) ** 2).sum(axis=1))


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, neighbours: int, distance: float
) -> Iterator[tuple[int, int, float]]:
    """``(query id, vector id, distance)`` of each query's nearest candidates in
    a block, nearest first.

    ``distance`` is the usual one of the last wanted neighbour.  A query whose
    last one found is farther away searches again at that distance, which no
    true neighbour exceeds.  A query with too few candidates looks at all.
    """
    reach = 1 - (1 - RECALL) ** (1 / TABLES)
    tables = [HashTable(vectors, distance, reach, SEED + t) for t in range(TABLES)]
    for query_id, query in zip(query_ids.tolist(), queries):
        others = ids != query_id
        chosen, away = _candidates(tables, vectors, query, others, neighbours, distance)
        if len(chosen) >= neighbours and len(chosen) < np.count_nonzero(others):
            last = float(np.partition(away, neighbours - 1)[neighbours - 1])
            if last > distance:
                chosen, away = _candidates(tables, vectors, query, others, neighbours, last)
        for place in np.lexsort((ids[chosen], away))[:neighbours]:
            yield query_id, int(ids[chosen[place]]), float(away[place])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = table.column("id").to_numpy(), table.column("vector").combine_chunks()
    return ids, np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(ids), -1)


def _one_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _each_of(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``id, vector`` rows of
    ``queries`` against those of ``vectors``: the nearest found by Euclidean
    distance (``score``), ties to the smaller id.

    A vector is no neighbour of the query of its own id.  Null, empty and zero
    vectors, vectors with null or non-finite components and rows with a null id
    take no part; vectors of another length than the query's are no candidates.
    Every query gets ``neighbours`` rows, or all candidates if there are fewer.

    Vectors are dealt out evenly in blocks, whatever they hold, so copies of one
    vector never meet in one task; each block answers the queries on its own,
    and only its nearest few leave it.
    """
    vectors, queries = (
        df.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        for df in (vectors, queries)
    )
    blocks, query_blocks = vectors.count() // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1
    distance = usual_distance(vectors, neighbours)
    keys = ["length", "block", "query_block"]
    held = vectors.select("*", F.size("vector").alias("length"), _one_of(blocks).alias("block"), _each_of(query_blocks).alias("query_block"))
    asked = queries.select("*", F.size("vector").alias("length"), _each_of(blocks).alias("block"), _one_of(query_blocks).alias("query_block"))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and wanted.num_rows:
            rows = list(search_block(*_matrix(block), *_matrix(wanted), neighbours, distance))
        columns = list(zip(*rows)) or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, types)})

    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth of the ``embeddings``,
    among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 100 == 0))
