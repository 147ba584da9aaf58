"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import work_root
from tessera.operators.skew import join_group_values


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is named
    by its smallest node.

    Alternating star contraction (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): every step points nodes at the smallest node
    they can see, until each component is a star around its smallest node.
    The smallest neighbour is a partial aggregate, so a hub with very many
    edges costs one row per task, and the joins on node are ones whose hot keys
    adaptive execution splits.  Each step is checkpointed: it
    cuts the lineage and survives the loss of executors.  Rows with a null end
    are ignored; a self-loop makes its node a component of its own.
    """
    work_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    pairs = (
        ends.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(pairs)
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        new_state = _fingerprint(pairs)
        if new_state == state:
            break
        state = new_state
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    """A value that changes whenever the set of pairs does."""
    key = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(key), F.sum(F.shiftright(key, 20))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node it sees."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return join_group_values(both.where("v > u"), smallest, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_group_values(pairs, smallest, ["u"]).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
