"""Communities of a weighted, undirected graph by modularity.

Nodes start alone.  Round by round, each looks at the communities next to it and
moves to the one that raises modularity most; when that brings little more, every
community becomes one node and the same goes on between them (Blondel et al.,
"Fast unfolding of communities in large networks", 2008).

All nodes decide at once, so neighbours could swap places for ever.  In each round
a coin makes every community either one that nodes may leave or one that they may
join: whoever moves finds the community that it chose still there.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tessera.config import BROADCAST_MAX_ROWS
from tessera.operators.components import connected_components
from tessera.operators.page_graph import saved
from tessera.operators.skew import join_group_values

# Nodes stop moving when as many rounds as PATIENCE together raised modularity by
# less than this; communities stop merging when all rounds between them did.
LEAST_GAIN, PATIENCE = 0.002, 4


def _look_up(rows: DataFrame, values: DataFrame, key: str, few: bool) -> DataFrame:
    return rows.join(F.broadcast(values), key) if few else join_group_values(rows, values, [key])


def _may_join(community: Column, turn: int) -> Column:
    """Whether nodes may join ``community`` in this round, rather than leave it."""
    return F.pmod(F.xxhash64(community, F.lit(turn)), F.lit(2)) == 0


def _move(state: DataFrame, links: DataFrame, total: float, turn: int, few: bool) -> tuple[DataFrame, Row]:
    """``id, degree, community, next`` for the nodes of ``state``, and what was
    measured on the way: ``wanted`` (nodes that would rather be elsewhere),
    ``moved`` (those that go), ``within`` (weight inside communities, from both
    ends) and ``squares`` (the sum of the communities' squared degrees).

    Weights are summed for each node and community before anything is compared,
    so a node with very many links is spread over tasks like any other.
    """
    near = _look_up(links, state.select(F.col("id").alias("dst"), "community"), "dst", few)
    # a node may stay where it is, even if no neighbour is there
    own = state.select(F.col("id").alias("src"), "community", F.lit(0.0).alias("weight"), "degree", F.lit(True).alias("own"))
    choices = (
        near.select("src", "community", "weight", "degree", F.lit(False).alias("own"))
        .unionByName(own)
        .groupBy("src", "community")
        .agg(F.sum("weight").alias("weight"), F.max("degree").alias("degree"), F.max("own").alias("own"))
    )
    held = state.groupBy("community").agg(F.sum("degree").alias("held"))
    others = F.col("held") - F.when(F.col("own"), F.col("degree")).otherwise(0.0)
    choices = _look_up(choices, held, "community", few).withColumn("gain", F.col("weight") - F.col("degree") * others / F.lit(total))
    chosen = choices.groupBy(F.col("src").alias("id")).agg(
        F.max("degree").alias("degree"),
        F.max(F.when(F.col("own"), F.struct("gain", "community", "weight", "held"))).alias("now"),
        F.max(F.when(~F.col("own"), F.struct("gain", (-F.col("community")).alias("last")))).alias("best"),
    )
    # gains are differences of sums; less than this is a rounding error
    better = F.coalesce(F.col("best.gain") > F.col("now.gain") + 1e-9 * F.col("degree"), F.lit(False))
    target = -F.col("best.last")
    moves = better & ~_may_join(F.col("now.community"), turn) & _may_join(target, turn)
    decided = chosen.select(
        "id", "degree", "now", better.alias("better"), F.when(moves, target).otherwise(F.col("now.community")).alias("next")
    )
    measures = F.struct(
        F.count_if("better").alias("wanted"),
        F.count_if(F.col("next") != F.col("now.community")).alias("moved"),
        F.sum("now.weight").alias("within"),
        F.sum(F.col("degree") * F.col("now.held")).alias("squares"),
    )
    table, seen = saved(decided, "community-moves", measures)
    return table.select("id", "degree", F.col("now.community").alias("community"), "next"), seen


def _settle(links: DataFrame, nodes: DataFrame, total: float, inner: float, few: bool) -> tuple[DataFrame, float]:
    """Move the ``nodes`` (``id, degree``) until that brings little: the best
    ``id, degree, community`` on the way, and how far its modularity is above the
    start's.  ``inner`` is the weight inside nodes, from both ends."""
    state = best = nodes.select("id", "degree", F.col("id").alias("community"))
    found: list[float] = []
    for turn in count():
        moved, seen = _move(state, links, total, turn, few)
        now = (inner + seen["within"]) / total - seen["squares"] / total**2
        if not found or now > max(found):
            best = moved.select("id", "degree", "community")
        # where the coins let nobody go, the next round says more
        if seen["moved"] or not seen["wanted"]:
            found.append(now)
        if not seen["wanted"] or (len(found) > PATIENCE and max(found) - max(found[:-PATIENCE]) < LEAST_GAIN):
            return best, max(found) - found[0]
        state = moved.select("id", "degree", F.col("next").alias("community"))


def communities(links: DataFrame) -> tuple[DataFrame, float]:
    """``id, community`` for every node with a link, and the modularity.

    ``links``: ``a, b, weight``, each pair of different nodes (``bigint``) at most
    once, weights above 0.  A community holds together by its own links and is
    named by its smallest node.  Modularity is 0 if there are no links.
    """
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("weight").cast("double").alias("weight"))
    both = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    first, total = saved(both, "community-links", F.sum("weight"))
    none = links.sparkSession.createDataFrame([], "id bigint, community bigint")
    if not total:
        return none, 0.0
    nodes, size = saved(first.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")), "community-nodes")
    few = size <= BROADCAST_MAX_ROWS
    members, between, inner = nodes.select("id", F.col("id").alias("node")), first, 0.0
    while True:
        between, _ = saved(_look_up(between, nodes.withColumnRenamed("id", "src"), "src", few), "weighted-links")
        state, gain = _settle(between, nodes, total, inner, few)
        if gain <= 0:
            break
        places = state.select(F.col("id").alias("node"), "community")
        members, _ = saved(_look_up(members, places, "node", few).select("id", F.col("community").alias("node")), "community-members")
        if gain < LEAST_GAIN:
            break
        for end in ("src", "dst"):
            ends = places.select(F.col("node").alias(end), F.col("community").alias(f"{end}_in"))
            between = _look_up(between, ends, end, few)
        merged = between.where("src_in <> dst_in").groupBy(F.col("src_in").alias("src"), F.col("dst_in").alias("dst"))
        between, left = saved(merged.agg(F.sum("weight").alias("weight")), "links-between-communities", F.sum("weight"))
        if not left:
            break
        inner = total - left
        nodes, _ = saved(state.groupBy(F.col("community").alias("id")).agg(F.sum("degree").alias("degree")), "community-nodes")
    return _connected(first, members, total, few)


def _connected(links: DataFrame, members: DataFrame, total: float, few: bool) -> tuple[DataFrame, float]:
    """Communities with those taken apart that no longer hang together, as the
    node that linked their parts has moved on; that never lowers modularity."""
    for end in ("src", "dst"):
        links = _look_up(links, members.select(F.col("id").alias(end), F.col("node").alias(f"{end}_in")), end, few)
    inside, _ = saved(links.select("src", "dst", "weight", (F.col("src_in") == F.col("dst_in")).alias("inside")), "links-in-communities")
    parts = connected_components(inside.where("inside and src < dst"), "src", "dst")
    named = members.join(parts.withColumnRenamed("node", "id"), "id", "left")
    found, _ = saved(named.select("id", F.coalesce("component", "id").alias("community")), "communities")
    degrees = inside.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree"))
    held = degrees.join(found, "id").groupBy("community").agg(F.sum("degree").alias("held"))
    within = inside.where("inside").agg(F.sum("weight")).first()[0] or 0.0
    return found, within / total - held.agg(F.sum(F.col("held") * F.col("held"))).first()[0] / total**2
