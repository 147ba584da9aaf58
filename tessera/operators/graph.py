"""Adjacency-list text as tables, and descriptive statistics of the graph.

An adjacency row is one text line: ``line_id, node, out_links``.  Several
lines may describe the same node; each is its own row (they are merged only
by :func:`merge_by_source`).  Ids are text and compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.adjacency import line_node, line_out_links


def adjacency_rows(
    lines: DataFrame, line_col: str = "line", id_col: str = "line_id", sep: str = " "
) -> DataFrame:
    """``line_id, node, out_links`` for every line, blank and repeated ones
    included."""
    line = F.col(line_col)
    return lines.select(
        F.col(id_col).alias("line_id"),
        line_node(line, sep).alias("node"),
        line_out_links(line, sep).alias("out_links"),
    )


def line_edges(adjacency: DataFrame) -> DataFrame:
    """One row per out-link token: ``line_id, position`` (1-based), ``src``,
    ``dst`` and ``out_degree``, the number of tokens on that line."""
    return adjacency.select(
        "line_id",
        F.col("node").alias("src"),
        F.size("out_links").alias("out_degree"),
        F.posexplode("out_links").alias("_pos", "dst"),
    ).select(
        "line_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "src",
        "dst",
        F.col("out_degree").cast("int").alias("out_degree"),
    )


def node_count(adjacency: DataFrame) -> DataFrame:
    """One row, ``n``: the number of adjacency lines."""
    return adjacency.agg(F.count(F.lit(1)).alias("n"))


def lines_per_node(adjacency: DataFrame) -> DataFrame:
    """``node, lines, out_degree``: lines starting with the node and their
    out-link tokens together."""
    return adjacency.groupBy("node").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("out_links")).alias("out_degree")
    )


def merge_by_source(adjacency: DataFrame) -> DataFrame:
    """One row per node with a line: ``node, lines, out_links`` holding the
    tokens of all its lines, sorted in code point order.

    Partial aggregation concatenates each node's lists inside every task
    before the shuffle; the result holds a node's whole link list in one row
    by definition.
    """
    merged = adjacency.groupBy("node").agg(
        F.count(F.lit(1)).alias("lines"),
        F.flatten(F.collect_list("out_links")).alias("_links"),
    )
    return merged.select("node", "lines", F.array_sort("_links").alias("out_links"))


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """Every string that is a line's node or an out-link token, with
    ``lines``, ``out_degree`` (tokens on its lines) and ``in_degree``
    (occurrences as a token).  Hub targets are summed map-side first."""
    sources = adjacency.select(
        "node",
        F.lit(1).cast("bigint").alias("lines"),
        F.size("out_links").cast("bigint").alias("out_degree"),
        F.lit(0).cast("bigint").alias("in_degree"),
    )
    targets = adjacency.select(F.explode("out_links").alias("node")).select(
        "node",
        F.lit(0).cast("bigint").alias("lines"),
        F.lit(0).cast("bigint").alias("out_degree"),
        F.lit(1).cast("bigint").alias("in_degree"),
    )
    return sources.unionByName(targets).groupBy("node").agg(
        F.sum("lines").alias("lines"),
        F.sum("out_degree").alias("out_degree"),
        F.sum("in_degree").alias("in_degree"),
    )


def dangling_nodes(adjacency: DataFrame) -> DataFrame:
    """Nodes none of whose lines has an out-link token, with their line count."""
    per_node = lines_per_node(adjacency)
    return per_node.where(F.col("out_degree") == 0).select("node", "lines")


def target_only_nodes(adjacency: DataFrame) -> DataFrame:
    """Out-link tokens that never start a line, with ``in_links``, their
    number of occurrences as a token."""
    in_links = (
        adjacency.select(F.explode("out_links").alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("in_links"))
    )
    sources = adjacency.select("node").distinct()
    return in_links.join(sources, "node", "left_anti")


def line_quality(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """One row counting the defects of adjacency text that ranking absorbs
    silently: blank lines, lines without links, repeated lines, nodes with
    several lines, empty and self-link tokens, and tabs and carriage returns.

    Lines are first reduced to distinct values with their multiplicity
    (per-line facts depend only on the text), then to nodes, then to one row.
    """
    line = F.col(line_col)
    per_text = lines.groupBy(line.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    node = line_node(F.col("text"), sep)
    links = line_out_links(F.col("text"), sep)
    facts = per_text.select(
        node.alias("node"),
        "copies",
        (F.col("text") == "").alias("blank"),
        (F.size(links) == 0).alias("no_links"),
        (F.size(links) - F.size(F.array_remove(links, ""))).alias("empty_tokens"),
        (F.size(links) - F.size(F.array_remove(links, node))).alias("self_tokens"),
        F.col("text").contains("\t").alias("tab"),
        F.col("text").contains("\r").alias("cr"),
    )
    n = F.col("copies")
    per_node = facts.groupBy("node").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(F.col("blank"), n).otherwise(0)).alias("blank_lines"),
        F.sum(F.when(F.col("no_links"), n).otherwise(0)).alias("lines_without_links"),
        F.sum(n - 1).alias("repeated_lines"),
        F.sum(F.col("empty_tokens") * n).alias("empty_links"),
        F.sum(F.col("self_tokens") * n).alias("self_links"),
        F.sum(F.when(F.col("tab"), n).otherwise(0)).alias("lines_with_tab"),
        F.sum(F.when(F.col("cr"), n).otherwise(0)).alias("lines_with_cr"),
    )
    total = per_node.agg(
        F.sum("lines").alias("lines"),
        F.sum("blank_lines").alias("blank_lines"),
        F.sum("lines_without_links").alias("lines_without_links"),
        F.sum("repeated_lines").alias("repeated_lines"),
        F.count(F.when(F.col("lines") >= 2, 1)).alias("repeated_source_nodes"),
        F.sum("empty_links").alias("empty_links"),
        F.sum("self_links").alias("self_links"),
        F.sum("lines_with_tab").alias("lines_with_tab"),
        F.sum("lines_with_cr").alias("lines_with_cr"),
    )
    return total.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in total.columns])
