"""Jobs over the web-link adjacency text (table ``link_lines``).

Every job is ``job(spark, tables_dir) -> DataFrame``.  Lines split on single
spaces only, empty tokens kept; the first token is the node, the rest its
out-links; a blank line is the node ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import complete_attempt, new_attempt, new_work_path, path_exists
from tessera.operators import graph as g
from tessera.operators import pagerank as pr
from tessera.operators.components import connected_components
from tessera.operators.ordering import number_rows, top_n
from tessera.operators.skew import join_group_values
from tessera.sources.rank_text import read_rank_lines, write_rank_lines
from tessera.sources.tables import read_table

DAMPING = 0.85
ROUNDS = 30
# Jobs that need only the final ranks save every tenth round: the lineage
# between saves stays short and there are fewer writes (measured: saving every
# round, or only at the end, are both slower).
FINAL_ONLY_SAVE_EVERY = 10


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.adjacency_rows(read_table(spark, tables_dir, "link_lines"))


def adjacency_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, node, out_links`` for every line."""
    return _adjacency(spark, tables_dir)


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per out-link token with its position and the line's degree."""
    return g.line_edges(_adjacency(spark, tables_dir))


def adjacency_merge_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node with the sorted tokens of all its lines."""
    return g.merge_by_source(_adjacency(spark, tables_dir))


def node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N, the number of adjacency lines."""
    return g.node_count(_adjacency(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, out-degree and in-degree of every id in the text."""
    return g.node_degrees(_adjacency(spark, tables_dir))


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose lines carry no out-link."""
    return g.dangling_nodes(_adjacency(spark, tables_dir))


def target_only_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked-to ids that have no line of their own."""
    return g.target_only_nodes(_adjacency(spark, tables_dir))


def link_lines_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of defect counts for the adjacency text."""
    return g.line_quality(read_table(spark, tables_dir, "link_lines"))


# ---------------------------------------------------------------------------
# The first round, step by step


def _line_count(adjacency: DataFrame) -> int:
    return int(adjacency.count())


def rank_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacency row with the start rank 1/N."""
    adjacency = _adjacency(spark, tables_dir)
    n = _line_count(adjacency)
    return adjacency.select("line_id", "node", F.lit(1.0 / n if n else 0.0).alias("rank"))


def _with_entries(adjacency: DataFrame) -> DataFrame:
    """Adjacency rows with ``entries``: how many start rank entries (lines)
    their node has.  The per-node counts are joined back rather than taken
    with a window, so a node with very many lines is not one task's work."""
    counts = adjacency.groupBy("node").agg(F.count(F.lit(1)).alias("entries"))
    return join_group_values(adjacency, counts, ["node"])


# Rows are repeated in blocks of so many, so that no row ever holds an array as
# long as its node's number of lines.
REPEAT_BLOCK = 10_000
# Rows to be repeated more often than this are dealt out to all tasks first.
REPEATS_IN_PLACE = 100


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``entries`` says.

    A node with m lines has m rows for each of them, which grow with the square of
    m and would all come from the one task that holds the node.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    from_block = F.explode(F.expr(f"sequence(0L, entries - 1, {REPEAT_BLOCK}L)"))
    many = rows.where(F.col("entries") > REPEATS_IN_PLACE).withColumn("_from", from_block).repartition(tasks)
    blocks = rows.where(F.col("entries") <= REPEATS_IN_PLACE).withColumn("_from", F.lit(0).cast("bigint")).unionByName(many)
    here = F.least(F.lit(REPEAT_BLOCK), F.col("entries") - F.col("_from")).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0).cast("byte"), here))).drop("_from", "_copy")


def rank_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each adjacency row paired with each start rank entry of its node.

    All entries of a node hold the same value 1/N, so a row's pairs are the
    row repeated once per entry; they are generated from the entry count
    instead of by joining the rank rows to themselves.
    """
    adjacency = _adjacency(spark, tables_dir)
    share = 1.0 / n if (n := _line_count(adjacency)) else 0.0
    return _repeated(_with_entries(adjacency)).select("node", "out_links", F.lit(share).alias("rank"))


def _sent(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, float]:
    """What each row sends to each of its tokens in round one for one rank
    entry (``entries, node, contribution``), and the teleport term."""
    adjacency = _adjacency(spark, tables_dir)
    share = 1.0 / n if (n := _line_count(adjacency)) else 0.0
    sent = (
        _with_entries(adjacency)
        .where(F.size("out_links") > 0)
        .select(
            "entries",
            F.explode("out_links").alias("node"),
            (F.lit(share) * F.lit(DAMPING) / F.size("out_links")).alias("contribution"),
        )
    )
    return sent, (1 - DAMPING) * share


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round one's fan-out: ``rank * d / k`` to each of a joined row's k
    tokens, once per (row, rank entry) pair."""
    return _repeated(_sent(spark, tables_dir)[0]).select("node", "contribution")


def rank_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round one: the sum each node receives."""
    sent, _ = _sent(spark, tables_dir)
    return sent.groupBy("node").agg(F.sum(F.col("contribution") * F.col("entries")).alias("inflow"))


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after round one: what a node received plus the teleport term."""
    sent, teleport = _sent(spark, tables_dir)
    received = F.sum(F.col("contribution") * F.col("entries"))
    return sent.groupBy("node").agg((received + F.lit(teleport)).alias("rank"))


# ---------------------------------------------------------------------------
# Whole runs


def rank_links(spark: SparkSession, tables_dir: str, **options) -> pr.RankRun:
    """:func:`rank_adjacency` over ``link_lines``."""
    return rank_adjacency(_adjacency(spark, tables_dir), **options)


def rank_adjacency(
    adjacency: DataFrame,
    path: str | None = None,
    mode: str = pr.LINES,
    damping: float = DAMPING,
    rounds: int = ROUNDS,
    tolerance: float | None = None,
    stop_after: int | None = None,
    save_every: int = 1,
) -> pr.RankRun:
    """Run PageRank over adjacency rows (``node, out_links``) with rounds saved
    under ``path`` (a new work folder by default); an existing ``path`` resumes
    its run."""
    path = path or new_work_path(adjacency.sparkSession, f"pagerank-{mode}")
    graph = pr.build_graph(adjacency, damping, mode)
    try:
        return pr.run_rounds(
            graph, path, rounds, tolerance=tolerance, stop_after=stop_after, save_every=save_every
        )
    finally:
        graph.release()


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: parse the lines, run 30 rounds, write the ranks as text
    lines in node order into a new folder (refusing an existing one), and
    return ``node, rank``."""
    run = rank_links(spark, tables_dir, save_every=FINAL_ONLY_SAVE_EVERY)
    write_rank_lines(run.ranks(), f"{run.path}/ranks.txt")
    return run.ranks()


def pagerank_from_text(
    spark: SparkSession, source: str, out: str, damping: float = DAMPING, rounds: int = ROUNDS
) -> DataFrame:
    """Whole job from files: rank the pages of the adjacency text under
    ``source`` (a file or folder), write the ranks as text lines in node order
    into the new folder ``out``, and return ``node, rank``."""
    if path_exists(spark, out):
        raise FileExistsError(f"{out} exists")  # before any work, not after it
    lines = spark.read.text(source).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    run = rank_adjacency(g.adjacency_rows(lines), damping=damping, rounds=rounds, save_every=FINAL_ONLY_SAVE_EVERY)
    write_rank_lines(run.ranks(), out)
    return run.ranks()


def pagerank_lines_converged(
    spark: SparkSession, tables_dir: str, tolerance: float = 1e-6, rounds: int = 100
) -> DataFrame:
    """PageRank under adjacency-list rules until a round changes the ranks by
    less than ``tolerance`` in all, or for ``rounds`` rounds, as ranks can grow
    without end: ``node, rank, rounds, converged``, to choose the round count."""
    run = rank_links(spark, tables_dir, rounds=rounds, tolerance=tolerance, save_every=FINAL_ONLY_SAVE_EVERY)
    converged = run.last_change is not None and run.last_change < tolerance
    return run.ranks().select("node", "rank", F.lit(run.last_round).alias("rounds"), F.lit(converged).alias("converged"))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected parts of the link graph, whatever the links' direction:
    every page with the smallest page id of its part and the part's size.
    Empty tokens name no page."""
    adjacency = _adjacency(spark, tables_dir)
    pages = adjacency.select(F.explode(F.concat(F.array("node"), "out_links")).alias("node")).where("node <> ''").distinct()
    links = adjacency.select("node", F.explode("out_links").alias("target")).where("node <> '' and target <> ''")
    parts = pages.join(connected_components(links, "node", "target"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_group_values(parts, sizes, ["component"]).select("node", "component", "size")


def pagerank_resume(
    spark: SparkSession, tables_dir: str, path: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """The 30-round run with every round saved under ``path``.  Called again
    with the same ``path`` after a stop (``stop_after`` stops on purpose), it
    continues from the last saved round.  Once all rounds are done the ranks
    are written as text lines in node order under ``<path>/ranks`` (once; a
    rerun finds the complete copy)."""
    run = rank_links(spark, tables_dir, path=path, stop_after=stop_after)
    out = f"{run.path}/ranks"
    if run.last_round == ROUNDS and complete_attempt(spark, out) is None:
        write_rank_lines(run.ranks(), new_attempt(out))
    return run.ranks()


def pagerank_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round 0..30: what each ranked node received and its rank."""
    history = rank_links(spark, tables_dir).history()
    return history.select(F.col("round").alias("iteration"), "node", "inflow", "rank")


def pagerank_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: nodes holding rank and the total of all rank entries."""
    stats = rank_links(spark, tables_dir).round_stats()
    return stats.select(F.col("round").alias("iteration"), "nodes", "total")


def pagerank_vanished_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes with a line but no rank after the last round, and the last round
    after which they had one."""
    run = rank_links(spark, tables_dir)
    return run.last_ranked().where(F.col("last_round") < run.last_round)


def pagerank_top_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest ranks after 30 rounds (ties by node)."""
    ranks = rank_links(spark, tables_dir, save_every=FINAL_ONLY_SAVE_EVERY).ranks()
    return top_n(ranks, [F.col("rank").desc(), F.col("node").asc()], 100)


def ranks_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All final ranks numbered in node order."""
    ranks = rank_links(spark, tables_dir, save_every=FINAL_ONLY_SAVE_EVERY).ranks()
    return number_rows(ranks, [F.col("node")])


def ranks_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 final ranks in node order."""
    ranks = rank_links(spark, tables_dir, save_every=FINAL_ONLY_SAVE_EVERY).ranks()
    return top_n(ranks, [F.col("node")], 20)


def ranks_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ranks written as tuple lines into a new folder, read back in
    file order."""
    run = rank_links(spark, tables_dir, save_every=FINAL_ONLY_SAVE_EVERY)
    out = f"{run.path}/ranks.txt"
    write_rank_lines(run.ranks(), out)
    return read_rank_lines(spark, out)


def pagerank_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook PageRank, 30 rounds: all nodes kept, dangling rank spread."""
    return rank_links(spark, tables_dir, mode=pr.STANDARD, save_every=FINAL_ONLY_SAVE_EVERY).ranks()


def pagerank_standard_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook PageRank until the total change of a round is below 1e-6
    (at most 100 rounds), with the number of rounds run."""
    run = rank_links(spark, tables_dir, mode=pr.STANDARD, rounds=100, tolerance=1e-6, save_every=FINAL_ONLY_SAVE_EVERY)
    return run.ranks().select("node", "rank", F.lit(run.last_round).alias("rounds"))


# Jobs whose result is also written as plain SQL in sql/<name>.sql (job name
# -> file name); the tests compare the two.
REFERENCE_SQL = {
    "adjacency_from_lines": "adjacency_rows",
    "adjacency_to_edges": "line_edges",
    "adjacency_merge_by_source": "merged_adjacency",
    "node_count": "line_count",
    "node_degrees": "node_degrees",
    "dangling_nodes": "dangling_nodes",
    "target_only_nodes": "target_only_nodes",
    "link_lines_quality": "line_quality",
    "rank_init": "start_ranks",
    "rank_join": "rank_pairs",
    "rank_contributions": "first_contributions",
    "rank_inflow": "first_inflow",
    "rank_step": "first_step",
    "link_components": "page_components",
    "pagerank": "ranks_after_30_rounds",
    "pagerank_resume": "ranks_after_30_rounds",
    "pagerank_trace": "rank_history",
    "pagerank_rank_mass": "rank_mass_by_round",
    "pagerank_vanished_nodes": "vanished_nodes",
    "pagerank_top_nodes": "top_ranked",
    "ranks_sorted": "ranks_in_node_order",
    "ranks_preview": "first_ranks_in_node_order",
}
