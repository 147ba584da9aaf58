from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.plans import links

# Small graphs as adjacency text and their ranks under the adjacency-list
# rules (damping 0.85), worked out independently.
GRAPHS = {
    "closed": (["a b c", "b c", "c a"],
               {"a": 0.333333333, "b": 0.191666667, "c": 0.475},
               {"a": 0.387789669, "b": 0.214810642, "c": 0.397399688}),
    "leaky": (["s a", "a b x", "b a", "d"],
              {"a": 0.4625, "b": 0.14375, "x": 0.14375},
              {"a": 0.1086106, "b": 0.083659588, "x": 0.083659588}),
    "chain": (["a b", "b c", "c"], {"b": 0.333333333, "c": 0.333333333}, {}),
    "multi": (["a a b b b", "b a"], {"a": 0.60625, "b": 0.39375}, {"a": 0.564885408, "b": 0.435114592}),
    "dupline": (["a b", "a c", "b a", "c a"],
                {"a": 0.4625, "b": 0.4625, "c": 0.4625},
                {"a": 181.687037006, "b": 101.336976245, "c": 101.336976245}),
}


def adjacency(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    return g.adjacency_rows(df)


def ranks_of(run_result, t=None):
    return {r.node: r.rank for r in run_result.ranks(t).collect()}


def test_blank_and_spacing_rules(spark, scratch):
    rows = {r.line_id: (r.node, r.out_links) for r in adjacency(spark, ["a b ", "", "a\tb", " x"]).collect()}
    assert rows == {0: ("a", ["b", ""]), 1: ("", []), 2: ("a\tb", []), 3: ("", ["x"])}


def brute_force_lines(lines, rounds=30, d=0.85):
    """Direct transcription of the (row, entry) pair rules with dicts."""
    rows = []
    for line in lines:
        t = line.split(" ")
        rows.append((t[0], t[1:]))
    n = len(rows)
    entries = {}
    for node, _ in rows:
        entries.setdefault(node, []).append(1.0 / n)
    for _ in range(rounds):
        received = {}
        for node, links in rows:
            for rank in entries.get(node, []):
                for target in links:
                    received[target] = received.get(target, 0.0) + rank * d / len(links)
        entries = {k: [v + (1 - d) / n] for k, v in received.items()}
    return {k: v[0] for k, v in entries.items()}


def random_lines(seed, n_lines=60, n_nodes=25):
    rng = np.random.default_rng(seed)
    lines = []
    for _ in range(n_lines):
        src = str(rng.integers(0, n_nodes))
        k = int(rng.integers(0, 6))
        targets = [str(rng.integers(0, n_nodes + 5)) for _ in range(k)]
        if rng.random() < 0.1:
            targets.append("")
        lines.append(" ".join([src] + targets))
    lines.append("")
    return lines


def numpy_standard(lines, rounds=30, d=0.85):
    links = {}
    nodes = set()
    for line in lines:
        t = line.split(" ")
        links.setdefault(t[0], []).extend(t[1:])
        nodes.update(t)
    order = sorted(nodes)
    index = {v: i for i, v in enumerate(order)}
    n = len(order)
    m = np.zeros((n, n))
    dangling = np.zeros(n, dtype=bool)
    for i, v in enumerate(order):
        out = links.get(v, [])
        if not out:
            dangling[i] = True
        for t in out:
            m[index[t], i] += 1.0 / len(out)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        r = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
    return dict(zip(order, r))


def changes(lines, rounds):
    """Total change of each round under the adjacency-list rules, and the ranks
    after it, pair by pair."""
    rows = [(t[0], t[1:]) for t in (line.split(" ") for line in lines)]
    entries = [(node, 1 / len(rows)) for node, _ in rows]
    for _ in range(rounds):
        new = {}
        for node, rank in entries:
            for source, links in rows:
                for target in links if source == node else []:
                    new[target] = new.get(target, 0) + 0.85 * rank / len(links)
        new = {node: rank + 0.15 / len(rows) for node, rank in new.items()}
        old = {}
        for node, rank in entries:
            old[node] = old.get(node, 0) + rank
        yield sum(abs(new.get(n, 0) - old.get(n, 0)) for n in {*new, *old}), new
        entries = list(new.items())


@pytest.mark.parametrize("name,tolerance", [("closed", 1e-3), ("leaky", 1e-2), ("chain", 1e-3), ("dupline", 1e-3)])
def test_line_ranks_until_they_settle(spark, tmp_path, name, tolerance):
    lines = GRAPHS[name][0]
    table = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, source_file string, line string")
    table.write.parquet(str(tmp_path / "link_lines.parquet"))
    got = links.pagerank_lines_converged(spark, str(tmp_path), tolerance, rounds=25).collect()
    for stop, (change, ranks) in enumerate(changes(lines, 25), 1):
        if change < tolerance:
            break
    assert {r["node"]: r["rank"] for r in got} == pytest.approx(ranks)
    assert {(r["rounds"], r["converged"]) for r in got} == ({(stop, change < tolerance)} if ranks else set())


def test_ranks_from_text_files(spark, tmp_path):
    source, out = tmp_path / "crawl", str(tmp_path / "ranks")
    source.mkdir()
    (source / "one.txt").write_bytes(b"a b c\r\nb c\r")
    (source / "two.txt").write_bytes(b"c a\n")
    got = {r["node"]: r["rank"] for r in links.pagerank_from_text(spark, str(source), out).collect()}
    assert got == pytest.approx(GRAPHS["closed"][2], rel=1e-8)
    assert [r["value"].split("'")[1] for r in spark.read.text(out).collect()] == ["a", "b", "c"]
    with pytest.raises(FileExistsError):
        links.pagerank_from_text(spark, str(source), out)
    other = links.pagerank_from_text(spark, str(source), str(tmp_path / "once"), damping=0.5, rounds=1)
    assert {r["node"]: round(r["rank"], 6) for r in other.collect()} == {"a": 0.333333, "b": 0.25, "c": 0.416667}


def test_first_round_jobs_leave_no_cached_table(spark, data_dir):
    spark.catalog.clearCache()
    for job in (links.rank_inflow, links.rank_step, links.rank_join, links.rank_contributions):
        job(spark, os.path.join(data_dir, "sf0.001")).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("job", [links.rank_join, links.rank_contributions])
def test_rows_of_a_node_with_many_lines_come_from_many_tasks(spark, tmp_path, job):
    lines = [(i, "f", f"a x{i}") for i in range(300)] + [(300, "f", "b a"), (301, "f", "b a")]
    table = spark.createDataFrame(lines, "line_id long, source_file string, line string")
    table.coalesce(1).write.parquet(str(tmp_path / "link_lines.parquet"))
    made = [r["count"] for r in job(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(made) == 300 * 300 + 2 * 2
    assert max(made) < sum(made) / 4
