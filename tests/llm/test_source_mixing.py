from __future__ import annotations

import random
import re

import numpy as np

from tessera.llm.source_mixing import WORD, Mix, mix_sources, permute, source_targets

SCHEMA = "doc_id bigint, text string, source string, block string, size double"


def level_by_bisection(sizes, weights, share=1.5, repeats=2.0):
    """Targets: weight times the level at which they add up, within limits."""
    low, high = 0.0, sum(sizes) * share
    for _ in range(200):
        middle = (low + high) / 2
        filled = sum(min(w * middle, repeats * s) for s, w in zip(sizes, weights))
        low, high = (middle, high) if filled < sum(sizes) * share else (low, middle)
    return [min(w * high, repeats * s) for s, w in zip(sizes, weights)]


def test_targets_equal_a_search_for_the_level(spark):
    rng = random.Random(1)
    for _ in range(4):
        names = ["B", "a", "ä", "z", "é", "日", None][: rng.randint(2, 7)]
        sizes = [rng.choice([0, 5, 300, 4000, 100_000]) + 1 for _ in names]
        rows = list(zip(names, sizes))
        rng.shuffle(rows)
        got = source_targets(spark.createDataFrame(rows, "source string, size bigint")).orderBy("source_no").collect()
        order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
        expected = level_by_bisection([sizes[i] for i in order], [(3, 1, 2)[k % 3] for k in range(len(order))])
        assert [r["source"] for r in got] == [names[i] for i in order]
        assert np.allclose([r["target"] for r in got], expected)


def test_permutations():
    for size in (1, 2, 3, 10, 257, 1000):
        for key in (0, 9):
            found = permute(np.arange(size), np.full(size, size), np.full(size, key))
            assert sorted(found.tolist()) == list(range(size))


def documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(rng.randint(1, 300))), rng.choice(["a", "b", "c", "a", "a", None]), "x", 1.0) for i in range(200)]
    rows += [(500, None, "a", "x", 1.0), (501, "", "b", "x", 1.0), (502, " \n", None, "x", 1.0), (None, "one two\x1cthree", "a", "x", 1.0)]
    rows += [(503, "long " * 200_000, "d", "x", 1.0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_targets_and_reruns_agree(spark):
    rows, docs = documents(spark)
    got = mix_sources(docs).collect()
    sizes = {i: len(re.findall(WORD, t or "")) for i, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes and len(got) == len(rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        taken = sum(r["taken"] for r in got if r["source"] == source)
        target = next(r["target"] for r in got if r["source"] == source)
        assert abs(taken - target) <= 0.01 * target
    assert set(mix_sources(docs.repartition(7)).collect()) == set(got)


def test_mixed_texts_hold_the_taken_words(spark):
    rows, docs = documents(spark)
    mix = Mix(docs)
    taken = {r["doc"]: r["taken"] for r in mix.taken().collect()}
    texts = mix.texts(docs)
    assert texts.columns == docs.columns
    words: dict = {}
    for row in texts.collect():
        original = dict((i, t) for i, t, *_ in rows)[row["doc_id"]]
        found = re.findall(WORD, row["text"])
        assert found and (len(found) < len(re.findall(WORD, original)) or row["text"] == original)
        assert set(found) <= set(re.findall(WORD, original))
        words[row["doc_id"]] = words.get(row["doc_id"], 0) + len(found)
    assert words == {i: n for i, n in taken.items() if n}


def test_blocks_are_used_evenly(spark):
    """No block is used twice before all of its source are used once."""
    _, docs = documents(spark)
    mix = Mix(docs)
    uses = {}
    for row in mix.slots.collect():
        uses[(row["source_no"], row["block"])] = uses.get((row["source_no"], row["block"]), 0) + 1
    for source in mix.sources.collect():
        counts = [uses.get((source["source_no"], b), 0) for b in range(source["blocks"])]
        assert max(counts) - min(counts) <= 1


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b", "s", "x", 1.0)] * 3 + [(1, "c d e", "s", "x", 1.0)]
    rows += [(None, "e f", "s", "x", 1.0)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = Mix(docs)
    got = mix.taken().collect()
    assert sorted(r["size"] for r in got) == [2, 2, 2, 2, 2, 3] and {r["source_size"] for r in got} == {13}
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    # the words of the texts are those taken, repeats included
    assert sum(len(r["text"].split()) for r in mix.texts(docs).collect()) == sum(r["taken"] for r in got)
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).collect() == [] and Mix(empty).texts(empty).collect() == []
