from __future__ import annotations

import random
import re

import numpy as np

from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicates, prob_minhash
from tessera.llm.shingles import mix, shingle_hashes, word_line

SCHEMA = "doc_id bigint, text string, id int, keeper string, component double"


def frame(spark, rows):
    """Documents with other columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in rows], SCHEMA)


def shingle_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    """Smallest id of each document's class, from all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def made_up_documents():
    """Texts of random words: originals, exact copies, and copies with edits of
    one to twenty words, so that similarities lie on both sides of 0.8."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for original in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 60, 200, 400]))]
        for copy in range(12):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((original * 100 + copy, " ".join(text).capitalize() + "!"))
    return rows


def test_classes_equal_brute_force(spark):
    rows = made_up_documents() + [(9001, "one two"), (9002, "One, two!"), (9003, "one"), (9004, "!!!"), (9005, "")]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_copies_that_repeat_a_passage_are_found(spark):
    """Copies hold the same notice once and 200 times."""
    rows = []
    for text in range(8):
        body, notice = (" ".join(f"{kind}{text}x{i}" for i in range(n)) for kind, n in (("b", 200), ("n", 100)))
        rows += [(text * 10, f"{body} {notice}"), (text * 10 + 1, f"{body} {' '.join([notice] * 200)}")]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == brute_force(rows) == {i: i // 10 * 10 for i, _ in rows}


def test_odd_rows(spark):
    long = " ".join(str(i) for i in range(300_000))
    rows = [(1, None), (2, None), (3, ""), (4, long), (5, long + " end"), (None, long), (6, "a b c d e f"), (6, "a b c d e f"), (7, "a b c d e f")]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6}
    kept = drop_near_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "keeper", "component"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 6]


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
    assert drop_near_duplicates(frame(spark, [])).collect() == []


def test_large_bucket_in_blocks(spark, monkeypatch):
    from tessera.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_DOCS", 5)
    rows = made_up_documents()[36:60]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_registers_agree_as_often_as_weighted_shingles():
    """Two documents share 60 of 100 elements, at the same or other weights."""
    rng = np.random.default_rng(3)
    keys = mix(np.arange(140, dtype=np.uint64))
    a, b = np.arange(100), np.arange(40, 140)
    weight_a, weight_b = rng.uniform(1, 5, 140), rng.uniform(1, 5, 140)
    weight_a[100:] = weight_b[:40] = 0
    expected = sum(
        1 / np.maximum(weight_a / weight_a[d], weight_b / weight_b[d]).sum() for d in range(40, 100)
    )
    doc = np.repeat([0, 1], 100)
    weights = np.concatenate([weight_a[a], weight_b[b]])
    found = prob_minhash(doc, np.concatenate([keys[a], keys[b]]), weights, 2, 20_000)
    assert abs((found[0] == found[1]).mean() - expected) < 0.02


def test_shingle_hashes_tell_shingles_apart():
    lines = [word_line(t) for t in ("A b, c d e f a b c d e", "x a b c d e", "a b", "", None, "a b")]
    doc, value = shingle_hashes(lines, 5)
    assert doc.tolist() == [0] * 7 + [1] * 2 + [2, 5]
    assert value[0] == value[6] == value[8] and value[9] == value[10]
    assert len(set(value.tolist())) == 8
