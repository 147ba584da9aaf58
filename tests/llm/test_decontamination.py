from __future__ import annotations

import random

from tessera.llm.decontamination import benchmark_matches, drop_contaminated

ITEM = "the quick brown fox jumps over the lazy dog while nine wise owls watch from old oak trees nearby"


def tables(spark, docs, items):
    """Tables with other columns whose names the operator uses inside."""
    return (
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, hash int"),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, size int"),
    )


def found(spark, docs, items):
    return {(r["doc_id"], r["item_id"]): round(r["containment"], 3) for r in benchmark_matches(*tables(spark, docs, items)).collect()}


def test_items_inside_long_documents(spark):
    filler = " ".join(f"w{i}" for i in range(200_000))
    words = ITEM.split()
    one_edit = " ".join([*words[:-1], "far"])  # breaks 1 of 15 shingles
    many_edits = " ".join("x" if i == 8 else w for i, w in enumerate(words))  # breaks 5
    docs = [(1, f"{filler} {ITEM.upper()}, {filler}"), (2, f"a {one_edit}"), (3, many_edits), (4, filler), (5, " ".join(words[:12]))]
    assert found(spark, docs, [(7, ITEM)]) == {(1, 7): 1.0, (2, 7): 0.933}


def test_share_at_the_threshold_counts(spark):
    item = " ".join(f"t{i}" for i in range(14))  # 10 shingles
    docs = [(1, " ".join(f"t{i}" for i in range(12))), (2, " ".join(f"t{i}" for i in range(11)))]  # 8 and 7 of them
    assert found(spark, docs, [(1, item)]) == {(1, 1): 0.8}


def test_equals_comparing_every_item_with_every_document(spark):
    """Made-up texts of few words, with pieces of items of many sizes."""
    rng = random.Random(8)
    text = lambda n: [rng.choice("abcdefghijkl") for _ in range(n)]
    items = [(i, text(rng.choice([5, 6, 9, 17, 40, 90]))) for i in range(30)]
    docs = []
    for i in range(150):
        item = rng.choice(items)[1]
        cut = item[: max(5, int(len(item) * rng.uniform(0.6, 1.1)))]
        docs.append((i, text(rng.randrange(40)) + cut + text(rng.randrange(40))))

    def runs(words):
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    held = {i: runs(words) for i, words in docs}
    expected = {}
    for item, words in items:
        wanted = runs(words)
        for doc, has in held.items():
            if len(wanted & has) >= 0.8 * len(wanted) - 1e-9:
                expected[doc, item] = round(len(wanted & has) / len(wanted), 3)
    joined = lambda rows: [(i, " ".join(words)) for i, words in rows]
    assert found(spark, joined(docs), joined(items)) == expected
    assert len(expected) > 50 and min(expected.values()) < 1


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "!!"), (None, ITEM), (4, ITEM), (4, ITEM), (5, "Two words"), (6, "just two words more"), (7, "two other words")]
    items = [(1, None), (2, ""), (3, ITEM), (3, ITEM), (4, ITEM), (None, ITEM), (5, "two words")]
    assert found(spark, docs, items) == {(4, 3): 1.0, (4, 4): 1.0, (5, 5): 1.0, (6, 5): 1.0}
    kept = drop_contaminated(*tables(spark, docs, items))
    assert kept.columns == ["doc_id", "text", "item_id", "hash"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 7]


def test_short_items_inside_long_documents(spark):
    filler = " ".join(f"w{i}" for i in range(50))
    docs = [(1, f"{filler} Forty-two {filler}"), (2, f"{filler} what is it? {filler}"), (3, f"forty {filler} two")]
    assert found(spark, docs, [(1, "forty two"), (2, "What is it"), (3, ITEM)]) == {(1, 1): 1.0, (2, 2): 1.0}


def test_empty_tables(spark):
    assert found(spark, [], [(1, ITEM)]) == {}
    assert found(spark, [(1, ITEM)], []) == {}


def test_main_path_runs_no_python(spark):
    plan = benchmark_matches(*tables(spark, [(1, ITEM)], [(1, ITEM)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
