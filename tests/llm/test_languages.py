from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from tessera.llm.languages import Detector, held_out, keep_determined, train, train_on, with_languages
from tessera.sources.tables import read_table

# Made-up languages: each has letters of its own.
ALPHABETS = {"aa": "abcde", "bb": "fghij", "gr": "αβγδε"}


def sentence(language, words, rng):
    return " ".join("".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def detector():
    rng = random.Random(1)
    labels = [rng.choice(list(ALPHABETS)) for _ in range(60)]
    return Detector(train([sentence(x, 50, rng) for x in labels], labels))


def test_spans_of_mixed_texts(detector):
    rng = random.Random(2)
    text = " ".join([sentence("aa", 30, rng), sentence("bb", 20, rng), sentence("gr", 10, rng), "12 ??"])
    ((language, score, spans),) = detector.label([text])
    assert (language, score) == ("aa", 0.5)
    assert [(n, x) for n, x in spans][:2] == [(30, "aa"), (20, "bb")] and sum(n for n, _ in spans) == 62


def test_one_foreign_word_makes_no_span(detector):
    rng = random.Random(3)
    ((language, score, spans),) = detector.label([f"{sentence('aa', 9, rng)} f {sentence('aa', 9, rng)}"])
    assert (language, score, spans) == ("aa", 1.0, [(19, "aa")])


def test_odd_texts(detector):
    long = "abcde " * 300_000
    found = list(detector.label([None, "", " \n", "12 !?", "日本", long, "abcde"]))
    assert [x[0] for x in found[:4]] == ["und"] * 4 and [x[1] for x in found[:4]] == [0.0] * 4
    assert found[4][0] in ALPHABETS
    assert [x[:2] for x in found[5:]] == [("aa", 1.0)] * 2


def test_held_out_accuracy(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents").withColumn("out", held_out())
    rows = with_languages(docs).where("out and lang is not null and text is not null").select("lang", "language.lang").collect()
    assert len(rows) > 200
    assert sum(a == b for a, b in rows) / len(rows) > 0.98


def test_tables_with_nulls_and_clashing_columns(spark):
    rng = random.Random(4)
    rows = [(i, sentence(x, 40, rng), x, "y") for i, x in enumerate(["aa", "bb"] * 40)]
    rows += [(100, None, "aa", "y"), (101, sentence("bb", 9, rng), None, None), (None, sentence("aa", 9, rng), None, "z"), (102, "...", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, found string")
    kept = keep_determined(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(i, x) for i, _, x, _ in rows[:80]} | {(101, "bb"), (None, "aa")}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.languages.TRAINING_DOCUMENTS", 20)
    rng = random.Random(6)
    rows = [(i, sentence(x, 20, rng), x) for i, x in enumerate(["aa", "bb"] * 1000 + ["gr"] * 4)]
    model = train_on(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert sorted(Detector(model).languages) == ["aa", "bb", "gr"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert with_languages(docs).select("language.lang", "language.score").collect() == [("und", 0.0)]
    assert with_languages(docs.limit(0)).collect() == []


def test_viterbi_equals_trying_every_path(detector):
    rng = np.random.default_rng(6)
    scores = rng.normal(scale=6, size=(6, 40, 3)).astype(np.float32)
    paths = detector._viterbi(scores)

    def value(path, text):
        changes = sum(a != b for a, b in itertools.pairwise(path))
        return sum(float(scores[step, text, language]) for step, language in enumerate(path)) - detector._penalty * changes

    for text in range(scores.shape[1]):
        best = max(value(path, text) for path in itertools.product(range(3), repeat=6))
        assert value(paths[:, text], text) == pytest.approx(best)
    assert len({tuple(path) for path in paths.T}) > 3
