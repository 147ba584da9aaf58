from __future__ import annotations

import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm.token_counts import SPACE, PieceCounter, count_tokens, ranked_vocabulary


def unigram(vocabulary):
    """The tokenizer library's model with the same pieces."""
    lowest = min(score for _, score in vocabulary)
    tokenizer = Tokenizer(models.Unigram([("<unk>", lowest), *vocabulary], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    return tokenizer


def test_ties_and_unknown_characters_count_as_in_the_tokenizer():
    rng = random.Random(1)
    for _ in range(1500):
        pieces = {"".join(rng.choices(f"ab{SPACE}c", k=rng.randint(1, 4))): -float(rng.randint(1, 4)) for _ in range(rng.randint(1, 12))}
        text = "".join(rng.choices("abcd ", k=rng.randint(0, 12)))
        vocabulary = list(pieces.items())
        assert PieceCounter(vocabulary).count(text) == len(unigram(vocabulary).encode(text, add_special_tokens=False).ids)


def test_table_of_texts(spark):
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  a  b ", "One two,\nthree", "日本☃☃ x", f"{SPACE}x", "long words " * 20_000, "twice", "twice"]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string")
    tokenizer = unigram(vocabulary)
    got = count_tokens(docs, vocabulary).collect()
    expected = sorted((t or "", len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in texts)
    assert sorted((r["text"] or "", r["n_tokens"]) for r in got) == expected
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
