from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.token_files import WordEncoder, default_tokenizer, read_documents, read_token_files, write_token_files

TEXTS = [
    (5, "Hello, world. It's 3.14 o'clock... isn't it?\nYES, it is.,. été İstanbul ΟΣ 日本"),
    (-3, None),
    (2, ""),
    (9, " \t   x\x1cy <|endoftext|> a<|endoftext|>b _., .a "),
    (2, "twice"),
    (None, "no id"),
    (7, "word " * 50_000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def plain(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_files_hold_the_tokenizers_ids(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id int, text string, id string, start int")
    write_token_files(docs, default_tokenizer(), f"file:{scratch}/out")
    rows = sorted(read_token_files(spark, f"file:{scratch}/out", with_ids=True).collect(), key=lambda r: r["start"])
    ordered = sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    expected = [plain(tokenizer, text) for _, text in ordered]
    assert [r["id"] for r in rows] == [i for i, _ in ordered]
    assert [r["ids"] for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in expected]

    dictionary = bytes(spark.read.parquet(f"{scratch}/out/dictionary").first()[0])
    path = spark.read.parquet(f"{scratch}/out/files").first()["path"]
    alone = list(read_documents(path, dictionary, lambda key: key == 5))
    assert [np.frombuffer(x, "<u4").tolist() for _, x in alone] == [plain(tokenizer, TEXTS[0][1])]
    with pytest.raises(ValueError, match="another dictionary"):
        list(read_documents(path, b"other"))


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), default_tokenizer(), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_word_by_word_equals_whole_texts(tokenizer):
    rng = np.random.default_rng(2)
    parts = ["it's", "é", "Don", "'s", ".", ",", " ", "\n", "\t", "_", "9", "Σ", "ß", "!!", "क़", "'", " ", "x"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(2000)]
    encoder = WordEncoder(default_tokenizer(), kept_words=50)
    got = [x for i in range(0, 2000, 100) for x in encoder.encode(texts[i : i + 100])]
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
