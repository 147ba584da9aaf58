"""Token ids of documents in compressed files that allow single-document reads.

Every document's ids are compressed on their own, so one can be read without
its neighbours.  Short inputs compress badly alone; a zstandard dictionary,
trained on serialized ids of sample documents and shared by all files, makes up
for that.

File layout, all integers little-endian:

* 8 bytes ``TOKENS01`` and the 32-byte SHA-256 of the dictionary
* one zstandard frame per document, holding its ids as unsigned 32-bit integers
* the index: for each document its id, the frame's offset and its number of
  ids (signed 64-bit each), in file order; a null id is the smallest integer
* 8 bytes: the number of documents
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.config import new_work_path
from tessera.llm.files import create_file, open_file
from tessera.llm.workers import free_memory
from tessera.sources.tables import read_table

MAGIC = b"TOKENS01"
HEADER, ENTRY, NULL_ID = 40, 24, -(2**63)
# The id that ends every document.
END_ID = 2
# Documents that the dictionary is trained on (about so many), and its size.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 2000, 64 << 10
# Documents in a file.
FILE_DOCUMENTS = 8192
# Distinct words whose ids a task keeps at hand.
KEPT_WORDS = 340_000

# A full stop or comma between a letter or digit and white space: always a
# token border, so cutting there changes no ids and leaves fewer distinct words.
_MARK = re.compile(r"[.,](?=[ \n])(?<=[^\W_].)")
# What the tokens that end a word end with.
_WORD_END = "</w>"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    Such a tokenizer never joins what white space separates, so a text's ids
    are its words' ids in order.  Each distinct word is encoded once and kept.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._kept_words = kept_words
        self._ids: dict[str, bytes] = {"": b""}
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def forget(self) -> None:
        """Give up the words kept so far."""
        self._ids = {"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers (null: none)."""
        split = [_MARK.sub(r" \g<0>", text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self._ids) > self._kept_words:
            self.forget()
        ids = self._ids
        new = list({word for words in split for word in words if word not in ids})
        self._add([w for w in new if w.isalpha()], together=True)
        self._add([w for w in new if not w.isalpha()], together=False)
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def _add(self, words: list[str], together: bool) -> None:
        """Encode new words.  Words of letters are nearly always one unit for
        the tokenizer, so they go as one text, cut again at the units' ends;
        if the ends don't match the words, each is encoded alone."""
        if together and words:
            (code,) = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            found = np.array(code.ids, dtype="<u4")
            ends = np.flatnonzero(self._ends[found]) + 1
            if len(ends) == len(words) and ends[-1] == len(found):
                data, cuts = found.tobytes(), [0, *(ends * 4).tolist()]
                self._ids.update((w, data[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))
                return
        for word, code in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self._ids[word] = struct.pack(f"<{len(code.ids)}I", *code.ids)


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The tokenizer at ``path``, loaded once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _train(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = struct.pack("<I", end_id)
        encoder = _encoder(tokenizer_path)
        parts = (batch.column(0).slice(start, 256) for batch in batches for start in range(0, batch.num_rows, 256))
        samples = [ids + end for part in parts for ids in encoder.encode(part.to_pylist())]
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            dictionary = b"".join(samples)[:DICTIONARY_BYTES]  # too few samples: their ids serve as they are
        encoder.forget()
        del samples
        free_memory()
        yield pa.RecordBatch.from_arrays([pa.array([dictionary], pa.binary())], names=["dictionary"])

    return run


def train_dictionary(texts: DataFrame, rows: int, tokenizer_path: str, end_id: int) -> bytes:
    """A zstandard dictionary for the ids of ``texts`` (``id, text``), trained
    on about ``SAMPLE_DOCUMENTS`` whole documents spread over all of them."""
    share = F.pmod(F.xxhash64("id"), F.lit(max(rows, 1))) < SAMPLE_DOCUMENTS
    sample = texts.where(share).select("text").repartition(1)
    found = sample.mapInArrow(_train(tokenizer_path, end_id), "dictionary binary").first()
    return bytes(found["dictionary"]) if found else b""


def _write(folder: str, tokenizer_path: str, end_id: int, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_path), struct.pack("<I", end_id)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        part = TaskContext.get().partitionId()
        path, out, index, position = "", None, [], HEADER
        for batch in batches:
            if out is None:
                path, out = create_file(folder, f"part-{part:06d}")
                out.write(MAGIC + sha256(dictionary).digest())
            texts = batch.column(1)
            for start in range(0, batch.num_rows, 256):
                codes = encoder.encode(texts.slice(start, 256).to_pylist())
                for key, code in zip(batch.column(0).slice(start, 256).to_pylist(), codes):
                    frame = compressor.compress(code + end)
                    index.append((NULL_ID if key is None else key, position, len(code) // 4 + 1))
                    position += out.write(frame)
        if out is not None:
            out.write(np.array(index, dtype="<i8").tobytes() + struct.pack("<q", len(index)))
            out.close()
            encoder.forget()
            free_memory()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "documents": len(index), "tokens": sum(x[2] for x in index)}]
            )

    return run


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every whole text and write the ids to files under ``folder``, in
    ascending id order (null ids first; equal ids in the order of their texts).

    Each document ends with ``end_id``; a null or empty text is that id alone.
    ``folder`` gets the files, their dictionary, and a table ``files`` that
    lists them in order.  Other columns are ignored.  The tokenizer must drop
    white space and mark word ends.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = texts.count()
    dictionary = train_dictionary(texts, rows, tokenizer_path, end_id)
    spark.range(1).select(F.lit(dictionary).alias("dictionary")).write.parquet(f"{folder}/dictionary")
    (
        texts.repartitionByRange(rows // FILE_DOCUMENTS + 1, "id", F.xxhash64("text"))
        .sortWithinPartitions("id", "text")
        .mapInArrow(_write(f"{folder}/ids", tokenizer_path, end_id, dictionary), "part bigint, path string, documents bigint, tokens bigint")
        .write.parquet(f"{folder}/files")
    )


def read_index(file) -> np.ndarray:
    """``id, offset, tokens`` of every document in an open token file, and a
    last row with the offset where the frames end."""
    size = file.size()
    file.seek(size - 8)
    (count,) = struct.unpack("<q", file.read(8))
    start = size - 8 - count * ENTRY
    file.seek(start)
    index = np.frombuffer(file.read(count * ENTRY), dtype="<i8").reshape(-1, 3)
    return np.vstack([index, [[0, start, 0]]])


def read_documents(path: str, dictionary: bytes, wanted: Callable[[int], bool] = lambda _: True) -> Iterator[tuple[int | None, bytes]]:
    """``(document id, ids as bytes)`` of the documents in a file whose id is
    ``wanted``, reading only the index and those documents' frames."""
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    with open_file(path) as file:
        head = file.read(HEADER)
        if head != MAGIC + sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file, or was written with another dictionary")
        index = read_index(file).tolist()
        for (key, start, _), (_, end, _) in zip(index, index[1:]):
            if wanted(key):
                file.seek(start)
                yield None if key == NULL_ID else key, decompressor.decompress(file.read(end - start))


def _read(dictionary: bytes, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for key, ids in read_documents(file["path"], dictionary):
                    row = {"id": key, "start": start, "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids)}
                    rows.append(row | ({"ids": np.frombuffer(ids, dtype="<u4")} if with_ids else {}))
                    start += len(ids) // 4
                    if len(rows) == 1024:
                        yield _records(rows, with_ids)
                        rows = []
                if rows:
                    yield _records(rows, with_ids)

    return run


def _records(rows: list[dict], with_ids: bool) -> pa.RecordBatch:
    fields = [(k, pa.int64()) for k in ("id", "start", "n_tokens", "ids_crc32")] + [("ids", pa.list_(pa.int64()))] * with_ids
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row for each document in the token files under ``folder``: ``id``,
    ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and,
    if asked for, the ``ids``."""
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["dictionary"])
    files = spark.read.schema("part bigint, path string, documents bigint, tokens bigint").parquet(f"{folder}/files")
    # one row for each file of thousands of documents
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return starts.repartition(max(files.count(), 1), "part").mapInArrow(_read(dictionary, with_ids), schema)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Write the token files of ``docs`` to a new work folder and read them
    back: ``<id_col>, start, n_tokens, ids_crc32``."""
    folder = new_work_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, folder, id_col)
    return read_token_files(docs.sparkSession, folder).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The 49k-word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files of
    ``documents``."""
    return encode_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
