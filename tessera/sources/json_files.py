"""JSON text: one object per line, or files holding one top-level array.

Timestamps are written with microseconds and an offset, so reading back with
the same format gives the same instants.  Null fields are omitted, and a
missing field reads back as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def _append(text: bytearray, objects: pa.Array) -> None:
    """Add ``objects`` to the open JSON array ``text``."""
    if len(objects):
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(objects)], pa.int32()), objects), ",")
        text += b"," if text else b"["
        text += joined[0].as_buffer()


def _closed(text: bytearray) -> pa.RecordBatch:
    """One row with the finished array, which is not copied."""
    text += b"]"
    ends = pa.array([0, len(text)], pa.int32()).buffers()[1]
    return pa.record_batch([pa.StringArray.from_buffers(1, ends, pa.py_buffer(text))], ["value"])


def _pack_arrays(array_chars: int):
    """Joins objects as UTF-8 in one buffer; as Python strings they would take up
    to four bytes for each character, several times over."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, size = bytearray(), 0
        for batch in batches:
            objects, begin = batch.column(0), 0
            for end, chars in enumerate(pc.utf8_length(objects).to_pylist(), 1):
                size += chars
                if size >= array_chars:
                    _append(text, objects[begin:end])
                    yield _closed(text)
                    text, size, begin = bytearray(), 0, end
            _append(text, objects[begin:])
        if text:
            yield _closed(text)

    return pack


def write_json_arrays(df: DataFrame, path: str, array_chars: int = 64_000_000) -> None:
    """Files that each hold one top-level JSON array of objects on one line.

    Rows are serialised to JSON on the JVM; each task then packs consecutive
    objects into arrays of about ``array_chars`` characters, so files have a
    useful size and memory per task is bounded, and ``maxRecordsPerFile=1`` puts
    every array in its own file.  Fails if ``path`` exists.
    """
    objects = df.select(
        F.to_json(F.struct(*df.columns), {"timestampFormat": TIMESTAMP_FORMAT}).alias("j")
    )
    arrays = objects.mapInArrow(_pack_arrays(array_chars), "value string")
    arrays.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON text.  A line may hold one object or a top-level array of
    objects; each object becomes a row.  With a declared ``schema`` nothing
    is inferred; without one, Spark infers it with an extra pass over the
    files (fields sorted by name)."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
