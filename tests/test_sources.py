from __future__ import annotations

import datetime as dt
import os
import tracemalloc

import pyarrow as pa
import pyspark.sql.functions as F
import pytest
from tessera.sources import json_files, libsvm
from tessera.sources.text import read_lines


def test_read_lines_keeps_blank_lines_and_strips_only_crlf(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "wb") as f:
        f.write(b"a b\r\n\nc\rd\nlast\r\r\n")
    rows = [r.value for r in read_lines(spark, path).collect()]
    assert rows == ["a b", "", "c\rd", "last\r"]


SCHEMA = "id bigint, name string, note string, at timestamp"


def test_json_arrays_are_packed_in_little_more_memory_than_their_text():
    # one character beyond the basic plane makes a Python string take four bytes for each
    objects = pa.array(['{"a":"' + "x" * 1000 + '\U0001f600"}'] * 1000)
    batches = (pa.record_batch([objects], ["j"]) for _ in range(20))
    tracemalloc.start()
    try:
        sizes = [batch.nbytes for batch in json_files._pack_arrays(5_000_000)(batches)]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(sizes) == 5 and sum(sizes) > 20_000 * 1000
    assert peak < 3 * max(sizes)


def test_json_arrays_and_lines_round_trip(spark, scratch):
    # made-up rows with nulls, empty text, emoji and microsecond times
    at = dt.datetime(2026, 3, 1, 12, 30, 45, 123456)
    rows = [(1, "a", None, at), (2, "", "x😀é漢", None), (3, None, 'quote " and \\', at)] * 5
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    json_files.write_json_arrays(df, os.path.join(scratch, "arr"), array_chars=250)
    json_files.write_json_lines(df, os.path.join(scratch, "lines"))
    arr = json_files.read_json(spark, os.path.join(scratch, "arr"), SCHEMA)
    lines = json_files.read_json(spark, os.path.join(scratch, "lines"), SCHEMA)
    assert sorted(arr.collect()) == sorted(df.collect())
    assert sorted(lines.collect()) == sorted(df.collect())
    for name in os.listdir(os.path.join(scratch, "arr")):
        if name.startswith("part-"):
            with open(os.path.join(scratch, "arr", name)) as f:
                text = f.read()
            assert text.count("\n") == 1 and text.startswith("[")


def test_json_reader_accepts_one_line_array(spark, scratch):
    path = os.path.join(scratch, "a.json")
    with open(path, "w") as f:
        f.write('[{"id": 1, "name": "x"}, {"id": 2}]\r\n')
    out = json_files.read_json(spark, path, SCHEMA).orderBy("id").collect()
    assert [(r.id, r.name) for r in out] == [(1, "x"), (2, None)]


LINES = [
    (0, "0 1:1.5 3:2"),
    (1, "1 2:4"),
    (2, ""),
    (3, "   "),
    (4, "# comment"),
    (5, "  # indented comment"),
    (6, "3.0  1:1e1 2:-.5 "),
    (7, "2 0:1"),
    (8, "2 2:1 1:1"),
    (9, "2 1:1 1:2"),
    (10, "2 1"),
    (11, "x 1:1"),
    (12, "2 1:n/a"),
    (13, "2 1:1e400"),
    (14, "5"),
    (15, "1\t1:2"),
    (16, "+2 1:+3"),
]


def test_libsvm_classification_and_dense_features(spark):
    lines = spark.createDataFrame(LINES, "line_id long, line string")
    parsed = libsvm.parse_points(lines)
    assert parsed.dimension == 3
    points = {r.line_id: (r.label, r.features) for r in parsed.points.collect()}
    assert points[0] == (0.0, [1.5, 0.0, 2.0])
    assert points[1] == (1.0, [0.0, 4.0, 0.0])
    assert points[6] == (3.0, [10.0, -0.5, 0.0])
    assert points[14] == (5.0, [0.0, 0.0, 0.0])
    assert points[16] == (2.0, [3.0, 0.0, 0.0])
    assert sorted(points) == [0, 1, 6, 14, 16]
    assert sorted(r.line_id for r in parsed.rejected.collect()) == [7, 8, 9, 10, 11, 12, 13, 15]
    counts = libsvm.dimension_and_counts(libsvm.classify_lines(lines)).first()
    assert (counts.dimension, counts.points, counts.rejected, counts.skipped) == (3, 5, 8, 4)


def test_json_schema_inferred_when_not_given(spark, scratch):
    path = os.path.join(scratch, "cities.json")
    with open(path, "w") as f:
        f.write('[{"state": "Georgia", "city": "Atlanta"}, {"city": "Athens", "state": "Georgia"}]\n')
    df = json_files.read_json(spark, path)
    assert df.columns == ["city", "state"]
    assert sorted(tuple(r) for r in df.collect()) == [("Athens", "Georgia"), ("Atlanta", "Georgia")]


def test_native_libsvm_reader_matches_parser(spark, scratch):
    path = os.path.join(scratch, "points.txt")
    with open(path, "w") as f:
        f.write("0 1:1.5 3:2\n1 2:4\n")
    native = {r.label: r.features for r in libsvm.read_libsvm_files(spark, path).collect()}
    assert native == {0.0: [1.5, 0.0, 2.0], 1.0: [0.0, 4.0, 0.0]}
    parsed = libsvm.parse_points(libsvm.read_libsvm_text(spark, path)).points
    assert {r.label: r.features for r in parsed.collect()} == native
    wide = libsvm.read_libsvm_files(spark, path, num_features=5).collect()
    assert all(len(r.features) == 5 for r in wide)


def test_libsvm_line_ends_and_large_indices(spark):
    lines = [(0, "1 1:2\r"), (1, "1 1:2"), (2, "1\r"), (3, "1 1:2 5000000000:1"), (4, "1 1:2 99999999999999999999:1")]
    frame = spark.createDataFrame(lines, "line_id long, line string")
    kinds = {r.line_id: r.kind for r in libsvm.classify_lines(frame).collect()}
    assert kinds == {0: "rejected", 1: "point", 2: "rejected", 3: "point", 4: "point"}
    # valid lines are never lost; a vector too long to build is an error
    with pytest.raises(ValueError, match="index 5000000000"):
        libsvm.parse_points(frame.where("line_id < 4"))


def test_parsed_lines_are_partitioned_by_their_number_alone(spark):
    lines = spark.range(6000).selectExpr("id as line_id", "concat('1 1:', id) as line")
    for tasks in (1, 7):
        parts = libsvm.spread(lines.repartition(tasks)).select("line_id", F.spark_partition_id().alias("p"))
        found = {r.line_id: r.p for r in parts.collect()}
        assert len(set(found.values())) == 3
        assert tasks == 1 or found == before
        before = found
