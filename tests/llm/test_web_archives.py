from __future__ import annotations

import gzip
import random
from datetime import datetime, timezone
from hashlib import sha256
from pathlib import Path

from tessera.llm import web_archives
from tessera.llm.web_archives import merge_runs, read_archives, write_archives

SCHEMA = "page_id bigint, url string, captured timestamp, html string, digest int, offset string"
TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)


def entry(key, moment):
    return {"url_key": key, "captured": moment, "page_id": moment, "archive": "a", "offset": 0}


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for runs in range(12):
        made = [sorted((entry(rng.choice("abü"), rng.randrange(30)) for _ in range(rng.randrange(7))), key=web_archives._order) for _ in range(runs)]
        merged = [web_archives._order(e) for e in merge_runs(made)]
        assert merged == sorted(web_archives._order(e) for run in made for e in run)


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_RECORDS", 7)
    monkeypatch.setattr(web_archives, "MERGE_ENTRIES", 10)
    long, short = "<p>ü" * 300_000, "x" * 99
    pages = [(i, f"http://h{i % 5}.example.com/p{i}?q#f", TIME, f"page {i}" * 20, 0, "") for i in range(20)]
    pages += [(50, "no scheme", TIME, long, 0, ""), (40, None, TIME, long, 0, ""), (45, "http://a\r\nb/", TIME, long, 0, "")]
    pages += [(60, "http://s/", TIME, short, 0, ""), (61, "http://s/", TIME, short, 0, ""), (62, "http://n/", TIME, None, 0, ""), (-5, "", TIME, "", 0, ""), (2**60, "http://a\u3000b/", None, "late", 0, "")]
    pages += [(None, "http://gone/", TIME, "x", 0, "")]
    folder = f"file:{scratch}/warc"
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), folder)
    got = {tuple(r)[:5] for r in read_archives(spark, folder).collect()}
    expected = set()
    for page_id, _, _, html, *_ in pages[:-1]:
        payload = (html or "").encode()
        first = 40 if html == long and page_id != 40 else None
        expected.add((page_id, len(payload), sha256(payload).hexdigest(), "revisit" if first else "response", first))
    assert got == expected

    parts = spark.read.parquet(f"{folder}/history").collect()
    assert sorted(parts, key=lambda r: (r["url_key"].encode(), r["captured"], r["page_id"])) == sorted(parts, key=web_archives._order)
    archive = spark.read.parquet(f"{folder}/runs").first()["archive"].removeprefix("file:")
    with gzip.open(archive) as file:  # any reader of compressed WARC files can take it from here
        assert file.read().startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_history_is_ordered_across_ranges(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "MERGE_ENTRIES", 30)
    pages = [(i, f"http://h{i * 7 % 9}.com/{i * 31 % 50}", TIME, "x", 0, "") for i in range(200)]
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(5), f"{scratch}/warc")
    ranges = [
        [web_archives._order(r.asDict()) for r in spark.read.parquet(str(path)).collect()]
        for path in sorted(Path(scratch, "warc/history").glob("part-*"))
    ]
    assert len(ranges) > 2 and [e for r in ranges for e in r] == sorted(e for r in ranges for e in r)


def test_pages_with_any_ids(spark, scratch):
    ids = [0, 300_000_000_000, 2**60, 2**63 - 1, -(2**63)]
    spark.createDataFrame([(i, "http://a/", f"page {i}") for i in ids], "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r["page_id"]: r["payload_digest"] for r in web_archives.page_archives(spark, scratch).collect()}
    assert got == {i: sha256(f"page {i}".encode()).hexdigest() for i in ids}


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []
