"""Web archives (WARC 1.1) of captured pages, with a merged capture index.

Each task writes archives and, for every archive, a run of index entries sorted
by URL key and capture time.  The runs are merged into one ordered history of
all captures: the key space is dealt out in ranges, and a loser tree merges the
runs' pieces in each range.  Captures are read back by their index entries.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, new_work_path
from tessera.llm.files import create_file, open_file
from tessera.sources.tables import read_table

# Equal payloads of at least so many bytes are stored once.
LEAST_REVISIT_BYTES = 100
# Records in an archive, and index entries merged in one task (about).
ARCHIVE_RECORDS, MERGE_ENTRIES = 20_000, 500_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "url_key string, captured timestamp, page_id bigint, archive string, offset bigint, length bigint"
_INDEX_FIELDS = pa.schema(
    [("url_key", pa.string()), ("captured", pa.timestamp("us", tz="UTC")), ("page_id", pa.int64()),
     ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)


def url_key(url: Column) -> Column:
    """A key that sorts pages by site: the host's labels in reverse, then the
    rest of the URL without its scheme and fragment.  Null: the empty key."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://|#[\s\S]*$", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(rest == "", "").otherwise(F.concat(labels, F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", "")))


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{UUID(int=page_id % 2**64)}>"


def _page_id(record_id: str) -> int:
    value = UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return value - 2**64 if value >= 2**63 else value


def warc_record(page_id: int, url: str | None, captured: datetime, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as its own gzip member.  A revisit keeps the HTTP headers,
    which state the payload's length, and leaves the payload to the record that
    it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": re.sub(r"\s", lambda m: quote(m[0]), url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(text.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def _write(folder: str):
    """Archives of at most ``ARCHIVE_RECORDS`` records, and the sorted run of
    each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, path, out, position = [], "", None, 0
        for batch in batches:
            for row in range(batch.num_rows):  # one payload at a time
                page_id, url, key, captured, html, digest, refers_to = (c[row].as_py() for c in batch.columns)
                if out is None:
                    path, out = create_file(folder, "capture")
                    position = 0
                member = warc_record(page_id, url, captured, (html or "").encode("utf-8", "surrogatepass"), digest, refers_to)
                entries.append({"url_key": key, "captured": captured, "page_id": page_id, "archive": path, "offset": position, "length": len(member)})
                position += out.write(member)
                if len(entries) == ARCHIVE_RECORDS:
                    out.close()
                    yield _run(entries)
                    entries, out = [], None
        if out is not None:
            out.close()
            yield _run(entries)

    return run


def _order(entry: dict) -> tuple:
    return entry["url_key"].encode("utf-8", "surrogatepass"), entry["captured"], entry["page_id"], entry["archive"], entry["offset"]


def _run(entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(sorted(entries, key=_order), schema=_INDEX_FIELDS)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    Runs are the leaves of a tournament; each inner node keeps the loser of its
    match.  After the winner leaves, its run's next entry replays only the
    matches on its own path to the top: one comparison a level.
    """
    width = len(runs)
    heads = [iter(run) for run in runs]
    entries = [next(head, None) for head in heads]
    keys = [None if e is None else _order(e) for e in entries]

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    losers = [-1] * width

    def play(node: int) -> int:
        if node >= width:
            return node - width
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if width > 1 else 0
    while width and keys[winner] is not None:
        yield entries[winner]
        entries[winner] = next(heads[winner], None)
        keys[winner] = None if entries[winner] is None else _order(entries[winner])
        node = (winner + width) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # rows come sorted by archive and place in its run
    runs: dict[str, list[dict]] = {}
    for batch in batches:
        for entry in batch.select(_INDEX_FIELDS.names).to_pylist():
            runs.setdefault(entry["archive"], []).append(entry)
    merged: list[dict] = []
    for entry in merge_runs(list(runs.values())):
        merged.append(entry)
        if len(merged) == 10_000:
            yield pa.RecordBatch.from_pylist(merged, schema=_INDEX_FIELDS)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, schema=_INDEX_FIELDS)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, captured, html`` rows as archives under ``folder``,
    and the ordered capture history as the table ``history`` there.

    A payload is the html in UTF-8 (null: empty).  Of equal payloads of at
    least ``LEAST_REVISIT_BYTES`` bytes, the smallest page id keeps the payload
    and the others refer to it.  Rows with a null page id are left out; a page
    id on several rows is written for each.  A null capture time counts as the
    start of 1970.  Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", url_key(F.col("url")).alias("url_key"),
        F.coalesce("captured", F.timestamp_seconds(F.lit(0))).alias("captured"), "html",
        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"),
    )
    repeated = (
        captures.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
        .checkpoint()
    )
    (
        captures.join(broadcast_if_small(repeated), "digest", "left")
        .select("page_id", "url", "url_key", "captured", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")))
        .mapInArrow(_write(f"{folder}/archives"), _INDEX)
        .write.parquet(f"{folder}/runs")
    )
    runs = spark.read.schema(_INDEX).parquet(f"{folder}/runs")
    order = ["url_key", "captured", "page_id", "archive", "offset"]
    (
        runs.repartitionByRange(runs.count() // MERGE_ENTRIES + 1, *order)
        .sortWithinPartitions("archive", *order[:3], "offset")
        .mapInArrow(_merge, _INDEX)
        .write.parquet(f"{folder}/history")
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        rows = []
        for entry in batch.to_pylist():
            if entry["archive"] != path:
                if file is not None:
                    file.close()
                path = entry["archive"]
                file = open_file(path)
            file.seek(entry["offset"])
            warc, http, payload = parse_record(file.read(entry["length"]))
            revisit = warc["warc-type"] == "revisit"
            rows.append({
                "page_id": _page_id(warc["warc-record-id"]),
                "payload_bytes": int(http["content-length"]) if revisit else len(payload),
                "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:") if revisit else sha256(payload).hexdigest(),
                "record_type": warc["warc-type"],
                "refers_to": _page_id(warc["warc-refers-to"]) if revisit else None,
                "url_key": entry["url_key"],
                "captured": entry["captured"],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=_READ_FIELDS)


_READ_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
     ("refers_to", pa.int64()), ("url_key", pa.string()), ("captured", pa.timestamp("us", tz="UTC"))]
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the history under ``folder``, read from its archive:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to, url_key,
    captured``.  Each archive is read once, front to back."""
    history = spark.read.schema(_INDEX).parquet(f"{folder}/history")
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url_key string, captured timestamp"
    archives = history.agg(F.count_distinct("archive")).first()[0]
    return history.repartition(max(archives, 1), "archive").sortWithinPartitions("archive", "offset").mapInArrow(_read, schema)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and read them back.  The table has no capture
    times; pages count as captured one second apart, in page order, starting
    over after 2^31 seconds, as page ids can be any integers."""
    folder = new_work_path(spark, "web-archives")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages.select("page_id", "url", "html", F.timestamp_seconds(F.pmod("page_id", F.lit(2**31))).alias("captured")), folder)
    return read_archives(spark, folder)
