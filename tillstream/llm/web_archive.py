"""Write web pages as WARC archives, and merge the archives' indexes into capture histories.

A payload that was captured before is stored once; later captures are ``revisit``
records that refer to it.  Reading an archive gives a run of index entries,
sorted by URL key and time.  Key ranges of all runs are brought together, and a
loser tree merges the runs of each range, so that the captures of a page stand
in order over the whole index.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import saved
from tillstream.session import broadcast_if_small, new_work_dir, read_table

RECORD_END = "\r\n\r\n"
HEADER_END = b"\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
NO_URL = "urn:unknown"

ENTRY_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, archive string, record_offset long"
)
ENTRY_ARROW = pa.schema(
    [
        ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
        ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
        ("refers_to", pa.int64()), ("archive", pa.string()), ("record_offset", pa.int64()),
    ]
)


def url_key(url: str) -> str:
    """Sort key that keeps a site together: host parts reversed, then path and query, without scheme, ``www`` or port."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison for each level and entry."""
    n = len(runs)
    streams = [iter(r) for r in runs]
    heads: list[tuple | None] = [next(s, None) for s in streams]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return (heads[a], a) < (heads[b], b)

    losers = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records without their closing blank lines."""
    for batch in batches:
        rows = []
        for page, url, captured, html, first in zip(*(c.to_pylist() for c in batch.columns)):
            payload = (html or "").encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            revisit = first is not None and first != page
            lines = [
                "WARC/1.0",
                f"WARC-Type: {REVISIT if revisit else RESPONSE}",
                f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
                f"WARC-Date: {captured}",
                f"WARC-Target-URI: {NO_URL if url is None else re.sub(r'[\r\n]+', ' ', url)}",
                f"WARC-Payload-Digest: sha1:{digest}",
                f"WARC-Payload-Length: {len(payload)}",
            ]
            if revisit:
                lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
            body = b"" if revisit else payload
            rows.append("\r\n".join([*lines, f"Content-Length: {len(body)}"]).encode() + HEADER_END + body)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``captured_at`` text, ``html``) as WARC files at ``path``.

    Of records with equal payloads of at least ``least_bytes``, that with the
    smallest id holds the payload and the others revisit it.  A null ``html`` is
    an empty payload; a null id always holds its payload; rows that repeat the
    smallest id all do; a null URL is written as unknown.  Other columns are
    ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", "html", F.sha1(payload.cast("binary")).alias("digest"))
    large = rows.where(F.octet_length(payload) >= least_bytes)
    again = large.groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1 AND first IS NOT NULL")
    again = broadcast_if_small(again.select("digest", "first"))
    joined = rows.join(again, "digest", "left").select("page_id", "url", "captured_at", "html", "first")
    if least_bytes:
        joined = joined.withColumn("first", F.when(F.octet_length(payload) >= least_bytes, F.col("first")))
    # The text writer copies bytes as they are and ends each row with the blank lines that end a record.
    joined.mapInArrow(_records, "value binary").selectExpr("CAST(value AS STRING) AS value").write.option("lineSep", RECORD_END).text(path)


def parse_archive(data: memoryview | bytes, name: str) -> Iterator[tuple]:
    """Index entries of the records in one archive, in the order of ``ENTRY_SCHEMA``; each payload is checked against its digest."""
    data, at = bytes(data), 0
    while at < len(data):
        end = data.index(HEADER_END, at)
        version, *lines = data[at:end].decode().split("\r\n")
        if version != "WARC/1.0":
            raise ValueError(f"{name}: no record at byte {at}")
        head = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        length = int(head["Content-Length"])
        payload = data[end + 4 : end + 4 + length]
        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == RESPONSE and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{name}: damaged payload at byte {at}")
        page, first = (head.get(k, "")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        url = head["WARC-Target-URI"]
        yield (
            url_key(url), head["WARC-Date"], int(page) if page else None, None if url == NO_URL else url, kind, digest,
            int(head["WARC-Payload-Length"]), int(first) if first else None, name, at,
        )
        at = end + 4 + length + len(RECORD_END)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


def _to_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for entry in entries:
        held.append(entry)
        if len(held) == 8192:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), ENTRY_ARROW.types)], schema=ENTRY_ARROW)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), ENTRY_ARROW.types)], schema=ENTRY_ARROW)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name = path.as_py().rsplit("/", 1)[-1]
            yield from _to_batches(sorted(parse_archive(content.as_buffer(), name), key=_order))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(entry[8], []).append((_order(entry), entry))
    for run in runs.values():
        run.sort()  # already in order unless a shuffle split the run
    yield from _to_batches(entry for _, entry in merge_runs(list(runs.values())))


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives at ``path``, ordered by URL key, time and id over all partitions.

    No archives or empty ones give no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = saved(files.mapInArrow(_index, ENTRY_SCHEMA), "index-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, ENTRY_SCHEMA)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each capture from the merged index.

    Pages carry no capture time; their ids stand for seconds since 2000.
    """
    path = new_work_dir(spark, "archives")
    seconds = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 31)) + F.lit(946684800)
    captured = F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    write_archives(read_table(spark, folder, "pages").withColumn("captured_at", captured), path)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "url_key", "captured_at", "archive", "record_offset"
    )
