"""Write web pages as WARC archives and merge the archives' indexes.

Each archive file gives one run of captures, sorted by URL key and time.  The
runs are cut into key ranges, and each range merges its runs with a loser tree.
The result is one index in global order: all captures of a URL stand together,
oldest first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.config import new_run_dir
from gapwise.functions.formatting import utc_wall_time
from gapwise.llm.common import slices

MAX_RECORDS_PER_FILE = 10_000
# Index rows that one merging task holds.
ROWS_PER_RANGE = 200_000

INDEX_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, run string, place long"
)
_TYPES = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
_NAMES = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]

_END = b"\r\n\r\n"


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top down, then port, path and query, in lower case."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", host)
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, captured_at: str, html: str, refers_to: int | None) -> str:
    """A WARC record without its closing line breaks; a revisit carries no payload of its own."""
    payload = html.encode()
    block = b"" if refers_to is not None else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(headers) + "\r\n\r\n" + block.decode()


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record."""
    at = 0
    while at < len(data):
        end = data.index(_END, at)
        lines = data[at:end].decode().split("\r\n")
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        block = end + len(_END)
        at = block + int(headers["content-length"])
        yield headers, data[block:at]
        if data[at : at + len(_END)] != _END:
            raise ValueError("a record does not end where its length says")
        at += len(_END)


def _utc_text(time: Column) -> Column:
    """A time as archives write it, whatever the session's time zone."""
    second = F.floor(F.unix_micros(time) / 1_000_000) * 1_000
    return F.concat(F.translate(utc_wall_time(second).cast("string"), " ", "T"), F.lit("Z"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``page_id, url, html, captured_at`` (a timestamp).

    Of pages with equal payloads the one with the largest id is a response and
    the others are revisits of it.  A null html is an empty payload; a page
    without an id is a response.  Files are gzip streams written by Spark, so
    a lost executor leaves no broken archive.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at"))
    payloads = pages.select("page_id", F.sha1("html").alias("payload")).where("page_id IS NOT NULL")
    newest = payloads.groupBy("payload").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1")
    revisits = payloads.join(newest, "payload").where("page_id < newest").select("page_id", F.col("newest").alias("refers_to")).distinct()
    rows = pages.join(revisits, "page_id", "left").select(
        "page_id", "url", _utc_text(F.col("captured_at")).alias("captured_at"), "html", "refers_to"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                records = [make_record(*row) for row in zip(*[c.to_pylist() for c in part.columns], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], names=["record"])

    # A record ends with two line breaks, which the writer puts after each row.
    records = rows.mapInArrow(run, "record string")
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path, compression="gzip")


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def capture_runs(archives: DataFrame) -> DataFrame:
    """Index rows of each archive file (``path``, ``content``), sorted within the file: ``run`` and ``place`` say how."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                found = []
                for headers, block in read_records(gzip.decompress(content.as_py())):
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response":
                        payload = block[block.index(_END) + len(_END) :]
                        if payload_digest(payload) != digest or len(payload) != int(headers["x-payload-length"]):
                            raise ValueError(f"damaged record in {path}")
                    url = headers.get("warc-target-uri")
                    found.append(
                        (url_key(url or ""), headers["warc-date"], _page(headers["warc-record-id"]), url, headers["warc-type"],
                         int(headers["x-payload-length"]), digest, _page(headers.get("warc-refers-to")))
                    )
                found.sort(key=order_of)
                rows = [(*row, path, place) for place, row in enumerate(found)]
                if rows:
                    yield _batch(rows)

    return archives.select("path", "content").mapInArrow(run, INDEX_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=_NAMES)


def order_of(row: tuple) -> tuple:
    """Order of captures: URL key, time, page id; a missing id comes first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one comparison per tree level."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    k = len(sources)
    # Leaves k..2k-1 are the runs; inner node i keeps the loser of the match between its subtrees.
    losers = [-1] * k
    ahead = lambda a, b: heads[b] is None or (heads[a] is not None and (order_of(heads[a]), a) < (order_of(heads[b]), b))

    def play(node: int) -> int:
        if node >= k:
            return node - k
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if ahead(left, right) else (right, left)
        return winner

    winner = play(1) if k else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + k) // 2
        while node >= 1:
            if ahead(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page id.

    Ranges are cut by the whole order, so a URL with very many captures spreads
    over several tasks.
    """
    ranges = max(1, -(-runs.count() // ROWS_PER_RANGE))
    parts = runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").sortWithinPartitions("run", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns], strict=True))
        held = [list(group) for _, group in groupby(rows, key=lambda r: r[8])]
        out = []
        for row in merge_runs(held):
            out.append(row)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return parts.mapInArrow(run, INDEX_SCHEMA)


def archived_captures(pages: DataFrame) -> DataFrame:
    """Archive pages with capture times, read the archives back and return their merged index."""
    spark = pages.sparkSession
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(pages, path)
    runs = capture_runs(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path))
    return merge_index(runs).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
