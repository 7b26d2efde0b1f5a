"""WARC archives of web pages, with a two-level index for single captures.

Pages are written as gzip members, one per record, into WARC files in a shared folder. Equal
payloads are stored once; other captures of them are revisit records that refer to it.

The index has two levels. Captures are sorted by their URL with the host reversed
("org,example)/path"), so that a site's captures stand together, and every few thousand lines
make a compressed block. The directory is a sorted table with a row per block: its first and
last key and its byte range. A lookup finds the block by binary search in the directory, then
the capture in the block, and reads only these byte ranges. Lookups are a table too: each task
takes a range of their keys and reads only the part of the directory that covers it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import shared_folder, stored, utf8

#: Payloads below this size are never revisits: a reference would save nothing.
LEAST_REVISIT = 1000
BLOCK_LINES = 2000
#: Pages with one payload are spread over so many tasks.
SPREAD = 16
CAPTURE = "key string, page_id long, file string, at long, size long"
BLOCK = "first string, last string, file string, at long, size long"


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    kind: str
    digest: str
    payload_bytes: int
    refers_to: int | None
    payload: bytes


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme, user, port, "www." and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL
        return url or ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: tuple | None, date: str) -> bytes:
    """A WARC record as one gzip member: a response, or a revisit of ``original`` (page id, URL).

    Record ids are unique, also where pages repeat an id; the page's own id has its own field.
    A page without a URL gets its page id as the target, which every record must name.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original else http + payload
    head = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target(page_id, url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
        "Page": json.dumps([page_id, url is not None, original[0] if original else None]),
    }
    if original:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To-Target-URI"] = _target(*original)
        head["WARC-Refers-To-Date"] = date
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + packer.flush()


def _target(page_id: int | None, url: str | None) -> str:
    """The URL without raw control characters, which would break the header's lines."""
    return f"urn:page:{page_id}" if url is None else json.dumps(url)[1:-1]


def from_record(member: bytes) -> Record:
    """The record in a gzip member, whose payload must match its length and digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    lines = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(lines["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = lines["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, has_url, original = json.loads(lines["Page"])
    url = json.loads(f'"{lines["WARC-Target-URI"]}"') if has_url else None
    if lines["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {lines['WARC-Record-ID']}")
    return Record(page_id, url, lines["WARC-Type"], digest, size, original, payload)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """The rows as a batch of string and long columns."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    types = [pa.string() if kind == "string" else pa.int64() for kind in kinds]
    return pa.record_batch([*map(pa.array, columns, types)], names)


def _digests(pages: DataFrame) -> DataFrame:
    """Pages with the digest and size of their payload."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    return pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the pages (page_id, url, html) as WARC files; returns where each capture is.

    Of pages with an equal payload of at least ``LEAST_REVISIT`` bytes, the one with the
    largest page id keeps it. A repeated page id keeps its payload each time. The result is
    stored and names only files of finished tasks; a lost task leaves a file that nothing
    refers to. A null html is an empty payload; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    pages = _digests(pages)
    large = pages.where(F.col("size") >= LEAST_REVISIT)
    copies = large.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
    copies = copies.where("n > 1 and original.page_id is not null")
    copies = copies.select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("turn"))
    turn = F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")
    rows = pages.withColumn("turn", turn).join(copies, ["digest", "turn"], "left")
    original = F.when((F.col("size") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original"))
    rows = rows.select("page_id", "url", "html", "digest", original["page_id"].alias("original"), original["url"].alias("original_url"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, at, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(name, compression=None)
            found = []
            columns = batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), *(batch.column(i).to_pylist() for i in (3, 4, 5))
            for page, url, payload, digest, first, first_url in zip(*columns, strict=True):
                record = to_record(page, url, payload, digest, None if first is None else (first, first_url), date)
                out.write(record)
                found.append((url_key(url), page, name, at, len(record)))
                at += len(record)
            yield _table(found, CAPTURE)
        if out:
            out.close()

    return stored(rows.mapInArrow(run, CAPTURE))


def build_index(captures: DataFrame, folder: str) -> str:
    """Writes the captures' sorted blocks to the folder; returns the path of their directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, at, out = f"{root}/{uuid.uuid4().hex}.index.gz", 0, None
        lines: list[tuple] = []

        def blocks(least: int) -> Iterator[tuple]:
            nonlocal at, out
            while len(lines) >= least:
                part, lines[:BLOCK_LINES] = lines[:BLOCK_LINES], []
                block = gzip.compress(json.dumps(part).encode(), 3)
                out = out or store.open_output_stream(name, compression=None)
                out.write(block)
                yield part[0][0], part[-1][0], name, at, len(block)
                at += len(block)

        for batch in batches:
            lines += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield _table([*blocks(BLOCK_LINES)], BLOCK)
        yield _table([*blocks(1)], BLOCK)
        if out:
            out.close()

    path = f"{folder}/directory-{uuid.uuid4().hex}"
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    blocks = stored(ordered.mapInArrow(run, BLOCK))
    blocks.repartitionByRange("first").sortWithinPartitions("first").write.parquet(path)  # few files
    return path


def find_blocks(keys: DataFrame, directory: str) -> DataFrame:
    """(key, file, at, size): for each key, the blocks whose range of keys includes it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(directory)
        level = ds.dataset(root, filesystem=store, format="parquet")
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            if not wanted:
                continue
            near = (ds.field("first") <= wanted[-1]) & (ds.field("last") >= wanted[0])
            blocks = sorted(zip(*(c.to_pylist() for c in level.to_table(filter=near).columns), strict=True))
            firsts, lasts = [b[0] for b in blocks], [b[1] for b in blocks]
            yield _table([
                (key, *block[2:]) for key in wanted
                for block in blocks[bisect_left(lasts, key) : bisect_right(firsts, key)]
            ], "key string, file string, at long, size long")

    ordered = keys.distinct().repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "key string, file string, at long, size long")


def find_captures(urls: DataFrame, directory: str) -> DataFrame:
    """Where the captures of the URLs (url) are, through the directory and the blocks it names.

    A URL that is asked for twice is looked up once; one that was never captured has no row.
    """

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _table([(url_key(url),) for url in batch.column(0).to_pylist()], "key string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(directory)
        current, lines, starts = None, [], []
        for batch in batches:
            found: list[list] = []
            for key, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != current:
                    current = place
                    with store.open_input_file(place[0]) as source:
                        lines = json.loads(gzip.decompress(source.read_at(place[2], place[1])))
                    starts = [line[0] for line in lines]
                found += lines[bisect_left(starts, key) : bisect_right(starts, key)]
                if len(found) >= 10_000:
                    yield _table(found, CAPTURE)
                    found = []
            yield _table(found, CAPTURE)

    blocks = find_blocks(urls.select("url").mapInArrow(to_keys, "key string"), directory)
    # a URL captured very often fills many blocks, which are dealt to as many tasks
    return blocks.repartition("file", "at").sortWithinPartitions("file", "at").mapInArrow(run, CAPTURE)


def read_captures(entries: DataFrame, folder: str) -> DataFrame:
    """The records at the entries' byte ranges, read file by file in order of position."""
    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, html string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        name = source = None
        for batch in batches:
            found = []
            for file, at, size in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(file)
                found.append(from_record(source.read_at(size, at)))
            yield pa.record_batch(
                [
                    pa.array([r.page_id for r in found], pa.int64()), pa.array([r.url for r in found], pa.string()),
                    pa.array([r.kind for r in found], pa.string()), pa.array([r.digest for r in found], pa.string()),
                    pa.array([r.payload_bytes for r in found], pa.int64()), pa.array([r.refers_to for r in found], pa.int64()),
                    pa.array([None if r.kind == "revisit" else r.payload for r in found], pa.binary()).cast(pa.string()),
                ],
                [c.split()[0] for c in schema.split(", ")],
            )

    # ranges of one file in turn, large files parted into stretches of 64 MB
    near = entries.repartition("file", F.expr("at div 67108864")).sortWithinPartitions("file", "at")
    return near.mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes pages into WARC archives and an index, and looks every page's URL up again.

    Returns ``page_id, payload_bytes, payload_digest`` (SHA-1), ``record_type`` (response or
    revisit), ``refers_to`` (the page that holds the payload) and ``url``. ``folder`` is a
    URI that all executors reach, by default a new folder under ``spark.checkpoint.dir``.
    """
    folder = folder or f"{shared_folder(pages.sparkSession)}/warc"
    directory = build_index(write_archives(pages, folder), folder)
    found = read_captures(find_captures(pages, directory), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
