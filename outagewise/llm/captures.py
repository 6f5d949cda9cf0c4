"""Web page archives (WARC) with a two-level capture index.

Tasks write pages as compressed WARC records and note where each one lies.
The index sorts captures by URL key, host parts reversed so that a site's
pages lie together, and stores them in compressed blocks.  A sparse directory
holds the first capture of every block.  A lookup searches the directory, then
one block, and then reads just the record's bytes from its archive.

Blocks grow with the number of captures so that the directory never has more
than ``MAX_BLOCKS`` entries and can go to every worker.  Captures are sorted by
URL key and page id, so the captures of one URL spread over many blocks.

Archives are opened with ``pyarrow.fs``: the folder must be a path or a URI
that it reads (file, hdfs, s3, gs) and that all workers share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.session import stage_table

# Payloads from this size on are stored once and revisited afterwards.
SHARED_BYTES = 1000
BLOCK_CAPTURES = 1000
MAX_BLOCKS = 50_000

LOCATION = "url_key string, page_id long, file string, offset long, length long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Host parts from right to left, then the rest: ``org,example)/a?b``."""
    match = re.match(r"(?s)[^/?#]*?://([^/?#]*)(.*)", url or "")
    if not match:
        return url or ""
    return ",".join(reversed(match[1].lower().split("."))) + ")" + match[2]


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**64)}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id[len("<urn:uuid:") : -1]).int
    return number - 2**64 if number >= 2**63 else number


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int, str, int, str, int | None, bytes | None]:
    """Page id, record type, payload size and SHA-1, page revisited, payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return (
        _page_id(fields["WARC-Record-ID"]),
        kind,
        size,
        digest,
        refers_to and _page_id(refers_to),
        payload if kind == "response" else None,
    )


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"(?:file:)?/+(.*)", folder)
    return (fs.LocalFileSystem(), "/" + local[1]) if local else fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files into ``folder``.

    Of pages with equal payloads of ``SHARED_BYTES`` or more, the one with the
    largest id is stored and the others revisit it.  A null html is an empty
    payload; rows without ``page_id`` are left out; repeated rows give repeated
    records.  Returns where each record lies, staged, so that nothing is
    written twice.  A task that is run again writes a new file, and only the
    files of finished tasks are in the result.
    """
    date = f"{captured or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    whole = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    digested = whole.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    stored = stage_table(
        digested.where(F.col("size") >= SHARED_BYTES)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "shared-payloads",
    )
    source = digested.join(stored, ["digest", "size"], "left").select(
        "page_id", "url", "payload", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            places = []
            for row in zip(*batch.columns):
                page_id, url, content, refers_to = (value.as_py() for value in row)
                record = gzip.compress(warc_record(page_id, url, content, refers_to, date), 6, mtime=0)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record)
                places.append((url_key(url), page_id, name, offset, len(record)))
                offset += len(record)
            yield _rows(places, LOCATION)
        if out:
            out.close()

    return stage_table(source.mapInArrow(write, LOCATION), "captures")


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    arrays = [pa.array(column, _ARROW[kind]) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


class CaptureIndex:
    """Sorted, compressed blocks of capture locations and their directory."""

    BLOCK = "block long, first_key string, first_page long, content binary"

    def __init__(self, captures: DataFrame, block_captures: int = BLOCK_CAPTURES) -> None:
        size = max(block_captures, -(-captures.count() // MAX_BLOCKS))

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, waiting = TaskContext.get().partitionId() << 32, []

            def block(rows: list[tuple]) -> pa.RecordBatch:
                lines = "\n".join("\t".join(map(str, (r[0].encode().hex(), *r[1:]))) for r in rows)
                return _rows([(number, rows[0][0], rows[0][1], zlib.compress(lines.encode()))], self.BLOCK)

            for batch in batches:
                waiting += zip(*[column.to_pylist() for column in batch.columns])
                while len(waiting) >= size:
                    yield block(waiting[:size])
                    number, waiting = number + 1, waiting[size:]
            if waiting:
                yield block(waiting)

        ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "offset")
        self.blocks = stage_table(ordered.mapInArrow(compress, self.BLOCK), "capture-blocks")
        self.directory = sorted(
            (row.first_key.encode(), row.first_page, row.block)
            for row in self.blocks.select("first_key", "first_page", "block").toLocalIterator()
        )

    def locate(self, wanted: DataFrame) -> DataFrame:
        """The archive file, offset and length of each wanted (url, page_id).

        Repeated requests are answered once; captures that the index does not
        hold give no row.
        """
        firsts = [(key, page) for key, page, _ in self.directory]
        numbers = [block for _, _, block in self.directory]

        def search_directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for url, page_id in zip(*[column.to_pylist() for column in batch.columns]):
                    key = url_key(url)
                    at = bisect_right(firsts, (key.encode(), page_id)) - 1
                    if at >= 0:
                        found.append((numbers[at], key, page_id))
                yield _rows(found, "block long, url_key string, page_id long")

        def search_block(asked: pa.Table, block: pa.Table) -> pa.Table:
            found = []
            for content in block["content"].to_pylist():
                lines = [line.split("\t") for line in zlib.decompress(content).decode().split("\n")]
                keys = [(bytes.fromhex(line[0]), int(line[1])) for line in lines]
                for key, page_id in zip(asked["url_key"].to_pylist(), asked["page_id"].to_pylist()):
                    at = bisect_left(keys, (key.encode(), page_id))
                    if at < len(keys) and keys[at] == (key.encode(), page_id):
                        _, _, file, offset, length = lines[at]
                        found.append((key, page_id, file, int(offset), int(length)))
            return pa.Table.from_batches([_rows(found, LOCATION)])

        requests = (
            wanted.where("page_id is not null")
            .select("url", "page_id")
            .mapInArrow(search_directory, "block long, url_key string, page_id long")
            .distinct()
        )
        return (
            requests.groupBy("block").cogroup(self.blocks.groupBy("block")).applyInArrow(search_block, LOCATION)
        )


RECORD = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long"


def read_records(locations: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records at ``locations`` and nothing else of the archives.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the
    full payload, also for revisits, whose ``payload`` is null.
    """
    schema = f"{RECORD}, payload binary" if payloads else RECORD

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name: str | None = None
        archive: BinaryIO | None = None
        for batch in batches:
            records = []
            for file, offset, length in zip(*[column.to_pylist() for column in batch.columns]):
                if file != name:
                    name, archive = file, store.open_input_file(f"{root}/{file}")
                archive.seek(offset)
                record = parse_record(gzip.decompress(archive.read(length)))
                records.append(record if payloads else record[:-1])
            yield _rows(records, schema)

    return (
        locations.select("file", "offset", "length").sortWithinPartitions("file", "offset").mapInArrow(read, schema)
    )
