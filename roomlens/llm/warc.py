"""Web archives inside ZIP packages: written in parts, read back by ranges without extraction.

A package stores two members uncompressed: ``archive/data.warc.gz``, one gzip member for each record, and
``indexes/index.jsonl`` with the place of each. The reader finds them through the ZIP directory, ZIP64
included, and then fetches single records. Files are reached through ``pyarrow.fs``, so packages may lie in
any store it knows.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 1 << 30  # a package is closed once it holds this much
DATE = "2024-01-01T00:00:00Z"  # fixed, so that a task that runs again writes the same bytes


def _record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit with the response's head alone."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": DATE, "WARC-Target-URI": " ".join((url or "").split()),
            "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(), "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the body of one record; header names in lower case."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = lambda block: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8", "replace").split("\r\n")[1:])}
    warc = fields(head)
    http, _, body = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), body


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows of (page_id, url, html, refers_to) as packages in ``folder``; one row for each: ``path``, ``records``.

    Names are new for each attempt of a task, so an attempt that was lost leaves at most a file that nobody names.
    """
    def write(batches):
        import uuid

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        rows = ((b.column(c) for c in ("page_id", "url", "html", "refers_to")) for b in batches)
        rows = (tuple(x.as_py() for x in r) for cols in rows for r in zip(*cols))
        row = next(rows, None)
        while row is not None:
            path, index, at = f"{base}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        page_id, url, html, refers_to = row
                        member = gzip.compress(_record(page_id, url, (html or "").encode(), refers_to), 6, mtime=0)
                        data.write(member)
                        index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(member)}))
                        at += len(member)
                        row = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as data:
                    data.write("\n".join(index).encode())
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]}, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long")


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member of a ZIP file begin, and how many there are.

    ``file`` offers ``size()`` and ``read_at(count, offset)``. Compressed members are left out: they have no ranges to read.
    """
    total = file.size()
    tail_at = max(0, total - 65557)  # the end record and the longest comment
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        locator = file.read_at(20, tail_at + end - 20)
        wide = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        if locator[:4] != b"PK\x06\x07" or wide[:4] != b"PK\x06\x06":
            raise ValueError("damaged ZIP64 directory")
        count, size, start = struct.unpack_from("<QQQ", wide, 32)
    directory, found, at = file.read_at(size, start), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, names, extras, notes = struct.unpack_from("<IIHHH", directory, at + 20)
        begin, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46: at + 46 + names].decode()
        k, stop = at + 46 + names, at + 46 + names + extras
        while k + 4 <= stop:
            tag, length = struct.unpack_from("<HH", directory, k)
            if tag == 1:  # 64-bit values stand in this order, for the fields that are full
                values = iter(struct.unpack_from(f"<{length // 8}Q", directory, k + 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                begin = next(values) if begin == 0xFFFFFFFF else begin
            k += 4 + length
        if method == 0:
            own_names, own_extras = struct.unpack("<HH", file.read_at(4, begin + 26))
            found[name] = (begin + 30 + own_names + own_extras, packed)
        at = stop + notes
    return found


class _Ranges:
    """Random access to a file of any ``pyarrow.fs`` store."""

    def __init__(self, file):
        self.file = file

    def size(self) -> int:
        return self.file.size()

    def read_at(self, count: int, offset: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(count)


def read_packages(packages: DataFrame, folder: str, records_each: int = 2000) -> DataFrame:
    """Every record of the packages named in ``path``: ``page_id``, ``url``, ``payload`` (null for a revisit),
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    A package's records are dealt out in ranges, so one large package is read by many tasks.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">")) if urn and urn != "<urn:page:None>" else None

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for b in batches:
            for path, first in zip(b.column("path").to_pylist(), b.column("first").to_pylist()):
                with store.open_input_file(path) as raw:
                    file = _Ranges(raw)
                    members = zip_members(file)
                    data, (at, size) = members[DATA][0], members[INDEX]
                    rows = []
                    for line in file.read_at(size, at).splitlines()[first: first + records_each]:
                        place = json.loads(line)
                        warc, http, body = parse_record(gzip.decompress(file.read_at(place["length"], data + place["offset"])))
                        new = warc["warc-type"] == "response"
                        rows.append((number(warc["warc-record-id"]), warc["warc-target-uri"], body if new else None, int(http["content-length"]),
                                     warc["warc-payload-digest"].partition(":")[2], warc["warc-type"], number(warc.get("warc-refers-to"))))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    parts = packages.select("path", F.explode(F.sequence(F.lit(0), F.col("records") - 1, F.lit(records_each))).alias("first"))
    # The list of ranges is tiny and the work behind it is not: a number of tasks is named, or all ranges would end up in one.
    tasks = max(1, min(parts.count(), 8 * packages.sparkSession.sparkContext.defaultParallelism))
    return parts.repartition(tasks).mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, refers_to): the smallest page_id with an equal payload of at least ``least_bytes``, null for that page itself.

    A null html is an empty payload. Only digests are grouped; the pages move once.
    """
    pages = pages.select("page_id", "url", "html")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.where(F.octet_length(body) >= least_bytes).select("page_id", F.sha1(body).alias("digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = keys.join(first, "digest").where("page_id > first").select(F.col("page_id").alias("_later"), F.col("first").alias("refers_to")).distinct()
    return pages.join(later, F.col("page_id") == F.col("_later"), "left").select("page_id", "url", "html", "refers_to")


def archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write all ``pages`` as packages in ``folder`` and return what is read back from them.

    Null urls and texts are written as empty. An empty table writes no package. Of repeated rows of one page_id with
    the same html, each is written alike. Other columns of ``pages`` are ignored, whatever their names.
    """
    packages = write_packages(mark_revisits(pages), folder).checkpoint()  # written once, however often the result is used
    return read_packages(packages, folder)
