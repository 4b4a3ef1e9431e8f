"""Web archives packaged as ZIP files: writing them from pages and reading single records from them.

A package holds WARC files and their indexes as members stored without compression; the WARC files
themselves are compressed record by record.  So a record can be read by its place alone: the end of
the package names the central directory (in ZIP64 form for large packages), the directory names
where each member begins, and the index names offset and length of each record within its member.
Nothing is extracted, and many tasks can read one package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

#: Where packages hold their WARC files and the indexes of these.
ARCHIVES, INDEXES = "archive/", "indexes/"
RECORDS, INDEX = "data.warc.gz", "index.cdxj"
#: Bytes of payload aimed at per package.
PACKAGE_BYTES = 256_000_000
#: Bytes of a member that one task reads at once.
RANGE_BYTES = 8_000_000
#: Ranges that a task reads one after the other once there are more than enough for all cores.
RANGES_PER_TASK = 16
#: Time stamp of the records, since pages carry none.
WRITTEN = "1970-01-01T00:00:00Z"
LEVEL = 1

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
GZIP = b"\x1f\x8b"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A file in a package: its name, compression method (0: stored), size, and where its header begins."""

    name: str
    method: int
    size: int
    header: int


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def members(file: BinaryIO) -> list[Member]:
    """The central directory of a ZIP file, whether in plain or in ZIP64 form."""
    length = file.seek(0, io.SEEK_END)
    start = max(0, length - 65_557)  # the longest comment and the record before it
    tail = _read(file, start, length - start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, size, offset = struct.unpack_from("<HLL", tail, at + 10)
    if FULL16 == count or FULL32 in (size, offset):
        locator = _read(file, start + at - 20, 20)
        if locator[:4] == LOCATOR64:
            record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != END64:
                raise ValueError("damaged ZIP file: its ZIP64 directory record is missing")
            count, size, offset = struct.unpack_from("<QQQ", record, 32)
    directory, found, at = _read(file, offset, size), [], 0
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP file: its central directory is cut short")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        _, full, name_size, extra_size, comment_size = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        packed = struct.unpack_from("<L", directory, at + 20)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        wide = _wide_fields(extra)
        if full == FULL32:
            full = next(wide)
        if packed == FULL32:
            next(wide)
        if header == FULL32:
            header = next(wide)
        found.append(Member(name, method, full, header))
        at += 46 + name_size + extra_size + comment_size
    return found


def _wide_fields(extra: bytes) -> Iterator[int]:
    """The 64-bit values of an entry's ZIP64 field, which stand for those full in the entry itself."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def data_start(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    header = _read(file, member.header, 30)
    if header[:4] != LOCAL:
        raise ValueError(f"damaged ZIP file: {member.name} has no header")
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str, payload: bytes | None, size: int, sha1: str, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response it equals.

    A revisit keeps the HTTP header of its response, and with it the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
             f"WARC-Date: {WRITTEN}", f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{sha1}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict[str, object]:
    """Header fields of a record in lower case, its HTTP header's ``length`` if it states one, and its ``payload``.

    The payload is what follows the HTTP header, as it was transferred, or the whole block if it isn't HTTP.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields: dict[str, object] = {}
    for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    block = rest[: int(str(fields["content-length"]))]
    if not str(fields.get("content-type", "")).startswith("application/http"):
        return fields | {"length": None, "payload": block}
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [int(v) for n, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if n.lower() == b"content-length"]
    return fields | {"length": lengths[0] if lengths else None, "payload": payload}


def url_key(url: str) -> str:
    """The key by which indexes are sorted: the host from its last part to its first, then the path."""
    host, _, path = url.partition("://")[2].partition("/")
    return quote(f"{','.join(reversed(host.lower().split('.')))})/{path.lower()}", safe="/:,()?&=%", errors="surrogatepass")


def record_places(file: BinaryIO) -> list[tuple[int, int]]:
    """(start, length) in the package of every record that its indexes name, in the order of their places.

    Index lines hold JSON, usually after a key and a time.  Their ``filename`` tells the WARC file;
    lines without one mean the only WARC file of the package.
    """
    found = members(file)
    starts = {m.name.removeprefix(ARCHIVES): data_start(file, m) for m in found if m.name.startswith(ARCHIVES) and m.size}
    places = set()
    for member in found:
        if member.name.startswith(INDEXES) and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            index = _read(file, data_start(file, member), member.size)
            for line in (gzip.decompress(index) if member.name.endswith(".gz") else index).decode().splitlines():
                if line.startswith("!") or "{" not in line:  # a heading
                    continue
                entry = json.loads(line[line.index("{") :])
                start = starts[posixpath.basename(entry["filename"])] if "filename" in entry else min(starts.values())
                places.add((start + int(entry["offset"]), int(entry["length"])))
    return sorted(places)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def mark_revisits(pages: DataFrame, payload: Column) -> DataFrame:
    """Add ``sha1`` and ``refers_to``: of equal payloads the page with the largest id is the one referred to.

    That page itself, and pages without an id, refer to nothing.
    """
    keyed = pages.withColumn("sha1", F.sha1(payload))
    latest = keyed.groupBy("sha1").agg(F.max("page_id").alias("latest"))
    joined = keyed.join(latest, "sha1")
    return joined.withColumn("refers_to", F.when(F.col("page_id") < F.col("latest"), F.col("latest"))).drop("latest")


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to packages in ``folder``; return their paths and record counts.

    ``folder`` is shared by all executors.  A null html is an empty payload.  Each payload is stored
    once; pages that repeat it become revisit records.  A task that runs again writes new files, and
    only those of successful tasks are returned.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    narrow = mark_revisits(pages.select("page_id", F.col("html")), payload).select("page_id", "refers_to").distinct()
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")).join(
        stored(narrow, "revisits"), "page_id", "left")
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None
        for batch in batches:
            for page, url, payload, refers_to in batch.itertuples(index=False, name=None):
                package = package or Package(folder)
                package.add(page, url, payload, refers_to)
                if package.size >= package_bytes:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    return stored(rows.select(name, "url", "payload", F.col("refers_to").cast("string")).mapInPandas(
        write, "path string, records long"), "packages")


class Package:
    """A package being written: records go to the file at once, the index follows them."""

    def __init__(self, folder: str) -> None:
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        self.path = posixpath.join(folder, f"{uuid.uuid4().hex}.wacz")
        self.file = system.open_output_stream(posixpath.join(base, posixpath.basename(self.path)))
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(zipfile.ZipInfo(ARCHIVES + RECORDS), "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, page: str, url: str, payload: bytes, refers_to: str | None) -> None:
        sha1 = digest(payload)
        raw = record(page, url, payload if refers_to is None else None, len(payload), sha1, refers_to)
        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        packed = packer.compress(raw) + packer.flush()
        self.member.write(packed)
        entry = {"url": url, "filename": RECORDS, "offset": str(self.size), "length": str(len(packed)), "digest": f"sha1:{sha1}"}
        self.index.append(f"{url_key(url)} {re.sub('[^0-9]', '', WRITTEN)} {json.dumps(entry)}")
        self.size += len(packed)

    def close(self) -> pd.DataFrame:
        self.member.close()
        self.zip.writestr(zipfile.ZipInfo(INDEXES + INDEX), "\n".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return pd.DataFrame({"path": [self.path], "records": [len(self.index)]})


def read_packages(spark: SparkSession, packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(record_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record.

    ``packages`` has the column ``path``.  The indexes are read first and cut into ranges of
    neighbouring records; the ranges are then dealt to tasks by their number, so that tasks grow with
    the bytes to read.  Bytes and digest are those of the full payload also for revisits, whose own
    payload is empty; they are null where a revisit doesn't state them.  Packages of other writers may
    hold several WARC files, compressed by record or not, and compressed indexes.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                places, part = record_places(file), []
            for place in places:
                end = sum(part[-1]) if part else 0
                if part and (place[0] != end or end - part[0][0] >= range_bytes):
                    yield pd.DataFrame({"path": [path], "at": [part[0][0]], "lengths": [[n for _, n in part]]})
                    part = []
                part.append(place)
            if part:
                yield pd.DataFrame({"path": [path], "at": [part[0][0]], "lengths": [[n for _, n in part]]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, at, lengths in (row for batch in batches for row in batch.itertuples(index=False, name=None)):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                raw, place, rows = _read(file, at, int(sum(lengths))), 0, []
            for length in lengths:
                packed = raw[place : place + length]
                fields = parse_record(zlib.decompress(packed, 31) if packed[:2] == GZIP else packed)
                place += length
                refers = fields.get("warc-refers-to")
                own = fields["warc-type"] != "revisit"
                stated = fields.get("warc-payload-digest")
                rows.append((
                    fields["warc-record-id"], fields.get("warc-target-uri"), fields["warc-type"], refers,
                    len(fields["payload"]) if own else fields["length"],
                    digest(fields["payload"]) if own else stated and stated.removeprefix("sha1:"), fields["payload"]))
            yield pd.DataFrame(rows, columns=["record_id", "url", "record_type", "refers_to", "payload_bytes",
                                              "payload_digest", "payload"])

    cores = spark.sparkContext.defaultParallelism
    indexes = packages.select("path").repartition(_tasks(packages.count(), cores), F.xxhash64("path"))
    ranges = stored(indexes.mapInPandas(locate, "path string, at long, lengths array<long>"), "record-ranges")
    return ranges.repartition(_tasks(ranges.count(), cores), F.xxhash64("path", "at")).mapInPandas(
        read, "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def _tasks(parts: int, cores: int) -> int:
    """One task for each part until all cores have some; then several parts for each."""
    return max(1, min(parts, max(4 * cores, parts // RANGES_PER_TASK)))
