"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip-compressed WARC records, one member each, so a record can be read by
its byte range. The index holds a line for each capture, sorted by URL key (host labels reversed,
so a site's pages lie together) and page, in compressed blocks. A sparse directory beside each
index file has every block's first line, and a list of the index files has theirs. A lookup
binary-searches the list, a directory and one block, then reads just the record's bytes.

Files are written by the tasks themselves through pyarrow's file systems, under names of their
own; only files that a finished task reports are ever read, so a repeated task does no harm.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import saved
from tripmart.session import job_dir

#: Payloads below this size are always stored in full.
LEAST_REVISIT_BYTES = 100
BLOCK_LINES = 1000
#: A new archive file is begun beyond this size.
FILE_BYTES = 1 << 30
#: Bytes of the archive that a reading task gets, or about so.
READ_BYTES = 1 << 26
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: F.Column) -> F.Column:
    """``https://www.example.org/a?b`` as ``org,example,www)/a?b``; null as an empty key."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    return F.when(url == "", "").otherwise(F.concat(host, F.lit(")"), F.regexp_extract(url, pattern, 2)))


class _Files:
    """Appends blobs to files of one task's own in a folder any process can reach."""

    def __init__(self, folder: str, ending: str) -> None:
        self._system, self._path = fs.FileSystem.from_uri(folder)
        self._system.create_dir(self._path, recursive=True)
        self._ending, self._out, self.offset = ending, None, 0

    def append(self, blob: bytes) -> tuple[str, int, int]:
        if self._out is None or self.offset > FILE_BYTES:
            self.close()
            self.name, self.offset = f"{uuid.uuid4().hex}{self._ending}", 0
            self._out = self._system.open_output_stream(f"{self._path}/{self.name}", compression=None)
        self._out.write(blob)
        self.offset += len(blob)
        return self.name, self.offset - len(blob), len(blob)

    def close(self) -> None:
        if self._out is not None:
            self._out.close()


class _Ranges:
    """Reads byte ranges of a folder's files, keeping the last few files open."""

    def __init__(self, folder: str) -> None:
        self._system, self._path = fs.FileSystem.from_uri(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        if name not in self._open:
            if len(self._open) > 100:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self._system.open_input_file(f"{self._path}/{name}")
        file = self._open[name]
        return file.read_at(file.size() if length is None else length, offset)


def _gzipped(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, html: str | None) -> bytes:
    """One WARC record; a revisit has no body and names the record it repeats."""
    target = "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in url or "about:blank")
    payload = b"" if refers_to is not None else (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """(header fields, payload) of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


@dataclass(frozen=True)
class Archive:
    """A folder of WARC and index files with the sorted list of its index files."""

    folder: str
    parts: list[tuple[str, str]]  # (first line's place in the order, directory file)
    stored_bytes: int = 0


def _place(key: str, page_id: int | None, digest: str | None) -> str:
    """Sorts like (key, page_id, digest): the key, a byte below all others, the id in fixed width, the payload's digest."""
    return f"{key}\x00{(-(1 << 63) if page_id is None else page_id) + (1 << 63):020d}{digest or ''}"


def write_archive(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> Archive:
    """Write ``pages`` (page_id, url, html) as WARC files and index them, in ``folder`` or a new shared one.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the one with the
    smallest page_id is stored, the others refer to it; repeated rows of that page are all
    stored. A null html is an empty payload.
    """
    folder = folder or job_dir(spark, "web-archive")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    first = pages.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    first = saved(spark, first.where("n > 1 and refers_to is not null").drop("n"), "repeated-payloads")
    again = F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    records = pages.join(first, "digest", "left").select("page_id", "url", "digest", again.alias("refers_to"), "html", url_key(F.col("url")).alias("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, ".warc.gz")
        for batch in batches:
            places = []
            for k in range(batch.num_rows):
                page_id, url, digest, refers_to, html, key = (c[k].as_py() for c in batch.columns)
                places.append((_place(key, page_id, digest), *files.append(_gzipped(_record(page_id, url, digest, refers_to, html)))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places, strict=True)] if places else [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64(), pa.int64())], names=["place", "file", "offset", "length"])
        files.close()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, directory, block = _Files(folder, ".cdx"), [], []

        def flush() -> None:
            directory.append((block[0][0], *files.append(zlib.compress(json.dumps(block).encode(), 1))))
            block.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block.append(line)
                if len(block) == BLOCK_LINES:
                    flush()
        if block:
            flush()
        files.close()
        if directory:
            sparse = _Files(folder, ".directory")
            name, _, _ = sparse.append(json.dumps(directory).encode())
            sparse.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["first", "directory"])

    captures = saved(spark, records.mapInArrow(write, "place string, file string, offset long, length long"), "captures")
    ordered = captures.repartitionByRange("place", "file", "offset").sortWithinPartitions("place", "file", "offset")
    parts = saved(spark, ordered.mapInArrow(index, "first string, directory string"), "capture-index")
    return Archive(folder, sorted(map(tuple, parts.collect())), captures.agg(F.sum("length")).first()[0] or 0)


def read_captures(archive: Archive, wanted: DataFrame) -> DataFrame:
    """The stored record of each wanted (page_id, url), found through the index.

    Returns page_id, record_type, refers_to, payload, digest (the payload's own SHA-256) and
    noted_digest (that of the full payload, as the record states it); a revisit has an empty payload.
    A capture that the archive lacks gives no row. Where a page and URL have several records, the
    column ``digest`` of ``wanted`` chooses by payload; without it each row gets the first.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, parts = _Ranges(archive.folder), [p[0] for p in archive.parts]

        # Lookups come in the order of the index, so the last directory and blocks are met again.
        @lru_cache(maxsize=2)
        def directory_of(part: int) -> list:
            return json.loads(files.read(archive.parts[part][1]))

        @lru_cache(maxsize=2)
        def block_of(part: int, at: int) -> tuple[list, list]:
            block = json.loads(zlib.decompress(files.read(*directory_of(part)[at][1:])))
            return block, [line[0] for line in block]

        def line_from(place: str) -> list | None:
            """The first index line at or behind ``place``, which may open the next block or file."""
            part = max(0, bisect_left(parts, place) - 1)
            for part in range(part, min(part + 2, len(parts))):
                directory = directory_of(part)
                near = max(0, bisect_left(directory, place, key=lambda d: d[0]) - 1)
                for at in range(near, min(near + 2, len(directory))):
                    block, places = block_of(part, at)
                    if (k := bisect_left(places, place)) < len(block):
                        return block[k]
            return None

        for batch in batches:
            found = []
            for key, page_id, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = _place(key, page_id, digest)
                line = line_from(place)
                if line and line[0].startswith(place):
                    fields, payload = parse_record(zlib.decompress(files.read(*line[1:]), 31))
                    refers_to = fields.get("WARC-Refers-To")
                    found.append((page_id, fields["WARC-Type"], int(refers_to[10:-1]) if refers_to else None, payload, hashlib.sha256(payload).hexdigest(), fields["WARC-Payload-Digest"].removeprefix("sha256:")))
            columns = zip(*found, strict=True) if found else [[]] * 6
            types = (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["page_id", "record_type", "refers_to", "payload", "digest", "noted_digest"])

    tasks = max(wanted.sparkSession.sparkContext.defaultParallelism, math.ceil(archive.stored_bytes / READ_BYTES))
    digest = F.col("digest") if "digest" in wanted.columns else F.lit(None).cast("string").alias("digest")
    order = ["key", "page_id", "digest"]
    keyed = wanted.select(url_key(F.col("url")).alias("key"), "page_id", digest).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return keyed.mapInArrow(read, "page_id long, record_type string, refers_to long, payload binary, digest string, noted_digest string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through an archive: size, digest and kind of its record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    wanted = pages.select("page_id", "url", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    read = read_captures(write_archive(spark, pages), wanted)
    read = saved(spark, read.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "digest", "noted_digest", "record_type", "refers_to"), "captures-read")
    # A revisit is as long as the record it refers to, and has the digest that was read there.
    wanted = read.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id"), F.col("noted_digest").alias("digest")).distinct()
    stored = read.where("record_type = 'response'").join(wanted, ["page_id", "digest"], "left_semi").select(
        F.col("page_id").alias("refers_to"), F.col("digest").alias("noted_digest"), F.col("payload_bytes").alias("stored_bytes"), F.col("digest").alias("stored_digest")
    )
    return read.join(stored.distinct(), ["refers_to", "noted_digest"], "left").select(
        "page_id", F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("stored_digest", "digest").alias("payload_digest"), "record_type", "refers_to"
    )
