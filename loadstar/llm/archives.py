"""WARC archives of web pages: written, brought into the usual form, and read back.

Readers of web archives expect every record in a gzip member of its own, so that
one can be read without those before it. Files that were compressed as a whole
lack this. ``normalise_archives`` inflates such a file once, from start to end,
writes each record as its own member, and puts an index beside the new file with
the place of every record. ``read_records`` then takes records by their places,
so that many tasks share one archive.

Pages whose content another page has already are written as ``revisit`` records,
which name the record that holds it.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import ship_package
from loadstar.sinks.objects import file_system

# Contents from this size on are stored once.
SHARED_BYTES = 1000
# Bytes of content after which a task begins a new archive.
ARCHIVE_BYTES = 1 << 30
# Records next to each other that a task reads, in compressed bytes.
READ_BYTES = 16 << 20
# A content's record is joined to its pages in so many parts, so that a very
# common content isn't one task's work.
SALTS = 16

_PIECE = 1 << 20
_LEVEL = 6
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def _record(page_id: str | None, url: str | None, payload: bytes, size: int, digest: str, original: str | None, date: str) -> bytes:
    """A page as a record; with ``original``, one that leaves the content to that page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if original:
        lines += [f"WARC-Refers-To: {_record_id(original)}", f"WARC-Profile: {_PROFILE}"]
    block = http if original else http + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(stream) -> dict[str, str] | None:
    """The named fields up to the next blank line, after a first line of another form; None at the end."""
    first = stream.readline()
    if not first:
        return None
    fields = {"": first.decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write each page as a record to archives under ``folder``, each compressed as
    a whole, and return their paths (``archive``).

    The content is the page's text in UTF-8, empty if null. Of pages with equal
    contents of ``SHARED_BYTES`` or more, the one with the largest id holds it, and
    the others refer to that. Pages without an id always hold theirs, and a null
    address is left out. Compute the result once: that writes the files. A task that
    is repeated writes new ones, and only those of finished tasks are named.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    described = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")
    )
    shared = described.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("least")).where("least < original")
    dealt = shared.select("digest", "original", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    refers = F.when(F.col("original") != F.col("id"), F.col("original"))
    rows = described.join(dealt, ["digest", "salt"], "left").select(
        F.col("id").cast("string").alias("id"), "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "size", "digest", refers.cast("string").alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        names, out, held = [], None, 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for row in zip(*batch.columns):
                page, address, content, size, digest, original = (v.as_py() for v in row)
                if out is None:
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out, held = gzip.GzipFile(fileobj=files.open_output_stream(f"{base}/{names[-1]}", compression=None), mode="wb", compresslevel=1), 0
                    sink = out.fileobj
                out.write(_record(page, address, content or b"", size, digest, original, date))
                held += size
                if held >= archive_bytes:
                    out.close()
                    sink.close()
                    out = None
        if out is not None:
            out.close()
            sink.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    return rows.mapInArrow(write, "archive string")


def _rewrite(source, sink) -> Iterator[tuple[int, int, str]]:
    """Copy the records of the inflated ``source`` to ``sink``, each as a gzip
    member; the offset, length and id of each. No record is held whole."""
    offset = 0
    while (fields := _fields(source)) is not None:
        if not fields[""].startswith("WARC/"):
            raise ValueError(f"no record begins with {fields['']!r}")
        member, length = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31), 0
        head = "\r\n".join([fields.pop(""), *(f"{name}: {value}" for name, value in fields.items())])
        length += sink.write(member.compress(head.encode() + b"\r\n\r\n"))
        left = int(fields["content-length"]) + 4  # two line ends close a record
        while left:
            piece = source.read(min(left, _PIECE))
            if not piece:
                raise ValueError(f"the archive ends within {fields.get('warc-record-id')}")
            left -= len(piece)
            length += sink.write(member.compress(piece))
        length += sink.write(member.flush())
        yield offset, length, fields.get("warc-record-id", "")
        offset += length


class _Counted:
    """Writes to ``stream`` and tells how much."""

    def __init__(self, stream):
        self.stream = stream

    def write(self, data: bytes) -> int:
        if data:
            self.stream.write(data)
        return len(data)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file of ``archives`` (``archive``) under ``folder`` with a gzip
    member per record, and its index beside it: a line with offset, length and id
    of each record. Returns the new paths as ``archive`` and ``index``.

    A file may be one gzip stream or several. One task takes a file from start to
    end, as such a stream can't be entered elsewhere, and holds a megabyte of it.
    Files that end within a record, or hold something else, raise an error.
    """
    ship_package(archives.sparkSession)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = file_system(folder)
        target.create_dir(base, recursive=True)
        for batch in batches:
            made = []
            for path in batch.column("archive").to_pylist():
                files, place = file_system(path)
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                with (
                    files.open_input_stream(place, compression=None) as packed,
                    io.BufferedReader(gzip.GzipFile(fileobj=packed, mode="rb"), _PIECE) as source,
                    target.open_output_stream(f"{base}/{name}", compression=None) as sink,
                    target.open_output_stream(f"{base}/{name}.index") as index,
                ):
                    for offset, length, record in _rewrite(source, _Counted(sink)):
                        index.write(f"{offset} {length} {record}\n".encode())
                made.append(f"{folder}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string()), pa.array([f"{m}.index" for m in made], pa.string())], ["archive", "index"])

    # A set number of tasks: Spark would join those whose rows are few, however long their files.
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(rewrite, "archive string, index string")


def read_index(archives: DataFrame) -> DataFrame:
    """The indexes of ``archives`` (``archive``, ``index``) as rows: ``archive``,
    ``offset``, ``length`` and ``record_id``."""
    ship_package(archives.sparkSession)
    names = ["archive", "offset", "length", "record_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(*(c.to_pylist() for c in batch.columns)):
                files, place = file_system(index)
                with files.open_input_stream(place) as stream:
                    lines = io.TextIOWrapper(io.BufferedReader(stream), "utf-8", newline="\n")
                    while part := lines.readlines(_PIECE):
                        offsets, lengths, ids = zip(*(line.rstrip("\n").split(" ", 2) for line in part))
                        yield pa.RecordBatch.from_arrays([pa.array([archive] * len(part)), pa.array(map(int, offsets), pa.int64()), pa.array(map(int, lengths), pa.int64()), pa.array(ids)], names)

    return archives.select("archive", "index").mapInArrow(read, "archive string, offset bigint, length bigint, record_id string")


_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("digest", pa.string()), ("size", pa.int64()), ("payload", pa.binary())])


def _parsed(data: bytes) -> dict:
    """The fields and content of one inflated record."""
    stream = io.BytesIO(data)
    fields = _fields(stream)
    http = _fields(stream)
    kind = fields["warc-type"]
    size = int(http["content-length"])
    return {
        "record_id": fields["warc-record-id"], "record_type": kind, "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
        "digest": fields["warc-payload-digest"].removeprefix("sha1:"), "size": size, "payload": stream.read(size) if kind == "response" else None,
    }


def read_records(places: DataFrame) -> DataFrame:
    """The records at ``places`` (``archive``, ``offset``, ``length``), each read by
    itself: id, type, the id it refers to, address, the digest and size that it
    states for the page's content, and the content, null for a ``revisit``."""
    ship_package(places.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source, rows, held = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != opened:
                    files, place = file_system(archive)
                    opened, source = archive, files.open_input_file(place)
                source.seek(offset)
                rows.append(_parsed(gzip.decompress(source.read(length))))
                held += len(rows[-1]["payload"] or b"")
                if held > 16 * _PIECE or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    stretch = F.floor(F.col("offset") / READ_BYTES)
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    ordered = places.select("archive", "offset", "length").repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, "record_id string, record_type string, refers_to string, url string, digest string, size bigint, payload binary")


def page_of(record: str):
    """The page id in a column of record ids; null for a page without one."""
    return F.nullif(F.url_decode(F.regexp_extract(record, "^<urn:page:(.*)>$", 1)), F.lit(""))
