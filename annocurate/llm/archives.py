"""Web archives: WARC records in ZIP packages, written and read in ranges.

A package holds the records as one stored member, each compressed by itself, and
an index of their places as another. Reading starts from the end of the file:
the central directory (or its 64-bit form) names the members, the index names
the records, and only the ranges asked for are fetched. Nothing is unpacked to
disk, and records of one package are read by many tasks.

Packages are written and read through ``pyarrow.fs``, so folders may be local
shared ones or in an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import math
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.storage import send_texts_in_small_batches, stored, work_folder

RECORDS_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
# A package is closed when it has grown to this size.
PACKAGE_BYTES = 1 << 30
# Neighbouring records fetched by one read, and what one task reads at least.
RANGE_BYTES = 4 << 20
TASK_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


class Member(NamedTuple):
    """A member of a ZIP file, as its directory describes it."""

    name: str
    method: int
    size: int
    header_at: int


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The members that the central directory of a ZIP file lists."""
    size = file.size()
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    length, start = struct.unpack("<II", tail[end + 12:end + 20])
    locator = tail[end - 20:end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        wide = _range(file, struct.unpack("<Q", locator[8:16])[0], 56)
        length, start = struct.unpack("<QQ", wide[40:56])
    directory, at, members = _range(file, start, length), 0, []
    while at < length:
        (method, packed, full, name_size, extra_size, note_size, header_at) = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        members.append(Member(name, method, *_wide_numbers(extra, full, packed, header_at)))
        at += 46 + name_size + extra_size + note_size
    return members


def _wide_numbers(extra: bytes, full: int, packed: int, header_at: int) -> tuple[int, int]:
    """Packed size and place of a member; 64-bit values stand in the extra field."""
    wide: Iterator[int] = iter(())
    while len(extra) >= 4:
        kind, length = struct.unpack("<HH", extra[:4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
        extra = extra[4 + length:]
    values = [next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header_at)]
    return values[1], values[2]


def stored_range(file: pa.NativeFile, member: Member) -> tuple[int, int]:
    """Start and length of a stored member's bytes in the file."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read in ranges")
    name_size, extra_size = struct.unpack("<26xHH", _range(file, member.header_at, 30))
    return member.header_at + 30 + name_size + extra_size, member.size


def _range(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(number: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit holds the HTTP header only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if number is None else number}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _parsed(record: bytes) -> tuple:
    """The columns of ``RECORD`` from one unpacked record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    given = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest(payload) != given:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            given, size, None if revisit else payload)


def _write_package(rows: Iterator[tuple], folder: str, date: str) -> Iterator[tuple[str, int, int]]:
    """Write rows into packages; yields the path, record count and bytes of each."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    row = next(rows, None)
    while row is not None:
        # A name of its own for each attempt: a repeated task never meets the files of the first.
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS_MEMBER, "w", force_zip64=True) as member:
                while row is not None and at < PACKAGE_BYTES:
                    record = _record(*row, date)
                    member.write(record)
                    index.append(f"{row[0]} {date} " + json.dumps({"offset": at, "length": len(record)}))
                    at += len(record)
                    row = next(rows, None)
            package.writestr(INDEX_MEMBER, "\n".join(index))
        yield f"{folder}/{name}", len(index), at


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page into new packages under ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the largest ID is written in full and the others refer to it. A null payload
    is empty; rows with a null ID, and all rows that repeat the largest one, are
    written in full. Returns ``(path, records, bytes)`` of the packages: those of tasks
    that failed or ran twice are not among them. An empty table writes none.
    """
    send_texts_in_small_batches(pages.sparkSession)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    owners = stored(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1")
                    .agg(F.max("id").alias("owner"), F.count("*").alias("copies"))
                    .where("copies > 1").select("sha1", "owner"), "repeated_payloads")
    refers = F.when(F.col("id") != F.col("owner"), F.col("owner")).alias("refers_to")
    planned = rows.join(owners, "sha1", "left").select("id", "url", "payload", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = ((c.as_py() for c in row) for b in batches for row in zip(*b.columns))
        for package in _write_package(map(tuple, values), folder, date):
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in package], ["path", "records", "bytes"])

    return stored(planned.mapInArrow(write, "path string, records long, bytes long"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of the packages in ``(path, bytes)``, as ``RECORD`` lists them.

    ``payload`` is null for revisits; digest and size are those of the full
    payload. A record that does not match its digest ends the job.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_file(place) as file:
                members = {m.name: m for m in zip_members(file)}
                start, _ = stored_range(file, members[RECORDS_MEMBER])
                lines = _range(file, *stored_range(file, members[INDEX_MEMBER])).decode().splitlines()
            starts, lengths = [], []
            for entry in (json.loads(line.split(" ", 2)[2]) for line in lines):
                if not starts or lengths[-1] >= RANGE_BYTES:
                    starts.append(start + entry["offset"])
                    lengths.append(0)
                lengths[-1] += entry["length"]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts)), pa.array(starts), pa.array(lengths)], ["path", "start", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for path, start, length in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_file(place) as file:
                raw, found = _range(file, start, length), []
            while raw:
                unpacker = zlib.decompressobj(wbits=31)
                found.append(_parsed(unpacker.decompress(raw)))
                raw = unpacker.unused_data
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    found = packages.select("path").mapInArrow(ranges, "path string, start long, length long")
    # The ranges are few small rows with much work behind each, so their number of
    # tasks follows from the bytes they name.
    total = packages.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
    return found.repartition(tasks, "path", "start").mapInArrow(records, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and say what the archive holds of it."""
    packages = write_archives(spark.read.parquet(f"{root}/pages.parquet"), work_folder(spark, "web_archives"))
    return read_archives(packages).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", "refers_to")
