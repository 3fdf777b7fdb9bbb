"""Web archives packaged as ZIP files: written by tasks, then read record by record in place.

Each package holds a stored (not deflated) WARC member whose records are gzip members of their own, and an
index with the offset and length of every record. A reader therefore finds the member through the ZIP
directory and fetches single records by byte range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import scratch_path

PACKAGE_BYTES = 64 << 20
_WARC_MEMBER, _INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        header["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]|")
    if refers_to is not None:
        header |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers and payload facts of one WARC record; a revisit has no payload of its own."""
    head, _, rest = data.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")
    revisit = header["WARC-Type"] == "revisit"
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    number = lambda field: header.get(field, "").removeprefix(f"<{_RECORD_ID}").removesuffix(">")
    return {"page_id": int(number("WARC-Record-ID")) if number("WARC-Record-ID") else None,
            "url": header.get("WARC-Target-URI"), "record_type": header["WARC-Type"],
            "refers_to": int(number("WARC-Refers-To")) if revisit else None, "payload_bytes": size,
            "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "payload": None if revisit else payload}


class Member(NamedTuple):
    """A file inside a ZIP archive: where its local header begins and how it is stored."""

    name: str
    method: int
    size: int
    header_at: int


def zip_members(file, size: int) -> list[Member]:
    """Read the central directory of a ZIP archive, through its ZIP64 records where it has them."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    count, length, start = struct.unpack_from("<10xHII", tail, end)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<8xQ", tail, locator)[0])
        count, length, start = struct.unpack("<32xQQQ", file.read(56))
    file.seek(start)
    directory, at, members = file.read(length), 0, []
    for _ in range(count):
        method, stored, full, name_size, extra_size, comment_size, header_at = struct.unpack_from(
            "<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, i = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while i + 4 <= len(extra):
            tag, width = struct.unpack_from("<HH", extra, i)
            if tag == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, i + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header_at = next(wide) if header_at == 0xFFFFFFFF else header_at
            i += 4 + width
        members.append(Member(name, method, stored, header_at))
        at += 46 + name_size + extra_size + comment_size
    return members


def member_start(file, member: Member) -> int:
    """First byte of a stored member's data, behind its local header."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    file.seek(member.header_at)
    name_size, extra_size = struct.unpack("<26xHH", file.read(30))
    return member.header_at + 30 + name_size + extra_size


def write_package(sink, records: list[bytes], index: list[dict]) -> None:
    """Write one ZIP package with all ``records`` and their index as stored members."""
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
        package.writestr(_WARC_MEMBER, b"".join(records))
        package.writestr(_INDEX_MEMBER, "".join(json.dumps(entry) + "\n" for entry in index))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) in packages under ``folder``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that with the largest page_id
    becomes a response (so do its repeats) and the others revisit it. A null html is an empty payload, a
    null url is left out, and a row without page_id is a response if no row with the payload has one.
    Returns the stored list of packages (path, bytes, records); a task that is run again writes new
    packages, and only those of its successful run are listed. ``folder`` must be reachable from all
    executors through pyarrow's file systems.
    """
    spark, root = pages.sparkSession, scratch_path(pages.sparkSession, "archive-lists")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = payloads.withColumn("sha1", F.sha1("html"))
    (payloads.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
     .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
     .write.parquet(f"{root}/repeated"))
    known = payloads.join(spark.read.parquet(f"{root}/repeated"), "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        records, index, size = [], [], 0

        def flush():
            path, sink = f"{base}/{uuid.uuid4().hex}.wacz", io.BytesIO()
            write_package(sink, records, index)
            with store.open_output_stream(path) as out:
                out.write(sink.getbuffer())
            return pa.RecordBatch.from_pydict({"path": [path], "bytes": pa.array([sink.tell()], pa.int64()),
                                               "records": pa.array([len(index)], pa.int64())})

        store.create_dir(base, recursive=True)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = gzip.compress(warc_record(page_id, url, html.encode(), refers_to, date), 4, mtime=0)
                index.append({"url": url, "offset": size, "length": len(record), "filename": _WARC_MEMBER})
                records.append(record)
                size += len(record)
                if size >= package_bytes:
                    yield flush()
                    records, index, size = [], [], 0
        if index:
            yield flush()

    (known.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, bytes long, records long")
     .write.parquet(f"{root}/packages"))
    return spark.read.parquet(f"{root}/packages")


def read_archives(packages: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read every record of the listed ``packages`` (path, bytes) by byte range.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest and, with
    ``with_payload``, payload (null for revisits). Digest and size always describe the full payload.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * with_payload
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
              + ", payload binary" * with_payload)
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for path, size in ((p, s) for b in batches for p, s in zip(b["path"].to_pylist(), b["bytes"].to_pylist())):
            with store.open_input_file(path) as file:
                members = {m.name: m for m in zip_members(file, size)}
                file.seek(member_start(file, members[_INDEX_MEMBER]))
                index = [json.loads(line) for line in file.read(members[_INDEX_MEMBER].size).splitlines()]
                starts = {name: member_start(file, members[name]) for name in {x["filename"] for x in index}}
                for first in range(0, len(index), 500):
                    found = []
                    for entry in index[first:first + 500]:
                        file.seek(starts[entry["filename"]] + entry["offset"])
                        found.append(parse_record(gzip.decompress(file.read(entry["length"]))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[name] for x in found], kind) for name, kind in zip(names, types)], names=names)

    spread = packages.select("path", "bytes").repartition(packages.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(read, schema)
