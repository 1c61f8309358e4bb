"""WARC records in ZIP packages: written by Spark tasks, found through the ZIP directory, read by range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import saved
from lakeforge.session import checkpoint_root
from lakeforge.sources import read_input

#: Payloads of fewer bytes are always stored; a revisit record would save nothing.
LEAST_REVISITED = 1000
#: Payloads that a reading task holds before it passes them on.
BATCH_BYTES = 1 << 25
DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
_PAGE = "urn:x-page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit carries the HTTP header alone and names the record that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <{_PAGE}{page_id}>" if page_id is not None else f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of the record and its block, which starts with the HTTP header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member, from the central directory of a ZIP or ZIP64 file."""
    start = max(0, size - 65_557)
    file.seek(start)
    tail = file.read(size - start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or 0xFFFFFFFF in (length, offset)) and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, offset = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(offset)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        sizes = struct.unpack_from("<II", directory, at + 20)
        name_length, extra_length, comment_length = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        stored = sizes[0]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                if sizes[1] == 0xFFFFFFFF:
                    next(wide)
                stored = next(wide) if sizes[0] == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + width:]
        if method == zipfile.ZIP_STORED:
            file.seek(header + 26)
            members[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), stored)
        at += 46 + name_length + extra_length + comment_length
    return members


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records, one ZIP package per task.

    Of pages with equal payloads of at least 1000 bytes, that with the largest id is stored and the others
    revisit it (pages that share the largest id are all stored). Returns ``path`` and ``records`` of the packages that
    belong to the result; a failed or repeated task leaves files that no row names.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = (full.where(F.length("payload") >= LEAST_REVISITED).groupBy("sha1")
                .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").select("sha1", "stored_id"))
    records = full.join(saved(repeated), "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
        .alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, index, offset = f"{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(DATA_MEMBER, "w", force_zip64=True) as member:
                for batch in batches:
                    for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "sha1", "refers_to"))):
                        data = gzip.compress(warc_record(*(v.as_py() for v in row), date), 6, mtime=0)
                        member.write(data)
                        index.append(json.dumps({"offset": offset, "length": len(data)}))
                        offset += len(data)
            package.writestr(INDEX_MEMBER, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return saved(records.mapInArrow(written, "path string, records long").where("records > 0"))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = zip_members(file, file.size())
                file.seek(members[INDEX_MEMBER][0])
                index = [json.loads(line) for line in file.read(members[INDEX_MEMBER][1]).splitlines()]
            start = members[DATA_MEMBER][0]
            yield pa.RecordBatch.from_pydict({"path": [path] * len(index), "offset": [start + x["offset"] for x in index],
                                              "length": [x["length"] for x in index]})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda uri: int(uri[len(_PAGE) + 1:-1]) if uri and uri.startswith(f"<{_PAGE}") else None
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())

    def found(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [
            "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    for batch in batches:
        at, file, rows, held = None, None, [], 0
        for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))):
            if path != at:
                if file:
                    file.close()
                store, name = fs.FileSystem.from_uri(path)
                at, file = path, store.open_input_file(name)
            file.seek(offset)
            headers, block = parse_record(gzip.decompress(file.read(length)))
            http, _, payload = block.partition(b"\r\n\r\n")
            kind = headers["WARC-Type"]
            if kind == "response":
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            else:
                size, payload = int(re.search(rb"(?i)content-length: (\d+)", http)[1]), None
                digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            rows.append((page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind,
                         page(headers.get("WARC-Refers-To")), payload))
            held += len(payload or b"")
            if held >= BATCH_BYTES:
                yield found(rows)
                rows, held = [], 0
        if file:
            file.close()
        if rows:
            yield found(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages in column ``path``, read by range through the ZIP directory and the index.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1; both of the full payload),
    ``record_type``, ``refers_to`` (page of the stored payload, for revisits) and ``payload`` (null for revisits).
    """
    tasks = max(archives.count(), archives.sparkSession.sparkContext.defaultParallelism)
    ranges = archives.select("path").repartition(tasks).mapInArrow(_listed, "path string, offset long, length long")
    return ranges.mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the archives back."""
    target = f"{checkpoint_root(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    return read_archives(write_archives(read_input(spark, folder, "pages"), target)).drop("payload")
