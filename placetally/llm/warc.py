"""WARC archives: written record by record, read back even when damaged.

Every record is its own gzip member, so a reader can start at any of them. The
salvage reader checks each record (gzip sum, version line, length, closing
blank lines, block and payload digests). Where a check fails it searches for
the next member or version line from which a whole record can be read, goes on
from there, and reports the bytes in between as a quarantined gap.

Of records with equal payloads, the one with the largest id holds the payload;
the others are ``revisit`` records that refer to it.

Defined results: a null payload is an empty one; a record without an address
has no target header; rows that repeat both id and payload are each written.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs as files
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.scratch import scratch_path, written

#: A new archive file is begun beyond this many bytes.
FILE_BYTES = 64 << 20
#: Payload bytes handed to Spark at a time.
BATCH_BYTES = 16 << 20
_CHUNK = 1 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "path string, offset bigint, end bigint, record_type string, record_id bigint, refers_to bigint, uri string, "
    "payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def _open(uri: str) -> tuple[files.FileSystem, str]:
    """The file system of a path, and the path within it."""
    return files.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", uri))


def sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id, uri: str | None, payload: bytes, refers_to=None) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri),
        "WARC-Profile": _REVISIT if refers_to is not None else None,
        "WARC-Refers-To": f"<urn:record:{refers_to}>" if refers_to is not None else None,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, record_id: str, uri: str, payload: str) -> DataFrame:
    """Write one record per row and return the archives: path, records.

    Only files listed in the result belong to it: a task that is run again
    writes new files and leaves those of its lost attempt unlisted.
    """
    rows = pages.select(
        F.col(record_id).alias("id"), F.col(uri).alias("uri"), F.coalesce(F.col(payload), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = written(
        rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-payloads"
    )
    linked = rows.join(repeated, "digest", "left").select(
        "id", "uri", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to")
    )
    folder = scratch_path(pages, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        system.create_dir(path)
        out, done = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                number = None if pd.isna(row.id) else int(row.id)
                out.write(_member(record_bytes(number, row.uri, row.payload.encode("utf-8", "replace"), refers_to)))
                count += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    done.append((f"{folder}/{name}", count))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count))
        yield pd.DataFrame(done, columns=["path", "records"])

    return written(linked.mapInPandas(write, "path string, records bigint"), "warc-files")


def _check(data: bytes, whole: bool) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record at the start of ``data``."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no version line or unfinished headers")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no length")
    block, tail = rest[: int(length)], rest[int(length): int(length) + 4]
    if len(block) < int(length) or tail != b"\r\n\r\n" or whole and len(rest) > int(length) + 4:
        raise ValueError("wrong length")
    if headers.get("warc-block-digest", "").startswith("sha1:") and headers["warc-block-digest"][5:] != sha1(block):
        raise ValueError("wrong block digest")
    return headers, block, len(head) + 4 + int(length) + 4


def _record_at(file, offset: int, size: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``offset``; ValueError if damaged."""
    file.seek(offset)
    data = file.read(_CHUNK)
    if data[:2] == b"\x1f\x8b":
        unpack, parts, end = zlib.decompressobj(wbits=31), [], offset
        while data and not unpack.eof:
            try:
                parts.append(unpack.decompress(data))
            except zlib.error as bad:
                raise ValueError(f"damaged gzip member: {bad}") from bad
            end += len(data) - len(unpack.unused_data)
            data = b"" if unpack.eof else file.read(_CHUNK)
        if not unpack.eof:
            raise ValueError("unfinished gzip member")
        return *_check(b"".join(parts), True)[:2], end
    length = re.match(rb"WARC/1\.[01]\r\n(?s:.*?)\r\n(?i:content-length):[ \t]*([0-9]{1,18})[ \t]*\r\n", data)
    if not length:
        raise ValueError("no record here")
    need = data.find(b"\r\n\r\n") + 4 + int(length[1]) + 4
    if offset + need > size:
        raise ValueError("wrong length")
    headers, block, used = _check(data + file.read(max(0, need - len(data))), False)
    return headers, block, offset + used


def _next_start(file, offset: int) -> int | None:
    """The next place from ``offset`` on where a record may begin."""
    while True:
        file.seek(offset)
        data = file.read(_CHUNK)
        if found := _START.search(data):
            return offset + found.start()
        if len(data) < _CHUNK:
            return None
        offset += len(data) - 9


def salvage(file, size: int) -> Iterator[tuple]:
    """All whole records of an archive and the gaps between them.

    Yields (start, end, headers, block), or (start, end, problem, None).
    """
    offset = 0
    while offset < size:
        try:
            headers, block, end = _record_at(file, offset, size)
        except ValueError as bad:
            problem, start, end = str(bad), offset, None
            while end is None:
                offset = _next_start(file, offset + 1)
                if offset is None:
                    yield start, size, problem, None
                    return
                try:
                    headers, block, end = _record_at(file, offset, size)
                except ValueError:
                    continue
            yield start, offset, problem, None
        yield offset, end, headers, block
        offset = end


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?[0-9]+)>", urn or "")
    return int(found[1]) if found else None


def _row(path: str, start: int, end: int, headers, block: bytes | None) -> tuple:
    """A row of ``RECORDS``."""
    if block is None:
        return path, start, end, "gap", None, None, None, None, None, None, headers
    kind, payload, problem = headers.get("warc-type"), block, None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    length = len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})", http)
        length = int(stated[1]) if kind == "revisit" and stated else len(payload)
    if kind == "revisit":
        payload = None
    elif digest and digest != sha1(payload):
        problem = "wrong payload digest"
    return (path, start, end, kind, _number(headers.get("warc-record-id")), _number(headers.get("warc-refers-to")),
            headers.get("warc-target-uri"), length, digest or None, payload, problem)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records and gaps (``record_type`` gap) of the archives at ``path``."""
    columns = [field.split()[0] for field in RECORDS.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        return out.astype({c: "Int64" for c in ("offset", "end", "record_id", "refers_to", "payload_bytes")})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                rows, held = [], 0
                for found in salvage(file, file.size()):
                    rows.append(_row(path, *found))
                    held += len(found[3] or b"")
                    if held >= BATCH_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    # Archives are few and large: deal them out one by one.
    paths = archives.select("path")
    return paths.repartition(max(1, min(paths.count(), 10_000))).mapInPandas(read, RECORDS)
