"""Web archives (WARC) whose records are compressed one by one with a shared dictionary.

Each archive starts with a skippable Zstandard frame that holds a dictionary built
from the archive's own records; every record follows as a frame of its own, so a
reader can start at any of them. A page whose payload another page already has
becomes a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.runs import Saved

LEAST_REVISIT = 1000  # bytes from which an equal payload is stored once
ARCHIVE_BYTES = 24 << 20  # records are gathered up to this size, then written as one archive
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20  # of an archive's records, how much the dictionary is trained on

_SKIPPABLE = 0x184D2A5D
_PAGE, _NO_PAGE = 0x706F73746C8E8000 << 64 | 1 << 127, 0x706F73746C8E8001 << 64 | 1 << 127


def _record_id(page_id: int | None) -> str:
    """A record id that holds the page id in its last 64 bits."""
    n = _NO_PAGE if page_id is None else _PAGE | page_id & (1 << 64) - 1
    return f"<{uuid.UUID(int=n).urn}>"


def _page_id(record_id: str) -> int | None:
    n = uuid.UUID(record_id.strip("<>")).int
    low = n & (1 << 64) - 1
    return None if n >> 64 == _NO_PAGE >> 64 else low - (low >> 63 << 64)


def record(kind: str, date: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {date}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_record(date: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = {"WARC-Record-ID": _record_id(page_id), "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", date, headers, http + payload)
    headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return record("revisit", date, headers, http)


def _dictionary(records: list[bytes]) -> zstd.ZstdCompressionDict | None:
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in records[::step]], k=512, d=8)
    except zstd.ZstdError:  # too few or too small records to learn from
        return None


def write_archive(path: str, records: list[bytes]) -> None:
    known = _dictionary(records)
    compress = zstd.ZstdCompressor(dict_data=known) if known else zstd.ZstdCompressor()
    where, name = fs.FileSystem.from_uri(path)
    with where.open_output_stream(name) as out:
        content = known.as_bytes() if known else b""
        out.write(struct.pack("<II", _SKIPPABLE, len(content)) + content)
        for r in records:
            out.write(compress.compress(r))


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one at a time."""
    where, name = fs.FileSystem.from_uri(path)
    with where.open_input_stream(name) as raw:
        _, size = struct.unpack("<II", raw.read(8))
        known = zstd.ZstdCompressionDict(raw.read(size)) if size else None
        reader = zstd.ZstdDecompressor(dict_data=known).stream_reader(raw, read_across_frames=True)
        left = b""

        def take(n: int) -> bytes:
            nonlocal left
            parts, there = [left], len(left)
            while there < n:
                more = reader.read(max(1 << 16, n - there))
                if not more:
                    raise EOFError(f"{path} ends within a record")
                parts.append(more)
                there += len(more)
            data = b"".join(parts)
            left = data[n:]
            return data[:n]

        while left or (left := reader.read(1 << 16)):
            while (end := left.find(b"\r\n\r\n")) < 0:
                more = reader.read(1 << 16)
                if not more:
                    raise EOFError(f"{path} ends within a header")
                left += more
            lines = take(end + 4).decode().split("\r\n")
            headers = dict(x.split(": ", 1) for x in lines[1:] if x)
            yield headers, take(int(headers["Content-Length"]) + 4)[:-4]


def archived(pages: DataFrame, date: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id`` long, ``url``, ``html``) as archives and read them back.

    One row per row of ``pages``: ``page_id``, ``payload_bytes``, ``payload_digest``
    (SHA-1 in hex), ``record_type``, ``refers_to`` and the ``archive`` that holds it.
    Of equal payloads of at least 1000 bytes, the one with the largest ``page_id`` is
    a response and the others revisit it; rows that repeat that id are responses too.
    A null html is an empty payload. A null ``page_id`` revisits if it can.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    saved = Saved(spark, "archives")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    again = (
        rows.where(F.length("payload") >= LEAST_REVISIT).groupBy(F.col("digest").alias("_digest"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("_first")).where("n > 1")
    )
    rows = rows.join(again, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to")
    )
    folder = f"{saved.folder}/warc"
    where, name = fs.FileSystem.from_uri(folder)
    where.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, records, size = TaskContext.get(), 0, [], 0

        def close() -> pa.RecordBatch:
            # An attempt that is repeated writes other files; only those of finished tasks get listed.
            path = f"{folder}/pages-{task.partitionId():06}-{task.taskAttemptId()}-{number:04}.warc.zst"
            about = record("warcinfo", date, {"WARC-Record-ID": f"<{uuid.uuid4().urn}>", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
            write_archive(path, [about, *records])
            return pa.RecordBatch.from_pydict({"archive": [path], "records": [len(records)]})

        for batch in batches:
            for x in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                records.append(_page_record(date, *(v.as_py() for v in x)))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    number, records, size = number + 1, [], 0
        if records:
            yield close()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                out = []
                for headers, block in read_archive(path):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest, refers = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), headers.get("WARC-Refers-To")
                    if refers is None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: a payload differs from its digest")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    out.append((_page_id(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], refers and _page_id(refers), path))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive"]
    listed = saved(rows.mapInArrow(write, "archive string, records long"), "archives")
    return listed.repartition(max(1, listed.count()), "archive").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string"
    )
