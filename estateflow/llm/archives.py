"""WARC archives compressed with a Zstandard dictionary of their own.

Each task writes the pages it reads to archives in a shared folder. An archive opens with
a skippable frame that holds a dictionary trained on the archive's first records; every
record is a frame of its own, so one can be read without those before it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.llm.shared_files import open_read, write_once

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records that a dictionary is trained on, in bytes: the first of each archive.
SAMPLE_BYTES = 4 << 20
# Payload per archive, in bytes, after which a task begins another.
ARCHIVE_BYTES = 256 << 20
PAGE = "urn:page:"


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a WARC record per page under ``folder`` and return the archives' paths and record counts.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload. Of pages
    with equal payloads of at least ``revisit_from`` bytes, the smallest ``page_id`` is
    written in full and the others as revisits of it. Rows that repeat this page_id are
    written in full too, as are pages without an id.

    The returned list is stored, so every archive in it was written once and completely.
    Attempts of tasks that were lost may leave further files, which the list doesn't name.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    copied = (
        pages.where((F.octet_length("html") >= revisit_from) & F.col("page_id").isNotNull())
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .select("sha1", "first_id")
    )
    pages = pages.join(copied, "sha1", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        rows = (row for batch in batches for part in _small(batch) for row in part.to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
            with write_once(path) as out:
                first, size = [], 0
                while row is not None and size < SAMPLE_BYTES:
                    first.append(_record(row, date))
                    size += len(first[-1])
                    row = next(rows, None)
                dictionary = _dictionary(first)
                raw = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
                count = len(first)
                for record in first:
                    out.write(compressor.compress(record))
                while row is not None and size < ARCHIVE_BYTES:
                    record = _record(row, date)
                    out.write(compressor.compress(record))
                    size, count = size + len(record), count + 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    written = pages.mapInArrow(run, "path string, n_records long")
    written.write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives: page, url, type, digest and length of the full payload, and what they refer to."""

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_read(path) as source:
                    rows, size = [], 0
                    for record in records(source):
                        rows.append(record)
                        size += len(record["payload"] or "")
                        if size > SAMPLE_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])
    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, columns)


def records(source) -> iter:
    """Records of one archive, from a binary file object."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("The archive has no dictionary in front")
    dictionary = zstandard.ZstdCompressionDict(source.read(length))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    text = io.BufferedReader(reader, 1 << 20)
    while text.readline():
        fields = _fields(text)
        block = io.BytesIO(text.read(int(fields["content-length"])))
        text.read(4)
        block.readline()
        http = _fields(block)
        full = fields["warc-type"] == "response"
        payload = block.read() if full else None
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if full and _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(f"Payload of {fields['warc-record-id']} is damaged")
        yield {
            "page_id": _page(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": None if full else _page(fields["warc-refers-to"]),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": digest,
            "payload": payload.decode() if full else None,
        }


def archive_folder(spark: SparkSession, root: str) -> str:
    """A folder under ``root`` that no other run uses."""
    return f"{root}/warc-{uuid.uuid4().hex}"


def _small(batch: pa.RecordBatch, rows: int = 64):
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _record(row: dict, date: str) -> bytes:
    payload = row["html"].encode()
    revisit = row["first_id"] is not None and row["page_id"] is not None and row["page_id"] != row["first_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(row['sha1']))}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["url"] is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"])
    if revisit:
        fields["WARC-Refers-To"] = f"<{PAGE}{row['first_id']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too similar records to train on
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], zstandard.DICT_TYPE_RAWCONTENT)


def _fields(lines) -> dict[str, str]:
    out = {}
    while line := lines.readline().strip():
        name, _, value = line.decode().partition(": ")
        out[name.lower()] = value
    return out


def _page(urn: str) -> int | None:
    digits = urn.strip("<>").removeprefix(PAGE)
    return int(digits) if digits else None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
