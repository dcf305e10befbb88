"""Write pages as Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds the compression dictionary;
then follows one frame for each record.  A payload that several pages share is
stored once, in the response record of the smallest id; the other pages get
revisit records that refer to it.  Archives lie in a folder that all executors
reach: a local path, or any URI that pyarrow's file systems open.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.graph import materialize

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds a dictionary
ZSTD_MAGIC = 0xFD2FB528
DICTIONARY_SAMPLES = 400  # pages that the dictionary is trained on; any pages will do
DICTIONARY_BYTES = 32_768
ARCHIVE_BYTES = 1 << 30  # an archive is closed once it is longer than this
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, bytes long"
RECORD = "id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


NO_ID = 1 << 64  # stands for NULL; other ids have 64 bits


def _urn(number: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if number is None else number % (1 << 128))}>"


def _number(urn: str) -> int | None:
    number = uuid.UUID(urn.removeprefix("<urn:uuid:").removesuffix(">")).int
    return None if number == NO_ID else number - (1 << 128) if number >> 127 else number


def format_record(number: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(number),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else "%20" for c in url),
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Check one record's headers, lengths and digest, and return its fields."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not mark or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"missing headers {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content length {length} doesn't match a block of {len(rest) - 4} bytes")
    http, mark, payload = rest[:length].partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in http.decode().split("\r\n")[1:])}
    size, digest = int(fields["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if not mark or not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("payload doesn't match its length or digest")
    return {
        "id": _number(headers["warc-record-id"]), "record_type": headers["warc-type"], "url": headers.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload,
        "refers_to": _number(headers["warc-refers-to"]) if revisit else None,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of one archive, a frame at a time; a damaged or cut-off frame is an error."""
    data, dictionary = stream.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        content, data = stream.read(size), b""
        if len(content) != size:
            raise ValueError("the dictionary is cut off")
        if content[:4] == struct.pack("<I", ZSTD_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    number = 0
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError(f"record {number} is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        try:
            yield parse_record(b"".join(parts))
        except ValueError as error:
            raise ValueError(f"record {number}: {error}") from error
        number += 1


def train_dictionary(pages: DataFrame, body_col: str) -> bytes:
    """A dictionary from the beginnings of a few pages; empty if they are too few to train on."""
    rows = pages.select(F.substring(body_col, 1, 8192).alias("body")).where("length(body) > 0").limit(DICTIONARY_SAMPLES).collect()
    samples = [format_record(i, None, row["body"].encode(), None, "") for i, row in enumerate(rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", least_shared: int = 0
) -> DataFrame:
    """Write one record for each row, and return the archives written: ``(path, records, bytes)``.

    NULL bodies count as empty.  Rows without an id are written too, and never referred
    to; rows of one id and payload are all written as responses.  Payloads of at least ``least_shared`` bytes are
    stored once.  Archives of tasks that were lost and run again stay behind under
    their own names and aren't listed.
    """
    dictionary = train_dictionary(pages, body_col)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(body_col), F.lit("")).alias("body")
    ).withColumn("digest", F.when(F.octet_length("body") >= least_shared, F.unhex(F.sha1("body"))))
    shared = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and digest is not null")
    rows = rows.join(shared.select("digest", "first"), "digest", "left").select(
        "id", "url", "body", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        records = (row for batch in batches for row in zip(*batch.columns))
        row = next(records, None)
        while row:
            name = f"{uuid.uuid4().hex}.warc.zst"
            count = size = 0
            with system.open_output_stream(f"{root}/{name}") as out:
                if dictionary:
                    size += out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                while row and size < ARCHIVE_BYTES:
                    number, url, body, refers_to = (cell.as_py() for cell in row)
                    size += out.write(compressor.compress(format_record(number, url, body.encode(), refers_to, date)))
                    count += 1
                    row = next(records, None)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder.rstrip('/')}/{name}", "records": count, "bytes": size}])

    return materialize(rows.mapInArrow(write, MANIFEST))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, checked; without ``payloads`` that column is NULL."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with system.open_input_stream(name) as stream:
                for record in read_records(stream):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record)
                    held += len(record["payload"] or b"") + 200
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism * 2), "path")
    return spread.mapInArrow(read, RECORD)
