"""Web archives: WARC records in Zstandard with a dictionary of their own.

Every partition becomes one archive file. Its first frame is a skippable frame
that holds a Zstandard dictionary built from the first records; any reader finds
it there. Each record follows in a frame of its own, so that single records can
be read by their offset, and similar pages still share their common markup.

Spark's text writer puts the files on any storage it can reach, and its commit
protocol drops the files of failed tasks. The "line end" between frames is an
empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables
from ledgerspark.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # skippable frame 0x184D2A50 of length 0
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 3_000_000
PART_BYTES = 8_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(collection: str, page_id: int | None, url: str = "") -> str:
    """Record name: a checksum of the collection, then the page id. Pages
    without an id are named by their address under another checksum."""
    named = page_id is not None
    high = xxhash.xxh3_64_intdigest(f"{collection}/{'page' if named else 'address'}")
    low = page_id % 2**64 if named else xxhash.xxh3_64_intdigest(url)
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | low)}>"


def page_of(record: str, collection: str) -> int | None:
    """The page id in a record name, if it has one."""
    number = uuid.UUID(record.strip("<>")).int
    if number >> 64 != xxhash.xxh3_64_intdigest(f"{collection}/page"):
        return None
    low = number % 2**64
    return low - 2**64 if low >= 2**63 else low


def warc_record(collection: str, date: str, page_id: int | None, url: str, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = ["WARC-Type: response"]
    if refers_to is not None:
        kind = ["WARC-Type: revisit", f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(collection, refers_to)}"]
        payload = b""
    head = [
        "WARC/1.1",
        *kind,
        f"WARC-Record-ID: {record_id(collection, page_id, url)}",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + "".join(url.split()),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    return "\r\n".join([*head, "", ""]).encode() + http + payload + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the samples share; None if they are too few."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write(collection: str, date: str):
    columns = ["page_id", "url", "payload", "digest", "refers_to"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
        for batch in tables.text_parts(batches, PART_BYTES, "payload"):
            rows = zip(*(batch.column(c).to_pylist() for c in columns))
            yield [warc_record(collection, date, i, url, payload, digest, to) for i, url, payload, digest, to in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for part in records(batches):
            frames = []
            if compressor is None:
                sample, size = [], 0
                for record in part:
                    sample.append(record[:100_000])
                    size += len(sample[-1])
                    if size >= SAMPLE_BYTES:
                        break
                dictionary = build_dictionary(sample)
                if dictionary:
                    content = dictionary.as_bytes()
                    frames.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            frames.extend(map(compressor.compress, part))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["value"])

    return run


def write_archives(pages: DataFrame, path: str, collection: str = "pages", date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    The payload is the html in UTF-8; null is empty. Among records with equal
    payloads of at least ``revisit_from`` bytes the largest page_id is the
    response and the others revisit it. Rows without a page_id are always
    responses, and so are rows that repeat the id of a response. ``date`` is the
    time of capture that all records state.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    keys = rows.where((F.octet_length("payload") >= revisit_from) & F.col("page_id").isNotNull()).select("page_id", "digest")
    last = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    revisits = keys.join(last, "digest").where("page_id < refers_to").distinct()
    # Joined by page, not by payload, so that many equal payloads spread over all tasks.
    joined = rows.join(revisits, ["page_id", "digest"], "left")
    frames = joined.mapInArrow(_write(collection, date), "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record of one archive."""
    dictionary = None
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while version := lines.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := lines.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = lines.read(int(fields["content-length"]))
        if lines.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record doesn't end where its length says")
        yield fields, block


def _read(collection: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for fields, block in read_records(archive.as_buffer().to_pybytes()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, refers = fields["warc-payload-digest"].removeprefix("sha1:"), fields.get("warc-refers-to")
                    if refers is None:
                        size = len(payload)
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
                    else:
                        size = int(head.lower().rpartition(b"content-length:")[2])
                    page = page_of(fields["warc-record-id"], collection)
                    rows.append((page, fields["warc-target-uri"], fields["warc-type"], size, digest, refers and page_of(refers, collection)))
                for at in range(0, len(rows), 10_000):
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at : at + 10_000]), kinds)], names=names)

    return run


def read_archives(spark: SparkSession, path: str, collection: str = "pages") -> DataFrame:
    """One row per record of the archives below ``path``: page_id, url,
    record_type, payload_bytes, payload_digest (SHA-1 in base32), refers_to.
    Size and digest are those of the full payload, also for revisits. A damaged
    record is an error."""
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return files.mapInArrow(_read(collection), schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    path = f"{work_dir(spark, 'web-archives')}/files"
    write_archives(tables.read(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
