"""Dictionary-compressed web archives.

Every archive starts with a skippable Zstandard frame that holds the
dictionary, followed by one frame per record, so each record can be read alone.
Archives are written by Spark's text writer, which brings them to any storage
Spark can write and commits whole files only. The writer puts a separator after
each row; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import saved
from riboframe.session import scratch_table_path

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 2000
SAMPLE_BYTES = 16_384
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit leaves out the payload."""
    clean = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in page["url"] or "")
    payload = page["payload"] if page["refers_to"] is None else b""
    lines = [f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page['id']}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http;msgtype=response",
             f"X-Payload-Length: {page['size']}", f"Content-Length: {len(HTTP) + len(payload)}"]
    if clean:
        lines.append(f"WARC-Target-URI: {clean}")
    if page["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + HTTP + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, block[len(HTTP):int(fields["Content-Length"])]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write(dictionary: bytes, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        first = True
        for batch in batches:
            frames = [packer.compress(record(page, date)) for page in batch.to_pylist()]
            if first and frames:
                frames.insert(0, struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                first = False
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 100, level: int = 6) -> None:
    """Write every page as a WARC record to archives in the new folder ``path``.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id holds the payload and the others revisit it. Null pages have an
    empty payload. Rows that repeat both id and payload are all responses; rows
    without an id are never revisits nor revisited. The dictionary is built from
    at most SAMPLE_RECORDS pages, each cut to SAMPLE_BYTES for that purpose.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    source = source.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    sample = [bytes(r[0]) for r in source.where("size > 0").select(
        F.substring("payload", 1, SAMPLE_BYTES)).limit(SAMPLE_RECORDS).toLocalIterator()]
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    copied = saved(source.where(F.col("size") >= least_bytes).groupBy("digest")
                   .agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied")
    marked = source.join(copied, "digest", "left").withColumn(
        "refers_to", F.when(F.col("id") > F.col("original"), F.col("original"))).drop("original")
    marked = marked.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    frames = marked.mapInArrow(_write(build_dictionary(sample) if sample else b"", date, level), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(path)


def frames_of(data: bytes) -> Iterator[bytes]:
    """The decompressed records of an archive."""
    view, at, unpack = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME and size:
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        one = unpack.decompressobj()
        out, low = [], at
        while not one.eof:
            out.append(one.decompress(view[low:low + 65536]))
            low += 65536
        at = min(low, len(view)) - len(one.unused_data)
        yield b"".join(out)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def number(urn):
        return None if urn in (None, "<urn:page:None>") else int(urn[len("<urn:page:"):-1])

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        for data in batch.column("content"):
            rows, held = [], 0
            for one in frames_of(data.as_buffer()):
                fields, payload = parse(one)
                rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                             number(fields.get("WARC-Refers-To")), int(fields["X-Payload-Length"]),
                             fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                             payload if fields["WARC-Type"] == "response" else None))
                held += len(payload)
                if held > 1 << 22:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark, path: str) -> DataFrame:
    """The records of all archives in a folder; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, "id long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string, payload binary")


def archive_path(spark) -> str:
    """A fresh folder for archives on the session's shared storage."""
    return scratch_table_path(spark, "archives")
