"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with the WARC records
of about a megabyte, and a last skippable frame that lists the compressed and
plain size of every frame (the public seekable format). Any Zstandard reader
can unpack the whole file; with the seek table one frame is read alone. An
index maps each record to its bundle, frame and offset inside the frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import fresh_area
from quayside.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
REVISIT_BYTES = 1000  # equal payloads from this size on are stored once

# Numbers of the seekable format: the skippable frame's magic number and the seek table's.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, record_offset long, record_bytes long"
RECORD_SCHEMA = ("record_id string, page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, payload binary")


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path on it; Hadoop writes ``file:/`` with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record_name(page_id: int | None) -> str:
    """The record identifier of a page; a page without an id gets a random one."""
    return f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"


def warc_record(row: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the record holding it."""
    payload = row["payload"] or b""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{record_name(row['refers_to'])}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written: whole frames go out at once, the seek table at the end."""

    def __init__(self, filesystem: fs.FileSystem, path: str) -> None:
        self.path, self.frames, self.size = path, [], 0
        self.out = filesystem.open_output_stream(path, compression=None)

    def add_frame(self, plain: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(plain)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain)))
        self.size += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC))
        self.out.close()


def _write_bundles(folder: str, date: str):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        bundle, frame, places = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            bundle.add_frame(bytes(frame))
            rows = [(*p[:2], bundle.path.rsplit("/", 1)[1], len(bundle.frames) - 1, *p[2:]) for p in places]
            frame.clear()
            places.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), [pa.string(), pa.int64(), pa.string()] + [pa.int64()] * 3)],
                names=["record_id", "page_id", "bundle", "frame", "record_offset", "record_bytes"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                row["record_id"] = record_name(row["page_id"])
                record = warc_record(row, date)
                bundle = bundle or _Bundle(filesystem, f"{root}/{uuid.uuid4().hex}.warc.zst")
                places.append((row["record_id"], row["page_id"], len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    yield flush()
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if frame:
            yield flush()
        if bundle:
            bundle.close()
    return of_partition


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) under ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with
    the largest id is a response and the others revisit it. A null html is an
    empty payload; a page without an id is always a response. Every task
    attempt writes bundles of its own and the index names only those of
    finished tasks, so a lost executor leaves at most unused files.
    """
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    records = (records.withColumn("payload_digest", F.sha1("payload"))
               .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    copies = (records.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.max("page_id").alias("holder"), F.count("page_id").alias("n")).where("n > 1").drop("n"))
    named = (records.join(copies, "payload_digest", "left")
             .withColumn("refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder")))
             .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                     "payload_digest", "payload_bytes", "refers_to"))
    named.mapInArrow(_write_bundles(f"{folder}/bundles", date), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of an open bundle begins, and its compressed size."""
    size = source.size()
    frames, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    table = source.read_at(8 * frames, size - 9 - 8 * frames)
    found, at = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((at, packed))
        at += packed
    return found


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA`` in one WARC record; size and digest of a response come from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = fields["WARC-Record-ID"].strip("<>")
    number = lambda urn: int(urn.rsplit(":", 1)[1]) if urn.startswith("urn:page:") else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return (name, number(name), fields.get("WARC-Target-URI"), size, fields["WARC-Payload-Digest"].partition(":")[2],
                "revisit", number(fields["WARC-Refers-To"].strip("<>")), None)
    return (name, number(name), fields.get("WARC-Target-URI"), len(payload), hashlib.sha1(payload).hexdigest(),
            "response", None, payload)


def _read_frames(folder: str, with_payload: bool):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder)
        name, source, table = None, None, []
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for wanted in batch.to_pylist():
                if wanted["bundle"] != name:
                    name = wanted["bundle"]
                    source = filesystem.open_input_file(f"{root}/{name}")
                    table = seek_table(source)
                begin, size = table[wanted["frame"]]
                plain = zstandard.ZstdDecompressor().decompress(source.read_at(size, begin))
                rows = [parse_record(plain[p["record_offset"]:p["record_offset"] + p["record_bytes"]])
                        for p in wanted["places"]]
                if not with_payload:
                    rows = [(*r[:-1], None) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                                 names=[f.split()[0] for f in RECORD_SCHEMA.split(", ")])
    return of_partition


def read_bundles(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists (all of an archive or a selection), frame by frame."""
    frames = (index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("record_offset", "record_bytes")).alias("places"))
              .sortWithinPartitions("bundle", "frame"))
    return frames.mapInArrow(_read_frames(f"{folder}/bundles", with_payload), RECORD_SCHEMA)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record."""
    folder = fresh_area(spark, "page-archive")
    index = write_bundles(read_table(spark, tables_dir, "pages"), folder)
    return read_bundles(index, folder, with_payload=False).drop("record_id", "url", "payload")
