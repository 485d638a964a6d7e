"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with a
seek table (a skippable frame that other Zstandard tools ignore), and an index
maps every record to its frame and its place inside the frame. One record is thus
read by one seek and one small decompression, whole bundles frame by frame.

Executors write and read bundles directly in the shared folder they are given. A
task that runs again writes bundles of its own, and the index names those that count.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.tables import read, stored
from stridelake.session import scratch_location

FRAME_BYTES = 1 << 18
#: Seek table of the seekable Zstandard format: skippable frame, then its closing number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: of equal payloads, the largest ``page_id`` is kept.

    The others, if the payload has at least ``min_bytes``, refer to it. A null page
    text is an empty payload. Rows that repeat a kept ``page_id`` are kept as well.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = (rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least"), F.count("*").alias("n"))
                .where("n > 1 and kept is not null").select("digest", "kept"))
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.coalesce("page_id", F.lit(-1)) != F.col("kept"), F.col("kept")).alias("refers_to"))


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def to_record(row: dict) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    payload = row["html"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(row["page_id"]),
              "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()}
    if row["url"]:
        fields["WARC-Target-URI"] = "".join(row["url"].split())
    if revisit:
        fields |= {"WARC-Refers-To": record_id(row["refers_to"]), "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_records(frame: bytes) -> Iterator[tuple]:
    """Rows as in ``RECORDS`` of a decompressed frame; raises ValueError where a payload fails its digest."""
    at = 0
    while at < len(frame):
        start = frame.index(b"\r\n\r\n", at) + 4
        head = fields_of(frame[at:start - 4])
        end = start + int(head["Content-Length"])
        body = frame.index(b"\r\n\r\n", start) + 4
        size = int(fields_of(frame[start:body - 4])["Content-Length"])
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        payload = None if head["WARC-Type"] == "revisit" else frame[body:end]
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
        source = head.get("WARC-Refers-To")
        yield (page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
               page_of(source) if source else None, size, digest, payload)
        at = end + 4


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows, strict=True) if rows else [()] * len(schema), schema.types, strict=True)], schema=schema)


INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("file", pa.string())] + [(name, pa.int64()) for name in (
    "frame_start", "frame_bytes", "record_start", "record_bytes")])
RECORDS_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def write_bundles(marked: DataFrame, folder: str, bundle_bytes: int = 64 << 20) -> DataFrame:
    """Write rows of ``mark_revisits`` to bundles of about ``bundle_bytes`` of text in ``folder``.

    Returns the stored index, one row per record, columns as in ``INDEX``. A task
    holds one frame at a time. Every attempt of a task has files of its own.
    """
    total = marked.agg(F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()[0]
    bundles = total // bundle_bytes + 1
    parts = max(bundles, int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bundle = F.pmod(F.xxhash64("page_id", "url"), F.lit(parts)).alias("bundle")
    dealt = marked.select("*", bundle).repartition(parts, "bundle").sortWithinPartitions("bundle", "page_id", "url", "digest")

    def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                yield from batch.slice(start, 64).to_pylist()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        for number, rows in groupby(rows_in(batches), key=lambda row: row["bundle"]):
            name = f"pages-{number:08d}-{TaskContext.get().taskAttemptId()}.warc.zst"
            index, table, frame, held, start = [], [], bytearray(), [], 0
            compress = zstandard.ZstdCompressor(level=3).compress
            with files.open_output_stream(f"{base}/{name}", compression=None) as out:
                def close_frame() -> None:
                    nonlocal start
                    packed = compress(bytes(frame))
                    out.write(packed)
                    table.append((len(packed), len(frame)))
                    index.extend((page, name, start, len(packed), at, size) for page, at, size in held)
                    start += len(packed)
                    frame.clear()
                    held.clear()

                for row in rows:
                    record = to_record(row)
                    held.append((row["page_id"], len(frame), len(record)))
                    frame += record
                    if len(frame) >= FRAME_BYTES:
                        close_frame()
                if frame:
                    close_frame()
                entries = b"".join(struct.pack("<II", *sizes) for sizes in table)
                out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0, SEEKABLE))
            yield batch_of(index, INDEX_ARROW)

    return stored(dealt.mapInArrow(write, INDEX), "warc-index")


def frames_of(file) -> Iterator[tuple[int, int]]:
    """``(start, bytes)`` of a bundle's frames, from the seek table at its end."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    start = 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        yield start, packed
        start += packed


def read_bundles(files: DataFrame, folder: str) -> DataFrame:
    """All records, columns as in ``RECORDS``, of the bundles that the column ``file`` names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{base}/{name}") as file:
                    for start, size in list(frames_of(file)):
                        file.seek(start)
                        yield batch_of(list(parse_records(zstandard.decompress(file.read(size)))), RECORDS_ARROW)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file").distinct().repartition(tasks, "file").mapInArrow(run, RECORDS)


def fetch(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index point to, each by a seek to its frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as file:
                    file.seek(row["frame_start"])
                    frame = zstandard.decompress(file.read(row["frame_bytes"]))
                part = frame[row["record_start"]:row["record_start"] + row["record_bytes"]]
                yield batch_of(list(parse_records(part)), RECORDS_ARROW)

    return index.mapInArrow(run, RECORDS)


def run_warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read the archives back and list their records."""
    folder = scratch_location(spark, "warc")
    index = write_bundles(mark_revisits(read(spark, root, "pages")), folder)
    return read_bundles(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
