"""Web archives (WARC) in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each holding a few whole
records, and ends with a seek table in the published seekable format: a
skippable frame that lists the size of every frame.  Any Zstandard tool can
unpack a bundle; a reader that wants one record finds its frame through the
table and unpacks that frame alone.  The index maps each record's id to its
bundle, its frame and its place in the frame.

A payload that several pages share is stored once, with the page of the
smallest id; the other pages get ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import new_folder

BUNDLE_BYTES = 64 << 20
FRAME_BYTES = 256 << 10
DATE = "1970-01-01T00:00:00Z"  # pages carry no crawl time

# The seekable format: a skippable frame, whose last bytes are the number of frames, a descriptor and a magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id bigint, record_id string, bundle string, frame int, start bigint, length bigint"
RECORD = "page_id bigint, record_id string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    """The same for each writing of a page, so a revisit can name its response."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{payload_digest}')}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisits: bool) -> tuple[str, bytes]:
    """One record's id and bytes."""
    hashed = digest(payload)
    own = record_id(page_id, hashed)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisits else http + payload
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": own,
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha1:{hashed}",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        # A line break would end the header field, so white space and control characters are escaped.
        fields["WARC-Target-URI"] = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    if revisits:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(first_id, hashed)
        fields["WARC-Refers-To-Page-ID"] = first_id
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return own, b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, block and start of each record in an unpacked frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield fields, frame[end + 4 : stop], at
        at = stop + 4


class BundleWriter:
    """Writes records to one bundle, a frame at a time."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.packer, self.waiting, self.sizes, self.written = zstandard.ZstdCompressor(level=3), bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its place there."""
        if self.waiting and len(self.waiting) + len(record) > self.frame_bytes:
            self.end_frame()
        place = len(self.sizes), len(self.waiting)
        self.waiting += record
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.waiting))
        self.sink.write(packed)
        self.sizes.append((len(packed), len(self.waiting)))
        self.written += len(packed)
        self.waiting.clear()

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *x) for x in self.sizes)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE))
        self.sink.close()


class BundleReader:
    """Reads single frames of a bundle, found through its seek table."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        source.seek(end - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("no seek table at the end of the bundle")
        source.seek(end - 9 - 8 * frames)
        self.sizes = list(struct.iter_unpack("<II", source.read(8 * frames)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        self.source.seek(self.starts[number])
        return zstandard.ZstdDecompressor().decompress(self.source.read(self.sizes[number][0]))


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


def _write(folder: str, bundle_bytes: int, frame_bytes: int):
    """Task over pages: bundles with new names, so a task that runs again never touches a finished bundle."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        writer, name = None, ""
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
                own, record = write_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["first_id"], page["revisits"])
                frame, start = writer.add(record)
                index.append({"page_id": page["page_id"], "record_id": own, "bundle": name, "frame": frame, "start": start, "length": len(record)})
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            if index:
                yield pa.RecordBatch.from_pylist(index, pa.schema([
                    ("page_id", pa.int64()), ("record_id", pa.string()), ("bundle", pa.string()),
                    ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                ]))
        if writer is not None:
            writer.close()

    return task


def _read(folder: str, with_payload: bool):
    """Task over names of bundles: all their records."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with store.open_input_file(f"{root}/{name}") as source:
                    reader = BundleReader(source)
                    for frame in range(len(reader.sizes)):
                        rows = [
                            {
                                "page_id": number(fields.get("WARC-Page-ID")), "record_id": fields["WARC-Record-ID"],
                                "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To-Page-ID")),
                                **_payload(fields, block, with_payload),
                            }
                            for fields, block, _ in read_records(reader.frame(frame))
                        ]
                        yield pa.RecordBatch.from_pylist(rows, pa.schema([
                            ("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                        ]))

    return task


def _payload(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    """A response's payload, measured anew; what a revisit's header says of the payload that it repeats."""
    if fields["WARC-Type"] == "revisit":
        return {"payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None}
    payload = block.split(b"\r\n\r\n", 1)[1]
    return {"payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload if with_payload else None}


def write_archives(pages: DataFrame, folder: str | None = None, bundle_bytes: int = BUNDLE_BYTES, frame_bytes: int = FRAME_BYTES) -> tuple[str, DataFrame]:
    """Write every page (``page_id``, ``url``, ``html``) as a record; returns the folder and the index of records.

    A NULL ``html`` is an empty payload.  Rows that share the smallest id of
    their payload are all responses.  A NULL id ranks after all others, and a NULL ``url`` is left out of the record.  ``folder`` is one that all
    executors can reach, by default a new one in the session's shared folder.  Only bundles
    that the index names are complete.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    store, root = _store(folder)
    store.create_dir(root)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("payload_hash", F.sha2("html", 256))
    firsts = rows.groupBy("payload_hash").agg(F.min("page_id").alias("first_id"))
    dealt = rows.join(firsts, "payload_hash").select(
        "page_id", "url", "html", "first_id", (~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("revisits")
    )
    index = dealt.mapInArrow(_write(folder, bundle_bytes, frame_bytes), INDEX)
    path = new_folder(spark, "archive-index")
    index.write.parquet(path)
    return folder, spark.read.schema(index.schema).parquet(path)


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the bundles that the index names, frame by frame."""
    # A name is short, but there is a whole bundle to read behind it: names are spread over a fixed number of tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("bundle").distinct().repartition(tasks, "bundle").mapInArrow(_read(folder, with_payload), RECORD)


def find_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of an index, or of a selection of its rows, unpacking only the frames that hold them."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['bundle']}") as source:
                    frame = BundleReader(source).frame(row["frame"])
                found.append({"record_id": row["record_id"], "record": frame[row["start"] : row["start"] + row["length"]]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("record_id", pa.string()), ("record", pa.binary())]))

    return index.mapInArrow(task, "record_id string, record binary")
