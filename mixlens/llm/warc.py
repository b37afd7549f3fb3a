"""WARC archives in seekable Zstandard bundles.

Records are grouped into Zstandard frames that decompress independently. A
bundle ends in a skippable frame with a seek table of its frames' sizes, so
ordinary tools still read it from start to end. An index maps every record to its
bundle, frame and offset inside the frame; one record costs one small read.
Pages with a payload already archived become revisit records without payload.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.corpus import in_tasks, pieces, stored
from mixlens.session import new_run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# Payloads under this size are archived again rather than referred to.
LEAST_SHARED = 100

# Seekable format: a skippable frame of (compressed, plain) sizes, closed by count, flags and magic.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id long, record_type string, bundle string, frame int, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a shared folder; ``file:/x`` and ``file:///x`` are the same."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps its HTTP header, which tells the payload's length, but no payload."""
    digest = sha256(payload).hexdigest()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record as a row of ``RECORD``; a revisit's payload is None."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    kind = fields["WARC-Type"]
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": kind,
        "refers_to": page("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"],
        "payload": payload if kind == "response" else None,
    }


class _Bundle:
    """A bundle being written: full frames go out at once, the seek table at the end."""

    def __init__(self, folder: str):
        store, path = _open(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        store.create_dir(path, recursive=True)
        self.file = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frame, self.sizes, self.written = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame the record is in and its offset there."""
        place = len(self.sizes), len(self.frame)
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.file.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.written += len(packed)
            self.frame.clear()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.file.close()


def read_seek_table(file: pa.NativeFile, size: int) -> list[tuple[int, int]]:
    """Where each frame starts and how many bytes it takes, from the end of a bundle."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    table, frames, at = file.read(8 * count), [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        frames.append((at, packed))
        at += packed
    return frames


def write_archive(
    pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Archive every row of ``pages`` in bundles under ``folder``; returns the stored index.

    Of pages with equal payloads of at least 100 bytes the one with the smallest
    key is a response and the others revisit it. Smaller and NULL (empty)
    payloads are always responses, as are rows without a key. A bundle that a
    lost task left behind is in no index and is never read.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    large = rows.where(F.octet_length("html") >= LEAST_SHARED).select("key", "digest").distinct()
    first = large.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = large.join(first, "digest").where("key > refers_to").select("key", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in pieces(batches, "html"):
            out = []
            for row in batch.to_pylist():
                bundle = bundle or _Bundle(folder)
                record = record_bytes(row["key"], row["url"], row["html"], row["refers_to"], date)
                kind = "response" if row["refers_to"] is None else "revisit"
                out.append((row["key"], kind, bundle.name, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if out:
                types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
                names = [c.split()[0] for c in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
        if bundle:
            bundle.close()

    # Joined on the key, not the digest: copies of one payload stay spread out.
    return stored(in_tasks(rows.join(again, ["key", "digest"], "left").drop("digest"), write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that rows of an index point to, one row each; any subset of an index will do."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        unpack = zstandard.ZstdDecompressor()
        bundle, frame, file, plain = None, None, None, b""
        schema = pa.schema(
            [(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in RECORD.split(", ")]
        )
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    bundle, frame = row["bundle"], None
                    file = store.open_input_file(f"{path}/{bundle}")
                    frames = read_seek_table(file, file.size())
                if row["frame"] != frame:
                    frame = row["frame"]
                    at, length = frames[frame]
                    file.seek(at)
                    plain = unpack.decompress(file.read(length))
                record = parse_record(plain[row["offset"] : row["offset"] + row["length"]])
                if record["payload"] is not None:
                    if sha256(record["payload"]).hexdigest() != record["payload_digest"]:
                        raise ValueError(f"record {record['page_id']} in {bundle} is damaged")
                    if not payloads:
                        record["payload"] = None
                out.append(record)
                size += row["length"] if payloads else 0
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    placed = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "offset")
    return in_tasks(placed, read, RECORD)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for the bundles of one archive, under the cluster's shared folder."""
    return f"{new_run_dir(pages.sparkSession, 'warc')}/bundles"
