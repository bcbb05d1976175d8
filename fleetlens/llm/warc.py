"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each of about ``FRAME`` bytes of
whole records, so any tool that knows Zstandard unpacks it to a plain WARC file. Two
skippable frames follow: an index that maps record ids to frame, offset and length, and
the seek table of the seekable format, in the file's last bytes. One record is thus read
by unpacking one frame.

Of records with equal payloads only one keeps it; the others are ``revisit`` records that
name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.binary_files import read_files, write_files

#: Bytes of records in a frame, and in a bundle, about.
FRAME, BUNDLE = 1 << 20, 1 << 26
SKIPPABLE_INDEX, SKIPPABLE_SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEKABLE = struct.pack("<I", 0x8F92EAB1)
INDEX = np.dtype([("record", "<i8"), ("frame", "<u4"), ("offset", "<u4"), ("length", "<u4")])


def base32_sha1(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the answer's head but not its payload."""
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = answer if refers_to is not None else answer + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if page is None else f"<urn:page:{page}>",
        # control characters and blanks would break the head's lines
        "WARC-Target-URI": url and re.sub(r"[\0-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(sha1)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A bundle under construction."""

    def __init__(self):
        import zstandard

        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[tuple[int, int, int, int]] = []
        self.held, self.n_held, self.n_all = [], 0, 0

    def add(self, page: int | None, data: bytes) -> None:
        if page is not None:
            self.index.append((page, len(self.sizes), self.n_held, len(data)))
        self.held.append(data)
        self.n_held += len(data)
        self.n_all += len(data)
        if self.n_held >= FRAME:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.held:
            self.frames.append(self.packer.compress(b"".join(self.held)))
            self.sizes.append((len(self.frames[-1]), self.n_held))
            self.held, self.n_held = [], 0

    def close(self) -> bytes:
        self._close_frame()
        index = np.array(self.index, INDEX).tobytes()
        index += struct.pack("<I", len(index))
        table = np.array(self.sizes, "<u4").tobytes() + struct.pack("<IB", len(self.sizes), 0) + SEEKABLE
        return b"".join([
            *self.frames,
            struct.pack("<II", SKIPPABLE_INDEX, len(index)), index,
            struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)), table,
        ])


def frames_of(content: bytes) -> tuple[np.ndarray, int]:
    """Where each frame starts, its size, and its size unpacked; and where the seek table starts."""
    if content[-4:] != SEEKABLE:
        raise ValueError("not a seekable bundle")
    (n,) = struct.unpack("<I", content[-9:-5])
    sizes = np.frombuffer(content, "<u4", 2 * n, len(content) - 9 - 8 * n).reshape(-1, 2).astype("i8")
    return np.column_stack([np.cumsum(sizes[:, 0]) - sizes[:, 0], sizes]), len(content) - 17 - 8 * n


def unpack_frame(content: bytes, frame: np.ndarray) -> bytes:
    import zstandard

    start, size, full = frame.tolist()
    return zstandard.ZstdDecompressor().decompress(content[start : start + size], max_output_size=full)


def find_record(content: bytes, page: int) -> bytes | None:
    """A page's record, from its frame alone."""
    frames, end = frames_of(content)
    (size,) = struct.unpack("<I", content[end - 4 : end])
    index = np.frombuffer(content, INDEX, size // INDEX.itemsize, end - 4 - size)
    for _, frame, offset, length in index[index["record"] == page].tolist():
        return unpack_frame(content, frames[frame])[offset : offset + length]
    return None


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Head, payload, and full length of the payload of each record."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body) + 4
        full = int(re.search(rb"Content-Length: (\d+)", data[body:payload])[1])
        yield fields, data[payload:end], full
        at = end + 4


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    date: str | None = None,
) -> None:
    """Write a record for every row; a null html counts as empty.

    Of rows with equal payloads that with the largest id is the response, and the others
    revisit it. Rows that repeat this largest id are responses too; so are equal payloads
    that all lack an id. ``date`` (default: now) goes into all records.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html_column], F.lit(""))
    rows = pages.select(
        pages[id_column].cast("long").alias("page"), pages[url_column].alias("url"), payload.cast("binary").alias("payload"), F.sha1(payload.cast("binary")).alias("sha1")
    )
    kept = rows.groupBy("sha1").agg(F.max("page").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    typed = rows.join(kept, "sha1", "left").withColumn("refers_to", F.expr("if(page = kept, null, kept)")).drop("kept")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        row = lambda: pa.RecordBatch.from_arrays([pa.array([bundle.close()], pa.binary())], ["bundle"])
        for batch in batches:
            for values in zip(*(batch.column(c) for c in ("page", "url", "payload", "sha1", "refers_to"))):
                page, url, own, sha1, refers_to = (v.as_py() for v in values)
                bundle.add(page, record(page, url, own, sha1, refers_to, date))
                if bundle.n_all >= BUNDLE:
                    yield row()
                    bundle = Bundle()
        if bundle.n_all:
            yield row()

    write_files(typed.mapInArrow(build, "bundle binary"), "bundle", SEEKABLE, folder)


def read_archives(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """Of each record: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` and ``html`` (null: a revisit).

    The digest of each payload that is there is computed anew and must be the recorded one.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def page_of(name: str | None) -> int | None:
        return None if name is None else int(name.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                content = content.as_py()
                for frame in frames_of(content)[0]:
                    rows = []
                    for head, payload, full in parse(unpack_frame(content, frame)):
                        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and base32_sha1(hashlib.sha1(payload).hexdigest()) != digest:
                            raise ValueError(f"damaged payload of {head.get('WARC-Record-ID')}")
                        html = payload.decode() if with_html and kind == "response" else None
                        rows.append((page_of(head.get("WARC-Record-ID")), head.get("WARC-Target-URI"), full, digest, kind, page_of(head.get("WARC-Refers-To")), html))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return read_files(spark, folder).select("content").mapInArrow(read, schema)
