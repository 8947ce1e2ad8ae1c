"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its header
lines; each record is such a line and as many bytes as the line declares. The
converter reads both versions of the format and writes a WARC record for each:
identifier, ISO timestamp, type and digests are derived from what the archive
holds, so a second run gives the same records. Of captures with equal payloads,
one is stored in full and the others become revisits of it.

Files are read and written by Spark itself, so any store that it knows will do.
Records travel one by one: only the table of revisits is joined with them, by file
and place, so tasks after the first are as even as the records are.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Header fields by ARC version, for files whose version block doesn't name them.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": [
        "URL", "IP-address", "Archive-date", "Content-type", "Result-code",
        "Checksum", "Location", "Offset", "Filename", "Archive-length",
    ],
}

#: An extra field of revisits: the bytes of the payload that they leave out. HTTP headers
#: needn't state them, and are wrong about captures that were cut short.
PAYLOAD_LENGTH = "X-Payload-Length"


#: Bytes of records that tasks hand on at once; a longer record goes alone.
BATCH_BYTES = 4 << 20

#: Options of Spark's text writer. Level 4 saves half the time of the usual 6 for a few percent more bytes.
GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def in_batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about BATCH_BYTES from (bytes, row) pairs."""
    held, size = [], 0
    for more, row in rows:
        held.append(row)
        size += more + 256
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


class Capture(NamedTuple):
    """``head``: the HTTP header block with its blank line, empty for other protocols."""

    number: int
    url: str
    ip: str
    date: str
    kind: str
    head: bytes
    payload: bytes
    whole: bool


def _opened(content: bytes) -> BinaryIO:
    return io.BufferedReader(gzip.open(io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _declared(line: bytes) -> int | None:
    """The length that ends a header line, or None if there is none."""
    last = line.split()[-1]
    return int(last) if last.isdigit() and len(last) < 19 else None


def read_captures(content: bytes) -> Iterator[Capture]:
    """The records of an ARC file, plain or gzipped, without its version block.

    A record that the file cuts short has ``whole`` false. A header line that lacks
    fields or a length is damaged; what follows is skipped up to the next header line.
    """
    stream, names, number = _opened(content), FIELDS["1"], 0
    while line := stream.readline():
        if not line.strip():
            continue
        size = _declared(line)
        if line.startswith(b"filedesc:"):
            block = stream.read(size or 0).decode("utf-8", "replace").splitlines()
            version = block[0].split()[0] if block and block[0].split() else "1"
            names = block[1].split() if len(block) > 1 and block[1].strip() else FIELDS.get(version, FIELDS["1"])
            continue
        # Only the URL may hold spaces.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        fields = dict(zip((n.lower() for n in names), values))
        if size is None or len(values) < len(names) or not re.search(":", fields.get("url", "")):
            continue
        body = stream.read(size)
        head = b""
        if body.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", body)):
            head, payload = body[: end.end()], body[end.end() :]
        else:
            payload = body
        about = (fields.get(name, "") for name in ("ip-address", "archive-date", "content-type"))
        yield Capture(number, fields["url"], *about, head, payload, len(body) == size)
        number += 1


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(date: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO timestamp; missing digits count as the earliest, other text as 1970."""
    if not re.fullmatch(r"[0-9]{4,14}", date):
        date = "1970"
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _headers(block: bytes) -> list[tuple[str, str]]:
    lines = block.decode("utf-8", "replace").splitlines()[1:]
    return [(k.strip().lower(), v.strip()) for k, colon, v in (x.partition(":") for x in lines) if colon]


def _record_id(path: str, capture: Capture) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{capture.number}')}>"


def _list_captures(first_by: str | None):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for c in read_captures(content.as_py()):
                    rank = dict(_headers(c.head)).get(first_by or "", "")
                    yield len(c.url), {
                        "path": path,
                        "number": c.number,
                        "rank": int(rank) if re.fullmatch(r"-?[0-9]{1,18}", rank) else None,
                        "date": iso_date(c.date),
                        "url": c.url,
                        "id": _record_id(path, c),
                        "digest": digest(c.payload),
                        "size": len(c.payload),
                    }

    return lambda batches: in_batches(listed(batches), _LISTED)


_LISTED = pa.schema(
    [("path", pa.string()), ("number", pa.int32()), ("rank", pa.int64())]
    + [(n, pa.string()) for n in ("date", "url", "id", "digest")]
    + [("size", pa.int64())]
)


def warc_record(path: str, capture: Capture, revisits: bool = False) -> tuple[bytes, bytes]:
    """The WARC record of a capture, cut where a revisit names the one that it refers to."""
    block = capture.head + (b"" if revisits else capture.payload)
    kind = "revisit" if revisits else "response" if capture.head else "resource"
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", _record_id(path, capture)),
        ("WARC-Date", iso_date(capture.date)),
        ("WARC-Target-URI", capture.url),
        ("WARC-IP-Address", capture.ip),
        ("WARC-Payload-Digest", f"sha1:{digest(capture.payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response" if capture.head else capture.kind),
        ("Content-Length", str(len(block))),
    ]
    if revisits:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            (PAYLOAD_LENGTH, str(len(capture.payload))),
        ]
    if not capture.whole:
        fields.append(("WARC-Truncated", "unspecified"))
    # Spark's text writer ends each row with the record's last newline.
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields)]).encode(), b"\r\n" + block + b"\r\n\r"


_CONVERTED = pa.schema([("path", pa.string()), ("number", pa.int32())] + [(n, pa.binary()) for n in ("full", "top", "rest")])


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each capture's record in full and, in two parts, as a revisit."""

    def converted() -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for c in read_captures(content.as_py()):
                    full = b"".join(warc_record(path, c))
                    top, rest = warc_record(path, c, revisits=True)
                    yield len(full), {"path": path, "number": c.number, "full": full, "top": top, "rest": rest}

    return in_batches(converted(), _CONVERTED)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def convert_archives(
    spark: SparkSession, arc_dir: str, warc_dir: str, first_by: str | None = None, min_revisit_bytes: int = 0
) -> None:
    """Convert a folder of ARC files to a new folder of gzipped WARC files.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the first
    is stored in full: the one with the smallest number in the HTTP header
    ``first_by`` if given, then by date, file and place in the file. A file must
    fit into a task's memory, compressed.
    """
    files = _files(spark, arc_dir)
    schema = "path string, number int, rank long, date string, url string, id string, digest string, size long"
    listed = cut_lineage(files.mapInArrow(_list_captures(first_by and first_by.lower()), schema))
    order = F.struct(F.col("rank").isNull().alias("unranked"), "rank", "date", "path", "number")
    firsts = (
        listed.where(F.col("size") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min(F.struct(order.alias("order"), "id", "url", "date")).alias("first"))
    )
    revisits = (
        listed.where(F.col("size") >= min_revisit_bytes)
        .join(firsts, F.col("digest") == F.col("same"))
        .where(F.col("id") != F.col("first.id"))
        .select("path", "number", "first")
    )
    refers = [("WARC-Refers-To", "id"), ("WARC-Refers-To-Target-URI", "url"), ("WARC-Refers-To-Date", "date")]
    named = F.concat(*[F.concat(F.lit(f"{field}: "), F.col(f"first.{of}"), F.lit("\r\n")) for field, of in refers])
    revisit = F.concat("top", F.encode(named, "UTF-8"), "rest")
    (
        files.mapInArrow(_convert, "path string, number int, full binary, top binary, rest binary")
        .join(revisits, ["path", "number"], "left")
        .select(F.when(F.col("first").isNull(), F.col("full")).otherwise(revisit).cast("string").alias("value"))
        .write.options(**GZIP)
        .text(warc_dir)
    )


_RECORD = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "date", "url", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("http_headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)


def _parse(payloads: bool):
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for content in batch["content"]:
                stream = _opened(content.as_py())
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    top = [line]
                    while (line := stream.readline()).strip():
                        top.append(line)
                    fields = dict(_headers(b"".join(top)))
                    block = stream.read(int(fields["content-length"]))
                    head, payload = b"", block
                    if block.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", block)):
                        head, payload = block[: end.end()], block[end.end() :]
                    revisit = fields["warc-type"] == "revisit"
                    size = fields.get(PAYLOAD_LENGTH.lower(), "") if revisit else str(len(payload))
                    yield len(payload) if payloads else 0, {
                        "record_id": fields["warc-record-id"],
                        "record_type": fields["warc-type"],
                        "date": fields["warc-date"],
                        "url": fields.get("warc-target-uri"),
                        "refers_to": fields.get("warc-refers-to"),
                        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
                        "payload_bytes": int(size) if size.isdigit() else None,
                        "http_headers": list(dict(_headers(head)).items()),
                        "payload": payload if payloads and not revisit else None,
                    }

    return lambda batches: in_batches(parsed(batches), _RECORD)


def read_archives(spark: SparkSession, warc_dir: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of WARC files: record_id, record_type, date, url,
    refers_to, payload_digest and payload_bytes (of the full payload; null for
    revisits that ``convert_archives`` didn't write), http_headers (lower-case names) and payload
    (null for revisits, and without ``payloads``)."""
    schema = (
        "record_id string, record_type string, date string, url string, refers_to string, payload_digest string, "
        "payload_bytes long, http_headers map<string,string>, payload binary"
    )
    return _files(spark, warc_dir).mapInArrow(_parse(payloads), schema)
