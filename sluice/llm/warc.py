"""Writing web pages as WARC archives, and reading archives as a table of chunks.

Archives are written by Spark's own text writer, so they go to any storage that
Spark reaches and a lost task leaves nothing half-written.  A payload longer than
a segment becomes several records (``continuation``, as the format provides), so
neither side ever holds a whole oversized page.

Reading gives one row for each chunk of a payload: the record's id, the chunk's
number, its bytes, and the length and digest of the payload up to its end.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GAP = "\r\n\r\n"  # ends a record's header, and the record
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters of a payload in one record.
SEGMENT_CHARS = 1 << 20
#: Bytes of a payload in one row of the chunk table, and of the rows sent on at once.
CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23

CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk int, payload binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digits = "".join(map(str, range(10))) + "".join(map(chr, range(65, 87)))  # as conv() writes base 32
    parts = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column | str]) -> Column:
    """The header's lines; fields without a value are left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(
        F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields
    ))


def write_warc(
    pages: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str, least_revisit_bytes: int = 0,
    segment_chars: int = SEGMENT_CHARS, captured: datetime | None = None,
) -> None:
    """Write one response for each page as gzipped WARC files under the new folder ``path``.

    Pages whose payloads are equal are stored once: the one with the largest id is
    the response and the others are ``revisit`` records that refer to it.  Payloads
    shorter than ``least_revisit_bytes`` are always stored.  A null payload is
    empty; a null address is left out.  Ids are expected to differ.
    """
    record = lambda i: F.concat(F.lit("<urn:x-page:"), i.cast("string"), F.lit(">"))
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.col(uri_col), r"[\r\n]+", " ").alias("uri"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload")})
    # Ids and digests find the copies; payloads are not shuffled for that.
    copies = (
        rows.where(F.col("bytes") >= least_revisit_bytes).select("id", "digest").groupBy("digest")
        .agg(F.max("id").alias("kept"), F.min("id").alias("other")).where("kept != other").select("digest", "kept")
    )
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    joined = rows.join(copies, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("id") != F.col("kept")) & (F.col("bytes") >= least_revisit_bytes), F.lit(False))
    )
    reply = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_GAP)
    )
    last = F.when(F.col("revisit"), 0).otherwise(F.greatest(F.ceil(F.length("payload") / segment_chars) - 1, F.lit(0)).cast("int"))
    parts = joined.withColumn("last", last).select("*", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("part"))
    piece = F.when(F.col("last") == 0, F.col("payload")).otherwise(
        F.substr("payload", F.col("part") * segment_chars + 1, F.lit(segment_chars))
    )
    block = F.concat(F.when(F.col("part") == 0, reply).otherwise(""), F.when(F.col("revisit"), "").otherwise(piece))
    number = F.when(F.col("last") > 0, (F.col("part") + 1).cast("string"))
    written = parts.withColumn("block", block).withColumn("size", F.octet_length("block").cast("string"))
    first = _header(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), ("WARC-Record-ID", record(F.col("id"))), ("WARC-Date", date),
        ("WARC-Target-URI", F.col("uri")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(F.col("revisit"), record(F.col("kept")))), ("WARC-Profile", F.when(F.col("revisit"), _REVISIT)),
        ("WARC-Segment-Number", number), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", F.col("size")),
    )
    total = F.when(F.col("part") == F.col("last"), (F.col("bytes") + F.octet_length(reply)).cast("string"))
    more = _header(
        ("WARC-Type", "continuation"), ("WARC-Record-ID", F.concat(F.lit("<urn:x-page:"), F.col("id").cast("string"), F.lit(":"), number, F.lit(">"))),
        ("WARC-Date", date), ("WARC-Segment-Origin-ID", record(F.col("id"))), ("WARC-Segment-Number", number),
        ("WARC-Segment-Total-Length", total), ("Content-Length", F.col("size")),
    )
    text = F.concat(F.when(F.col("part") == 0, first).otherwise(more), F.lit(_GAP), F.col("block"))
    written.select(text.alias("value")).write.option("lineSep", _GAP).option("compression", "gzip").option("maxRecordsPerFile", 0).text(path)


class _Records:
    """Takes an archive's bytes as they come and gives the rows of the chunk table."""

    def __init__(self, chunk_bytes: int) -> None:
        self.chunk_bytes = chunk_bytes
        self.head, self.left, self.reply = bytearray(), -1, False
        self.held = bytearray()

    def _begin(self, head: bytes) -> None:
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        self.left = int(fields["Content-Length"])
        self.whole = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        if fields["WARC-Type"] == "continuation":
            if fields.get("WARC-Segment-Origin-ID") != self.fields.get("WARC-Record-ID"):
                raise ValueError("a continuation does not follow the record it continues")
            return
        self.fields, self.digest, self.bytes, self.chunk = fields, hashlib.sha1(), 0, 0
        self.reply = fields.get("Content-Type", "").startswith("application/http")

    def _row(self, last: bool) -> tuple:
        self.digest.update(self.held)
        self.bytes += len(self.held)
        get, payload = self.fields.get, bytes(self.held)
        self.held.clear()
        self.chunk += 1
        revisit = get("WARC-Type") == "revisit"
        size = self.announced if revisit else self.bytes
        digest = get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else base64.b32encode(self.digest.digest()).decode()
        return get("WARC-Record-ID"), get("WARC-Type"), get("WARC-Target-URI"), get("WARC-Refers-To"), self.chunk - 1, payload, size, digest, last

    def feed(self, data: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            if self.left < 0 or self.reply:  # in a header: the record's, or the reply's inside it
                if not self.head and self.left < 0 and data[at] in b"\r\n":
                    at += 1  # what ends the record before
                    continue
                begun = len(self.head)
                self.head += data[at : at + 65536]
                end = self.head.find(b"\r\n\r\n", max(0, begun - 3))
                if end < 0:
                    at += len(self.head) - begun
                    continue
                at += end + 4 - begun
                head = bytes(self.head[:end])
                self.head.clear()
                if self.left < 0:
                    self._begin(head)
                else:
                    self.reply, self.left = False, self.left - end - 4
                    sizes = [line.split(b":")[1] for line in head.lower().split(b"\r\n") if line.startswith(b"content-length:")]
                    self.announced = int(sizes[0]) if sizes else None
            else:
                taken = data[at : at + min(self.left, self.chunk_bytes - len(self.held))]
                self.held += taken
                at += len(taken)
                self.left -= len(taken)
                if self.left and len(self.held) >= self.chunk_bytes:
                    yield self._row(False)
            if self.left == 0 and not self.reply:
                self.left = -1
                if self.whole or len(self.held) >= self.chunk_bytes:
                    yield self._row(self.whole)


def read_warc(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of the gzipped archives under ``path``, one row for each chunk of a payload.

    ``record_id, record_type, target_uri, refers_to, chunk`` (from 0) ``, payload,
    payload_bytes, payload_digest, is_last``.  Length and digest are those of the
    payload up to the chunk's end, so the last chunk has the whole payload's.  A
    revisit has one row without payload, with the length and digest it states.
    Payloads are bytes in any encoding.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, rows, held = _Records(chunk_bytes), [], 0
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()),
            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_()),
        ])
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for value in batch.column(0):
                for row in records.feed(value.as_py() + b"\r\n\r\n"):
                    rows.append(row)
                    held += len(row[5]) + 200
                    if held >= _BATCH_BYTES:
                        yield pack()
                        rows, held = [], 0
        if rows:
            yield pack()

    return spark.read.option("lineSep", _GAP).text(path).select(F.col("value").cast("binary")).mapInArrow(parse, CHUNKS)
