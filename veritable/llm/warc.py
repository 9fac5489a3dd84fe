"""Web archives (WARC 1.1) written by Spark and read back as tables of chunks.

A record's payload comes back as rows of at most ``chunk_bytes`` each, with the
digest and length so far, so a reader never holds a whole payload.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_SCHEMA = (
    "record_id string, chunk_no bigint, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, is_last boolean, intact boolean, data binary"
)
_END = "\r\n\r\n"
_PIECE_END = ">"  # ends the pieces in which Spark reads archives: every record's header and every tag has one


def with_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1), ``size`` and ``refers_to`` to ``id``, ``uri`` and ``payload``.

    Of equal payloads of at least ``least_bytes``, the record with the largest
    id is stored and the others refer to it.
    """
    measured = records.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")})
    repeated = (
        measured.where(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    return measured.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("id") != F.col("stored"), F.col("stored"))).drop("stored")


def write_archives(records: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write records (``id``, ``uri``, ``payload``, ``digest``, ``size``,
    ``refers_to``) as gzipped WARC files, one or more for each partition.

    A record with ``refers_to`` becomes a revisit without payload.  Spark's own
    writer commits the files, so a retried task leaves no part of a record.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_END)
    )
    uri = F.regexp_replace("uri", r"[\x00-\x20]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:record:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {captured_at}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), uri), F.lit("")),
        F.coalesce(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:record:"),
            F.col("refers_to").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"), F.lit(_END), http,
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(head.cast("binary"), body).cast("string")
    records.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _urn(value: str | None) -> str | None:
    return value.strip("<>").removeprefix("urn:record:") if value else None


def records(stream: io.BufferedIOBase, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
    """The chunk rows of every record of an uncompressed WARC stream."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            start = stream.readline()
            lines = [start]
            while lines[-1].strip():
                lines.append(stream.readline())
            http = _fields(io.BytesIO(b"".join(lines[1:])))
            left -= sum(map(len, lines))
        declared = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        row = {
            "record_id": _urn(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": _urn(fields.get("warc-refers-to")),
        }
        if row["record_type"] == "revisit":
            stream.read(left)
            size = int(http.get("content-length", 0))
            yield row | {"chunk_no": 0, "payload_bytes": size, "payload_digest": declared, "is_last": True, "intact": True, "data": None}
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            digest.update(data)
            done, left = done + len(data), left - len(data)
            last = left == 0 or not data
            yield row | {
                "chunk_no": number, "payload_bytes": done, "payload_digest": digest.hexdigest(), "is_last": last,
                "intact": (left == 0 and declared in (None, digest.hexdigest())) if last else None, "data": data if with_data else None,
            }
            number += 1
            if last:
                break


class _Pieces(io.RawIOBase):
    """The bytes of an archive from the pieces that Spark has read of it."""

    def __init__(self, parts: Iterator[memoryview]):
        self.parts, self.rest = parts, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        while not self.rest:
            if (part := next(self.parts, None)) is None:
                return 0
            self.rest = part
        n = min(len(target), len(self.rest))
        target[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, memoryview]]:
    """The file and the bytes of each stretch of pieces of one file."""
    for batch in batches:
        if not batch.num_rows:
            continue
        if np.asarray(batch.column("block")).any():
            raise ValueError("an archive that is not compressed was split; gzip it to read it in order")
        files = np.asarray(batch.column("file"))
        cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), batch.num_rows]
        pieces = batch.column("piece").cast(pa.large_binary())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(files[start]), memoryview(pieces.buffers()[2]).cast("B")[offsets[start]: offsets[stop]]


def _read(chunk_bytes: int, with_data: bool):
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]

    def table(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"chunk_no": pa.int64(), "payload_bytes": pa.int64(), "is_last": pa.bool_(), "intact": pa.bool_(), "data": pa.binary()}
        return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_parts(batches), key=lambda part: part[0]):
            stream = io.BufferedReader(_Pieces(part for _, part in parts), 1 << 20)
            rows, held = [], 0
            for row in records(stream, chunk_bytes, with_data):
                rows.append(row)
                held += len(row["data"] or b"")
                if held >= 4 * chunk_bytes or len(rows) >= 4096:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    return run


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """Every record of the archives under ``path`` as rows of ``CHUNK_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) cover the payload up
    to and including the chunk, so the row with ``is_last`` has those of the
    whole; there ``intact`` tells whether they match the record's header.  An
    empty payload has one chunk.  A revisit has one row without data, with the
    length and digest of the payload it refers to.  ``with_data=False`` checks
    the archives without moving their payloads.

    Spark opens and unpacks the archives and reads them in pieces that end with
    ``>``, so they can lie in any store it reaches, and memory holds a few pieces
    of a payload at a time (all of one that has no such character).  Archives are
    gzipped; a plain one works up to the size at which Spark splits files and is
    an error beyond it.
    """
    pieces = spark.read.option("lineSep", _PIECE_END).option("recursiveFileLookup", "true").text(path).select(
        F.concat(F.col("value").cast("binary"), F.lit(_PIECE_END.encode())).alias("piece"),
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
    )
    return pieces.mapInArrow(_read(chunk_bytes, with_data), CHUNK_SCHEMA)
