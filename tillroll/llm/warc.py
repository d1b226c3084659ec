"""Web archives: writing pages as WARC records and reading records back safely.

A record's end is known only from its header, and a page may hold text that
looks like a record.  The reader therefore collects every place where a record
might start, notes where its successor would start, and keeps only the places
that are reached from the start of the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_START = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)\r\n")
_PAGE = "<urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of bytes as archives print it: upper-case base32 without padding."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a missing value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n", ""), F.lit("\r\n")), F.lit(""))


def _name(key: Column) -> Column:
    return F.concat(F.lit(_PAGE), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame, folder: str, *, least_bytes: int = 0, file_bytes: int = 32_000_000, date: str = "1970-01-01T00:00:00Z",
    key: str = "page_id", url: str = "url", payload: str = "html",
) -> None:
    """Write one record per row to compressed WARC files in a new folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest key is stored as a response; the others are revisits that refer to
    it and hold no payload.  A missing payload is an empty one.  Repeated rows
    of the smallest key are responses each.  Files hold about ``file_bytes``
    before compression, as a reader handles a file at a time.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), body.alias("body"), F.octet_length(body).alias("n_bytes"),
        base32_sha1(body.cast("binary")).alias("digest"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"),
    )
    known = rows.select("id", "name", "digest", "n_bytes").distinct()
    firsts = known.filter(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first_id"))
    roles = known.join(firsts, "digest", "left").select("name", "digest", F.when(F.col("id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    revisit = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _name(F.col("id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, _name(F.col("refers_to")))),
        _field("WARC-Profile", F.when(revisit, F.lit(_SAME_PAYLOAD))),
        _field("X-Payload-Length", F.col("n_bytes")),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    )
    (
        rows.repartition(total // file_bytes + 1, "name", "digest")
        .join(roles, ["name", "digest"])
        .select(F.concat(header, F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("body"))))
        .write.options(lineSep="\r\n\r\n", compression="gzip")
        .text(folder)
    )


def _header(data: bytes, start: int) -> tuple[dict[bytes, bytes], int, int]:
    """Fields of a record that might start here, and where its block starts and ends (-1: not a record)."""
    at, fields = data.index(b"\n", start) + 1, {}
    while m := _FIELD.match(data, at):
        fields[m[1].lower()], at = m[2], m.end()
    length = fields.get(b"content-length", b"")
    if data[at : at + 2] != b"\r\n" or not length.isdigit():
        return fields, -1, -1
    return fields, at + 2, at + 2 + int(length)


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidate starts lie on the chain from offset 0, by pointer jumping.

    Every step doubles how far each pointer leads, so the number of steps is
    the logarithm of the number of candidates.
    """
    n = len(starts)
    place = np.searchsorted(starts, successors)
    jump = np.where((place < n) & (np.append(starts, -1)[place] == successors), place, n)
    jump, reached = np.append(jump, n), np.append(starts == 0, False)
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def records(data: bytes) -> Iterator[tuple[dict[bytes, bytes], memoryview]]:
    """Header fields and block of every record of an uncompressed archive file."""
    starts = np.array([m.start() for m in _START.finditer(data)], np.int64)
    found = [_header(data, s) for s in starts.tolist()]
    # Two line ends close a record.
    after = np.array([end + 4 if end >= 0 and data[end : end + 4] == b"\r\n\r\n" else -1 for _, _, end in found], np.int64)
    for i in np.flatnonzero(reachable(starts, after) & (after > 0)).tolist():
        fields, begin, end = found[i]
        yield fields, memoryview(data)[begin:end]


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _page(name: bytes | None) -> str | None:
    return unquote_plus(name.decode()[len(_PAGE) : -1]) or None if name else None


def read_archives(spark: SparkSession, folder: str, key: str = "page_id", key_type: str = "long") -> DataFrame:
    """Every record of the archives in a folder, compressed or not: its page, payload size and digest, type and what it refers to.

    A response's size and digest are taken from the payload that was read, a
    revisit's from its header.  A record that is cut off at the end of a file
    is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in records(_unpacked(content.as_py())):
                    kind, size = fields[b"warc-type"].decode(), len(block)
                    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
                    if kind == "revisit":
                        size = int(fields.get(b"x-payload-length", b"0"))
                        digest = fields[b"warc-payload-digest"].decode().removeprefix("sha1:")
                    rows.append((_page(fields.get(b"warc-record-id")), size, digest, kind, _page(fields.get(b"warc-refers-to"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.string(), pa.int64(), *[pa.string()] * 3])],
                    names=["page", "payload_bytes", "payload_digest", "record_type", "first"],
                )

    files = spark.read.format("binaryFile").load(folder).select("content")
    read = files.mapInArrow(run, "page string, payload_bytes long, payload_digest string, record_type string, first string")
    return read.select(
        F.col("page").cast(key_type).alias(key), "payload_bytes", "payload_digest", "record_type", F.col("first").cast(key_type).alias("refers_to")
    )
