"""Web archives: writing pages as WARC 1.1 records, and a reader (1.0 and 1.1) that recovers what a damaged file still holds.

Pages with equal payloads are stored once, as a response; the others become revisit records that
name it. The reader checks each record's frame and digest. After a failed check it searches for the
next record that begins properly, goes on from there, and reports the bytes it left out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored
from tablecraft.llm.words import bytes_of

VERSION = b"WARC/1.1\r\n"
VERSIONS = (VERSION, b"WARC/1.0\r\n")
END = b"\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
GZIP_BLOCK = 1 << 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
GAPS = "file string, start long, length long, reason string"


def digest(data: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: str, url: str, payload: bytes, original: str | None, date: str) -> bytes:
    """One record without its closing empty lines. With `original`, a revisit of that page's response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": REVISIT}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = 0, files: int | None = None, date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Writes a record for every page to WARC files in the new folder `path`.

    Of pages with equal payloads of at least `least_bytes`, the one with the smallest key is stored and
    the others refer to it. Null payloads count as empty, null addresses as empty; a page without a key is
    read back without one and never referred to. Only payloads that occur more than once are looked up, in a
    table of their own, so while that is small no page has to be moved.
    """
    named = pages.select(F.col(key).alias("_key"), F.coalesce(F.col(url), F.lit("")).alias("_url"), bytes_of(F.col(html)).alias("_payload"))
    named = named.withColumn("_sha1", F.sha1("_payload"))
    first = (
        named.where(F.octet_length("_payload") >= least_bytes)
        .groupBy(F.col("_sha1").alias("_same"))
        .agg(F.min("_key").alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
    )
    first = stored(first.drop("_copies"), "repeated-payloads")
    linked = named.join(first, F.col("_sha1") == F.col("_same"), "left").select(
        F.col("_key").cast("string"), "_url", "_payload",
        F.when(~F.col("_first").eqNullSafe(F.col("_key")), F.col("_first")).cast("string").alias("_original"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                rows = batch.slice(low, 200).to_pylist()
                made = [record(r["_key"] or "", r["_url"], r["_payload"], r["_original"], date) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    records = linked.repartition(files) if files else linked
    # a record ends with two empty lines, which is what the text writer puts after each value
    records.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value")).write.option(
        "lineSep", END.decode()
    ).text(path)


def _differs(told: str, block: bytes) -> bool:
    """Whether a digest is not the block's. Only those of known algorithms, in base32 or hexadecimal, can tell."""
    name, _, value = told.partition(":")
    name, value = name.lower().replace("-", ""), value.rstrip("=").lower()
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return False
    made = hashlib.new(name, block).digest()
    forms = [made.hex(), base64.b32encode(made).decode().rstrip("=").lower()]
    return value not in forms and len(value) in map(len, forms)


def _parse(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at `at` and where it ends, or why there is none."""
    if not data.startswith(VERSIONS, at):
        return "no version line"
    head = data.find(END, at)
    if head < 0:
        return "header without an end"
    fields = {}
    for line in data[at + len(VERSION) : head].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return "malformed header"
        fields[name.strip().lower()] = value.strip()
    size = fields.get("content-length", "")
    if not size.isdecimal():
        return "no length"
    start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != END:
        return "length does not lead to the record's end"
    block = data[start:end]
    if _differs(fields.get("warc-block-digest", ""), block):
        return "digest differs"
    return fields | {"block": block}, end + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int] | str:
    """The gzip member at `at`, unpacked, and where it ends. Only the member is read, not the rest of the file."""
    member, out = zlib.decompressobj(31), []
    try:
        while at < len(data) and not member.eof:
            block = data[at : at + GZIP_BLOCK]
            out.append(member.decompress(block))
            at += len(block)
    except zlib.error as error:
        return f"gzip: {error}"
    return (b"".join(out), at - len(member.unused_data)) if member.eof else "gzip: cut off"


def salvage(data: bytes) -> Iterator[tuple[dict | None, int, int, str]]:
    """Every record of a file, plain or packed record by record, and the gaps between sound ones.

    Gives (record, start, length, "") or (None, start, length, reason). After a failed check the search
    goes on from the next byte that could begin a record, so a damaged length never hides later records.
    """
    at, gap, reason = 0, -1, ""
    begins = re.compile(b"|".join(map(re.escape, (*VERSIONS, GZIP))))
    while at < len(data):
        packed = data.startswith(GZIP, at)
        found = _inflate(data, at) if packed else _parse(data, at)
        if packed and not isinstance(found, str):
            inner, end = _parse(found[0], 0), found[1]
            found = inner if isinstance(inner, str) else (inner[0], end)
        if isinstance(found, str):
            if gap < 0:
                gap, reason = at, found
            following = begins.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap >= 0:
            yield None, gap, at - gap, reason
            gap = -1
        yield found[0], at, found[1] - at, ""
        at = found[1]
    if gap >= 0:
        yield None, gap, at - gap, reason


def _page(name: str | None) -> str | None:
    return re.sub(r"^<urn:page:(.*)>$", r"\1", name) or None if name else None


def _row(fields: dict) -> dict:
    http, _, payload = fields["block"].partition(END)
    revisit = fields.get("warc-type") == "revisit"
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {
        "page_id": _page(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "refers_to": _page(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(told[1]) if revisit and told else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "payload": None if revisit else payload,
    }


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The sound records of the WARC files in `path`, one row each. Revisits have no payload of their own.

    Each task holds one file at a time; archives are usually cut at about a gigabyte, and
    `write_archive` cuts them at the size of its partitions.
    """
    columns = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    schema = spark.createDataFrame([], columns).schema
    arrow = {f.name: pa.int64() if f.name == "payload_bytes" else pa.binary() if f.name == "payload" else pa.string() for f in schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                for fields, _, _, _ in salvage(content.as_py()):
                    if fields:
                        rows.append(_row(fields))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(arrow.items()))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(arrow.items()))

    return _files(spark, path).select("content").mapInArrow(run, columns)


def archive_gaps(spark: SparkSession, path: str) -> DataFrame:
    """The byte ranges of the WARC files in `path` that `read_archive` leaves out, with the first failed check."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                gaps = [(file, start, size, why) for fields, start, size, why in salvage(content.as_py()) if fields is None]
                names = ["file", "start", "length", "reason"]
                kinds = pa.schema(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.string())))
                yield pa.RecordBatch.from_pylist([dict(zip(names, g)) for g in gaps], kinds)

    return _files(spark, path).mapInArrow(run, GAPS)


def packed(records: list[bytes]) -> bytes:
    """Records as a .warc.gz file holds them, each in a gzip member of its own."""
    return b"".join(gzip.compress(r + END, mtime=0) for r in records)
