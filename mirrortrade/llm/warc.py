"""Web archives: write pages as WARC records and read them back.

Pages larger than a segment are stored as a first record and continuations.
Reading groups the continuations by the record they belong to, puts them in
order, checks the total length and undoes the chunked transfer framing.
Archives are written and read by Spark's own text files, gzip compressed, so
they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade.session import fresh_folder

VERSION = b"WARC/1.1\r\n"
#: What the version line of records of all 1.x versions begins with.
OPENING = b"WARC/1."
#: How a revisit record says that its payload is equal to that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
#: Largest block of one record; longer blocks continue in further records.
SEGMENT_BYTES = 32 << 10
#: Data bytes of one chunk of the transfer framing.
CHUNK_BYTES = 8 << 10
#: Payloads below this size are always stored, however often they repeat.
REVISIT_BYTES = 100

_PARTS = "record_id string, origin string, segment int, total long, type string, refers_to string, target string, digest string, block binary"


def chunked(payload: bytes) -> bytes:
    """Frame a body for chunked transfer."""
    cuts = range(0, len(payload), CHUNK_BYTES)
    return b"".join(b"%x\r\n%b\r\n" % (len(part := payload[i : i + CHUNK_BYTES]), part) for i in cuts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The body without its chunked framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))])
    return VERSION + head.encode() + b"\r\n" + block


def _clean(value: object) -> str:
    return " ".join(str(value or "").split())


def page_records(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> Iterator[bytes]:
    """WARC records of one page, dated ``date``: a revisit of page ``first``, or a response in one or more segments."""
    name = f"<urn:page:{page_id}>"
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    http = [("WARC-Date", date), ("Content-Type", "application/http; msgtype=response")]
    fields = [("WARC-Record-ID", name), ("WARC-Target-URI", _clean(url)), ("WARC-Payload-Digest", digest), *http]
    if first is not None and first != page_id:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record([("WARC-Type", "revisit"), *fields, ("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{first}>")], block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record([("WARC-Type", "response"), *fields], block)
        return
    starts = range(0, len(block), SEGMENT_BYTES)
    yield _record([("WARC-Type", "response"), *fields, ("WARC-Segment-Number", 1)], block[:SEGMENT_BYTES])
    for number, at in enumerate(starts[1:], start=2):
        last = [("WARC-Segment-Total-Length", len(block))] * (at == starts[-1])
        own = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{page_id}:{number}>"), ("WARC-Segment-Origin-ID", name), ("WARC-Date", date)]
        yield _record([*own, ("WARC-Segment-Number", number), *last], block[at : at + SEGMENT_BYTES])


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one page per row to gzip WARC files in ``folder``, which must not exist.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the
    smallest key is stored and the others refer to it.  NULL html is an empty
    payload.  Repeated rows with one key are stored as often as they come.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.length("payload") >= REVISIT_BYTES, F.unhex(F.sha2("payload", 256)))
    repeated = (
        pages.select("key", digest.alias("digest")).where("digest IS NOT NULL")
        .groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .where("first < last").select("digest", "first")
    )
    stored = fresh_folder(spark, "repeated-payloads")  # stored, so that Spark knows its size when it picks the join
    repeated.write.parquet(stored)
    joined = pages.withColumn("digest", digest).join(spark.read.parquet(stored), "digest", "left").select("key", "url", "payload", "first")

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")  # one for all, so that a repeated task writes the same

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for page_id, address, payload, first in zip(*(column.to_pylist() for column in batch.columns)):
                for record in page_records(page_id, address, payload, first, date):
                    found.append(record)
                    held += len(record)
                if held > 8 << 20:
                    yield pa.record_batch([pa.array(found, pa.binary())], ["record"])
                    found, held = [], 0
            if found:
                yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    lines = joined.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def _parse(data: bytes) -> dict | None:
    """Fields and block of a record, or None while its block is not complete."""
    head, found, rest = data.partition(END)
    if not found:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    length = int(fields["content-length"])
    return None if len(rest) < length else {**fields, "block": rest[:length]}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip WARC files of version 1.x in ``folder``, one row each.

    Lines are cut where a version line opens a record.  Where a block holds
    such a line itself, its pieces are joined again by the declared length.
    A record cut off at the end of its file is returned with a NULL block.
    """
    lines = spark.read.option("lineSep", OPENING.decode()).text(folder)
    lines = lines.select(F.col("value").cast("binary"), F.xxhash64(F.input_file_name()).alias("file"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("type", pa.string()), ("refers_to", pa.string()), ("target", pa.string()), ("digest", pa.string()), ("block", pa.binary())])
        open_parts, open_file = [], None

        def row(x: dict) -> dict:
            number = lambda name: int(x[name]) if name in x else None
            return {
                "record_id": x.get("warc-record-id"), "origin": x.get("warc-segment-origin-id", x.get("warc-record-id")),
                "segment": number("warc-segment-number"), "total": number("warc-segment-total-length"), "type": x.get("warc-type"),
                "refers_to": x.get("warc-refers-to"), "target": x.get("warc-target-uri"),
                "digest": x.get("warc-payload-digest"), "block": x["block"],
            }

        def cut_off() -> list[dict]:
            head = b"".join(open_parts).partition(END)[0].decode("utf-8", "replace")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.split("\r\n"))}
            return [row({**fields, "block": None})] if open_parts else []

        for batch in batches:
            rows = []
            for value, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != open_file:
                    rows += cut_off()
                    open_parts, open_file = [], file
                    if not value:
                        continue  # what stands before the first version line
                open_parts.append(value if not open_parts else OPENING + value)
                if found := _parse(open_parts[0] if len(open_parts) == 1 else b"".join(open_parts)):
                    rows.append(row(found))
                    open_parts = []
            yield pa.RecordBatch.from_pylist(rows, schema)
        if open_parts:
            yield pa.RecordBatch.from_pylist(cut_off(), schema)

    return lines.mapInArrow(parse, _PARTS)


def _joined(segments: pa.Array) -> pa.Array:
    return pa.array([b"".join(part or b"" for part in parts) for parts in segments.to_pylist()], pa.binary())


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: continuations joined to the record they continue.

    ``complete`` is false where a segment is missing or the total length does not
    match.  A group holds the segments of one page, so it is as large as a page.
    Only segmented records are shuffled.
    """
    columns = ["record_id", "type", "refers_to", "target", "digest", "block"]
    whole = records.where("segment IS NULL").select(*columns, F.col("block").isNotNull().alias("complete"))
    first = lambda name: F.min_by(name, "segment").alias(name)
    joined = (
        records.where("segment IS NOT NULL")
        .dropDuplicates(["origin", "segment"])
        .groupBy("origin")
        .agg(first("type"), first("refers_to"), first("target"), first("digest"), F.max("segment").alias("last"), F.max("total").alias("total"), F.count("block").alias("parts"),
             F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("segments"))
        .withColumn("block", F.arrow_udf(_joined, "binary")(F.col("segments.block")))
        .select(F.col("origin").alias("record_id"), *columns[1:], F.coalesce((F.col("parts") == F.col("last")) & (F.length("block") == F.col("total")), F.lit(False)).alias("complete"))
    )
    return whole.unionByName(joined)


def _payload(blocks: pd.Series) -> pd.Series:
    """Body of an HTTP response block, without transfer framing."""

    def body(block: bytes | None) -> bytes | None:
        if block is None:
            return None
        head, _, rest = block.partition(END)
        return unchunked(rest) if b"transfer-encoding: chunked" in head.lower() else rest

    return blocks.map(body)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and revisits with their decoded payloads, one row per record.

    A revisit has no payload of its own: ``payload`` is NULL, and
    ``payload_bytes`` and ``payload_digest`` are those that its record declares.
    A response that is not ``complete`` has NULL for all three.
    """
    revisit = F.col("type") == "revisit"
    payload = F.pandas_udf(_payload, "binary")(F.when(F.col("complete") & ~revisit, F.col("block")))
    declared = F.regexp_extract(F.when(revisit, F.col("block").cast("string")), r"Content-Length: (\d+)", 1)
    return reassemble(read_records(spark, folder)).select("record_id", "type", "refers_to", "target", "complete", payload.alias("payload"), declared.alias("_length"), "digest").select(
        "record_id", "type", "refers_to", "target", "complete", "payload",
        F.when(revisit, F.col("_length").try_cast("long")).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha256:", "")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
    )
