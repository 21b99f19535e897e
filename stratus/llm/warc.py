"""WARC archives of web pages: writing, and reading with reassembly of segmented records.

A response record holds an HTTP message whose body is framed in chunks. Long
records are split into segments: the first keeps the record's type, the others
are continuation records that name it as their origin. Reading groups them by
that origin, orders them by segment number, verifies the total length and takes
the chunk framing off.

Records are written and split by Spark's own text source, so archives can lie in
any store that Spark reaches. One task reads each compressed file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

from stratus.llm.common import shared_folder, table

VERSION = "WARC/1.1"
#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000


def joined(*parts: Column | str) -> Column:
    return F.concat(*(p if isinstance(p, Column) else F.lit(p) for p in parts))


def write_archive(pages: DataFrame, path: str, segment_chars: int = 8192) -> None:
    """Write one record per row of (page_id, url, html) as gzip-compressed WARC files under a new folder.

    Of rows with equal payloads of at least 1000 bytes, that with the largest page_id becomes a response and
    the others revisit it; rows that tie on the largest page_id (null lowest) are all responses. A null html is
    an empty payload. A record of more than `segment_chars` characters is written in segments.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
        "digest": F.sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html"),
    })
    keeper = page.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    page = page.join(keeper, "digest", "left")
    revisit = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    # The version string starts a record, so no chunk may hold all of it.
    chunks = F.filter(F.split("html", "(?<=WARC)(?=/1\\.1)"), lambda c: c != "")
    framed = joined(F.array_join(F.transform(chunks, lambda c: joined(F.hex(F.octet_length(c)), "\r\n", c, "\r\n")), ""), "0\r\n\r\n")
    http = joined("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n", F.when(revisit, joined("Content-Length: ", F.col("bytes").cast("string"))).otherwise("Transfer-Encoding: chunked"), "\r\n\r\n")
    record = page.select(
        F.expr("uuid()").alias("uuid"), "page_id", "url", "digest", F.when(revisit, F.col("keeper")).alias("refers_to"), revisit.alias("revisit"),
        joined(http, F.when(revisit, "").otherwise(framed)).alias("block"),
    )
    count = F.greatest(F.lit(1), F.ceil(F.length("block") / segment_chars)).cast("int")
    segment = record.withColumn("segments", count).withColumn("segment", F.explode(F.sequence(F.lit(1), "segments")))
    part = F.substring(F.col("block"), (F.col("segment") - 1) * segment_chars + 1, F.lit(segment_chars))
    first, last = F.col("segment") == 1, F.col("segment") == F.col("segments")
    urn = lambda *x: joined("<urn:uuid:", *x, ">")
    # A header line appears only where its value does.
    line = lambda name, value, when=None: F.coalesce(F.when(when, joined(f"{name}: ", value, "\r\n")) if when is not None else joined(f"{name}: ", value, "\r\n"), F.lit(""))
    split = F.col("segments") > 1
    header = joined(
        VERSION, "\r\n",
        line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.when(first, F.col("uuid")).otherwise(joined(F.col("uuid"), "-", F.col("segment").cast("string"))))),
        line("WARC-Date", "1970-01-01T00:00:00Z"),
        # White space ends an address that the version string ends, so that no record seems to start there.
        line("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", "[\\r\\n]", ""), "WARC/1\\.1\\z", "$0 ")),
        line("WARC-Payload-Digest", joined("sha1:", F.col("digest")), first),
        line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", F.col("revisit") & first),
        line("Page-ID", F.col("page_id").cast("string"), first),
        line("Refers-To-Page-ID", F.col("refers_to").cast("string"), first),
        line("WARC-Segment-Number", F.col("segment").cast("string"), split),
        line("WARC-Segment-Origin-ID", urn(F.col("uuid")), ~first),
        line("WARC-Segment-Total-Length", F.octet_length("block").cast("string"), split & last),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(part).cast("string")), "\r\n",
    )
    segment.select(joined(header, part, "\r\n\r\n").alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


RECORD = T.StructType([
    T.StructField(name, kind) for name, kind in (
        ("record_id", T.StringType()), ("record_type", T.StringType()), ("page_id", T.LongType()), ("refers_to", T.LongType()), ("url", T.StringType()), ("digest", T.StringType()),
        ("segment", T.IntegerType()), ("origin", T.StringType()), ("total", T.LongType()), ("block", T.BinaryType()),
    )
])


def parse_record(raw: bytes) -> dict | None:
    """The fields of one record without its version line; None for text between records."""
    head, end, rest = raw.partition(b"\r\n\r\n")
    if not end:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    length, number = int(fields.get("content-length", -1)), lambda k: int(fields[k]) if k in fields else None
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "page_id": number("page-id"), "refers_to": number("refers-to-page-id"),
        "url": fields.get("warc-target-uri"), "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "segment": number("warc-segment-number"), "origin": fields.get("warc-segment-origin-id"),
        "total": number("warc-segment-total-length"), "block": rest[:length] if 0 <= length <= len(rest) else None,
    }


def dechunk(body: bytes) -> bytes | None:
    """The content of a body in chunked transfer framing; None if the framing is damaged."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or len(body) < end + 2 + size:
            return None
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes | None) -> tuple[bytes | None, int | None]:
    """The payload of an HTTP message, and the length that its header declares."""
    if block is None:
        return None, None
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    chunked = fields.get(b"transfer-encoding", b"").lower() == b"chunked"
    return dechunk(body) if chunked else body, int(fields[b"content-length"]) if b"content-length" in fields else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records under a folder as (record_id, record_type, page_id, refers_to, url, digest, segment, origin, total, block)."""
    arrow = to_arrow_schema(RECORD)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([r for x in batch.column(0).to_pylist() if (r := parse_record(x))], schema=arrow)

    return spark.read.option("lineSep", f"{VERSION}\r\n").text(path).select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, url, record_type, refers_to, digest, payload, payload_bytes, complete.

    Segments are joined in order. Where one is missing, the total length differs or the chunk framing is damaged,
    complete is false and the payload null. A revisit has a null payload and the length of the one it refers to.
    """
    records = read_records(spark, path)
    whole = records.where("segment IS NULL").select("record_type", "page_id", "refers_to", "url", "digest", "block")
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "page_id", "refers_to", "url", "digest")),
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    in_order = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    sound = in_order & (F.octet_length(block) == F.col("total")) & ~F.exists("parts", lambda p: p["block"].isNull())
    parts = parts.select("record_type", "page_id", "refers_to", "url", "digest", F.when(sound, block).alias("block"))
    kind = T.StructType([*(RECORD[c] for c in ("page_id", "url", "record_type", "refers_to", "digest")), T.StructField("payload", T.BinaryType()), T.StructField("payload_bytes", T.LongType()), T.StructField("complete", T.BooleanType())])
    arrow = to_arrow_schema(kind)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                payload, declared = payload_of(row.pop("block"))
                revisit = row["record_type"] == "revisit"
                row |= {"complete": payload is not None, "payload": None if revisit else payload, "payload_bytes": declared if revisit or payload is None else len(payload)}
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return whole.unionByName(parts).mapInArrow(decode, kind)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each page's payload and record. Damaged records have no digest."""
    path = shared_folder(spark, "warc")
    write_archive(table(spark, data_dir, "pages"), path)
    pages = read_archive(spark, path).where("record_type IN ('response', 'revisit')")
    digest = F.when((F.col("record_type") == "revisit") & F.col("complete"), F.col("digest")).otherwise(F.sha1("payload"))
    return pages.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
