"""WARC archives of captured pages: written by Spark, read back, and assembled into captures.

Each page becomes three records, as a crawler writes them: the response, the
request and metadata, the latter two pointing to the first by
``WARC-Concurrent-To``. A payload that occurs again is stored once; the other
pages become revisit records that name its address and date, and their metadata
name its page.

Spark's text writer puts the record separator after each record and compresses
each file as one gzip stream, so archives can lie in any store that Spark
writes to. A compressed file is read by one task in order, record by record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import text_or_empty

BREAK = "\r\n"
SEPARATOR = "\r\n\r\n"
# Payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, target_uri string, "
                 "payload_digest string, headers map<string,string>, fields map<string,string>, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits are four digits of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), _BASE32_DIGITS, _BASE32_LETTERS)


def _record(kind: str | Column, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without its separator; headers with a NULL value are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
             F.concat(F.lit("WARC-Date: "), F.col("date"))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(SEPARATOR), block)


def write_archives(pages: DataFrame, path: str, records_per_file: int = 30_000) -> None:
    """Write every page of (page_id, url, html) to WARC files under ``path``.

    Other columns are ignored. NULL html is an empty payload, a NULL url an empty
    one. Of the pages with equal payloads the one with the greatest id holds the
    payload; the others refer to it. Rows that repeat a page id are captures of their own.
    All records are dated with the time of this call. An empty table gives archives without records.
    """
    url = F.regexp_replace(text_or_empty("url"), r"[\r\n]", "%0A")
    rows = pages.select(
        "page_id", url.alias("url"), text_or_empty("html").alias("html")).withColumn("digest", payload_digest(F.col("html").cast("binary")))
    # Digests alone decide what is stored; the payloads move only once, by page.
    digests = pages.select("page_id", url.alias("url"), text_or_empty("html").alias("html")).where(
        F.octet_length("html") >= MIN_REVISIT_BYTES).select(
        "page_id", "url", payload_digest(F.col("html").cast("binary")).alias("digest"))
    holders = digests.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("holder"))
    revisits = (digests.join(holders, "digest").where("page_id < holder.page_id").dropDuplicates(["page_id", "digest"])
                .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "holder"))
    stored = rows.join(revisits, (F.col("page_id") == F.col("revisit_id"))
                       & (F.col("digest") == F.col("revisit_digest")), "left")

    is_revisit = F.col("holder").isNotNull()
    capture, new_id = F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(">")), F.expr("uuid()")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(SEPARATOR),
                    F.when(is_revisit, F.lit("")).otherwise(F.col("html")))
    response = _record(F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")), F.col("capture"), {
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(is_revisit, F.lit(SAME_PAYLOAD)),
        "WARC-Refers-To-Target-URI": F.col("holder.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("date")),
        "Content-Type": F.lit("application/http; msgtype=response")}, http)
    request = _record("request", new_id, {
        "WARC-Concurrent-To": capture, "WARC-Target-URI": F.col("url"),
        "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + SEPARATOR)))
    metadata = _record("metadata", new_id, {
        "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/warc-fields")},
        F.concat_ws(BREAK, F.concat(F.lit("pageId: "), F.col("page_id").cast("string")),
                    F.concat(F.lit("payloadPageId: "), F.col("holder.page_id").cast("string")),
                    F.concat(F.lit("payloadLength: "), F.octet_length("html").cast("string"))))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    (stored.withColumn("capture", new_id).withColumn("date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
     .select(F.explode(F.array(response, request, metadata)))
     .write.option("lineSep", SEPARATOR).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in block.split(b"\r\n"))
    return {k.decode().lower(): v.strip().decode() for k, sep, v in pairs if sep}


def _parse(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Records from the pieces of an archive between separators.

    A payload may hold separators itself, so pieces are put together until the
    stated length is reached. No more than one record is held at a time.
    """
    held = bytearray()
    header: dict[str, str] | None = None
    for chunk in chunks:
        held += chunk + b"\r\n\r\n"
        while True:
            if header is None:
                if held[:2] == b"\r\n":  # what is left of a separator
                    del held[:2]
                    continue
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                header = _headers(bytes(held[:end]))
                del held[:end + 4]
            length = int(header["content-length"])
            if len(held) < length + 4:
                break
            block = bytes(held[:length])
            del held[:length + 4]
            is_http = header.get("content-type", "").startswith("application/http")
            top, _, payload = block.partition(b"\r\n\r\n") if is_http else (block, b"", None)
            yield {
                "record_id": header["warc-record-id"], "record_type": header["warc-type"],
                "concurrent_to": header.get("warc-concurrent-to"),
                "target_uri": header.get("warc-target-uri"), "payload_digest": header.get("warc-payload-digest"),
                "headers": list(header.items()), "fields": list(_headers(top).items()), "payload": payload}
            header = None


_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
                    ("target_uri", pa.string()), ("payload_digest", pa.string()),
                    ("headers", pa.map_(pa.string(), pa.string())), ("fields", pa.map_(pa.string(), pa.string())),
                    ("payload", pa.binary())])
_BATCH_BYTES = 8 << 20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip-compressed archives under ``path``, see ``RECORD_SCHEMA``.

    ``headers`` are those of the record and ``fields`` those inside it (HTTP headers, or a metadata record's
    fields), both with names in small letters. Archives without records give an empty table.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in _parse(value.as_py() for batch in batches for value in batch.column(0)):
            rows.append(row)
            size += len(row["payload"] or b"") + 500
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return (spark.read.option("lineSep", SEPARATOR).text(path)
            .select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, response (a response or revisit record), request and metadata.

    Records meet through the identifier that request and metadata name in
    ``concurrent_to``; parts that are missing are NULL. All columns of ``records`` are kept
    inside the parts, so drop the payload first where it isn't needed.
    """
    record = F.struct(*records.columns)
    kind = F.col("record_type")

    def part(*kinds: str) -> Column:
        return F.first(F.when(kind.isin(*kinds), record), ignorenulls=True)

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("response", "revisit").alias("response"), part("request").alias("request"),
                 part("metadata").alias("metadata")))
