"""Writing web captures as WARC archives, and assembling captures from archives.

A capture is a transaction of several records: the request, the response (or a
revisit record, if the same payload is stored already) and metadata. Request and
metadata name the response in their WARC-Concurrent-To header; reading brings the
records together by these identifiers and gives one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000
#: Records in one archive file; a file is read as a whole by one task.
RECORDS_PER_FILE = 3000

_END = "\r\n"
_CONTENT_LENGTH = re.compile(r"\ncontent-length: *(\d{1,18})\b", re.I)
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, digest string, headers map<string,string>, http string, payload binary, size long, intact boolean, fields string"


def _urn(kind: str, page: Column) -> Column:
    """A record identifier that follows from the page, so that a repeated task writes the same one."""
    digest = F.md5(F.concat(F.lit(f"{kind} "), page.cast("string")))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record as text; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines, length), F.lit(_END * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write request, response and metadata records of every page to gzipped WARC files under a new folder.

    ``pages`` has page_id (unique, not null), url and html; a null html is an
    empty payload. Of equal payloads of 1000 bytes or more, that of the largest
    page_id is stored as a response, and the others as revisits that refer to it.
    The metadata record has the fields page-id and, for revisits, original-page-id.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]+", " ")
    rows = pages.select("page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    original = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    original = original.where("copies > 1").drop("copies")
    rows = rows.join(original, "digest", "left").withColumn("revisits", F.coalesce(F.col("original") != F.col("page_id"), F.lit(False)))

    response, page = _urn("response", F.col("page_id")), F.col("page_id").cast("string")
    original_page = F.when(F.col("revisits"), F.concat(F.lit("original-page-id: "), F.col("original").cast("string"), F.lit(_END))).otherwise("")
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": "1970-01-01T00:00:00Z"}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("size").cast("string"), F.lit(_END * 2)
    )
    main = {
        "WARC-Type": F.when(F.col("revisits"), "revisit").otherwise("response"), "WARC-Record-ID": response, **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(F.col("revisits"), _urn("response", F.col("original"))),
        "WARC-Profile": F.when(F.col("revisits"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": "application/http; msgtype=response",
    }
    other = {kind: {"WARC-Type": kind, "WARC-Record-ID": _urn(kind, F.col("page_id")), **common, "WARC-Concurrent-To": response} for kind in ("request", "metadata")}
    records = F.array(
        _record({**other["request"], "Content-Type": "application/http; msgtype=request"}, F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{_END * 2}"))),
        _record(main, F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("html")))),
        _record({**other["metadata"], "Content-Type": "application/warc-fields"}, F.concat(F.lit("page-id: "), page, F.lit(_END), original_page)),
    )
    writer = rows.select(F.explode(records).alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _inflated(data: bytes) -> bytes:
    """The content of a file of one or more gzip members, or of a plain one."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of an archive."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : block]
        at = data.find(b"WARC/", block)


def _is_intact(payload: bytes, sha1: str, stated: str | None, length: int | None) -> bool | None:
    """Whether a payload has the digest (SHA-1 in hexadecimal or base 32) and length stated for it; null if neither is."""
    kind, _, value = (stated or "").partition(":")
    known = [len(payload) == length] if length is not None else []
    if kind.lower() == "sha1":
        known.append(value.lower() == sha1 or value.upper() == base64.b32encode(bytes.fromhex(sha1)).decode())
    return all(known) if known else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "type", "concurrent_to", "refers_to", "uri", "digest", "headers", "http", "payload", "size", "intact", "fields"]
    named = ["warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]
    types = [*[pa.string()] * 6, pa.map_(pa.string(), pa.string()), pa.string(), pa.binary(), pa.int64(), pa.bool_(), pa.string()]

    def batch_of(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for headers, block in parse_records(_inflated(content.as_py())):
                http, payload, length, intact, fields = "", block, None, None, None
                if headers.get("content-type", "").startswith("application/http"):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    http = head.decode("utf-8", "replace")
                    stated = _CONTENT_LENGTH.search(http)
                    length = int(stated[1]) if stated else None
                elif headers.get("content-type", "").startswith("application/warc-fields"):
                    fields = block.decode("utf-8", "replace")
                record = {n: headers.get(n) for n in named}
                if record["warc-type"] == "response":
                    digest = hashlib.sha1(payload).hexdigest()
                    intact = _is_intact(payload, digest, record["warc-payload-digest"], length)
                    record["warc-payload-digest"], length = digest, len(payload)
                # A revisit has digest and length of the payload that it leaves out.
                rows.append([*record.values(), list(headers.items()), http, payload, len(payload) if length is None else length, intact, fields])
                size += len(block)
                if size > 4_000_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of the archives in a folder.

    Columns: record_id, uri, record_type (response or revisit), refers_to (the
    record that has the payload of a revisit), payload_digest and payload_bytes
    (SHA-1 and size of a response's payload as it was read, and of the payload that a
    revisit leaves out as its headers state them), intact (whether a response's
    payload is as its headers state; null for revisits), and the structs request (http), response (http, payload) and metadata (fields). A
    capture without request or metadata has null there; a record that occurs
    twice counts once.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    records = files.mapInArrow(_parse, _RECORD)

    def part(value: Column, *types: str) -> Column:
        return F.first(F.when(F.col("type").isin(*types), value), ignorenulls=True)

    main = ("response", "revisit")
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("record_id")).agg(
        part(F.col("uri"), *main).alias("uri"),
        part(F.col("type"), *main).alias("record_type"),
        part(F.col("refers_to"), *main).alias("refers_to"),
        part(F.regexp_replace("digest", "^sha1:", ""), *main).alias("payload_digest"),
        part(F.col("size"), *main).alias("payload_bytes"),
        part(F.col("intact"), *main).alias("intact"),
        part(F.struct("http", "payload"), *main).alias("response"),
        part(F.struct("http"), "request").alias("request"),
        part(F.struct("fields"), "metadata").alias("metadata"),
    ).where("record_type is not null")
