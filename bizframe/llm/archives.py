"""Web archives (WARC): write pages as captures, read archives back as nested rows.

A capture is three records: the request, the response (or, for a payload that
another capture already holds, a revisit) and metadata.  Request and metadata
name the response in WARC-Concurrent-To, which is how the reader puts a
capture together again, whatever the order of the records or the files.

Archives are written by Spark's text writer: a record ends in two empty lines,
so that is the line separator, and files appear only once their task succeeded.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize
from bizframe.session import run_folder
from bizframe.sources.io import read_table

# Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 30_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"


def _record(kind: str, record_id: Column, block: Column, *headers: Column) -> Column:
    """One record without its two closing line breaks.  A null header is left out."""
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"),
                       F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(END), block)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write each row of ``pages`` as a capture into gzipped archives under ``path``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the row with the
    largest id keeps it and the others become revisits of that row.  Null html
    is an empty payload; a null address is left out; line breaks in an address
    are written as spaces.  Rows that repeat an id become one capture, and rows
    with a null id one capture per payload.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    digest, length = F.sha1(F.col("html").cast("binary")), F.octet_length("html")
    # Small where few payloads repeat: as a stored table its size decides how it is joined.
    repeated = materialize(pages.where(length >= REVISIT_BYTES).groupBy(digest.alias("digest"))
                           .agg(F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    pages = pages.withColumn("digest", digest).join(repeated, "digest", "left")
    own = lambda part, of="id": F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(of).cast("string"), F.col("digest")),
                                         F.lit(f":{part}>"))
    url = _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "))
    when = F.lit(f"WARC-Date: {date}")
    labelled = _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    length.cast("string"), F.lit(END))
    with_linked = _header("WARC-Concurrent-To", own("response"))
    path_part = F.coalesce(F.regexp_extract("url", r"^[^/]*//[^/]*(/[^\s]*)", 1), F.lit(""))
    request = _record("request", own("request"), F.concat(
        F.lit("GET "), F.when(path_part == "", "/").otherwise(path_part), F.lit(" HTTP/1.1" + END)),
        when, url, with_linked, F.lit("Content-Type: application/http; msgtype=request"))
    answer = F.lit("Content-Type: application/http; msgtype=response")
    response = _record("response", own("response"), F.concat(http, "html"), when, url, labelled, answer)
    revisit = _record("revisit", own("response"), http, when, url, labelled, answer,
                      F.lit(f"WARC-Profile: {PROFILE}"), _header("WARC-Refers-To", own("response", "first_id")))
    metadata = _record("metadata", own("metadata"), F.concat(F.lit("page-id: "), F.coalesce(F.col("id").cast("string"), F.lit(""))),
                       when, url, with_linked, F.lit("Content-Type: application/warc-fields"))
    is_revisit = (length >= REVISIT_BYTES) & (F.col("first_id") != F.col("id"))
    (pages.select(F.explode(F.array(request, F.when(is_revisit, revisit).otherwise(response), metadata)).alias("record"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _read_record(stream: io.BufferedReader) -> tuple[dict[str, str], bytes] | None:
    """Headers (lower-case names) and block of the next record; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip(" \t\r\n")
    block = stream.read(int(headers["content-length"]))
    if len(block) != int(headers["content-length"]):
        raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
    return headers, block


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, gzipped or not.

    The digest and length of a response's payload are those of the bytes read;
    a revisit's are those its headers state.  ``with_payload=False`` leaves their
    blocks out of the result.
    """
    columns = "record_id string, capture_id string, type string, url string, refers_to string, " \
              "payload_digest string, payload_bytes long, block binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                stream = gzip.open(raw) if raw.read(2) == b"\x1f\x8b" else raw
                raw.seek(0)
                rows, held = [], 0
                while record := _read_record(stream):
                    rows.append(_row(*record, with_payload))
                    held += len(record[1]) if with_payload else 100
                    if held > 1 << 24:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    names = [c.split()[0] for c in columns.split(", ")]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("content").mapInArrow(parse, columns)


def _row(headers: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    kind, digest, size = headers.get("warc-type"), None, None
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(END.encode())
        if kind == "response":
            digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
        else:
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = int(stated[1]) if stated else None
    own = headers.get("warc-record-id")
    return (own, headers.get("warc-concurrent-to", own), kind, headers.get("warc-target-uri"),
            headers.get("warc-refers-to"), digest, size, None if size is not None and not with_payload else block)


def captures(records: DataFrame) -> DataFrame:
    """Put transactions together: one row per capture with its records nested.

    Records belong together when one names the other, or both name the same
    one, as concurrent.  Returns ``capture_id``, ``url`` and the structs
    ``request``, ``response`` (a response or revisit) and ``metadata``, each
    null if the archive lacks it; of repeated records the largest id counts.
    """
    row = F.struct("record_id", "type", "refers_to", "payload_digest", "payload_bytes", "block")
    of = lambda name, *kinds: F.max(F.when(F.col("type").isin(*kinds), row)).alias(name)
    return (records.where(F.col("type").isin("request", "response", "revisit", "metadata"))
            .groupBy("capture_id")
            .agg(F.max("url").alias("url"), of("request", "request"), of("response", "response", "revisit"),
                 of("metadata", "metadata")))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each page's capture holds."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    found = captures(read_records(spark, path, with_payload=False))
    page_of = lambda record_id: F.regexp_extract(record_id, r"capture:(-?\d+):", 1)
    return found.select(
        F.regexp_extract(F.decode("metadata.block", "utf-8"), r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", page_of(F.col("response.refers_to"))).cast("long").alias("refers_to"),
        "url")
