"""Writing and reading WARC files, and assembling captures from their records.

A capture is a request, a response and a metadata record; the last two name the response in
``WARC-Concurrent-To``. A payload that an earlier response holds is stored as a revisit record, which
refers to that response and repeats only its HTTP header.

Archives are written by Spark's text writer, with the blank lines that end a record as separator, so
they go to any store that Spark can write to. They are read whole, one file after another, by record
length, so a payload may contain anything, a WARC record included.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources.tables import read_table

#: Payloads from this many bytes on are stored once.
LEAST_REVISIT_BYTES = 100
#: Bounds the size of an archive, which one task reads.
RECORDS_PER_FILE = 6000
BATCH_BYTES = 8_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, page: Column, uri: Column, block: Column, more: list[tuple[str, Column]]) -> Column:
    fields = [
        ("WARC-Type", F.lit(kind)),
        ("WARC-Record-ID", _record_id(page, "response" if kind == "revisit" else kind)),
        ("WARC-Date", F.lit("2020-01-01T00:00:00Z")),
        ("WARC-Target-URI", uri),
        *more,
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block)


def _record_id(page: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(f":{part}>"))


def write_archives(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Write three records for each row of ``pages`` (page_id, url, html) to WARC files at ``path``.

    Of equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with the smallest page_id is the
    response. Null payloads are empty and null addresses blank; rows without a page_id are skipped.
    A ``page_id`` names one capture: of rows that repeat one, readers keep a single capture.
    """
    rows = pages.filter("page_id is not null").select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = (
        rows.filter(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    rows = rows.join(checkpoint_table(spark, repeated.drop("n"), "repeated-payloads"), "digest", "left")

    page, uri, html = F.col("page_id"), F.col("uri"), F.col("html")
    header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    http = ("Content-Type", F.lit("application/http"))
    beside = ("WARC-Concurrent-To", _record_id(page, "response"))
    response = F.when(
        F.col("first_id") < page,
        _record(
            "revisit",
            page,
            uri,
            header,
            [http, digest, ("WARC-Profile", F.lit(REVISIT_PROFILE)), ("WARC-Refers-To", _record_id(F.col("first_id"), "response"))],
        ),
    ).otherwise(_record("response", page, uri, F.concat(header, html), [http, digest]))
    request = _record("request", page, uri, F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n")), [http, beside])
    metadata = _record(
        "metadata", page, uri, F.concat(F.lit("page: "), page.cast("string"), F.lit("\r\n")), [("Content-Type", F.lit("application/warc-fields")), beside]
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(data: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next blank line, names in lower case."""
    found = {}
    while (line := data.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, plain or gzip (as a whole or record by record)."""
    data = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(data)
        block = data.read(int(head.get("content-length", 0)))
        kind = head.get("warc-type")
        record = {
            "record_id": head.get("warc-record-id"),
            "record_type": kind,
            "target_uri": head.get("warc-target-uri"),
            "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"),
            "block": block,
        }
        if kind in ("response", "revisit"):
            http = io.BytesIO(block)
            http.readline()
            fields = _fields(http)
            record["block"] = payload = http.read()
            if kind == "response":
                record |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
            else:
                digest = head.get("warc-payload-digest", "").partition(":")[2]
                record |= {"payload_bytes": int(fields.get("content-length", 0)), "payload_digest": digest}
        yield record


RECORDS = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "concurrent_to", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("block", pa.binary())]
)


def read_records(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """All records of the WARC files below ``path``: the fields of ``RECORDS``; a response's ``block``
    is its payload. Without ``blocks`` that column is null."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    size += len(record["block"]) + 500
                    rows.append(record if blocks else record | {"block": None})
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    strings = "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string"
    return files.mapInArrow(parse, f"{strings}, payload_bytes bigint, payload_digest string, block binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id and target_uri of its response or revisit, and the structs
    ``response``, ``request`` and ``metadata``.

    Request and metadata records are joined through the id in ``concurrent_to`` and are null where an
    archive lacks them. Records that archives hold twice count once.
    """
    kind = F.col("record_type")
    main = records.filter(kind.isin("response", "revisit") & F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
    captures = main.select(
        "record_id",
        "target_uri",
        F.struct("record_type", "refers_to", "payload_bytes", "payload_digest", F.col("block").alias("payload")).alias("response"),
    )
    for part in ("request", "metadata"):
        beside = records.filter((kind == part) & F.col("concurrent_to").isNotNull())
        beside = beside.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(F.struct("record_id", "block")).alias(part))
        captures = captures.join(beside, "record_id", "left")
    return captures


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return one row per capture, with the request and
    metadata records that belong to its response."""
    path = new_run_dir(spark, "web-archives")
    write_archives(spark, read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    page = lambda record_id: F.regexp_extract(record_id, r"^<urn:capture:(-?\d+):", 1).cast("bigint")
    return captures.select(
        page("record_id").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        F.when(F.col("response.refers_to").isNotNull(), page("response.refers_to")).alias("refers_to"),
        "target_uri",
        "request",
        "metadata",
    )
