"""WARC archives: written, read and deduplicated by payload digest.

A record's closing blank line is the line separator of Spark's text writer, so
archives are written like any other table, to any store.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.session import ship_package

END = "\r\n\r\n"
RECORDS_IN_A_FILE = 2000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_type string, record_id long, uri string, payload_digest string, payload_bytes long, refers_to long, payload string"
KINDS = {"string": pa.string(), "long": pa.int64()}


def page_records(pages: DataFrame) -> DataFrame:
    """A response record for each page (page_id, url, html); a null html is empty."""
    html = F.coalesce("html", F.lit(""))
    return pages.select(
        F.lit("response").alias("record_type"),
        F.col("page_id").alias("record_id"),
        F.col("url").alias("uri"),
        F.sha1(html.cast("binary")).alias("payload_digest"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.lit(None).cast("long").alias("refers_to"),
        html.alias("payload"),
    )


def resolve_revisits(records: DataFrame, least_bytes: int) -> DataFrame:
    """Of responses with equal payloads of at least `least_bytes`, the one with the largest
    id stays; the others become revisits of it, without payload. Revisits found in
    `records` are joined to the response that now holds their payload.

    Only headers are grouped; the largest id is an aggregate, so that many copies of one
    page meet as one row for each task. Digests without copies need no join.
    """
    large = (F.col("payload_bytes") >= least_bytes) | (F.col("record_type") == "revisit")
    headers = records.where(large).groupBy("payload_digest")
    kept = F.max(F.when(F.col("record_type") == "response", F.col("record_id"))).alias("_kept")
    copied = headers.agg(F.count("*").alias("_n"), kept).where("_n > 1 and _kept is not null")
    joined = records.join(copied.drop("_n"), "payload_digest", "left")
    revisits = F.coalesce(large & (F.col("_kept") != F.coalesce("record_id", F.lit(-1))), F.lit(False))
    return joined.select(
        F.when(revisits, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        "record_id",
        "uri",
        "payload_digest",
        "payload_bytes",
        F.when(revisits, F.col("_kept")).otherwise(F.col("refers_to")).alias("refers_to"),
        F.when(revisits, F.lit("")).otherwise(F.col("payload")).alias("payload"),
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files with fresh headers."""
    named = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))
    response = F.col("record_type") == "response"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit(END))
    block = F.concat(http, F.when(response, F.col("payload")).otherwise(""))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), named("record_id")),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("uri", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(~response, F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), named("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)
    out = records.select(record.alias("value")).write.option("lineSep", END)
    out.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_IN_A_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive file. Lengths in the headers say where a record ends,
    whatever its payload holds."""
    at = 0
    while at < len(content):
        start = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:start].decode().split("\r\n")[1:])
        block = content[start + 4 : start + 4 + int(fields["Content-Length"])]
        at = start + 4 + len(block) + 4
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(head.lower().rpartition(b"content-length: ")[2].split(b"\r\n")[0])
        ids = [fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")]
        record_id, refers_to = (int(x) if x else None for x in ids)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        yield fields["WARC-Type"], record_id, fields.get("WARC-Target-URI"), digest, size, refers_to, payload.decode()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in a folder, gzipped whole or record by record."""
    ship_package(spark)
    fields = [f.split() for f in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns = list(zip(*parse_archive(gzip.decompress(content.as_py())))) or [[]] * len(fields)
                yield pa.record_batch([pa.array(c, KINDS[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def deduplicate_archive(spark: SparkSession, source: str, target: str, least_bytes: int = 1000) -> None:
    """Write the archives in `source` to `target`, equal payloads stored once."""
    write_archive(resolve_revisits(read_archive(spark, source), least_bytes), target)
