"""WARC archives in which equal payloads are stored once.

Page headers are shuffled by payload digest to find the first page of each payload; the others
become ``revisit`` records that refer to it.  Records are written as text, so each task writes one
gzip-compressed WARC file.  Every record's first header names the archive; together with the record
mark it cannot occur in any payload, and so it parts the records when the archive is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import job_folder
from ledgerflow.sources.tables import read_table

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _first_line(archive: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: <urn:uuid:{archive}>{BREAK}"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))


def _record_name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def find_originals(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``digest, original``: payloads of at least ``least_bytes`` that several pages have, with the smallest ``page_id``."""
    payload = F.coalesce("html", F.lit(""))
    return (pages.filter(F.octet_length(payload) >= least_bytes)
            .select("page_id", F.sha2(payload, 256).alias("digest"))
            .groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
            .filter("n > 1").select("digest", "original"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 100) -> str:
    """Write one record for each row of ``pages`` (``page_id, url, html``) and return the archive's id.

    Null ``html`` is an empty payload.  Rows that repeat a payload's first page are responses like it.
    White space and control characters in addresses are written as %20.
    """
    archive = str(uuid.uuid4())
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).join(find_originals(pages, least_bytes), "digest", "left")
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(2 * BREAK))
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(_first_line(archive)), _header("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_name(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Profile", F.when(revisits, PROFILE)),
        _header("WARC-Refers-To", F.when(revisits, _record_name(F.col("original")))),
        F.lit(f"Content-Type: application/http;msgtype=response{BREAK}"),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(BREAK), block)
    rows.select(record.alias("record")).write.option("lineSep", 2 * BREAK).text(path, compression="gzip")
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of an archive: ``page_id, url, record_type, refers_to, payload`` (binary; null for revisits),
    ``payload_bytes`` and ``payload_digest`` (of the full payload; for responses counted and digested anew)."""
    # Line breaks before the separator are not part of it: blocks end in line breaks too, and a separator that
    # seems to begin early is missed where a read buffer ends inside it.  Each file begins with an empty piece.
    lines = spark.read.option("lineSep", _first_line(archive)).text(path).filter("value != ''")
    head = F.substring_index("value", 2 * BREAK, 1)
    rows = lines.select(head.alias("head"), F.substr("value", F.length(head) + 5).cast("binary").alias("block"))

    def header(name: str, value: str = "([^\r]*)") -> Column:
        found = F.regexp_extract("head", f"(?:^|\n){name}: {value}", 1)
        return F.when(found != "", found)

    http = F.regexp_extract(F.col("block").cast("string"), r"^HTTP[^\n]*\n[^\n]*\nContent-Length: (\d+)", 1).cast("long")
    rows = rows.select("block", header("WARC-Type").alias("record_type"), http.alias("payload_bytes"),
                       header("WARC-Record-ID", "<urn:page:([^>]*)>").cast("long").alias("page_id"),
                       header("WARC-Refers-To", "<urn:page:([^>]*)>").cast("long").alias("refers_to"),
                       header("WARC-Target-URI").alias("url"), header("Content-Length").cast("int").alias("length"),
                       header("WARC-Payload-Digest", "sha256:([0-9a-f]*)").alias("named"))
    start = F.col("length") - F.col("payload_bytes").cast("int")
    rows = rows.withColumn("payload", F.when(F.col("record_type") == "response", F.substr("block", start + 1, F.col("payload_bytes").cast("int"))))
    return rows.select("page_id", "url", "record_type", "refers_to", "payload",
                       F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                       F.coalesce(F.sha2("payload", 256), "named").alias("payload_digest"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive and report its records as read back."""
    path = job_folder(spark, "warc")
    archive = write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
