"""A content-addressed web archive: payloads once, record headers apart.

An archive is a folder with two tables.  ``payloads`` holds every different
payload once under its SHA-256; ``records`` holds the exact header bytes of every
WARC/1.1 record and the address of its payload.  Joined by address they give
the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as WARC headers state digests."""
    digest = F.sha1(data)
    letters = []
    for group in range(8):  # five hex digits are four base32 letters
        value = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(ALPHABET), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _header(captured: str) -> Column:
    """Header bytes of a record: the WARC fields, then those of its HTTP response."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_URN}"), F.col("page_id").cast("string"), F.lit(">"))),
        F.lit(f"WARC-Date: {captured}\r\n"),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_URN}"), F.col("refers_to").cast("string"), F.lit(">"))),
            F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", block.cast("string")), F.lit("\r\n"), http).cast("binary")


def write_archive(pages: DataFrame, path: str, captured: str, min_bytes: int = 0, page_id: str = "page_id",
                  url: str = "url", html: str = "html") -> None:
    """Archive every page under ``path``, a folder that must not exist.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is the response and the others revisit it; smaller payloads are
    responses each.  Null payloads are empty, a null URL has no field, and
    ``captured`` is the time of the crawl (``2024-01-31T00:00:00Z``).  Ids must be whole
    numbers, unique and not null.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    facts = rows.select("page_id", "url", F.sha2("payload", 256).alias("address"),
                        F.octet_length("payload").cast("long").alias("bytes"), sha1_base32(F.col("payload")).alias("digest"))
    owners = facts.groupBy("address").agg(F.max("page_id").alias("owner"))
    revisited = F.when((F.col("bytes") >= min_bytes) & (F.col("owner") != F.col("page_id")), F.col("owner"))
    records = facts.join(owners, "address").withColumn("refers_to", revisited)
    records.select("address", _header(captured).alias("header")).write.parquet(f"{path}/records")
    # Owners differ, so payloads spread evenly however many copies one has.
    rows.join(owners, F.col("page_id") == F.col("owner")).select("address", "payload").write.option(
        "compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The ``records`` (address, header) and ``payloads`` (address, payload) of an archive.

    A payload whose bytes don't have the digest they are stored under fails the query.
    """
    records = spark.read.schema("address string, header binary").parquet(f"{path}/records")
    payloads = spark.read.schema("address string, payload binary").parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    return records, payloads.withColumn(
        "payload", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged))


def header_field(name: str) -> Column:
    """A WARC field of ``header``, null where the record has none."""
    found = F.regexp_extract(F.col("header").cast("string"), rf"(?s)^WARC/1\.1\r\n(?:[^\r]+\r\n)*?{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def record_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record as read back: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Length and digest come from the stored payload, everything else from the header.
    """
    records, payloads = read_archive(spark, path)
    facts = payloads.select("address", F.octet_length("payload").cast("long").alias("payload_bytes"),
                            sha1_base32(F.col("payload")).alias("payload_digest"))
    number = lambda field: F.regexp_extract(header_field(field), rf"^<{RECORD_URN}(-?\d+)>$", 1).cast("long")
    heads = records.select("address", number("WARC-Record-ID").alias("page_id"),
                           header_field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"))
    return heads.join(facts, "address").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def full_records(spark: SparkSession, path: str) -> DataFrame:
    """Every page's record with its payload, revisits included: (header, payload, record).

    ``record`` holds the bytes of a WARC file's record: revisits end after their headers.
    """
    records, payloads = read_archive(spark, path)
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "address").select(
        "header", "payload", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))
