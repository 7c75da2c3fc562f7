"""A web archive that stores every payload once.

An archive is two tables.  ``payloads`` holds each distinct payload under its SHA-256 digest.
``records`` holds the exact WARC header of every record and the digest of its payload.  A join puts the
original records together again, and each payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.storage import stored

REVISIT_BYTES = 1000  # shorter payloads are never left out of a record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"


def _header(kind: Column) -> Column:
    """The header block of a record, up to and with its blank line."""
    newline = F.lit("\r\n")
    revisits = F.when(
        kind == "revisit",
        F.concat(
            F.lit(f"WARC-Refers-To: <{RECORD_URN}"), F.col("newest"), F.lit(">\r\n"),
            F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\n"),
        ),
    ).otherwise("")
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, newline,
        F.lit(f"WARC-Record-ID: <{RECORD_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\n"),
        F.lit("WARC-Date: "), written, newline,
        F.lit("WARC-Target-URI: "), url, newline,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1"), newline,
        revisits,
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(kind == "revisit", F.lit(0)).otherwise(F.col("n_bytes")).cast("string"), F.lit("\r\n\r\n"),
    )


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (page_id, url, html; others are not read) under ``path``, a record per row.

    The payload is the html in UTF-8; NULL is empty.  Among records with equal payloads of at least
    ``REVISIT_BYTES``, the one with the largest page_id is a response and the others revisit it.  Repeated
    rows of that page are all responses.  Records are dated when they are written.  A record without page_id revisits, unless no equal one has an id.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    pages = pages.withColumn("address", F.sha2("payload", 256))
    pages.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")

    records = stored(
        spark,
        pages.select("page_id", "url", "address", F.sha1("payload").alias("sha1"), F.length("payload").alias("n_bytes")),
        "warc_records",
    )
    newest = records.groupBy("address").agg(F.max("page_id").alias("newest"))
    older = (F.col("n_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    kind = F.when(older, "revisit").otherwise("response")
    records.join(newest, "address").select("page_id", _header(kind).alias("header"), "address").write.parquet(
        f"{path}/records"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record again: page_id, its exact ``header``, full ``payload``, and what they say.

    ``refers_to`` is the page that a revisit repeats, else NULL.  ``payload_digest`` (SHA-1, hexadecimal)
    and ``payload_bytes`` are computed from the stored bytes.  A payload that does not have the digest it is
    stored under fails the read.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address",
        "payload",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("address"), F.sha1("payload")).otherwise(damaged).alias("payload_digest"),
    )
    records = spark.read.parquet(f"{path}/records")
    refers_to = F.regexp_extract("header", rf"\r\nWARC-Refers-To: <{RECORD_URN}(-?\d+)>", 1)
    return records.join(payloads, "address").select(
        "page_id",
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )
