"""Read and write web pages as WARC archives with payload deduplication."""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.batches import split_batches_by_text_size
from closebook.llm.corpus import let, nulls_last_rank, text_or_empty, working_tables
from closebook.llm.files import publish_files, task_file
from closebook.llm.warc_reader import read_warc
from closebook.operators.joins import salted_join

# Standard WARC profile for a revisit record whose payload matches an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Spark's base32 alphabet, and the RFC 4648 alphabet used by WARC digests.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new folder and return a file manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages sharing a payload of at
    least ``min_revisit_bytes``, the first is written as a response and the rest as revisits that
    reference it. Pages are ordered by id (nulls last), then by URL; exact duplicate rows produce
    identical records. A null URL becomes 'about:blank', and whitespace in URLs is percent-encoded.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(
        nulls_last_rank("page_id").alias("rank"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.col("page_id").cast("bigint").alias("id"),
    )
    rows = pages.select(page.alias("page"), text_or_empty("html").alias("text"))
    rows = rows.withColumn("digest", F.sha1("text"))
    originals = (
        rows.filter(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count = 0
        with task_file(folder, ".warc.gz") as (name, stream):
            for chunk in split_batches_by_text_size(batches):
                record_count += len(chunk)
                for row in chunk.to_pylist():
                    stream.write(zlib.compress(_record(date, **row), level=3, wbits=31))
        yield pa.record_batch({"file": [name], "records": [record_count]})

    with working_tables(pages.sparkSession) as persist:
        joined = salted_join(rows, originals.hint("shuffle_hash"), "digest")
        return persist(
            publish_files(
                joined.mapInArrow(write_partition, "file string, records bigint"),
                folder,
            )
        )


def read_pages(
    spark: SparkSession, location: str, range_bytes: int = 2**25
) -> DataFrame:
    """Read the response and revisit records of WARC archives as pages.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1), ``refers_to`` and ``payload``. Size and digest are computed from the payload for
    responses and read from the headers for revisits. A revisit has a null payload and references
    its response's ``page_id``. Ids are null in archives not written by :func:`write_pages`.
    """
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    records = read_warc(spark, location, range_bytes)
    return records.filter(is_revisit | (headers["warc-type"] == "response")).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(_sha1_base32("payload"))
        .alias("payload_digest"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _sha1_base32(payload_col: str) -> Column:
    """Compute the base32 SHA-1 digest, converting every ten hex digits to eight base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        parts = [
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        ]
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        let(F.sha1(payload_col), hex_to_base32), _SPARK_DIGITS, _BASE32_DIGITS
    )


def _record(
    date: str, digest: str, page: dict, text: str, original: dict | None
) -> bytes:
    def make_record_id(page_info: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_info["url"]} {page_info["id"]} {digest}').urn}>"

    def escape_url(page_info: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page_info["url"]
        )

    payload = text.encode()
    is_revisit = original is not None and original != page
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": escape_url(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()
