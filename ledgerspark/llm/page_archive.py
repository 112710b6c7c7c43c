"""Archive web pages as WARC records, deduplicated by payload digest."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    substring,
    substring_index,
    translate,
    when,
)

from ledgerspark.llm.documents import let
from ledgerspark.llm.warc import read_warc, write_warc
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.runtime import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame, path: str, fetched_at: datetime | None = None
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a directory.

    Among pages with identical HTML, the one with the lowest id, then the lowest URL, is written as
    a response record and the rest as revisit records. Null ids sort last, a null URL becomes
    ``about:blank`` and null HTML is treated as empty. Duplicate rows produce duplicate records.
    Other columns are ignored.
    """
    date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = pages.selectExpr(
        "struct(isnull(page_id) AS no_id, page_id, coalesce(url, 'about:blank') AS url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", payload_digest(col("payload")))
    digest_stats = aggregate_by(
        captures, ["digest"], first="min(page)", copies="count(*)"
    ).selectExpr(
        "digest", "copies", "first.page_id AS first_id", "first.url AS first_url"
    )
    originals = materialize(digest_stats.filter("copies > 1"), "repeated-payloads")
    joined = lookup_join(captures, originals, ["digest"], ["page"], key_size="copies")

    is_revisit = expr(
        "copies > 1 AND NOT (page.page_id <=> first_id AND page.url = first_url)"
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page.page_id", "page.url", date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id", "first_url", date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first_url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page.page_id").cast("string"),
        "Refers-To-Page-ID": when(is_revisit, col("first_id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload").cast("string"), lit("\r\n\r\n")
    )
    http_body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    records = joined.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(http_header.cast("binary"), http_body).alias("block"),
    )
    write_warc(records, path)


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``archive_pages`` and return one row per page.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload for response
    records, and read from the headers for revisit records, which omit the payload. ``refers_to``
    is the id of the original page that a revisit record references.
    """

    def read_records(record_type: str, size: Column, digest: Column) -> DataFrame:
        type_filter = col("record_type") == record_type
        return read_warc(
            spark, path, type_filter, headers=["Page-ID", "Refers-To-Page-ID"]
        ).select(
            col("page_id").cast("bigint"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            col("refers_to_page_id").cast("bigint").alias("refers_to"),
            "target_uri",
        )

    header_values = col("http_headers")["content-length"], substring_index(
        "payload_digest", ":", -1
    )
    responses = read_records(
        "response", length("payload"), payload_digest(col("payload"))
    )
    return responses.unionByName(read_records("revisit", *header_values))


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32, the conventional web archive digest."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return translate(
            concat(*(lpad(group, 8, "0") for group in groups)), _DIGITS, _BASE32
        )

    return let(sha1(payload), hex_to_base32)


def _record_id(page_id_col: str, url_col: str, date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = md5(
        concat_ws(" ", lit(date), "digest", col(page_id_col).cast("string"), url_col)
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
