"""WARC tests using synthetic archives and pages, some of which are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from ledgerspark.llm.page_archive import read_archive_index, archive_pages
from ledgerspark.llm.warc import WarcReader, read_warc, register, write_warc
from ledgerspark.llm.warc_format import (
    WarcError,
    compress_record,
    parse_http_message,
    records,
)
from ledgerspark.llm.warc_ranges import open_range
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 5\r\n\r\n",
    bytes(range(256)) * 500,
    b"last",
]
GZIP_MEMBERS = [
    compress_record(
        [("WARC-Type", record_type), ("WARC-Target-URI", uri)], block, level=6
    )
    for record_type, uri, block in zip(
        ["warcinfo", "request", "resource", "metadata"],
        [None, "a:1", "a:2", "b:1"],
        BLOCKS,
    )
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]
LAYOUTS = {
    "sized members": b"".join(GZIP_MEMBERS),
    "other members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "both": b"".join(
        [*GZIP_MEMBERS[:2], *map(gzip.compress, UNCOMPRESSED_RECORDS[2:])]
    ),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "plain": b"".join(UNCOMPRESSED_RECORDS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_blocks_can_be_read_or_skipped_in_every_layout(layout):
    assert [
        read_block() for _, read_block in records(io.BytesIO(LAYOUTS[layout]))
    ] == BLOCKS
    record_iter = records(io.BytesIO(LAYOUTS[layout]))
    assert [
        read_block()
        for headers, read_block in record_iter
        if headers["warc-type"] == "metadata"
    ] == [b"last"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_detects_truncated_file_without_reading_blocks(layout):
    with pytest.raises((WarcError, EOFError)):
        list(records(io.BytesIO(LAYOUTS[layout][:-6])))


def test_folded_and_repeated_headers():
    record = b"WARC/1.0\r\nNote: one\r\n two\r\nNOTE: three\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert next(records(io.BytesIO(record)))[0]["note"] == "one two, three"


@pytest.mark.parametrize(
    ("coding", "sent", "payload"),
    [
        (
            b"Chunked",
            b"3\r\n0\r\n\r\nA;x=1\r\n0123456789\r\n0\r\nEnd: 1\r\n\r\n",
            b"0\r\n0123456789",
        ),
        (b"chunked", b"0\r\n\r\n", b""),
        (b"chunked", b"<p>joined</p>", b"<p>joined</p>"),
        (b"chunked", b"ff\r\ncut off", b"ff\r\ncut off"),
        (b"identity", b"0\r\n\r\n", b"0\r\n\r\n"),
    ],
)
def test_strips_chunk_framing_from_payload(coding, sent, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: " + coding + b"\r\n\r\n" + sent
    assert parse_http_message(block) == (
        200,
        {"transfer-encoding": coding.decode()},
        payload,
    )


def test_files_are_packed_into_partitions_by_size(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        "_d.draft": 10,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    partitions = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "100"}, StructType()
    ).partitions()
    names = [
        [file_range.path.rpartition("/")[2] for file_range in partition.ranges]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def read_blocks_by_range(archive, step):
    file = pa.BufferReader(archive)
    offsets = [*range(0, len(archive), step), len(archive)]
    return [
        [read_block() for _, read_block in records(open_range(file, *bounds))]
        for bounds in pairwise(offsets)
    ]


@pytest.mark.parametrize("layout", [name for name in LAYOUTS if name != "plain"])
@pytest.mark.parametrize("step", [1, 2, 97, 10_000])
def test_range_reads_return_each_record_once_for_any_split_size(layout, step):
    assert sum(read_blocks_by_range(LAYOUTS[layout], step), []) == BLOCKS


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "inner_records, inner_bytes", [(2, 50), (300, 900), (2, 150_000)]
)
def test_archive_nested_in_payload_is_not_parsed_as_records(
    level, inner_records, inner_bytes
):
    rng = random.Random(0)
    inner_members = (
        compress_record([], rng.randbytes(inner_bytes), 6) for _ in range(inner_records)
    )
    blocks = [b"before", b"".join(inner_members)] * 2
    archive = b"".join(compress_record([], block, level) for block in blocks)
    assert sum(read_blocks_by_range(archive, len(archive) // 23), []) == blocks


def test_range_reads_raise_on_truncated_member():
    with pytest.raises((WarcError, EOFError)):
        read_blocks_by_range(LAYOUTS["other members"][:-6], 50)


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(1000) for seed in range(400)]
    archive = b"".join(compress_record([], block, level=6) for block in blocks)
    (tmp_path / "a.warc.gz").write_bytes(archive)
    (tmp_path / "empty.warc.gz").touch()
    register(spark)
    records_df = spark.read.load(
        str(tmp_path), "warc", partition_bytes=len(archive) // 4 + 1
    )
    rows = records_df.selectExpr("payload", "spark_partition_id() AS task").collect()
    assert sorted(bytes(row.payload) for row in rows) == sorted(blocks)
    assert all(95 < sum(row.task == task for row in rows) < 105 for task in range(4))


def test_skipped_payload_is_not_decoded(spark, tmp_path):
    corrupt_member = GZIP_MEMBERS[2][:-60] + bytes(60)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + GZIP_MEMBERS[3])
    filtered_df = read_warc(spark, tmp_path, "record_type != 'resource'")
    assert collect_sorted_rows(filtered_df, "payload") == [(b"last",)]
    assert read_warc(spark, tmp_path, payloads=False).count() == 2
    with pytest.raises(PythonException, match="Cannot read .*a.warc.gz"):
        read_warc(spark, tmp_path).collect()


def test_filter_pushdown_matches_sql_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    unfiltered_df = read_warc(spark, tmp_path)
    for condition in (
        "target_uri NOT LIKE 'a%' AND content_length < 100",
        "record_type IN ('request', 'warcinfo') AND target_uri IS NULL",
        "target_uri LIKE '%1' AND length(payload) > 4",
    ):
        pushdown_rows = collect_sorted_rows(
            read_warc(spark, tmp_path, condition), "record_type"
        )
        assert len(pushdown_rows) == 1 and pushdown_rows == collect_sorted_rows(
            unfiltered_df.filter(condition), "record_type"
        )
    assert unfiltered_df.count() == 4


def test_writer_rolls_over_files_at_size_limit(spark, tmp_path):
    records_df = spark.range(0, 3, 1, 1).selectExpr(
        "map('N', string(id)) headers", "binary('x') block"
    )
    write_warc(records_df, tmp_path, file_bytes=1)
    assert [file.suffixes[-2:] for file in tmp_path.iterdir()] == [[".warc", ".gz"]] * 3


def test_pages_round_trip(spark, tmp_path, as_if_large):
    pages = [
        *(
            (page_id, f"http://same/{page_id}", "<p>é</p>\r\n\r\n")
            for page_id in range(10, 0, -1)
        ),
        (None, "http://no-id", "<p>é</p>\r\n\r\n"),
        (21, None, None),
        (20, "http://a/\r\nWARC-Type: forged", ""),
        *[(30, "http://twice", "x" * 3_000_000)] * 2,
    ]
    archive_dir = f"file://{tmp_path}/new archive"
    archive_pages(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)).coalesce(2),
        archive_dir,
    )

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_id and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        return page_id, len(payload), digest, *dedup_fields

    index_rows = collect_sorted_rows(
        read_archive_index(spark, archive_dir).drop("target_uri")
    )
    assert index_rows == sorted(
        (make_expected_row(*page) for page in pages), key=lambda row: row[0] or 99
    )
    archive = b"".join(
        file.read_bytes() for file in (tmp_path / "new archive").iterdir()
    )
    all_headers = [
        headers for headers, _ in records(io.BytesIO(gzip.decompress(archive)))
    ]
    response_ids = {
        headers["warc-record-id"]
        for headers in all_headers
        if headers["warc-type"] == "response"
    }
    assert {
        headers["warc-refers-to"]
        for headers in all_headers
        if "warc-profile" in headers
    } < response_ids


def test_archive_pages_handles_empty_input(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGE_SCHEMA), tmp_path / "empty")
    assert read_archive_index(spark, tmp_path / "empty").collect() == []
