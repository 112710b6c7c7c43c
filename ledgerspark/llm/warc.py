"""Spark data source for WARC archives, with predicate pushdown on record headers."""

from __future__ import annotations

import math
import operator
import os
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.llm.tasks import ship_code_to_executors
from ledgerspark.llm.warc_format import (
    WarcError,
    compress_record,
    parse_http_message,
    records,
)
from ledgerspark.llm.warc_ranges import open_range

# Column name -> WARC header name.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = "content_length bigint, headers map<string, string>, file string"
_PAYLOAD_SCHEMA = "http_status int, http_headers map<string, string>, payload binary"

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringContains: operator.contains,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_BATCH_BYTES = 4 << 20
_FILE_BYTES = 128 << 20


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session. See ``WarcDataSource`` for its options."""
    ship_code_to_executors()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Read the records matching ``where`` from one archive or recursively from a directory.

    Predicates in ``where`` that compare header columns with literals are evaluated before a
    record's block is read. Missing headers are null. A directory with no archives returns no rows,
    and a corrupt archive fails the job with an error that names the file.

    Args:
        payloads: Whether to read record blocks and include the ``payload`` and ``http_*`` columns.
        headers: Extra headers to add as columns, e.g. ``WARC-IP-Address`` as ``warc_ip_address``.
    """
    register(spark)
    reader = spark.read.format("warc").options(
        payloads=payloads,
        headers=",".join(headers),
        pushdown=True,
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 reuses one query's pushed filters in later queries on the same relation. The
    # nondeterministic filter is a pushdown barrier, so only ``where`` ever reaches this relation.
    return reader.load(str(path)).where(where).where(spark_partition_id() >= 0)


def write_warc(df: DataFrame, path: str, file_bytes: int = _FILE_BYTES) -> None:
    """Append archives to a directory, one record per row of ``headers`` (a map) and ``block``."""
    register(df.sparkSession)
    writer = df.select("headers", "block").write.format("warc").mode("append")
    writer.option("file_bytes", file_bytes).save(str(path))


class WarcDataSource(ds.DataSource):
    """Reads ``.warc`` and ``.warc.gz`` files and writes ``.warc.gz`` on any Arrow filesystem.

    Read options are those of ``read_warc``, plus ``partition_bytes`` and ``min_partitions``.
    Large archives are split if they use per-record compression, as the standard recommends.
    ``pushdown`` is off by default because it is only safe for a relation used with one filter.
    Write options are ``file_bytes`` (the file rollover size) and ``level`` (the gzip level).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [
            f"`{column}` string" for column in _resolve_header_columns(self.options)
        ]
        payloads = self.options.get("payloads", "true").lower() == "true"
        return ", ".join([*columns, _RECORD_SCHEMA, *[_PAYLOAD_SCHEMA] * payloads])

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


@dataclass(frozen=True)
class FileRange:
    """A byte range of an archive, covering the records that begin in ``[start, start + size)``."""

    path: str
    start: int
    size: int


@dataclass
class WarcPartition(ds.InputPartition):
    """The file ranges read by one task."""

    ranges: list[FileRange]


@dataclass
class Archives(ds.WriterCommitMessage):
    """Commit message listing the files written by one task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Packs file ranges into partitions and filters on record headers before reading blocks."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.options, self.schema = dict(options), schema
        self.columns = _resolve_header_columns(options)
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        enabled = self.options.get("pushdown", "false").lower() == "true"
        pushable_columns = {
            (column,) for column in (*self.columns, "content_length", "file")
        }
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, ds.Not) else predicate
            )
            is_supported = type(base_predicate) in (
                *_COMPARISONS,
                ds.IsNull,
                ds.IsNotNull,
            )
            if (
                enabled
                and is_supported
                and tuple(base_predicate.attribute) in pushable_columns
            ):
                self.filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[WarcPartition]:
        files = _list_archive_files(*_resolve_filesystem(self.options["path"]))
        target_bytes = sum(file.size for file in files) / int(
            self.options.get("min_partitions", 1)
        )
        max_bytes = int(self.options.get("partition_bytes", _FILE_BYTES))
        ranges = (
            file_range for file in files for file_range in _split_file(file, max_bytes)
        )
        partitions, current_bytes = [WarcPartition([])], 0
        for file_range in sorted(ranges, key=lambda r: (-r.size, r.path, r.start)):
            if current_bytes and current_bytes + file_range.size > min(
                max_bytes, target_bytes
            ):
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].ranges.append(file_range)
            current_bytes += file_range.size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.ranges)):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, file_range: FileRange) -> Iterator[dict[str, Any]]:
        path = file_range.path
        end = file_range.start + file_range.size
        needs_block = not {"payload", "http_status", "http_headers"}.isdisjoint(
            self.schema.names
        )
        with _resolve_filesystem(self.options["path"])[0].open_input_file(path) as file:
            try:
                for headers, read_block in records(
                    open_range(file, file_range.start, end)
                ):
                    row = {
                        column: headers.get(name)
                        for column, name in self.columns.items()
                    }
                    length = int(headers["content-length"])
                    row |= {"content_length": length, "headers": headers, "file": path}
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        yield (
                            row | _parse_payload(headers, read_block())
                            if needs_block
                            else row
                        )
            except (WarcError, EOFError, OSError, zlib.error) as error:
                raise WarcError(f"Cannot read {path}: {error}") from error


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and renames those from successful tasks on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self.level = int(options.get("level", 3))

    def write(self, batches: Iterator[pa.RecordBatch]) -> Archives:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        members = (
            compress_record(headers.as_py() or [], block.as_py() or b"", self.level)
            for batch in batches
            for headers, block in zip(batch["headers"], batch["block"])
        )
        staging_paths = []
        for first_member in members:
            staging_paths.append(f"{output_dir}/_{uuid.uuid4().hex}.draft")
            with filesystem.open_output_stream(
                staging_paths[-1], None, buffer_size=1 << 20
            ) as stream:
                bytes_written = stream.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += stream.write(member)
        return Archives(staging_paths)

    def commit(self, messages: list[Archives]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        job_id = uuid.uuid4().hex
        for index, staging_path in enumerate(
            path for message in messages for path in message.paths
        ):
            filesystem.move(
                staging_path, f"{output_dir}/part-{index:05d}-{job_id}.warc.gz"
            )


def _resolve_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = filter(None, options.get("headers", "").lower().split(","))
    return {name.replace("-", "_"): name for name in extra_headers} | HEADER_COLUMNS


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        local_path = path.removeprefix("file:").removeprefix("//")
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(path)


def _list_archive_files(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.path.endswith((".warc", ".warc.gz"))
    ]


def _split_file(file: fs.FileInfo, max_bytes: int) -> list[FileRange]:
    """Split a gzip file into evenly sized ranges of at most ``max_bytes``.

    Uncompressed files are not split because payload bytes could be mistaken for a record boundary.
    """
    num_ranges = (
        max(math.ceil(file.size / max_bytes), 1) if file.path.endswith(".gz") else 1
    )
    offsets = (file.size * index // num_ranges for index in range(num_ranges + 1))
    return [
        FileRange(file.path, start, end - start) for start, end in pairwise(offsets)
    ]


def _evaluate_filter(predicate: ds.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where comparing with null returns None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_payload(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    if headers.get("content-type", "").lower().startswith("application/http"):
        return dict(
            zip(("http_status", "http_headers", "payload"), parse_http_message(block))
        )
    return {"payload": block}
