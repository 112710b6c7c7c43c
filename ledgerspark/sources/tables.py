"""Versioned Parquet tables with atomic commits.

Spark's ``mode("overwrite")`` deletes the old files before it writes the new ones, so a failed job
loses the table. Here every write goes to a new directory, and becomes visible only once a small
numbered manifest lists the directories that make up the next version::

    <table>/data/<write id>/...      written by Spark, never modified or deleted
    <table>/versions/00000007.json   the schema and data directories of version 7

This layout supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgerspark.functions.names import quoted
from ledgerspark.operators.frames import empty_frame
from ledgerspark.runtime import map_concurrently
from ledgerspark.sources.catalog import Schema
from ledgerspark.sources.files import Folder

Labels = Mapping[str, Any]

# One partition per plausible fiscal year and one for the rest, so invalid years add no directories.
FISCAL_YEAR_PARTITION_EXPR = "if(fiscal_year BETWEEN 1950 AND 2149, fiscal_year, NULL)"

_PARTITION_COLUMN = "_part"
_DEFAULT_PARTITION = "all"

# Rebalance before writing more partitions than this, or every task would write a file to each one.
_FILES_PER_TASK = 6


class NoVersionError(LookupError):
    """The table has no such committed version."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    Attributes:
        number: Zero-based version number.
        operation: ``write``, ``append``, ``merge`` or ``rollback``.
        committed_at: ISO 8601 timestamp in UTC.
        schema: The table's schema in Spark's JSON format; for a ``TableSet``, one per member table.
        parts: Partition or member table name -> its directory, relative to the table root.
        labels: Commit metadata supplied by the writer, such as a run or batch ID.
    """

    number: int
    operation: str
    committed_at: str
    schema: dict[str, Any]
    parts: dict[str, str]
    labels: dict[str, Any]


class _VersionedStore(ABC):
    """A directory of immutable data files, with one numbered manifest per version."""

    def __init__(
        self, spark: SparkSession, path: str, view_schema: Schema | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._views = view_schema
        self._folder = Folder(spark, self.path)

    def latest(self) -> Version | None:
        """Load the latest committed version from storage; return None before the first commit."""
        count = self._version_count()
        return self._load(count - 1) if count else None

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        if number is None:
            if latest := self.latest():
                return latest
            raise NoVersionError(f"{self.path} has no committed version")
        if not self._folder.exists(_version_file(number)):
            raise NoVersionError(f"{self.path} has no version {number}")
        return self._load(number)

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self._load(number) for number in range(self._version_count())]

    def rollback(self, number: int) -> Version:
        """Restore an earlier version by committing it as a new one. No data is copied."""
        restored = self.version(number)
        labels = {**restored.labels, "restored_version": number}
        return self._commit(
            self.latest(), "rollback", restored.schema, restored.parts, labels
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data directories not referenced by the latest ``keep_versions`` versions.

        These include output from failed writes. They can be deleted while no write is running.
        """
        count = self._version_count()
        retained = map(self._load, range(max(count - max(keep_versions, 1), 0), count))
        in_use = {
            path.split("/")[1]
            for version in retained
            for path in version.parts.values()
        }
        return [
            self._url(f"data/{n}")
            for n in self._folder.names("data/*")
            if n not in in_use
        ]

    def expose(self) -> None:
        """Create SQL views over the latest version. Every later commit updates them."""
        self._create_views(self._views, self.version())

    @abstractmethod
    def _view_queries(self, version: Version) -> dict[str, str]:
        """Map each view name to the SQL query that reads the given version."""

    def _create_views(self, schema: Schema, version: Version) -> None:
        views = self._view_queries(version).items()
        map_concurrently(self.spark, lambda view: schema.create_view(*view), views)

    def _move_views(self, old: Version, new: Version) -> None:
        owned_views = list(filter(self._views.owns_view, self._view_queries(old)))
        if len(owned_views) > 1 or not self._view_queries(new).keys() >= set(
            owned_views
        ):
            # Multiple views cannot be replaced atomically. Prefer a missing view to mixed versions.
            for view in owned_views:
                self._views.drop_view(view)
        if owned_views:
            self._create_views(self._views, new)

    def _version_count(self) -> int:
        """Count versions by binary search, as a stream creates too many to list on every commit."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self, number: int) -> Version:
        return Version(**self._folder.read_json(_version_file(number)))

    def _url(self, data_dir: str) -> str:
        return f"{self.path}/{data_dir}"

    def _write(self, df: DataFrame) -> str:
        data_dir = _new_data_path()
        df.write.parquet(self._url(data_dir))
        return data_dir

    def _scan(self, schema: dict[str, Any], data_dirs: Iterable[str]) -> DataFrame:
        struct = StructType.fromJson(schema)
        if paths := [self._url(data_dir) for data_dir in data_dirs]:
            return self.spark.read.schema(struct).parquet(*paths)
        return empty_frame(self.spark, struct)

    def _commit(
        self,
        base: Version | None,
        operation: str,
        schema: dict[str, Any],
        parts: dict[str, str],
        labels: Labels | None,
    ) -> Version:
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        number = base.number + 1 if base else 0
        now = datetime.now(timezone.utc).isoformat()
        version = Version(number, operation, now, schema, parts, dict(labels or {}))
        self._folder.write_json(_version_file(number), asdict(version))
        if base and self._views:
            self._move_views(base, version)
        return version


class Table(_VersionedStore):
    """A versioned table with optional partitions that can be overwritten individually.

    Args:
        partition_by: A low-cardinality SQL expression, such as ``FISCAL_YEAR_PARTITION_EXPR``.
        view_schema: The SQL schema in which ``expose`` creates the table's view.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        view_schema: Schema | None = None,
    ) -> None:
        super().__init__(spark, path, view_schema)
        self.partition_by = partition_by

    @property
    def part_name(self) -> str:
        """The SQL expression for a row's partition name."""
        if self.partition_by is None:
            return f"'{_DEFAULT_PARTITION}'"
        return f"coalesce(string({self.partition_by}), 'other')"

    def read(
        self, version: int | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version (latest by default), optionally only the partitions in ``parts``."""
        snapshot = self.version(version)
        selected = (
            snapshot.parts
            if parts is None
            else [p for p in parts if p in snapshot.parts]
        )
        return self._scan(snapshot.schema, (snapshot.parts[name] for name in selected))

    def replace(
        self,
        df: DataFrame,
        labels: Labels | None = None,
        *,
        ranged_by: Sequence[str] = (),
    ) -> Version:
        """Overwrite the table's data and schema.

        Args:
            ranged_by: The keys ``df`` is already range-partitioned by. Files are sorted by them.
        """
        base = self.latest()
        written = self._write_parts(df, ranged_by)
        return self._commit(base, "write", df.schema.jsonValue(), written, labels)

    def stored(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read back the committed version."""
        return self.read(self.replace(df).number)

    def append(
        self, df: DataFrame, partition: str, labels: Labels | None = None
    ) -> Version:
        """Append ``df`` as a new partition. This is a no-op if ``partition`` already exists.

        New columns are merged into the schema. Existing files are unchanged and read them as null.
        """
        base = self.latest()
        if base and partition in base.parts:
            return base
        schema = _merge_schema(base, df.schema)
        parts = _partitions_except(base, ()) | {partition: self._write(df)}
        return self._commit(base, "append", schema, parts, labels)

    def replace_parts(
        self,
        df: DataFrame,
        parts: Iterable[str],
        labels: Labels | None = None,
        *,
        ranged_by: Sequence[str] = (),
    ) -> Version:
        """Overwrite the named partitions with ``df``, leaving all other partitions unchanged.

        Args:
            ranged_by: See ``replace``. Range-partitioned input is written without another shuffle.
        """
        base, parts = self.latest(), set(parts)
        schema = _merge_schema(base, df.schema)
        if len(parts) > _FILES_PER_TASK and not ranged_by:
            df = df.withColumn(_PARTITION_COLUMN, expr(self.part_name)).hint(
                "rebalance", _PARTITION_COLUMN
            )
        written = self._write_parts(df, ranged_by)
        if unexpected := written.keys() - parts:
            raise ValueError(
                f"Rows fall outside the partitions to replace: {sorted(unexpected)}"
            )
        return self._commit(
            base, "merge", schema, _partitions_except(base, parts) | written, labels
        )

    def _view_queries(self, version: Version) -> dict[str, str]:
        name = self.path.rpartition("/")[2]
        schema = StructType.fromJson(version.schema)
        if not version.parts:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) {quoted(f.name)}"
                for f in schema
            )
            return {name: f"SELECT {', '.join(nulls)} WHERE false"}
        path_glob = quoted(self._url("{" + ",".join(version.parts.values()) + "}"))
        source = f"parquet.{path_glob} WITH (mergeSchema = {len(version.parts) > 1})"
        return {name: f"SELECT {', '.join(map(quoted, schema.names))} FROM {source}"}

    def _write_parts(self, df: DataFrame, sort_keys: Sequence[str]) -> dict[str, str]:
        if self.partition_by is None:
            return {
                _DEFAULT_PARTITION: self._write(
                    df.sortWithinPartitions(*sort_keys) if sort_keys else df
                )
            }
        data_dir = _new_data_path()
        output_df = df.withColumn(_PARTITION_COLUMN, expr(self.part_name))
        if sort_keys:
            output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_keys)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(self._url(data_dir))
        partition_dirs = self._folder.names(f"{data_dir}/{_PARTITION_COLUMN}=*")
        return {
            unquote(name.partition("=")[2]): f"{data_dir}/{name}"
            for name in partition_dirs
        }


class TableSet(_VersionedStore):
    """Related tables that are committed atomically, such as fact tables and their dimension.

    They share one version, so readers never see new facts with a stale dimension.
    """

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read one member table at a committed version (latest by default)."""
        snapshot = self.version(version)
        return self._scan(snapshot.schema[name], [snapshot.parts[name]])

    def read_all(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read all member tables at the same version (latest by default)."""
        snapshot = self.version(version)
        return {
            n: self._scan(snapshot.schema[n], [path])
            for n, path in snapshot.parts.items()
        }

    def draft(self) -> StagedVersion:
        """Start staging the next version."""
        return StagedVersion(self)

    def pin(self, schema: Schema, version: int | None = None) -> None:
        """Create views in ``schema`` that stay pinned to one version (latest by default)."""
        self._create_views(schema, self.version(version))

    def _view_queries(self, version: Version) -> dict[str, str]:
        members = version.parts.items()
        return {
            name: f"SELECT * FROM parquet.{quoted(self._url(path))}"
            for name, path in members
        }


class StagedVersion:
    """An uncommitted ``TableSet`` version, hidden from readers for write-audit-publish.

    Attributes:
        members: The tables staged so far, read back from storage.
    """

    def __init__(self, table_set: TableSet) -> None:
        self._tables = table_set
        self._base = table_set.latest()
        self._schemas: dict[str, Any] = {}
        self._folders: dict[str, str] = {}
        self.members: dict[str, DataFrame] = {}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a member table and read it back from storage."""
        self._folders[name] = self._tables._write(df)
        self._schemas[name] = df.schema.jsonValue()
        self.members[name] = self._tables._scan(
            self._schemas[name], [self._folders[name]]
        )
        return self.members[name]

    def publish(self, labels: Labels | None = None) -> Version:
        """Commit all staged tables atomically."""
        return self._tables._commit(
            self._base, "write", self._schemas, self._folders, labels
        )


def _version_file(number: int) -> str:
    return f"versions/{number:08d}.json"


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _partitions_except(base: Version | None, excluded: Iterable[str]) -> dict[str, str]:
    parts = base.parts if base else {}
    return {name: data_dir for name, data_dir in parts.items() if name not in excluded}


def _merge_schema(base: Version | None, incoming: StructType) -> dict[str, Any]:
    """Append new columns from ``incoming`` to the existing schema. Type changes are rejected."""
    fields = (
        {field.name: field for field in StructType.fromJson(base.schema)}
        if base
        else {}
    )
    for field in incoming:
        existing_type = fields.setdefault(field.name, field).dataType.simpleString()
        if existing_type != (incoming_type := field.dataType.simpleString()):
            raise TypeError(
                f"{field.name} is stored as {existing_type}, not {incoming_type}"
            )
    return StructType(list(fields.values())).jsonValue()
