"""The warehouse directory layout: ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerspark.runtime import Item, Result, map_concurrently, new_scratch_path
from ledgerspark.sources.catalog import Schema
from ledgerspark.sources.tables import Table, TableSet


@dataclass(frozen=True)
class Warehouse:
    """All tables of one deployment. Jobs share no other state, so each can run independently.

    Attributes:
        root: A directory accessible to all executors.
        schema_prefix: Prefix for SQL schema names, so that warehouses can share a catalog.
        parallel_tables: Whether a job writes its tables concurrently rather than sequentially.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = ""
    parallel_tables: bool = True

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space.

        In a shared metastore, its schemas are prefixed to avoid overwriting other users' views.
        """
        is_private = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            "" if is_private else "scratch_",
        )

    def path(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([str(self.root).rstrip("/"), *segments])

    def schema(self, layer: str) -> Schema:
        """Return the SQL schema for a layer."""
        return Schema(
            self.spark, self.schema_prefix + layer, self.path("schemas", layer)
        )

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        """Return a table in the given layer."""
        return Table(
            self.spark, self.path(layer, name), partition_by, self.schema(layer)
        )

    def table_set(self, layer: str, name: str) -> TableSet:
        """Return a set of tables in the given layer that are published together."""
        return TableSet(self.spark, self.path(layer, name), self.schema(layer))

    def bronze(self, name: str) -> Table:
        """Return the Bronze table of an endpoint's raw records."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return the Silver table of a statement's typed and deduplicated rows."""
        return self.table("silver", name)

    def gold(self) -> TableSet:
        """Return the Gold star schema: the period dimension and its fact tables."""
        return self.table_set("marts", "star")

    def for_each(
        self, job: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Run a job for each table, concurrently if ``parallel_tables`` is set."""
        if self.parallel_tables:
            return map_concurrently(self.spark, job, items)
        return [job(item) for item in items]
