"""SQL views in the session's catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerspark.functions.names import quoted, sql_text


@dataclass(frozen=True)
class Schema:
    """A SQL schema that holds views.

    Attributes:
        folder: The schema location, also stored in each view's comment as an ownership marker.
            Dropping a schema deletes its location, so do not store data there.
    """

    spark: SparkSession
    name: str
    folder: str

    def qualified(self, view: str) -> str:
        """Return the quoted, schema-qualified name of a view."""
        return f"{quoted(self.name)}.{quoted(view)}"

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view. No data is copied."""
        location = sql_text(self.folder)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} COMMENT {location} AS {query}"
        )

    def drop_view(self, view: str) -> None:
        """Drop a view if it exists, leaving the underlying data intact."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(view)}")

    def owns_view(self, view: str) -> bool:
        """Return whether the view exists and belongs to this warehouse."""
        catalog = self.spark.catalog
        name = self.qualified(view)
        return (
            catalog.tableExists(name)
            and catalog.getTable(name).description == self.folder
        )
