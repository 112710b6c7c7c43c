"""Snapshot history of full extracts and table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import union_all
from ledgerspark.sources.tables import Table


def append_extract(table: Table, extract_df: DataFrame, extract_no: int) -> None:
    """Append an extract to a raw history table, unless its ``extract_no`` is already loaded.

    Columns are matched by name. New columns extend the schema without rewriting earlier extracts.
    """
    table.append(
        extract_df.selectExpr(f"{extract_no:d} AS extract_no", "*"),
        f"extract-{extract_no}",
    )


def read_all_versions(table: Table) -> DataFrame:
    """Return the rows of every committed ``version``, with its ``operation`` and ``is_current``."""
    history = table.history()
    version_dfs = (
        table.read(version.number).selectExpr(
            f"{version.number} AS version",
            f"'{version.operation}' AS operation",
            f"{version is history[-1]} AS is_current",
            "*",
        )
        for version in history
    )
    return union_all(version_dfs, allow_missing=True)
