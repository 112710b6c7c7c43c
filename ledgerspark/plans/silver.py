"""Stage 2, process: clean each Bronze table into a typed Silver table and collect row counts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from ledgerspark.errors import GrainMismatchError
from ledgerspark.operators.cleaning import clean_and_group, silver_table
from ledgerspark.sources.tables import Labels
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import STATEMENTS, Statement

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Counts of rows dropped and written while cleaning a Bronze table."""

    null_drops: int = 0
    duplicate_drops: int = 0
    rows_out: int = 0

    @property
    def rows_in(self) -> int:
        """The total number of input rows."""
        return self.null_drops + self.duplicate_drops + self.rows_out


def process(
    warehouse: Warehouse, stated_grain: bool = False, labels: Labels | None = None
) -> dict[str, RowCounts]:
    """Clean the warehouse's latest Bronze tables into its Silver tables.

    By default, Silver is deduplicated by agency or line item across all years. At the stated grain,
    it is deduplicated by date, fiscal year, category and line item.
    """
    statements = [s.at_stated_grain() if stated_grain else s for s in STATEMENTS]
    bronze = {
        statement: warehouse.bronze(statement.name).read() for statement in statements
    }
    return build_silver_tables(warehouse, bronze, labels)


def build_silver_tables(
    warehouse: Warehouse,
    bronze: Mapping[Statement, DataFrame],
    labels: Labels | None = None,
) -> dict[str, RowCounts]:
    """Atomically overwrite each statement's Silver table with its cleaned Bronze rows.

    Row counts are observed during the write. They pass through the shuffle as column values, so
    task retries after an executor loss cannot inflate them.
    """

    def build_table(statement: Statement) -> tuple[str, RowCounts]:
        observation = Observation()
        grouped_df = clean_and_group(bronze[statement], statement).observe(
            observation,
            expr("sum(if(valid, 0, rows)) AS null_drops"),
            expr("sum(if(valid, rows - 1, 0)) AS duplicate_drops"),
            expr("count_if(valid) AS rows_out"),
        )
        overwrite_silver(warehouse, statement, grouped_df, labels)
        counts = RowCounts(
            **{name: count or 0 for name, count in observation.get.items()}
        )
        level = logging.INFO if counts.rows_in == counts.rows_out else logging.WARNING
        log.log(
            level, "Cleaned %d rows of %s: %s", counts.rows_in, statement.name, counts
        )
        return statement.name, counts

    return dict(warehouse.for_each(build_table, bronze))


def overwrite_silver(
    warehouse: Warehouse,
    statement: Statement,
    grouped_df: DataFrame,
    labels: Labels | None = None,
) -> None:
    """Commit a statement's ``clean_and_group`` output to Silver, labelled with its grain."""
    version_labels = {**(labels or {}), "stated_grain": statement.has_stated_grain}
    warehouse.silver(statement.name).replace(
        silver_table(grouped_df, statement), version_labels
    )


def read_silver(warehouse: Warehouse, name: str, stated_grain: bool) -> DataFrame:
    """Read a Silver table's latest version, raising if it was built at a different grain."""
    version = warehouse.silver(name).version()
    if version.labels.get("stated_grain", False) != stated_grain:
        grain = "stated" if stated_grain else "default"
        raise GrainMismatchError(
            f"Silver table {name} was not cleaned at the {grain} grain"
        )
    return warehouse.silver(name).read(version.number)
