"""A quality gate that validates each load separately, so one bad load does not block the rest.

A load is the set of rows with the same ``_source`` and ``_ingested_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.operators.cleaning import (
    is_valid,
    typed_rows,
    valid_rows,
    rename_statement_columns,
)
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.quality.checks import Check
from ledgerspark.runtime import run_concurrently
from ledgerspark.sources.tables import TableSet
from ledgerspark.statements import ACCEPTED_YEARS, ARRIVAL_SEQ_COLUMN, Statement

LOAD_KEY = ("_source", "_ingested_at")

LOAD_CHECKS = (
    Check("not_null", "date"),
    Check("not_null", "fiscal_year"),
    Check("between", "fiscal_year", *ACCEPTED_YEARS),
)


def publish_loads(
    tables: TableSet,
    bronze: DataFrame,
    statement: Statement,
    checks: Sequence[Check] = LOAD_CHECKS,
) -> None:
    """Overwrite the ``loads``, ``published`` and ``held`` tables in a single commit.

    A load's valid rows are published if there is at least one and all pass the row-level
    ``checks``. Otherwise all of its raw rows go to ``held``. ``loads`` records each load's status.
    """
    valid_expr = is_valid(statement)
    failure_expr = " OR ".join(f"({check.violation})" for check in checks) or "false"
    checked_columns = [*statement.required, *(check.column for check in checks)]
    load_status_df = aggregate_by(
        typed_rows(bronze, statement, checked_columns),
        LOAD_KEY,
        rows_in="count(*)",
        valid_rows=f"count_if({valid_expr})",
        failed_rows=f"count_if({valid_expr} AND ({failure_expr}))",
    ).selectExpr("*", "valid_rows > 0 AND failed_rows = 0 AS published")

    draft = tables.draft()
    held_loads_df = draft.add("loads", load_status_df).filter("NOT published")
    flagged_df = lookup_join(
        bronze,
        held_loads_df.selectExpr(*LOAD_KEY, "true AS _held"),
        LOAD_KEY,
        [ARRIVAL_SEQ_COLUMN],
    )
    passed_df = valid_rows(flagged_df.filter("_held IS NULL"), statement)
    run_concurrently(
        tables.spark,
        lambda: draft.add("published", rename_statement_columns(passed_df, statement)),
        lambda: draft.add("held", flagged_df.filter("_held").drop("_held")),
    )
    draft.publish()


def build_load_report(tables: TableSet, statement: Statement) -> DataFrame:
    """Return each load's status and published total. The total is null for held loads."""
    table_dfs = tables.read_all()
    total_expr = f"sum({statement.own_name('amount')})"
    totals_df = aggregate_by(
        table_dfs["published"], LOAD_KEY, published_total=total_expr
    )
    return table_dfs["loads"].join(totals_df, list(LOAD_KEY), "left")
