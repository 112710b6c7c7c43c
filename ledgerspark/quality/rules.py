"""Check suites defined in a rules table, one row per rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerspark.operators.cleaning import valid_rows, rename_statement_columns
from ledgerspark.operators.frames import union_all
from ledgerspark.quality.checks import Check, run_checks, find_failing_rows
from ledgerspark.runtime import map_concurrently
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    AUDIT_COLUMNS,
    TYPED_COLUMNS,
    Statement,
)


def read_suites(rules_df: DataFrame) -> Mapping[str, list[Check]]:
    """Return checks keyed by statement name. Statements without rules map to an empty list."""
    suites = defaultdict(list)
    for rule in rules_df.toLocalIterator():
        bounds = (rule.min_value, rule.max_value)
        check = Check(
            rule.check_type, rule.checked_column, *bounds, rule_id=rule.rule_id
        )
        suites[rule.statement_name].append(check)
    return suites


def build_suite_report(
    rules_df: DataFrame, bronze_tables: Mapping[Statement, DataFrame]
) -> DataFrame:
    """Evaluate each rule on its statement's valid rows and return outcomes with per-suite totals.

    A rule with an unknown statement, column or check type gets the outcome ``error``.
    """
    suites = read_suites(rules_df)

    def run_suite(statement: Statement) -> DataFrame:
        valid_df = valid_rows(bronze_tables[statement], statement).drop(
            ARRIVAL_SEQ_COLUMN, *AUDIT_COLUMNS
        )
        return run_checks(
            rename_statement_columns(valid_df, statement), suites[statement.name]
        )

    results_df = union_all(
        map_concurrently(rules_df.sparkSession, run_suite, bronze_tables)
    )
    outcomes_df = results_df.select("rule_id", "row_count", "failed_count", "outcome")
    return rules_df.join(outcomes_df, "rule_id", "left").selectExpr(
        "rule_id",
        "statement_name",
        "checked_column",
        "check_type",
        "row_count",
        "failed_count",
        "coalesce(outcome, 'error') AS outcome",
        "count(*) OVER (PARTITION BY statement_name) AS suite_total",
        "count_if(outcome = 'passed') OVER (PARTITION BY statement_name) AS suite_passed",
    )


def write_failing_rows(
    warehouse: Warehouse,
    rules_df: DataFrame,
    bronze_tables: Mapping[Statement, DataFrame],
) -> dict[str, DataFrame]:
    """Write each statement's valid, typed rows that fail a rule, with the failed ``rule_ids``."""
    suites = read_suites(rules_df)

    def write_failures(statement: Statement) -> tuple[str, DataFrame]:
        known_columns = {statement.own_name(column) for column in TYPED_COLUMNS}
        checks = [
            check for check in suites[statement.name] if check.column in known_columns
        ]
        valid_df = rename_statement_columns(
            valid_rows(bronze_tables[statement], statement), statement
        )
        table = warehouse.table("quality", f"failing_{statement.name}")
        return statement.name, table.stored(find_failing_rows(valid_df, checks))

    return dict(warehouse.for_each(write_failures, bronze_tables))
