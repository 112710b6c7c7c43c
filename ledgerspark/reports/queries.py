"""Predefined financial reports over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.cleaning import readings, rename_label_columns
from ledgerspark.reports.breakdowns import (
    pivot_by_quarter,
    get_top_lines,
    compute_category_shares,
    compute_subtotals,
)
from ledgerspark.reports.cash import (
    compute_daily_positions,
    compute_monthly_balances,
    find_overdrafts,
)
from ledgerspark.reports.export import read_csv, write_csv
from ledgerspark.reports.overview import drill_across
from ledgerspark.reports.trends import (
    compute_monthly_trend,
    compute_trailing_totals,
    compute_year_to_date,
)
from ledgerspark.reports.variance import get_top_variances, build_variance_bridge
from ledgerspark.runtime import map_concurrently
from ledgerspark.sources.inputs import read_bronze, read_entries
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import CASH_BALANCE, OUTLAYS, REVENUES, STATEMENTS


def category_trend(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Return each agency's month-over-month net cost trend for the given fiscal years."""
    return rename_label_columns(
        compute_monthly_trend(read_entries(spark, data_dir, REVENUES), years), REVENUES
    )


def top_yoy_variance(
    spark: SparkSession, data_dir: str, quarter: int = 2, top: int = 10
) -> DataFrame:
    """Return the agencies with the largest year-over-year net cost change in a fiscal quarter."""
    entries = read_entries(spark, data_dir, REVENUES)
    return rename_label_columns(get_top_variances(entries, quarter, top), REVENUES)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's net cost share, rank and cumulative share per fiscal year."""
    return rename_label_columns(
        compute_category_shares(read_entries(spark, data_dir, REVENUES)), REVENUES
    )


def fiscal_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's fiscal year-to-date net cost with the prior-year comparison."""
    return rename_label_columns(
        compute_year_to_date(read_entries(spark, data_dir, REVENUES)), REVENUES
    )


def quarterly_statement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export net cost per agency and quarter as CSV, then read back and return the export."""
    statement = rename_label_columns(
        pivot_by_quarter(read_entries(spark, data_dir, REVENUES)), REVENUES
    )
    export_dir = Warehouse.scratch(spark).path("exports", "quarterly_net_cost")
    write_csv(statement, export_dir, folder_per="fiscal_year")
    return read_csv(spark, export_dir, statement.schema)


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per outlay line, with trailing twelve-month totals."""
    return rename_label_columns(
        compute_trailing_totals(read_entries(spark, data_dir, OUTLAYS)), OUTLAYS
    )


def outlays_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations statement with subtotals from line item up to the grand total."""
    return rename_label_columns(
        compute_subtotals(read_entries(spark, data_dir, OUTLAYS)), OUTLAYS
    )


def top_line_items_per_account(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each account's largest line items per fiscal year, grouping the rest into one row."""
    return rename_label_columns(
        get_top_lines(read_entries(spark, data_dir, OUTLAYS), top), OUTLAYS
    )


def outlays_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's year-over-year change into new, ended, increased and decreased items."""
    return rename_label_columns(
        build_variance_bridge(read_entries(spark, data_dir, OUTLAYS)), OUTLAYS
    )


def fct_cash_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cash fact table, with one position per account and calendar day."""
    positions = compute_daily_positions(
        readings(read_bronze(spark, data_dir, CASH_BALANCE))
    )
    return Warehouse.scratch(spark).table("marts", "fct_cash_daily").stored(positions)


def cash_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash line's opening, closing, minimum and average daily balance per month."""
    balances = compute_monthly_balances(
        readings(read_bronze(spark, data_dir, CASH_BALANCE))
    )
    return rename_label_columns(balances, CASH_BALANCE)


def cash_overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash line's overdraft periods, with their duration and peak overdraft."""
    episodes = find_overdrafts(readings(read_bronze(spark, data_dir, CASH_BALANCE)))
    return rename_label_columns(episodes, CASH_BALANCE)


def statements_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net cost, outlays and closing cash per fiscal period."""
    entries = map_concurrently(
        spark, lambda statement: read_entries(spark, data_dir, statement), STATEMENTS
    )
    return drill_across(*entries)
