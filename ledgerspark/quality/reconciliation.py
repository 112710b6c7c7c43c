"""Row count and amount reconciliation from Bronze, through cleaning and the period join, to facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.functions.periods import trunc_to_month
from ledgerspark.operators.cleaning import is_valid, typed_rows
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    CASH_BALANCE,
    OUTLAYS,
    REVENUES,
    Statement,
)


def period_tallies(bronze: DataFrame, statement: Statement) -> DataFrame:
    """Aggregate counts and amounts per fiscal year and month at the typed, valid and Silver stages.

    Uses two grouping sets over a single scan. One totals each period; the other deduplicates on
    the Silver key, and each retained row then counts towards its own period.
    """
    dedup_key = list(statement.dedup_key)
    typed_df = typed_rows(bronze, statement, statement.silver_columns).selectExpr(
        "*",
        f"{is_valid(statement)} AS valid",
        f"{trunc_to_month('date')} AS month",
        "fiscal_year AS year",
    )
    grouping_sets = [["valid", "year", "month"], ["valid", *dedup_key]]
    grouped_df = typed_df.groupingSets(
        grouping_sets, "valid", "year", "month", *dedup_key
    ).agg(
        expr("grouping(month) = 0 AS is_period"),
        expr(f"min_by(year, {ARRIVAL_SEQ_COLUMN}) AS first_year"),
        expr(f"min_by(month, {ARRIVAL_SEQ_COLUMN}) AS first_month"),
        expr(f"min_by(amount, {ARRIVAL_SEQ_COLUMN}) AS first_amount"),
        expr("sum(amount) AS total"),
        expr("count(*) AS rows"),
    )
    return aggregate_by(
        grouped_df,
        [expr("first_year AS fiscal_year"), expr("first_month AS period_start_date")],
        valid_rows="sum(if(is_period AND valid, rows, 0))",
        silver_rows="count_if(valid AND NOT is_period)",
        bronze_total=sum_or_zero("total", "is_period"),
        valid_total=sum_or_zero("total", "is_period AND valid"),
        silver_total=sum_or_zero("first_amount", "valid AND NOT is_period"),
    )


def reconcile_period_coverage(period_totals_df: DataFrame) -> DataFrame:
    """Report which statements cover each period and whether the period is in the dimension.

    Expects the ``period_tallies`` output for all statements.
    """

    def count_valid_rows(statement: Statement) -> str:
        return f"sum(if(table_name = '{statement.name}', valid_rows, 0))"

    return aggregate_by(
        period_totals_df.filter("valid_rows > 0"),
        ["fiscal_year", "period_start_date"],
        revenue_rows=count_valid_rows(REVENUES),
        outlay_rows=count_valid_rows(OUTLAYS),
        cash_rows=count_valid_rows(CASH_BALANCE),
        in_dimension=f"bool_or(silver_rows > 0 AND table_name != '{CASH_BALANCE.name}')",
    )


def reconcile_amounts_by_layer(period_totals_df: DataFrame) -> DataFrame:
    """Compute yearly totals per layer from the ``period_tallies`` of statements with fact tables.

    A fact table fans each row out to every period of its fiscal year, so ``fact_total`` shows how
    much a naive sum over the fact table overstates Silver.
    """
    # Wrap the month in a struct so that a null month is counted too.
    months_expr = "collect_set(if(silver_rows > 0, struct(period_start_date), NULL))"
    month_counts_df = period_totals_df.selectExpr(
        "*", f"size({months_expr} OVER (PARTITION BY fiscal_year)) AS months"
    )
    yearly_df = aggregate_by(
        month_counts_df,
        ["table_name", "fiscal_year"],
        bronze_total="sum(bronze_total)",
        invalid_amount="sum(bronze_total - valid_total)",
        duplicate_amount="sum(valid_total - silver_total)",
        silver_total="sum(silver_total)",
        period_count="if(fiscal_year IS NULL, 0L, max(months))",
    )
    return yearly_df.selectExpr(
        "*", "silver_total * if(fiscal_year IS NULL, 1, period_count) AS fact_total"
    )
