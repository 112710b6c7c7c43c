"""Drill-across report combining all three statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerspark.functions.periods import trunc_to_month
from ledgerspark.operators.cleaning import SERIES
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.reports.trends import compute_monthly_totals


def drill_across(revenues: DataFrame, outlays: DataFrame, cash: DataFrame) -> DataFrame:
    """Aggregate statement entries into net cost, outlays and closing cash per fiscal period.

    Closing cash is the sum of each line's latest balance in the period. The statements are unioned
    and aggregated rather than joined, so a missing period yields null and there is no join fan-out.
    """
    month = expr(f"{trunc_to_month('date')} AS period_start_date")
    monthly_totals = [
        compute_monthly_totals(revenues, ["fiscal_year", "category"]).withColumnRenamed(
            "amount", "net_cost"
        ),
        compute_monthly_totals(outlays, ["fiscal_year"]).withColumnRenamed(
            "amount", "outlays"
        ),
        aggregate_by(
            cash, ["fiscal_year", month, *SERIES], closing_cash="max_by(amount, date)"
        ),
    ]
    return aggregate_by(
        union_all(monthly_totals, allow_missing=True),
        ["fiscal_year", "period_start_date"],
        net_cost="sum(net_cost)",
        outlays="sum(outlays)",
        closing_cash="sum(closing_cash)",
        agency_count="count(net_cost)",
    )
