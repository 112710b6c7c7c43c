"""Monthly trend reports for a statement.

Each report aggregates entries by month first, so window partition size depends on the number of
months rather than the number of entries in a category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerspark.functions.periods import month_index, trunc_to_month
from ledgerspark.operators.cleaning import SERIES
from ledgerspark.operators.frames import aggregate_by


def compute_monthly_totals(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``amount`` by ``group_cols`` and calendar month, omitting months without entries."""
    month = expr(f"{trunc_to_month('date')} AS period_start_date")
    return aggregate_by(entries, [*group_cols, month], amount="sum(amount)")


def build_monthly_series(entries: DataFrame) -> DataFrame:
    """Collect a sorted ``months`` array of (``period_start_date``, ``amount``) per category."""
    months_expr = "sort_array(collect_list(struct(period_start_date, amount)))"
    return aggregate_by(
        compute_monthly_totals(entries, ["category"]), ["category"], months=months_expr
    )


def compute_monthly_trend(entries: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each category's numbered monthly totals and changes for the given fiscal years."""
    filtered_entries = entries.filter(col("fiscal_year").isin(list(years)))
    window = "OVER (PARTITION BY category ORDER BY fiscal_year, period_start_date)"
    return compute_monthly_totals(
        filtered_entries, ["category", "fiscal_year"]
    ).selectExpr(
        "category",
        "fiscal_year",
        "period_start_date",
        f"row_number() {window} AS point_no",
        "amount",
        f"amount - lag(amount) {window} AS change",
    )


def compute_year_to_date(entries: DataFrame) -> DataFrame:
    """Compute each category's fiscal year-to-date total and its value twelve months earlier.

    Each month is also emitted one year later as a prior amount. A single window then computes both
    totals, even when the same month of the prior year has no entries.
    """
    current_and_prior = compute_monthly_totals(
        entries, ["category", "fiscal_year"]
    ).selectExpr(
        "category",
        """stack(2, fiscal_year, period_start_date, amount, NULL,
                    try_add(fiscal_year, 1), add_months(period_start_date, 12), NULL, amount)
           AS (fiscal_year, period_start_date, amount, prior_amount)""",
    )
    ytd_window = "OVER (PARTITION BY category, fiscal_year ORDER BY period_start_date)"
    totals = current_and_prior.selectExpr(
        "* EXCEPT (prior_amount)",
        f"sum(amount) {ytd_window} AS ytd_amount",
        f"sum(prior_amount) {ytd_window} AS prior_ytd_amount",
    )
    return totals.filter("amount IS NOT NULL").selectExpr(
        "*", "ytd_amount - prior_ytd_amount AS ytd_change"
    )


def compute_trailing_totals(entries: DataFrame, months: int = 12) -> DataFrame:
    """Compute each line's trailing totals, zero-filling gaps between its first and last month."""
    window = "OVER (PARTITION BY category, line ORDER BY period_start_date)"
    month_expr = month_index("period_start_date")
    gap_filled = (
        compute_monthly_totals(entries, SERIES)
        .selectExpr(
            "*",
            f"coalesce(lead({month_expr}) {window} - {month_expr}, 1) AS span",
            f"sum(amount) {window} AS total",
            f"row_number() {window} AS reported",
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .withColumns(
            {
                "period_start_date": expr("add_months(period_start_date, step)"),
                "amount": expr("if(step = 0, amount, 0)"),
            }
        )
    )
    return gap_filled.selectExpr(
        *SERIES,
        "period_start_date",
        "amount",
        f"total - coalesce(lag(total, {months}) {window}, 0) AS ttm_amount",
        f"reported - coalesce(lag(reported, {months}) {window}, 0) AS months_reported",
    )
