"""Cash positions over time.

A line is open from its first balance reading to its last, and is forward-filled between readings.
Positions are semi-additive: they can be summed across lines but not across days. No report
explodes a line into daily rows, and window partitions hold at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions.money import TOTAL_TYPE, safe_ratio
from ledgerspark.functions.periods import month_index, trunc_to_month
from ledgerspark.operators.cleaning import SERIES
from ledgerspark.operators.frames import aggregate_by

_LINE_DATE_WINDOW = "OVER (PARTITION BY category, line ORDER BY date)"
_HELD_UNTIL_EXPR = f"coalesce(lead(date) {_LINE_DATE_WINDOW} - 1, date) AS held_until"


def compute_daily_positions(readings_df: DataFrame) -> DataFrame:
    """Compute the total position and line counts per account and calendar day with an open line.

    Each reading is converted to a delta, with a reversing delta on the day after a line's last
    reading. Daily positions are running sums of an account's deltas.
    """
    deltas_df = readings_df.selectExpr(
        "category",
        "date",
        f"CAST(amount - coalesce(lag(amount) {_LINE_DATE_WINDOW}, 0) AS {TOTAL_TYPE}) AS movement",
        f"CAST(-amount AS {TOTAL_TYPE}) AS write_off",
        f"int(lag(date) {_LINE_DATE_WINDOW} IS NULL) AS opens",
        f"lead(date) {_LINE_DATE_WINDOW} IS NULL AS closes",
    )
    events_df = deltas_df.selectExpr(
        "category",
        """stack(2, date, movement, opens, 1, if(closes, date + 1, NULL), write_off, -1, 0)
           AS (day, movement, opened, reported)""",
    )
    daily_df = aggregate_by(
        events_df.filter("day IS NOT NULL"),
        ["category", "day"],
        movement="sum(movement)",
        opened="sum(opened)",
        reported="sum(reported)",
    )
    day_window = "OVER (PARTITION BY category ORDER BY day)"
    intervals_df = daily_df.selectExpr(
        "*",
        f"sum(movement) {day_window} AS position_amount",
        f"sum(opened) {day_window} AS open_series",
        f"datediff(lead(day) {day_window}, day) AS span",
    )
    return (
        intervals_df.filter("open_series > 0")
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .selectExpr(
            "category AS account_name",
            "day + step AS balance_date",
            "position_amount",
            "open_series",
            "if(step = 0, reported, 0) AS reported_series",
        )
    )


def compute_monthly_balances(readings_df: DataFrame) -> DataFrame:
    """Compute opening, closing, lowest and average balances for each month a line is open."""
    month_diff_expr = f"{month_index('held_until')} - {month_index('date')}"
    intervals_df = (
        readings_df.selectExpr("*", _HELD_UNTIL_EXPR)
        .selectExpr("*", f"explode(sequence(0, {month_diff_expr})) AS step")
        .selectExpr(
            *SERIES,
            "date",
            "amount",
            f"add_months({trunc_to_month('date')}, step) AS period_start_date",
            """datediff(least(held_until, last_day(period_start_date)),
                        greatest(date, period_start_date)) + 1 AS days""",
        )
    )
    monthly_df = aggregate_by(
        intervals_df,
        [*SERIES, "period_start_date"],
        open_days="int(sum(days))",
        closing_balance="max_by(amount, date)",
        lowest_balance="min(amount)",
        average_balance=safe_ratio("sum(amount * days)", "sum(days)"),
        overdrawn_days="int(sum(if(amount < 0, days, 0)))",
    )
    month_window = "OVER (PARTITION BY category, line ORDER BY period_start_date)"
    return monthly_df.selectExpr(
        *SERIES,
        "period_start_date",
        "open_days",
        f"lag(closing_balance) {month_window} AS opening_balance",
        "closing_balance",
        "lowest_balance",
        "average_balance",
        "overdrawn_days",
    )


def find_overdrafts(readings_df: DataFrame) -> DataFrame:
    """Find each line's ranges of consecutive overdrawn days, and whether the balance recovered."""
    runs_df = readings_df.selectExpr(
        "*",
        _HELD_UNTIL_EXPR,
        f"count_if(amount >= 0) {_LINE_DATE_WINDOW} AS run",
        f"coalesce(lead(amount) {_LINE_DATE_WINDOW} >= 0, false) AS recovers",
    )
    return aggregate_by(
        runs_df.filter("amount < 0"),
        [*SERIES, "run"],
        start_date="min(date)",
        end_date="max(held_until)",
        overdrawn_days="datediff(max(held_until), min(date)) + 1",
        lowest_balance="min(amount)",
        recovered="bool_or(recovers)",
    ).drop("run")
