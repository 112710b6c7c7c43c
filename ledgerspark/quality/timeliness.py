"""Timeliness metrics: source freshness, late-arriving data and reporting gaps."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.functions.periods import month_index, trunc_to_month, utc_date
from ledgerspark.operators.cleaning import get_dated_rows, entries, is_valid, typed_rows
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN, FULL_KEY, Statement


def freshness(
    bronze: DataFrame,
    statement: Statement,
    late_after_days: int = 30,
    stale_after: timedelta = timedelta(days=45),
) -> DataFrame:
    """Compute each source's lag in days from record date to ingestion, and flag stale sources.

    A source is ``stale`` if its latest load trails the table's by more than ``stale_after``. The
    median is exact and computed from a histogram of lags, which avoids sorting a large source.
    """
    lag_counts_df = aggregate_by(
        typed_rows(bronze, statement, ["date"]),
        ["_source", expr(f"datediff({utc_date('_ingested_at')}, date) AS lag_days")],
        rows="count(*)",
        dated="count(date)",
        loaded_at="max(_ingested_at)",
        latest_date="max(date)",
    ).selectExpr(
        "*",
        "sum(dated) OVER (PARTITION BY _source ORDER BY lag_days) AS so_far",
        "sum(dated) OVER (PARTITION BY _source) AS all_dated",
    )
    source_stats_df = aggregate_by(
        lag_counts_df,
        ["_source"],
        row_count="sum(rows)",
        last_ingested_at="max(loaded_at)",
        latest_date="max(latest_date)",
        median_lag_days="bigint(min(if(2 * so_far >= all_dated, lag_days, NULL)))",
        late_rows=f"sum(if(lag_days > {late_after_days}, rows, 0))",
    )
    latest_load_micros = bronze.selectExpr("unix_micros(max(_ingested_at))").scalar()
    staleness_micros = latest_load_micros - unix_micros("last_ingested_at")
    return source_stats_df.withColumn(
        "stale", staleness_micros > stale_after // timedelta(microseconds=1)
    )


def development(bronze: DataFrame, statement: Statement) -> DataFrame:
    """Build a development triangle of incremental and cumulative amounts by month and arrival lag.

    The shares for complete months indicate how much data is still outstanding for recent ones.
    """
    lag_expr = f"{month_index(utc_date('_ingested_at'))} - {month_index('date')} AS months_later"
    increments_df = aggregate_by(
        entries(bronze, statement),
        [expr(f"{trunc_to_month('date')} AS period_start_date"), expr(lag_expr)],
        entry_count="count(*)",
        amount="sum(amount)",
    )
    partition_clause = "PARTITION BY period_start_date"
    running_window = f"OVER ({partition_clause} ORDER BY months_later)"
    return increments_df.selectExpr(
        "*",
        f"sum(amount) {running_window} AS known_amount",
        f"sum(entry_count) {running_window} / sum(entry_count) OVER ({partition_clause}) AS known_entry_share",
    )


def gaps(bronze: DataFrame, statement: Statement) -> DataFrame:
    """Find, per category, consecutive months with no valid rows between two reported months.

    ``rejected_rows`` counts the invalid rows dated within the gap, which distinguishes a source
    that sent no data from one that sent invalid data.
    """
    typed_df = typed_rows(bronze, statement, ("date", "category", *statement.required))
    monthly_df = aggregate_by(
        typed_df.filter("category IS NOT NULL AND date IS NOT NULL"),
        ["category", expr(f"{trunc_to_month('date')} AS month")],
        reported=f"bool_or({is_valid(statement)})",
        rows="count(*)",
    )
    preceding_window = """PARTITION BY category ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    intervals_df = aggregate_by(
        monthly_df.selectExpr(
            "*",
            f"max(if(reported, month, NULL)) OVER ({preceding_window}) AS last_report",
        ),
        ["category", "last_report"],
        next_report="max(if(reported, month, NULL))",
        rejected_rows="sum(if(reported, 0, rows))",
    )
    return intervals_df.selectExpr(
        "category",
        "add_months(last_report, 1) AS gap_start",
        "add_months(next_report, -1) AS gap_end",
        f"{month_index('next_report')} - {month_index('last_report')} - 1 AS months_missing",
        "rejected_rows",
    ).filter("months_missing > 0")


def compare_as_of_and_final_totals(
    bronze: DataFrame, statement: Statement, cutoff: datetime
) -> DataFrame:
    """Compare totals as of ``cutoff`` with current totals, per fiscal year and category.

    Both totals include only rows dated on or before ``cutoff``.
    """
    if cutoff.tzinfo is None:
        raise ValueError("The cutoff needs a time zone")
    dated_df = (
        get_dated_rows(bronze, statement)
        .filter(col("date") <= cutoff.astimezone(timezone.utc).date())
        .withColumn("known", col("_ingested_at") <= cutoff)
    )
    deduped_df = aggregate_by(
        dated_df,
        FULL_KEY,
        known_amount=f"min_by(amount, if(known, {ARRIVAL_SEQ_COLUMN}, NULL))",
        final_amount=f"min_by(amount, {ARRIVAL_SEQ_COLUMN})",
    )
    return aggregate_by(
        deduped_df,
        ["fiscal_year", "category"],
        known_count="count(known_amount)",
        known_total=sum_or_zero("known_amount"),
        final_count="count(*)",
        final_total="sum(final_amount)",
    ).selectExpr("*", "final_total - known_total AS late_amount")
