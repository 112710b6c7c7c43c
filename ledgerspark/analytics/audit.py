"""Audit analytics: monetary unit sampling, outlier detection and cut-off testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerspark.functions.money import safe_ratio, sum_or_zero, twice_median
from ledgerspark.functions.periods import fiscal_year_of
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.running import with_blockwise_running_totals
from ledgerspark.reports.trends import build_monthly_series
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN, TYPED_COLUMNS

# Arrival sequence numbers are unique 64-bit values. Regardless of their distribution, a block has
# at most 2^18 entries, a region has at most 2^23 blocks, and there are at most 2^23 regions.
_BLOCK_BITS = 18
_REGION_BITS = 23


def sample_by_amount(entries: DataFrame, num_points: int) -> DataFrame:
    """Draw a monetary unit sample: the entries hit by evenly spaced points on the running total.

    Absolute amounts are accumulated in arrival order and sampled at the midpoints of ``num_points``
    equal intervals. Block totals identify the blocks that contain a point. There are at most
    ``num_points`` of these, so they can be broadcast, and only their entries need to be sorted.
    """

    def hit_count_expr(total_col: str) -> str:
        def points_up_to(position: str) -> str:
            return f"({2 * num_points} * ({position}) + total_end) DIV nullif(2 * total_end, 0)"

        return f"{points_up_to(total_col)} - {points_up_to(f'{total_col} - size')}"

    df = entries.selectExpr(
        ARRIVAL_SEQ_COLUMN,
        *TYPED_COLUMNS,
        "abs(amount) AS size",
        f"shiftright({ARRIVAL_SEQ_COLUMN}, {_BLOCK_BITS}) AS block",
    )
    blocks = aggregate_by(df, ["block"], size="sum(size)").selectExpr(
        "*", f"shiftright(block, {_REGION_BITS}) AS region"
    )
    hit_blocks = (
        with_blockwise_running_totals(blocks, "region", ["block"], {"total": "size"})
        .filter(f"{hit_count_expr('total')} > 0")
        .selectExpr("block", "total - size AS before", "total_end")
    )
    running_total = f"before + sum(size) OVER (PARTITION BY block ORDER BY {ARRIVAL_SEQ_COLUMN}) AS running_total"
    return (
        df.join(broadcast(hit_blocks), "block")
        .selectExpr("*", running_total)
        .selectExpr(
            ARRIVAL_SEQ_COLUMN,
            *TYPED_COLUMNS,
            "running_total",
            f"int({hit_count_expr('running_total')}) hits",
        )
        .filter("hits > 0")
    )


def detect_monthly_outliers(
    entries: DataFrame, min_months: int = 12, threshold: int = 10
) -> DataFrame:
    """Return months more than ``threshold`` median absolute deviations from their category median.

    Medians are scaled by 2 and median absolute deviations by 4 to keep every comparison exact.
    """
    category_stats = (
        build_monthly_series(entries)
        .filter(f"array_size(months) >= {min_months}")
        .selectExpr("*", "sort_array(months.amount) AS amounts")
        .selectExpr("*", f"{twice_median('amounts')} AS median_x2")
        .selectExpr(
            "*",
            "sort_array(transform(amounts, x -> abs(2 * x - median_x2))) AS distances",
        )
        .selectExpr(
            "category",
            "months",
            "median_x2",
            f"{twice_median('distances')} AS spread_x4",
        )
    )
    deviation_x4 = "2 * (2 * amount - median_x2)"
    return (
        category_stats.selectExpr("* EXCEPT (months)", "inline(months)")
        .filter(f"abs({deviation_x4}) > {threshold} * nullif(spread_x4, 0)")
        .selectExpr(
            "category",
            "period_start_date",
            "amount",
            "double(median_x2) / 2 AS median_amount",
            "double(spread_x4) / 4 AS median_deviation",
            f"{safe_ratio(deviation_x4, 'spread_x4')} AS score",
        )
    )


def get_out_of_period_amounts(entries: DataFrame) -> DataFrame:
    """Run a cut-off test: sum the amounts booked before or after each fiscal year, by category.

    Only groups with such entries are returned. ``outside_share`` uses absolute amounts so that
    adjustments of opposite sign do not cancel out.
    """
    totals = aggregate_by(
        entries.selectExpr("*", f"{fiscal_year_of('date')} AS booked_in"),
        ["fiscal_year", "category"],
        year_total="sum(amount)",
        booked_early=sum_or_zero("amount", "booked_in < fiscal_year"),
        booked_late=sum_or_zero("amount", "booked_in > fiscal_year"),
        outside_entries="count_if(booked_in != fiscal_year)",
        outside_share=safe_ratio(
            sum_or_zero("abs(amount)", "booked_in != fiscal_year"), "sum(abs(amount))"
        ),
    )
    return totals.filter("outside_entries > 0")
