"""Breakdowns of fiscal year totals by category, line and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from ledgerspark.functions.money import safe_ratio
from ledgerspark.functions.periods import fiscal_quarter
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.running import with_running_totals

_ROLLUP_LEVELS = ("fiscal_year", "fiscal_quarter", "category", "line")


def compute_category_shares(entries_df: DataFrame) -> DataFrame:
    """Compute each category's share, rank by amount and cumulative share within its fiscal year."""
    yearly_df = aggregate_by(
        entries_df, ["fiscal_year", "category"], amount="sum(amount)"
    )
    order_by = [desc("amount"), "category"]
    ranked_df = with_running_totals(
        yearly_df, order_by, {"rank": "1L", "total": "amount"}, ["fiscal_year"]
    )
    return ranked_df.selectExpr(
        *yearly_df.columns,
        "total_end AS year_total",
        f"{safe_ratio('amount', 'total_end')} AS share",
        "rank",
        f"{safe_ratio('total', 'total_end')} AS cumulative_share",
    )


def compute_subtotals(entries_df: DataFrame) -> DataFrame:
    """Roll up totals by line (``level`` 4), category, quarter, fiscal year and overall (``level`` 0).

    A rollup duplicates each input row once per level, so entries are pre-aggregated by line.
    """
    with_quarter_df = entries_df.withColumn(
        "fiscal_quarter", expr(fiscal_quarter("date"))
    )
    line_totals_df = aggregate_by(
        with_quarter_df, _ROLLUP_LEVELS, amount="sum(amount)", entry_count="count(*)"
    )
    rollup_df = line_totals_df.rollup(*_ROLLUP_LEVELS).agg(
        expr(f"{len(_ROLLUP_LEVELS)} - bit_count(grouping_id()) AS level"),
        expr("sum(amount) AS amount"),
        expr("sum(entry_count) AS entry_count"),
    )
    return rollup_df.filter("entry_count > 0").select(
        "level", *_ROLLUP_LEVELS, "amount", "entry_count"
    )


def get_top_lines(entries_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` lines by absolute sum and a remainder row per fiscal year and category.

    The remainder is the category total minus its top lines. Only the top lines then need a rank,
    so Spark can apply the limit within each task before the shuffle.
    """
    group_keys = ["fiscal_year", "category"]
    line_totals_df = aggregate_by(
        entries_df, [*group_keys, "line"], amount="sum(amount)"
    )
    partition_clause = "PARTITION BY fiscal_year, category"
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY abs(amount) DESC, line NULLS LAST)"
    top_df = line_totals_df.selectExpr(
        "*", f"{rank_expr} AS rank", "1L AS item_count"
    ).filter(f"rank <= {top_n}")
    totals_df = aggregate_by(
        line_totals_df,
        group_keys,
        amount="sum(amount)",
        item_count="count(*)",
        rank=f"{top_n + 1}",
    )

    def build_value_or_remainder_expr(column: str) -> str:
        top_sum_expr = (
            f"sum(if(rank <= {top_n}, {column}, 0)) OVER ({partition_clause})"
        )
        return f"if(rank <= {top_n}, {column}, {column} - {top_sum_expr}) AS {column}"

    return (
        top_df.unionByName(totals_df, allowMissingColumns=True)
        .selectExpr(
            *group_keys,
            "rank",
            "line",
            build_value_or_remainder_expr("amount"),
            build_value_or_remainder_expr("item_count"),
        )
        .filter("item_count > 0")
    )


def pivot_by_quarter(entries_df: DataFrame) -> DataFrame:
    """Pivot amounts into quarter columns per fiscal year and category. Empty quarters are null."""
    quarter_expr = fiscal_quarter("date")
    quarter_aggs = {
        f"q{q}": f"sum(if({quarter_expr} = {q}, amount, NULL))" for q in (1, 2, 3, 4)
    }
    return aggregate_by(
        entries_df,
        ["fiscal_year", "category"],
        **quarter_aggs,
        year_total="sum(amount)",
    )
