"""Year-over-year variance reports for a statement."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions.money import safe_ratio, sum_or_zero
from ledgerspark.functions.periods import fiscal_quarter
from ledgerspark.operators.frames import aggregate_by


def get_top_variances(entries: DataFrame, quarter: int, top: int) -> DataFrame:
    """Return each fiscal year's ``top`` categories by absolute variance in a fiscal quarter."""
    quarter_entries = entries.filter(f"{fiscal_quarter('date')} = {quarter}")
    quarter_totals = aggregate_by(
        quarter_entries, ["category", "fiscal_year"], amount="sum(amount)"
    )
    variances = (
        quarter_totals.selectExpr(
            "*", f"{_prior_year_expr('amount', 'category')} AS prior_amount"
        )
        .filter("prior_amount IS NOT NULL")
        .selectExpr("*", "amount - prior_amount AS variance")
    )
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY fiscal_year ORDER BY abs(variance) DESC, category)"
    return variances.selectExpr(
        "fiscal_year",
        f"{rank_expr} AS rank",
        "category",
        "amount",
        "prior_amount",
        "variance",
        f"{safe_ratio('variance', 'abs(prior_amount)')} AS variance_ratio",
    ).filter(f"rank <= {top}")


def build_variance_bridge(entries: DataFrame) -> DataFrame:
    """Split each category's year-over-year change into new, ended, increased and decreased lines.

    The amount for ended lines is the part of the prior total that continuing lines do not account
    for, which avoids a self-join between the two years.
    """
    line_totals = aggregate_by(
        entries, ["category", "line", "fiscal_year"], amount="sum(amount)"
    )
    category_totals = aggregate_by(
        line_totals.selectExpr(
            "*", f"{_prior_year_expr('amount', 'category, line')} AS prior"
        ),
        ["category", "fiscal_year"],
        new_items=sum_or_zero("amount", "prior IS NULL"),
        continued=sum_or_zero("prior"),
        increases=sum_or_zero("amount - prior", "amount > prior"),
        decreases=sum_or_zero("amount - prior", "amount < prior"),
        current_total="sum(amount)",
    )
    return (
        category_totals.selectExpr(
            "*", f"{_prior_year_expr('current_total', 'category')} AS prior_total"
        )
        .filter("prior_total IS NOT NULL")
        .selectExpr(
            "category",
            "fiscal_year",
            "prior_total",
            "new_items",
            "continued - prior_total AS ended_items",
            "increases",
            "decreases",
            "current_total",
        )
    )


def _prior_year_expr(column: str, partition_by: str) -> str:
    """Build SQL for ``column`` in the previous fiscal year, or null if that year is missing."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY fiscal_year)"
    return (
        f"if(lag(fiscal_year) {window} + 1 = fiscal_year, lag({column}) {window}, NULL)"
    )
