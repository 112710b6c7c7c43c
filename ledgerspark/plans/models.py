"""Definitions of the eight analytics models built from Silver.

======================  ==========================================================================
``staging`` views       Silver with business column names: ``stg_revenues``, ``stg_outlays`` and
                        ``stg_cash_balance``
``intermediate`` views  Monthly totals: ``int_revenues_monthly`` and ``int_outlays_by_category``
``marts`` tables        The star schema: ``dim_fiscal_period``, ``fct_revenue`` and ``fct_outlays``
======================  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from ledgerspark.functions.periods import (
    calendar_month_label,
    fiscal_quarter_label,
    fiscal_year_label,
    trunc_to_month,
)
from ledgerspark.operators.frames import aggregate_by, union_all
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.running import with_blockwise_running_totals
from ledgerspark.statements import OUTLAYS, PERIOD_KEY, REVENUES, Statement

DIMENSION = "dim_fiscal_period"
PERIOD_LABELS = ("fiscal_year_label", "fiscal_quarter_label", "calendar_month_label")


@dataclass(frozen=True)
class View:
    """A projection, or an aggregation if ``measures`` is set, usable on DataFrames or as SQL."""

    name: str
    columns: Sequence[str]
    measures: Mapping[str, str] = field(default_factory=dict)

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the view definition to a DataFrame."""
        if not self.measures:
            return df.selectExpr(*self.columns)
        return aggregate_by(
            df, [expr(column) for column in self.columns], **self.measures
        )

    def query(self, source: str) -> str:
        """Return the view's SQL query against a catalog table or view."""
        columns = [
            *self.columns,
            *(f"{sql} AS {name}" for name, sql in self.measures.items()),
        ]
        group_by_clause = " GROUP BY ALL" if self.measures else ""
        return f"SELECT {', '.join(columns)} FROM {source}{group_by_clause}"


def staging_view(statement: Statement) -> View:
    """Return a view mapping Silver columns to business names, with rows and values unchanged."""
    alias_exprs = [
        f"{statement.own_name(c)} AS {name}"
        for c, name in statement.business_names.items()
    ]
    return View(f"stg_{statement.name}", [*alias_exprs, "_ingested_at", "_source"])


@dataclass(frozen=True)
class Fact:
    """Definition of a fact table, its upstream monthly view and their measure columns."""

    name: str
    statement: Statement
    amount: str
    count: str
    monthly_name: str
    monthly_amount: str

    @property
    def category(self) -> str:
        """The name of the department or account column."""
        return self.statement.business_names["category"]

    def monthly_view(self, by_line: bool = True) -> View:
        """Return a view of staging totals by month, fiscal year, category and optional line item."""
        business_names = self.statement.business_names
        month_expr = f"{trunc_to_month(business_names['date'])} AS period_start_date"
        line_cols = (
            [business_names["line"]] if by_line and "line" in business_names else []
        )
        measures = {
            self.monthly_amount: f"sum({business_names['amount']})",
            self.count: "count(*)",
        }
        return View(
            self.monthly_name,
            [month_expr, "fiscal_year", self.category, *line_cols],
            measures,
        )

    def monthly(self, silver_df: DataFrame, by_line: bool = True) -> DataFrame:
        """Apply the monthly aggregation to a DataFrame with the Silver schema."""
        return self.monthly_view(by_line).of(staging_view(self.statement).of(silver_df))

    def rows(
        self, monthly_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Build fact rows by joining monthly totals to the period dimension on ``join_keys``.

        A row with a null key matches no period and is kept once. With only a few fiscal years,
        every join key is hot, so the dimension is broadcast if small enough and salted otherwise.
        """
        periods_df = dim_df.dropna(subset=list(join_keys)).select(
            *join_keys, "period_id", *PERIOD_LABELS
        )
        return lookup_join(
            monthly_df, periods_df, join_keys, monthly_df.columns
        ).selectExpr(
            "period_id",
            "period_start_date",
            *PERIOD_LABELS,
            "fiscal_year",
            self.category,
            f"{self.monthly_amount} AS {self.amount}",
            self.count,
        )


REVENUE_FACT = Fact(
    name="fct_revenue",
    statement=REVENUES,
    amount="net_cost_current_month",
    count="department_count",
    monthly_name="int_revenues_monthly",
    monthly_amount="net_cost_month",
)
OUTLAYS_FACT = Fact(
    name="fct_outlays",
    statement=OUTLAYS,
    amount="consol_cost_current_month",
    count="account_name_count",
    monthly_name="int_outlays_by_category",
    monthly_amount="consol_cost_amount",
)
FACTS = (REVENUE_FACT, OUTLAYS_FACT)


def distinct_periods(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct (month, fiscal year) pairs across all inputs. Gaps are not filled."""
    month_expr = f"{trunc_to_month('date')} AS period_start_date"
    return union_all(df.selectExpr(month_expr, "fiscal_year") for df in dfs).distinct()


def assign_period_ids(periods_df: DataFrame, offset: int = 0) -> DataFrame:
    """Number distinct periods from ``offset + 1``, by month then fiscal year, nulls last."""
    year_order = [asc_nulls_last("fiscal_year")]
    numbered_df = with_blockwise_running_totals(
        periods_df, "period_start_date", year_order, {"number": "1L"}
    )
    return numbered_df.selectExpr(f"number + {offset} AS period_id", *PERIOD_KEY)


def build_period_dimension(
    dfs: Iterable[DataFrame], start_month: int | None = None
) -> DataFrame:
    """Build the period dimension with IDs and labels. Without ``start_month``, quarters are Q1."""
    quarter_label = fiscal_quarter_label(
        "fiscal_year", "period_start_date", start_month
    )
    return assign_period_ids(distinct_periods(dfs)).selectExpr(
        "*",
        f"{fiscal_year_label('fiscal_year')} AS fiscal_year_label",
        f"{quarter_label} AS fiscal_quarter_label",
        f"{calendar_month_label('period_start_date')} AS calendar_month_label",
    )
