"""Change detection between two full extracts of a statement, based on parsed values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.functions.money import sum_or_zero
from ledgerspark.operators.cleaning import get_dated_rows, valid_rows
from ledgerspark.operators.frames import align_by_key, aggregate_by, union_all
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    FULL_KEY,
    TYPED_COLUMNS,
    Statement,
)


def diff_extracts(
    old_df: DataFrame, new_df: DataFrame, statement: Statement
) -> DataFrame:
    """Return the valid rows ``added`` or ``removed``, with the count difference in ``copies``."""
    signed_dfs = (
        valid_rows(bronze_df, statement).selectExpr(*TYPED_COLUMNS, f"{sign} AS sign")
        for bronze_df, sign in ((old_df, -1), (new_df, 1))
    )
    net_counts_df = aggregate_by(
        union_all(signed_dfs), TYPED_COLUMNS, surplus="sum(sign)"
    )
    return net_counts_df.filter("surplus != 0").selectExpr(
        *TYPED_COLUMNS,
        "if(surplus > 0, 'added', 'removed') AS change",
        "abs(surplus) AS copies",
    )


def compute_restatements(
    old_df: DataFrame, new_df: DataFrame, statement: Statement
) -> DataFrame:
    """Reconcile each category's old and new yearly totals by added, withdrawn and corrected sums."""
    aligned_df = align_by_key(
        get_dated_rows(old_df, statement),
        get_dated_rows(new_df, statement),
        FULL_KEY,
        ARRIVAL_SEQ_COLUMN,
    )
    return aggregate_by(
        aligned_df,
        ["fiscal_year", "category"],
        old_total=sum_or_zero("old_amount"),
        added_amount=sum_or_zero("new_amount", "old_amount IS NULL"),
        withdrawn_amount=sum_or_zero("old_amount", "new_amount IS NULL"),
        corrected_amount=sum_or_zero("new_amount - old_amount"),
        new_total=sum_or_zero("new_amount"),
        changed_keys="count_if(NOT old_amount <=> new_amount)",
    )
