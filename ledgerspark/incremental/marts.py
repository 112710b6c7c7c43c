"""Incremental mart refreshes that preserve existing keys and unchanged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerspark.functions.periods import trunc_to_month
from ledgerspark.incremental.merging import merge_changes
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.plans.models import assign_period_ids
from ledgerspark.sources.tables import Table
from ledgerspark.statements import PERIOD_KEY

MART_KEY = (*PERIOD_KEY, "account_name")


def refresh_monthly_mart(table: Table, entries_df: DataFrame, load: int) -> None:
    """Refresh the totals per period and account from a full extract's entries.

    Only new, changed or deleted groups are merged. ``last_changed_load`` records the load that
    last modified each group.
    """
    group_keys = [
        expr(f"{trunc_to_month('date')} AS period_start_date"),
        "fiscal_year",
        "account_name",
    ]
    renamed_df = entries_df.withColumnRenamed("category", "account_name")
    totals_df = aggregate_by(
        renamed_df, group_keys, amount_total="sum(amount)", entry_count="count(*)"
    )
    load_expr = f"{load:d} AS last_changed_load"
    if not table.latest():
        table.replace(totals_df.selectExpr("*", load_expr))
        return

    target_df = table.read().selectExpr(
        *MART_KEY, "struct(amount_total, entry_count) AS stored"
    )
    changes_df = totals_df.join(target_df, list(MART_KEY), "full").filter(
        "NOT stored <=> struct(amount_total, entry_count)"
    )
    merge_changes(
        table,
        changes_df.selectExpr(*totals_df.columns, load_expr),
        MART_KEY,
        "entry_count IS NULL",
    )


def merge_periods(table: Table, periods_df: DataFrame, load: int) -> None:
    """Merge a load's distinct periods into the dimension, keeping surrogate keys stable.

    New periods get IDs above the current maximum. Periods are never deleted, because facts may
    reference them, but only those in this load are ``active``. ``periods_df`` is read twice, so
    materialize it first.
    """

    def build_inserts(new_periods_df: DataFrame, id_offset: int) -> DataFrame:
        with_ids_df = assign_period_ids(new_periods_df, id_offset)
        return with_ids_df.selectExpr("*", f"{load:d} AS first_load", "true AS active")

    if not table.latest():
        table.replace(build_inserts(periods_df, id_offset=0))
        return

    target_df = table.read()
    max_id = target_df.selectExpr("coalesce(max(period_id), 0)").first()[0]
    updates_df = (
        target_df.join(
            periods_df.selectExpr("*", "true AS present"), list(PERIOD_KEY), "left"
        )
        .filter("active = (present IS NULL)")
        .selectExpr("* EXCEPT (active, present)", "NOT active AS active")
    )
    inserts_df = build_inserts(
        periods_df.join(target_df, list(PERIOD_KEY), "anti"), id_offset=max_id
    )
    merge_changes(table, inserts_df.unionByName(updates_df), PERIOD_KEY)
