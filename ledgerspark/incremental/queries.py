"""Incremental jobs that apply a data directory's later outlays extracts to the initial one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerspark.functions.periods import trunc_to_month
from ledgerspark.incremental.compare import compute_restatements, diff_extracts
from ledgerspark.incremental.entries import (
    backfill_year,
    update_scd2_history,
    get_latest_load_time,
    init_scd2_history,
    prepare_entries_for_storage,
    upsert_extract,
)
from ledgerspark.incremental.marts import merge_periods, refresh_monthly_mart
from ledgerspark.incremental.snapshots import read_all_versions, append_extract
from ledgerspark.operators.cleaning import (
    SERIES_ORDER,
    get_dated_rows,
    entries,
    valid_rows,
    rename_label_columns,
    rename_statement_columns,
)
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import join_null_safe
from ledgerspark.plans.models import distinct_periods
from ledgerspark.runtime import map_concurrently, materialize, run_concurrently
from ledgerspark.sources.inputs import read_bronze, read_extracts
from ledgerspark.sources.tables import FISCAL_YEAR_PARTITION_EXPR
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import AUDIT_COLUMNS, FULL_KEY, OUTLAYS, REVENUES


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlay rows added or removed between the two extracts."""
    diff_df = diff_extracts(*read_extracts(spark, data_dir, OUTLAYS), OUTLAYS)
    return rename_statement_columns(diff_df, OUTLAYS)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of late, withdrawn and corrected entries on each account's yearly total."""
    return rename_label_columns(
        compute_restatements(*read_extracts(spark, data_dir, OUTLAYS), OUTLAYS), OUTLAYS
    )


def extract_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both extracts to a raw history table and return it with their merged schema."""
    table = Warehouse.scratch(spark).table("bronze", "outlays_history")
    for extract_no, extract_df in enumerate(
        read_extracts(spark, data_dir, OUTLAYS), start=1
    ):
        append_extract(table, extract_df, extract_no)
    return table.read().selectExpr(
        f"* EXCEPT ({', '.join(AUDIT_COLUMNS)})", *AUDIT_COLUMNS
    )


def snapshot_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit both extracts in order, roll back to the first and return each version's totals."""
    table = Warehouse.scratch(spark).table("silver", "valid_outlays")
    for extract_df in read_extracts(spark, data_dir, OUTLAYS):
        table.replace(
            rename_statement_columns(valid_rows(extract_df, OUTLAYS), OUTLAYS)
        )
    table.rollback(0)
    return aggregate_by(
        read_all_versions(table),
        ["version", "fiscal_year", "account", "operation", "is_current"],
        row_count="count(*)",
        amount_total="sum(consol_cost)",
    )


def outlays_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both extracts in order and return the resulting outlay entries."""
    table = Warehouse.scratch(spark).table(
        "silver", "outlay_entries", FISCAL_YEAR_PARTITION_EXPR
    )
    for load, extract_df in enumerate(read_extracts(spark, data_dir, OUTLAYS), start=1):
        upsert_extract(table, extract_df, OUTLAYS, load)
    return rename_statement_columns(table.read(), OUTLAYS)


def outlays_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each outlay entry, with each version's validity interval."""
    table = Warehouse.scratch(spark).table(
        "silver", "outlay_versions", FISCAL_YEAR_PARTITION_EXPR
    )
    old_df, new_df = read_extracts(spark, data_dir, OUTLAYS)
    _, refreshed_at = run_concurrently(
        spark,
        lambda: init_scd2_history(table, old_df, OUTLAYS),
        lambda: get_latest_load_time(old_df, new_df),
    )
    update_scd2_history(table, new_df, OUTLAYS, refreshed_at)
    return rename_statement_columns(table.read(), OUTLAYS).selectExpr(
        "*", "valid_to IS NULL AS is_current"
    )


def outlays_third_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlay entry's history over three extracts, joined to its latest upserted row."""
    warehouse = Warehouse.scratch(spark)
    entries_table = warehouse.table(
        "silver", "outlay_entries", FISCAL_YEAR_PARTITION_EXPR
    )
    history_table = warehouse.table(
        "silver", "outlay_versions", FISCAL_YEAR_PARTITION_EXPR
    )
    extract_dfs = read_extracts(spark, data_dir, OUTLAYS, count=3)

    def upsert_all_extracts() -> None:
        for load, extract_df in enumerate(extract_dfs, start=1):
            upsert_extract(entries_table, extract_df, OUTLAYS, load)

    def build_scd2_history() -> None:
        init_scd2_history(history_table, extract_dfs[0], OUTLAYS)
        for load, extract_df in enumerate(extract_dfs[1:], start=2):
            update_scd2_history(
                history_table,
                extract_df,
                OUTLAYS,
                get_latest_load_time(*extract_dfs[:load]),
            )

    run_concurrently(spark, upsert_all_extracts, build_scd2_history)
    versions_df = history_table.read().selectExpr("*", "valid_to IS NULL AS is_current")
    latest_df = entries_table.read().select(*FULL_KEY, "last_action", *AUDIT_COLUMNS)
    return rename_statement_columns(
        join_null_safe(versions_df, latest_df, SERIES_ORDER, "inner"), OUTLAYS
    )


def fiscal_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Backfill one fiscal year from the next extract and return the table's monthly totals."""
    table = Warehouse.scratch(spark).table(
        "silver", "outlay_entries", FISCAL_YEAR_PARTITION_EXPR
    )
    old_df, new_df = read_extracts(spark, data_dir, OUTLAYS)
    table.replace(prepare_entries_for_storage(old_df, OUTLAYS))
    backfill_year(table, new_df, OUTLAYS, year)
    return aggregate_by(
        rename_label_columns(table.read(), OUTLAYS),
        [
            "fiscal_year",
            expr(f"{trunc_to_month('date')} AS period_start_date"),
            "account",
        ],
        entry_count="count(*)",
        amount_total="sum(amount)",
        last_ingested_at="max(_ingested_at)",
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly outlays mart from each extract in order and return the result."""
    table = Warehouse.scratch(spark).table(
        "marts", "monthly_outlays", FISCAL_YEAR_PARTITION_EXPR
    )
    for load, extract_df in enumerate(read_extracts(spark, data_dir, OUTLAYS), start=1):
        refresh_monthly_mart(table, entries(extract_df, OUTLAYS), load)
    return table.read()


def dim_period_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period dimension after two loads, each with revenues and one outlays extract."""
    table = Warehouse.scratch(spark).table("marts", "dim_period")
    sources = [(read_bronze(spark, data_dir, REVENUES), REVENUES)]
    sources += [
        (extract_df, OUTLAYS) for extract_df in read_extracts(spark, data_dir, OUTLAYS)
    ]
    period_dfs = [
        distinct_periods([get_dated_rows(*source, ["date", "fiscal_year"])])
        for source in sources
    ]
    revenue_periods_df, *outlay_period_dfs = map_concurrently(
        spark, lambda df: materialize(df, "periods"), period_dfs
    )
    for load, outlay_periods_df in enumerate(outlay_period_dfs, start=1):
        merge_periods(
            table, revenue_periods_df.union(outlay_periods_df).distinct(), load
        )
    return table.read()
