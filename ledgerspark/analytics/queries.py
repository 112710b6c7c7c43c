"""Built-in estimation, audit and modeling queries over the tables in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.analytics.accounts import (
    evaluate_accuracy,
    line_items,
    predict_accounts,
    train_model,
)
from ledgerspark.analytics.agencies import (
    roll_up_amounts,
    cluster_similar_names,
    resolve_top_level_agencies,
    get_unassigned_amounts,
)
from ledgerspark.analytics.audit import (
    get_out_of_period_amounts,
    sample_by_amount,
    detect_monthly_outliers,
)
from ledgerspark.analytics.estimates import (
    estimate_amount_quantiles,
    estimate_distinct_lines,
    find_frequent_categories,
    build_line_sketches,
)
from ledgerspark.analytics.forecasts import (
    evaluate_forecasts,
    forecast_seasonal,
    forecast_cash_positions,
)
from ledgerspark.analytics.seasons import cluster_profiles, build_seasonal_profiles
from ledgerspark.operators.cleaning import (
    get_dated_rows,
    entries,
    readings,
    valid_rows,
    rename_label_columns,
    rename_statement_columns,
)
from ledgerspark.runtime import materialize
from ledgerspark.sources.inputs import (
    transform_and_union_statements,
    read_bronze,
    read_entries,
    read_input,
)
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import CASH_BALANCE, OUTLAYS, REVENUES, Statement

log = logging.getLogger(__name__)


def approx_distinct_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct line items per account, per year and overall from stored sketches."""
    sketches = build_line_sketches(
        valid_rows(read_bronze(spark, data_dir, OUTLAYS), OUTLAYS)
    )
    stored = (
        Warehouse.scratch(spark)
        .table("analytics", "line_item_sketches")
        .stored(sketches)
    )
    return rename_label_columns(estimate_distinct_lines(stored), OUTLAYS)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate amount quantiles per statement and fiscal year, as a basis for range checks."""
    select_amounts = partial(valid_rows, columns=["fiscal_year", "amount"])
    valid_df = transform_and_union_statements(spark, data_dir, select_amounts)
    return estimate_amount_quantiles(valid_df, ["table_name", "fiscal_year"], percents)


def approx_frequent_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agencies that account for at least one percent of all net cost records."""
    valid_df = valid_rows(
        read_bronze(spark, data_dir, REVENUES), REVENUES, ["category"]
    )
    return rename_label_columns(find_frequent_categories(valid_df), REVENUES)


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, num_points: int = 500
) -> DataFrame:
    """Draw a deterministic audit sample of outlay entries, weighted by amount."""
    return rename_statement_columns(
        sample_by_amount(read_entries(spark, data_dir, OUTLAYS), num_points), OUTLAYS
    )


def net_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an agency's net cost is an outlier relative to its own history."""
    return rename_label_columns(
        detect_monthly_outliers(read_entries(spark, data_dir, REVENUES)), REVENUES
    )


def out_of_period_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each fiscal year's net cost and outlays was booked outside that year."""

    def run_cutoff_test(bronze: DataFrame, statement: Statement) -> DataFrame:
        return get_out_of_period_amounts(entries(bronze, statement))

    return transform_and_union_statements(
        spark, data_dir, run_cutoff_test, (REVENUES, OUTLAYS)
    )


def agency_top_level_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map units at any depth to their top-level agency, flagging orphans and cycles."""
    return resolve_top_level_agencies(read_input(spark, data_dir, "agency_units"))


def agency_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's own yearly net cost and the total for its subtree."""
    units = read_input(spark, data_dir, "agency_units")
    return roll_up_amounts(units, read_entries(spark, data_dir, REVENUES))


def agencies_without_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net cost excluded from the rollup because its agency is not in the master data."""
    units = read_input(spark, data_dir, "agency_units")
    unassigned = get_unassigned_amounts(
        units, read_entries(spark, data_dir, REVENUES, ranged=True)
    )
    return rename_label_columns(unassigned, REVENUES)


def agency_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants that split an agency's figures under a canonical name."""
    valid_df = valid_rows(
        read_bronze(spark, data_dir, REVENUES), REVENUES, ["category", "amount"]
    )
    return rename_label_columns(cluster_similar_names(valid_df), REVENUES)


def agency_season_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster agencies by the seasonal profile of their net cost."""
    profiles = build_seasonal_profiles(read_entries(spark, data_dir, REVENUES))
    centroid_table = Warehouse.scratch(spark).table("analytics", "season_clusters")
    return cluster_profiles(profiles, centroid_table, num_clusters).selectExpr(
        "category AS agency_name",
        "profile[11] AS september_share",
        "cluster_id",
        "distance",
    )


def net_cost_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast each agency's net cost for twelve months from ``start``, alongside the actuals."""
    warehouse = Warehouse.scratch(spark)
    forecasts = warehouse.table("analytics", "net_cost_forecasts").stored(
        forecast_seasonal(read_entries(spark, data_dir, REVENUES), start)
    )
    _save_metrics(warehouse, "net_cost_forecast_errors", evaluate_forecasts(forecasts))
    return rename_label_columns(forecasts.drop("year_before"), REVENUES)


def cash_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cash line's next position using exponential smoothing."""
    positions = forecast_cash_positions(
        readings(read_bronze(spark, data_dir, CASH_BALANCE))
    )
    return rename_label_columns(positions, CASH_BALANCE)


def line_item_account_prediction(
    spark: SparkSession, data_dir: str, split_date: date = date(2023, 10, 1)
) -> DataFrame:
    """Train on line items first seen before ``split_date`` and predict accounts for the rest."""
    warehouse = Warehouse.scratch(spark)
    dated_df = get_dated_rows(read_bronze(spark, data_dir, OUTLAYS), OUTLAYS)
    items = materialize(line_items(dated_df), "line-items")
    is_new = col("first_date") >= split_date
    model = warehouse.table("analytics", "account_model").stored(
        train_model(items.filter(~is_new))
    )

    new_items = items.filter(is_new).selectExpr("line", "account AS actual_account")
    predictions = warehouse.table("analytics", "account_suggestions").stored(
        new_items.join(
            predict_accounts(new_items.select("line"), model), "line", "left"
        )
    )
    _save_metrics(
        warehouse, "account_model_accuracy", evaluate_accuracy(predictions, model)
    )
    return rename_label_columns(predictions, OUTLAYS)


def _save_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Save and log a model's single row of evaluation metrics."""
    stored = warehouse.table("analytics", name).stored(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, stored.first().asDict())
