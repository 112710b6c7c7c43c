"""Built-in data quality reports for the tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.cleaning import rename_label_columns
from ledgerspark.operators.frames import union_tagged
from ledgerspark.quality.loads import build_load_report, publish_loads
from ledgerspark.quality.profiles import (
    profile_fields,
    repeated_keys,
    unparsed_patterns,
)
from ledgerspark.quality.quarantine import clean_with_quarantine
from ledgerspark.quality.reconciliation import (
    reconcile_amounts_by_layer,
    reconcile_period_coverage,
    period_tallies,
)
from ledgerspark.quality.rules import write_failing_rows, build_suite_report
from ledgerspark.quality.timeliness import (
    development,
    freshness,
    gaps,
    compare_as_of_and_final_totals,
)
from ledgerspark.sources.inputs import (
    transform_and_union_statements,
    read_bronze,
    read_bronze_tables,
    read_input,
)
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN, OUTLAYS, REVENUES

MONDAY_MORNING = datetime(2024, 10, 7, 9, tzinfo=timezone.utc)


def expectation_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every rule in ``quality_rules``, with per-suite totals."""
    rules_df = read_input(spark, data_dir, "quality_rules")
    return build_suite_report(rules_df, read_bronze_tables(spark, data_dir))


def expectation_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and list the rows that fail a row-level rule in ``quality_rules``, with the rule IDs."""
    rules_df = read_input(spark, data_dir, "quality_rules")
    bronze_tables = read_bronze_tables(spark, data_dir)
    failing_dfs = write_failing_rows(Warehouse.scratch(spark), rules_df, bronze_tables)
    report_dfs = {
        name: df.select(ARRIVAL_SEQ_COLUMN, "_source", "rule_ids")
        for name, df in failing_dfs.items()
    }
    return union_tagged("statement_name", report_dfs)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row dropped by cleaning, with the reason and the row retained instead."""
    warehouse = Warehouse.scratch(spark)
    bronze_tables = read_bronze_tables(spark, data_dir)
    clean = partial(clean_with_quarantine, warehouse)
    quarantine_dfs = warehouse.for_each(
        lambda statement: clean(bronze_tables[statement], statement), bronze_tables
    )
    report_dfs = (
        df.select(ARRIVAL_SEQ_COLUMN, "reason", "missing_columns", "kept_seq")
        for df in quarantine_dfs
    )
    return union_tagged(
        "table_name",
        {statement.name: df for statement, df in zip(bronze_tables, report_dfs)},
    )


def batch_gate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outlay loads that pass their checks and return the status of every load."""
    tables = Warehouse.scratch(spark).table_set("silver", "gated_outlays")
    publish_loads(tables, read_bronze(spark, data_dir, OUTLAYS), OUTLAYS)
    return build_load_report(tables, OUTLAYS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field in the Bronze tables."""
    return transform_and_union_statements(
        spark, data_dir, lambda bronze, _: profile_fields(bronze)
    )


def unparsed_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates, years and amounts that parse to null, grouped by pattern."""
    return transform_and_union_statements(spark, data_dir, unparsed_patterns)


def grain_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys at each statement's declared grain and flag conflicting amounts."""
    return transform_and_union_statements(spark, data_dir, repeated_keys)


def layer_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each fiscal year's amounts from Bronze through to the fact tables."""
    period_totals_df = transform_and_union_statements(
        spark, data_dir, period_tallies, (REVENUES, OUTLAYS)
    )
    return reconcile_amounts_by_layer(period_totals_df)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statement coverage per fiscal period and flag periods missing from the dimension."""
    return reconcile_period_coverage(
        transform_and_union_statements(spark, data_dir, period_tallies)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per source and statement, and flag stale sources."""
    return transform_and_union_statements(spark, data_dir, freshness)


def late_arrival_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's net cost and outlays had arrived after 0, 1, 2, ... months."""
    return transform_and_union_statements(
        spark, data_dir, development, (REVENUES, OUTLAYS)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which an agency reported no valid rows."""
    return rename_label_columns(
        gaps(read_bronze(spark, data_dir, REVENUES), REVENUES), REVENUES
    )


def totals_as_known_at(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONDAY_MORNING
) -> DataFrame:
    """Report each agency's net cost as of ``cutoff`` and the amount that arrived later."""
    totals_df = compare_as_of_and_final_totals(
        read_bronze(spark, data_dir, REVENUES), REVENUES, cutoff
    )
    return rename_label_columns(totals_df, REVENUES)
