"""Entry points that run the refresh or its stages from a data directory into a new warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.errors import ChecksFailedError, IngestError
from ledgerspark.functions.money import TOTAL_TYPE
from ledgerspark.operators.cleaning import (
    typed_rows,
    valid_rows,
    rename_statement_columns,
)
from ledgerspark.operators.frames import empty_frame, union_all, union_tagged
from ledgerspark.plans.bronze import ingest
from ledgerspark.plans.gate import gate_results, summarize_gate_results, validate
from ledgerspark.plans.gold import build_star_schema, register_views, transform
from ledgerspark.plans.inventory import (
    read_bronze_records,
    model_inventory,
    union_facts,
    summarize_model_tests,
)
from ledgerspark.plans.model_tests import (
    DECLARED_TESTS,
    model_test_results,
    run_model_tests,
)
from ledgerspark.plans.models import (
    DIMENSION,
    FACTS,
    OUTLAYS_FACT,
    PERIOD_LABELS,
    REVENUE_FACT,
    Fact,
    staging_view,
)
from ledgerspark.plans.refresh import StageFailedError, refresh
from ledgerspark.plans.silver import build_silver_tables
from ledgerspark.plans.trail import AUDIT_TRAIL_TABLE, build_star_with_audit_trail
from ledgerspark.quality.rules import read_suites
from ledgerspark.runtime import map_concurrently
from ledgerspark.sources.inputs import (
    transform_and_union_statements,
    read_bronze,
    read_bronze_tables,
    read_input,
    read_responses,
)
from ledgerspark.sources.pages import page_source_from_log
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    AUDIT_COLUMNS,
    CASH_BALANCE,
    OUTLAYS,
    PERIOD_KEY,
    REVENUES,
    STATEMENT_NAMES,
    STATEMENTS,
    TYPED_COLUMNS,
    Statement,
)

log = logging.getLogger(__name__)

REQUEST_YEARS = (2021, 2022, 2023, 2024, 2025)

_FACT_SCHEMA = (
    "fact_name string, period_id bigint, period_start_date date, fiscal_year_label string, "
    "fiscal_quarter_label string, calendar_month_label string, fiscal_year bigint, "
    f"category string, amount {TOTAL_TYPE}, row_count bigint"
)
_TEST_SUMMARY_SCHEMA = (
    "run_no int, model_name string, row_count bigint, tests_total bigint, tests_passed bigint, "
    f"failures bigint, published boolean, visible_rows bigint, visible_total {TOTAL_TYPE}"
)


def job_full_refresh(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REQUEST_YEARS
) -> DataFrame:
    """Refresh the star schema from API pages. Return both facts, or no rows if a stage fails."""
    return _refresh_and_read_facts(spark, data_dir, years, stated_grain=False)


def job_stated_grain_refresh(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REQUEST_YEARS
) -> DataFrame:
    """Run a refresh that keeps every period and audits the star schema. Return both facts."""
    return _refresh_and_read_facts(spark, data_dir, years, stated_grain=True)


def job_tested_refresh(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REQUEST_YEARS
) -> DataFrame:
    """Ingest API pages once, then refresh with model tests at the stated and default grains.

    For each run that reached the tests, return each model's results along with the row counts and
    totals of the marts visible to readers after that run.
    """
    warehouse = _build_bronze_warehouse(spark, data_dir, years)
    reports = [empty_frame(spark, _TEST_SUMMARY_SCHEMA)]
    if not all(warehouse.bronze(name).latest() for name in STATEMENT_NAMES):
        return reports[0]
    for run_no, stated_grain in enumerate((True, False), start=1):
        failed_stage = None
        try:
            refresh(warehouse, None, tests=DECLARED_TESTS, stated_grain=stated_grain)
        except StageFailedError as error:
            log.error("%s", error)
            failed_stage = error.stage
        if failed_stage in (None, "transform"):
            run_exprs = (f"{run_no} AS run_no", f"{failed_stage is None} AS published")
            reports.append(summarize_model_tests(warehouse).selectExpr("*", *run_exprs))
    return union_all(reports)


def fact_audit_trail(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REQUEST_YEARS
) -> DataFrame:
    """Return every source record of the stated-grain facts, with lineage to its API response."""
    warehouse = _build_bronze_warehouse(
        spark, data_dir, years, [fact.statement.name for fact in FACTS]
    )
    build_star_with_audit_trail(warehouse)
    return warehouse.gold().read(AUDIT_TRAIL_TABLE)


def job_bronze_ingest(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REQUEST_YEARS
) -> DataFrame:
    """Ingest API pages into Bronze and return the stored records of the successful endpoints."""
    return read_bronze_records(_build_bronze_warehouse(spark, data_dir, years))


def job_silver_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all Bronze tables into Silver and return each table's row counts and total amount."""
    warehouse = Warehouse.scratch(spark)
    counts_by_table = build_silver_tables(
        warehouse, read_bronze_tables(spark, data_dir)
    )

    def summarize_table(statement: Statement) -> DataFrame:
        counts = counts_by_table[statement.name]
        silver_df = warehouse.silver(statement.name).read()
        return silver_df.selectExpr(
            f"{counts.rows_in}L AS rows_in",
            f"{counts.null_drops}L AS null_drops",
            f"{counts.duplicate_drops}L AS duplicate_drops",
            "count(*) AS rows_out",
            f"sum({statement.own_name('amount')}) AS amount_total",
        )

    return union_tagged("table_name", {s.name: summarize_table(s) for s in STATEMENTS})


def job_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the Silver tables and return each table's result and whether Gold can be built."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    failed_tables = ()
    try:
        validate(warehouse)
    except ChecksFailedError as error:
        failed_tables = error.tables
    results_df = gate_results(warehouse).read()
    return results_df.selectExpr(
        "table_name",
        "row_count",
        "null_count",
        "failed_count",
        "outcome = 'passed' AS success",
        f"'{', '.join(failed_tables)}' AS failed_tables",
        f"{not failed_tables} AS gold_allowed",
    )


def job_suite_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each Silver table's rule suite and return the results and whether Gold can be built."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    gold_allowed = True
    try:
        validate(warehouse, read_suites(read_input(spark, data_dir, "quality_rules")))
    except ChecksFailedError as error:
        log.error("%s", error)
        gold_allowed = False
    return summarize_gate_results(warehouse).selectExpr(
        "*", f"{gold_allowed} AS gold_allowed"
    )


def job_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models, skipping the quality gate, and return their row counts and totals."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    transform(warehouse)
    return model_inventory(warehouse)


def job_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run their declared tests and return all results, including failures."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    build_star_schema(warehouse)
    with suppress(ChecksFailedError):
        run_model_tests(warehouse)
    results_df = model_test_results(warehouse).read()
    return results_df.selectExpr(
        "table_name AS model_name",
        "checked_column AS column_name",
        "check_type AS test_name",
        "failed_count AS failures",
        "outcome = 'passed' AS passed",
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all statements' Bronze rows to a common schema. Unparseable values become null."""
    typed_df = transform_and_union_statements(spark, data_dir, typed_rows)
    return typed_df.select("table_name", ARRIVAL_SEQ_COLUMN, *TYPED_COLUMNS)


def silver_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver net cost table, keeping the first valid row per agency."""
    return (
        _build_silver_warehouse(spark, data_dir, [REVENUES])
        .silver(REVENUES.name)
        .read()
    )


def silver_outlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver operations table, keeping the first valid row per line item."""
    return (
        _build_silver_warehouse(spark, data_dir, [OUTLAYS]).silver(OUTLAYS.name).read()
    )


def silver_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver positions table, keeping the first valid row per line item."""
    return (
        _build_silver_warehouse(spark, data_dir, [CASH_BALANCE])
        .silver(CASH_BALANCE.name)
        .read()
    )


def silver_full_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union all Silver tables at their stated grain, preserving every period."""
    warehouse = _build_silver_warehouse(
        spark, data_dir, [s.at_stated_grain() for s in STATEMENTS]
    )

    def read_standardized(statement: Statement) -> DataFrame:
        alias_exprs = (
            f"{statement.own_name(column)} AS {column}" for column in TYPED_COLUMNS
        )
        return (
            warehouse.silver(statement.name)
            .read()
            .selectExpr(*alias_exprs, ARRIVAL_SEQ_COLUMN, *AUDIT_COLUMNS)
        )

    return union_tagged(
        "table_name", {s.name: read_standardized(s) for s in STATEMENTS}
    )


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging views over Silver and return their columns and rows via the catalog."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    register_views(warehouse, facts=())

    def read_view(statement: Statement) -> tuple[str, DataFrame]:
        view_name = staging_view(statement).name
        business_names = statement.business_names
        view_df = spark.table(warehouse.schema("staging").qualified(view_name))
        return view_name, view_df.selectExpr(
            f"'{','.join(view_df.columns)}' AS view_columns",
            f"{business_names['date']} AS report_date",
            f"{business_names['category']} AS category",
            f"{business_names.get('line', 'string(NULL)')} AS line_item",
            f"{business_names['amount']} AS amount",
            "fiscal_year",
            *AUDIT_COLUMNS,
        )

    return union_tagged(
        "view_name", dict(map_concurrently(spark, read_view, STATEMENTS))
    )


def int_revenues_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net cost of valid rows by month, fiscal year and department, including duplicates."""
    return _aggregate_monthly_with_duplicates(spark, data_dir, REVENUE_FACT)


def int_outlays_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cost of valid rows by month, fiscal year, account and line item, including duplicates."""
    return _aggregate_monthly_with_duplicates(spark, data_dir, OUTLAYS_FACT)


def dim_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the period dimension from Silver revenues and outlays."""
    return _build_gold_warehouse(spark, data_dir, facts=()).gold().read(DIMENSION)


def fct_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the monthly net cost fact, joined to every period of its fiscal year."""
    return (
        _build_gold_warehouse(spark, data_dir, [REVENUE_FACT])
        .gold()
        .read(REVENUE_FACT.name)
    )


def fct_outlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the monthly outlays fact, joined to every period of its fiscal year."""
    return (
        _build_gold_warehouse(spark, data_dir, [OUTLAYS_FACT])
        .gold()
        .read(OUTLAYS_FACT.name)
    )


def star_schema_stated_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both audited facts with one row per period and category and actual fiscal quarters."""
    facts_df = union_facts(
        _build_gold_warehouse(spark, data_dir, FACTS, stated_grain=True)
    )
    period_cols = ("period_id", *PERIOD_KEY, *PERIOD_LABELS)
    return facts_df.selectExpr(
        "fact_name", *period_cols, "category", "amount", "row_count AS entry_count"
    )


def _build_bronze_warehouse(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int],
    endpoints: Sequence[str] = STATEMENT_NAMES,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    try:
        ingest(
            warehouse,
            page_source_from_log(read_responses(spark, data_dir)),
            endpoints,
            years,
        )
    except IngestError as error:
        log.error("Not everything was landed: %s", error)
    return warehouse


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, statements: Sequence[Statement] = STATEMENTS
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    build_silver_tables(warehouse, read_bronze_tables(spark, data_dir, statements))
    return warehouse


def _build_gold_warehouse(
    spark: SparkSession,
    data_dir: str,
    facts: Sequence[Fact],
    stated_grain: bool = False,
) -> Warehouse:
    statements = [
        f.statement.at_stated_grain() if stated_grain else f.statement for f in FACTS
    ]
    warehouse = _build_silver_warehouse(spark, data_dir, statements)
    build_star_schema(warehouse, facts, stated_grain)
    return warehouse


def _aggregate_monthly_with_duplicates(
    spark: SparkSession, data_dir: str, fact: Fact
) -> DataFrame:
    statement = fact.statement
    valid_df = valid_rows(
        read_bronze(spark, data_dir, statement), statement, statement.silver_columns
    )
    return fact.monthly(rename_statement_columns(valid_df, statement))


def _refresh_and_read_facts(
    spark: SparkSession, data_dir: str, years: Sequence[int], stated_grain: bool
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    source = page_source_from_log(read_responses(spark, data_dir))
    try:
        refresh(warehouse, source, years, stated_grain=stated_grain)
    except StageFailedError as error:
        log.error("%s", error)
        return empty_frame(spark, _FACT_SCHEMA)
    return union_facts(warehouse)
