"""Test the refresh from API pages to the star schema against hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import try_to_date

from ledgerspark.errors import (
    ChecksFailedError,
    GrainMismatchError,
    IngestError,
    MissingColumnsError,
)
from ledgerspark.plans import silver
from ledgerspark.plans.bronze import column_names, ingest
from ledgerspark.plans.gate import gate_results, summarize_gate_results
from ledgerspark.plans.gold import (
    MODELS,
    audit_star_schema,
    build_star_schema,
    register_star_snapshot,
    register_views,
)
from ledgerspark.plans.inventory import (
    read_bronze_records,
    union_facts,
    table_inventory,
)
from ledgerspark.plans.model_tests import (
    DECLARED_TESTS,
    model_test_results,
    run_model_tests,
)
from ledgerspark.plans.models import DIMENSION, REVENUE_FACT
from ledgerspark.plans.queries import fact_audit_trail, job_tested_refresh
from ledgerspark.plans.refresh import Run, StageFailedError, refresh
from ledgerspark.plans.silver import RowCounts, process, build_silver_tables
from ledgerspark.quality.checks import Check
from ledgerspark.sources.catalog import Schema
from ledgerspark.sources.pages import page_source_from_log
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import (
    CASH_BALANCE,
    OUTLAYS,
    REVENUES,
    STATEMENT_NAMES,
    STATEMENTS,
)
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import make_page_body, record, response, responses

NET_COST = [
    ("2023-09-30", "2023", "Alpha", "1", "null"),
    ("2023-09-30", "2023", " Alpha\t", "1", " 1,200.50 "),
    ("2023-09-30", "2022", "Beta", "1", "-3.25"),
    ("2023-09-30", "2023", "Alpha", "1", "99.50"),
    ("2024-03-31", 2024, "Gamma", "1", "1e2"),
    ("2024-09-30", "2024", "alpha", "1", "7"),
    ("2024-09-30", "2024", "Alpha", "1", "1,430"),
    ("2024-09-30", "2024", None, "1", "5"),
    ("2024-09-30", "FY24", "Delta", "1", "5"),
    ("2024-09-30", "2024", "  ", "1", "2"),
    ("2024-13-40", "2024", "Epsilon", "1", "5"),
]
OPERATIONS = [
    ("2023-09-30", "2023", "Revenue", "Taxes", "10"),
    ("2023-09-30", "2023", "Revenue", "Total", "30"),
    ("2023-09-30", "2023", "Cost", "Total", "40"),
    ("2023-09-30", "2023", "Cost", None, "1"),
    ("2023-09-30", "2023", "Cost", None, "2"),
    ("2023-09-30", "2023", None, "Fees", "3"),
    ("2024-09-30", "", "Cost", "Grants", "4"),
    ("2024-09-30", "2024", "Cost", "Rent", ""),
    ("bad", "2025", "Cost", "Interest", "6"),
]
OUT_OF_RANGE_ROW = ("2019-09-30", "2019", "Ancient", "Ancient", "1")


def make_response_log(revenues=NET_COST, outlays=OPERATIONS, cash=OPERATIONS):
    """Build a response log with three records per page and later pages fetched first."""
    log = []
    for statement, rows in zip(STATEMENTS, (revenues, outlays, cash)):
        pages = [rows[start : start + 3] for start in range(0, len(rows), 3)]
        for page_number, page in enumerate(pages, start=1):
            body = make_page_body([record(statement, *row) for row in page], len(pages))
            log.append(response(100 - len(log), body, statement.name, page_number))
    return responses(log)


def make_page_source(spark, log):
    return page_source_from_log(spark.createDataFrame(log))


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("refreshed")), schema_prefix="hand_"
    )
    refresh(warehouse, make_page_source(spark, make_response_log()), [2024])
    return warehouse


def test_bronze_keeps_raw_text_in_arrival_order_with_one_ingestion_timestamp(refreshed):
    bronze_df = refreshed.bronze("revenues").read()
    stored_rows = collect_sorted_rows(
        bronze_df, "arrival_seq", "agency_nm", "net_cost_bil_amt"
    )
    assert stored_rows == [(seq, row[2], row[4]) for seq, row in enumerate(NET_COST)]
    assert len(set(collect_sorted_rows(bronze_df, "_ingested_at", "_source"))) == 1


def test_cleaning_runs_standalone_and_reconciles_row_counts(refreshed, caplog):
    counts = process(refreshed)
    assert counts["revenues"] == RowCounts(null_drops=4, duplicate_drops=2, rows_out=5)
    assert counts["outlays"] == counts["cash_balance"] == RowCounts(2, 2, 5)
    assert [entry.levelname for entry in caplog.records] == ["WARNING"] * 3
    cost_by_agency = dict(
        collect_sorted_rows(
            refreshed.silver("revenues").read(), "agency_name", "net_cost"
        )
    )
    assert cost_by_agency == {
        "Alpha": 1200.5,
        "Beta": -3.25,
        "Gamma": 100,
        "alpha": 7,
        "": 2,
    }


def test_dimension_assigns_period_ids_with_nulls_last(refreshed):
    assert collect_sorted_rows(refreshed.gold().read(DIMENSION)) == [
        (1, date(2023, 9, 1), 2022, "FY2022", "FY2022-Q1", "September 2023"),
        (2, date(2023, 9, 1), 2023, "FY2023", "FY2023-Q1", "September 2023"),
        (3, date(2024, 3, 1), 2024, "FY2024", "FY2024-Q1", "March 2024"),
        (4, date(2024, 9, 1), 2024, "FY2024", "FY2024-Q1", "September 2024"),
        (5, date(2024, 9, 1), None, None, None, "September 2024"),
        (6, None, 2025, "FY2025", "FY2025-Q1", None),
    ]


def test_sql_facts_join_to_every_period_in_their_fiscal_year(spark, refreshed):
    revenue_df = spark.sql(
        "SELECT count(*), sum(net_cost_current_month) FROM hand_marts.fct_revenue"
    )
    assert tuple(revenue_df.first()) == (8, Decimal("1415.25"))
    outlay_period_ids = collect_sorted_rows(
        spark.table("hand_marts.fct_outlays"), "period_id"
    )
    assert outlay_period_ids == [(2,), (2,), (2,), (6,), (None,)]
    assert all(
        spark.catalog.tableExists(f"hand_{model.layer}.{model.name}")
        for model in MODELS
    )


def test_all_model_tests_run_and_failed_models_are_reported(refreshed):
    with pytest.raises(ChecksFailedError) as exc_info:
        run_model_tests(refreshed)
    views = ("stg_outlays", "stg_cash_balance", "int_outlays_by_category")
    assert exc_info.value.tables == (*views, DIMENSION, "fct_outlays")
    assert model_test_results(refreshed).read().count() == 22


def test_audit_detects_orphan_keys_duplicates_and_mismatched_totals(refreshed, caplog):
    marts = refreshed.gold().read_all()
    revenues_df = refreshed.silver("revenues").read()
    duplicated_df = marts["fct_revenue"].union(marts["fct_revenue"])
    dimension_df = marts[DIMENSION].filter("period_id > 1")
    with pytest.raises(ChecksFailedError, match="audit failed for fct_revenue"):
        audit_star_schema(
            dimension_df, {REVENUE_FACT: duplicated_df}, {REVENUE_FACT: revenues_df}
        )
    assert all(
        check in caplog.text for check in ("foreign_key", "unique", "reconciles")
    )


def test_quality_gate_reports_all_failed_tables_and_leaves_gold_unchanged(
    spark, warehouse, caplog
):
    refresh(warehouse, make_page_source(spark, make_response_log()), [2024])
    gold_version = warehouse.gold().latest()
    invalid_log = make_response_log(
        revenues=[OUT_OF_RANGE_ROW], cash=[OUT_OF_RANGE_ROW]
    )
    with pytest.raises(
        StageFailedError, match="gate failed for revenues, cash_balance"
    ) as exc_info:
        refresh(warehouse, make_page_source(spark, invalid_log), [2024])
    assert exc_info.value.stage == "validate"
    assert "cash_balance: between on fiscal_year: failed (1)" in caplog.text
    assert warehouse.gold().latest() == gold_version
    assert spark.table("marts.fct_revenue").count() == 8
    assert len(gate_results(warehouse).history()) == 2


def test_interrupted_refresh_resumes_without_reingesting(
    spark, warehouse, refreshed, monkeypatch
):
    original_silver_table = silver.silver_table

    def fail_on_outlays(groups, statement):
        df = original_silver_table(groups, statement)
        return (
            df.selectExpr("*", "1 / (consol_cost - 6) AS x")
            if statement is OUTLAYS
            else df
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(silver, "silver_table", fail_on_outlays)
        refresh(
            replace(warehouse, parallel_tables=False),
            make_page_source(spark, make_response_log()),
            [2024],
        )
    assert [bool(warehouse.silver(n).latest()) for n in STATEMENT_NAMES] == [
        True,
        False,
        False,
    ]

    run = refresh(
        warehouse, lambda *_: pytest.fail("asked for pages"), [2024], resume=True
    )
    assert (run.number, run.attempt) == (1, 2)
    attempts = set(collect_sorted_rows(table_inventory(warehouse), "layer", "attempt"))
    assert attempts == {("bronze", 1), ("silver", 2), ("gold", 2)}
    assert collect_sorted_rows(union_facts(warehouse)) == collect_sorted_rows(
        union_facts(refreshed)
    )


def test_resume_requires_unfinished_run_with_same_settings(warehouse):
    assert Run.begin(warehouse, {"years": [1]}, resume=True).labels == {
        "run": 1,
        "attempt": 1,
    }
    assert Run.begin(warehouse, {"years": [2]}, resume=True).labels == {
        "run": 2,
        "attempt": 1,
    }
    assert Run.begin(warehouse, {"years": [2]}, resume=False).labels == {
        "run": 3,
        "attempt": 1,
    }
    Run.begin(warehouse, {"years": [2]}, resume=True).finish("transform")
    assert Run.begin(warehouse, {"years": [2]}, resume=True).labels == {
        "run": 4,
        "attempt": 1,
    }


def test_failed_endpoint_leaves_its_table_unchanged_while_others_load(spark, warehouse):
    previous_version = warehouse.bronze("outlays").replace(spark.range(1))
    log = [
        response(1, make_page_body([{"a": "1"}], 2), "revenues"),
        response(2, make_page_body([{"b": 2}], 2), "revenues", page=2),
        response(3, make_page_body([{"a": "1"}], 2), "outlays"),
        response(4, make_page_body([], 0), "cash_balance"),
    ]
    with pytest.raises(
        IngestError, match="outlays has 1 incomplete.*cash_balance has no records"
    ):
        ingest(
            warehouse, make_page_source(spark, responses(log)), STATEMENT_NAMES, [2024]
        )
    assert collect_sorted_rows(warehouse.bronze("revenues").read(), "a", "b") == [
        ("1", None),
        (None, "2"),
    ]
    assert warehouse.bronze("outlays").latest() == previous_version
    assert warehouse.bronze("cash_balance").latest() is None


def test_wide_records_get_one_column_per_field(spark, warehouse):
    extra_fields = {f"a{i:04d}": "x" for i in range(1000)}
    log = [
        response(
            page_id,
            make_page_body([record(statement, *NET_COST[3]) | fields]),
            statement.name,
        )
        for page_id, (statement, fields) in enumerate(
            zip(STATEMENTS, (extra_fields, {}, {}))
        )
    ]
    refresh(warehouse, make_page_source(spark, responses(log)), [2024])
    assert (
        warehouse.bronze("revenues").read().first().asDict().items()
        > extra_fields.items()
    )
    bronze_rows = collect_sorted_rows(
        read_bronze_records(warehouse), "amount_text", "field_count"
    )
    assert bronze_rows == [("99.50", 5), ("99.50", 5), ("99.50", 1005)]
    assert (
        collect_sorted_rows(union_facts(warehouse), "category", "amount")
        == [("Alpha", 99.5)] * 2
    )


def test_sql_never_joins_stale_fact_to_new_dimension(spark, warehouse, monkeypatch):
    refresh(warehouse, make_page_source(spark, make_response_log()), [2024])
    snapshot_schema = register_star_snapshot(warehouse)
    build_silver_tables(
        warehouse,
        {REVENUES: spark.createDataFrame(made_up.bronze(REVENUES, [OUT_OF_RANGE_ROW]))},
    )
    original_create_view = Schema.create_view

    def create_view_with_stale_check(*args):
        assert not spark.catalog.tableExists("marts.fct_outlays")
        original_create_view(*args)

    monkeypatch.setattr(Schema, "create_view", create_view_with_stale_check)
    build_star_schema(warehouse, [REVENUE_FACT])
    assert collect_sorted_rows(
        spark.table("marts.fct_revenue"), "period_id", "fiscal_year"
    ) == [(1, 2019)]
    assert (
        spark.table(f"marts.{DIMENSION}").filter("period_id = 1").first().fiscal_year
        == 2019
    )
    snapshot_df = spark.table(f"{snapshot_schema}.fct_outlays")
    assert (
        snapshot_df.join(
            spark.table(f"{snapshot_schema}.{DIMENSION}"), ["period_id", "fiscal_year"]
        ).count()
        == 4
    )


def test_star_schema_rejects_silver_with_mismatched_grain(spark, warehouse):
    mixed_grain_statements = (REVENUES.at_stated_grain(), OUTLAYS)
    bronze_dfs = {
        s: spark.createDataFrame(made_up.bronze(s, OPERATIONS))
        for s in mixed_grain_statements
    }
    build_silver_tables(warehouse, bronze_dfs)
    for stated_grain, mismatched_table in ((True, "outlays"), (False, "revenues")):
        with pytest.raises(GrainMismatchError, match=mismatched_table):
            build_star_schema(warehouse, stated_grain=stated_grain)
    assert warehouse.gold().latest() is None


def test_resumed_run_revalidates_if_rules_or_silver_changed(spark, warehouse):
    def refresh_expecting_failure(**options):
        with pytest.raises(StageFailedError) as exc_info:
            refresh(
                warehouse, source, [2024], tests=DECLARED_TESTS, resume=True, **options
            )
        return exc_info.value.stage, len(gate_results(warehouse).history())

    source = make_page_source(spark, make_response_log())
    assert (
        refresh_expecting_failure() == refresh_expecting_failure() == ("transform", 1)
    )
    assert refresh_expecting_failure(
        suites={"outlays": [Check("not_null", "date")]}
    ) == ("validate", 2)
    assert collect_sorted_rows(
        summarize_gate_results(warehouse), "table_name", "checks_total", "verdict"
    ) == [
        ("cash_balance", 0, "unchecked"),
        ("outlays", 1, "failed"),
        ("revenues", 0, "unchecked"),
    ]
    build_silver_tables(
        warehouse,
        {REVENUES: spark.createDataFrame(made_up.bronze(REVENUES, [OUT_OF_RANGE_ROW]))},
    )
    assert refresh_expecting_failure() == ("validate", 3)
    assert warehouse.gold().latest() is None


def test_failed_model_tests_preserve_last_passing_gold_version(spark, tmp_path):
    data_dir = made_up.write_data_dir(tmp_path, {"api_pages": make_response_log()})
    report_df = job_tested_refresh(spark, data_dir).filter("model_name = 'fct_outlays'")
    assert collect_sorted_rows(report_df.drop("model_name")) == [
        (1, 2, 2, 2, 0, True, 2, 81),
        (2, 5, 2, 1, 1, False, 2, 81),
    ]


def test_audit_trail_traces_fact_amounts_to_raw_records(spark, tmp_path):
    log = make_response_log(revenues=[])
    audit_df = fact_audit_trail(
        spark, made_up.write_data_dir(tmp_path, {"api_pages": log})
    )
    assert collect_sorted_rows(
        audit_df, "category", "fact_amount", "page_id", "position", "amount_text"
    ) == [
        ("Cost", 41, 99, 0, "1"),
        ("Cost", 41, 100, 2, "40"),
        ("Revenue", 40, 100, 0, "10"),
        ("Revenue", 40, 100, 1, "30"),
    ]


def test_colliding_field_names_get_unique_column_names():
    names = column_names(["Record_Date", "record_date", "_SOURCE", ""])
    assert list(names.values()) == [
        "__2",
        "record_date",
        "Record_Date__2",
        "_SOURCE__2",
    ]


def test_cleaning_fails_on_missing_required_column(spark, warehouse):
    bronze_df = spark.createDataFrame(made_up.bronze(CASH_BALANCE, OPERATIONS)).drop(
        "account_desc"
    )
    with pytest.raises(MissingColumnsError, match="cash_balance lacks account_desc"):
        build_silver_tables(warehouse, {CASH_BALANCE: bronze_df})


def test_statement_supports_custom_dedup_key_and_parser(spark, warehouse):
    day_first_parsers = {"date": lambda field: try_to_date(field, "dd.MM.yyyy")}
    statement = replace(OUTLAYS, dedup_key=("date", "line"), parsers=day_first_parsers)
    rows = [(f"{day}.01.2024", "2024", "Cost", "Rent", "1") for day in (30, 31, 31)]
    build_silver_tables(
        warehouse, {statement: spark.createDataFrame(made_up.bronze(OUTLAYS, rows))}
    )
    assert collect_sorted_rows(warehouse.silver("outlays").read(), "day(date)") == [
        (30,),
        (31,),
    ]


def test_views_reflect_latest_silver_version(spark, warehouse):
    def build_silver(statements, rows):
        bronze_dfs = {
            s: spark.createDataFrame(made_up.bronze(s, rows)) for s in statements
        }
        build_silver_tables(warehouse, bronze_dfs)

    build_silver(STATEMENTS, OPERATIONS)
    register_views(warehouse)
    build_silver([REVENUES.at_stated_grain()], [OUT_OF_RANGE_ROW])
    for view in ("staging.stg_revenues", "intermediate.int_revenues_monthly"):
        assert collect_sorted_rows(spark.table(view), "us_department_name") == [
            ("Ancient",)
        ]
