"""Tests for the physical plan properties that queries need in order to scale to large tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgerspark.operators.cleaning import clean_and_group
from ledgerspark.plans.models import REVENUE_FACT, build_period_dimension
from ledgerspark.ready_made import discover_queries
from ledgerspark.sources.inputs import read_bronze, read_responses
from ledgerspark.sources.pages import parse_attempts, page_source_from_log
from ledgerspark.statements import OUTLAYS

QUERIES = discover_queries()

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(configure, capsys):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(explain, monkeypatch):
    """Return a list that accumulates the physical plan of each DataFrame written to Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("typed_projection", 3, 0),
        ("int_revenues_monthly", 1, 1),
        ("snapshot_diff", 2, 1),
        ("restatement_impact", 2, 2),
        ("totals_as_known_at", 1, 2),
        ("reporting_gaps", 1, 2),
        ("cash_monthly_balances", 1, 2),
        ("fiscal_year_to_date", 1, 3),
        ("trailing_twelve_months", 1, 3),
        ("top_line_items_per_account", 1, 4),
    ],
)
def test_reports_scan_each_table_once_and_preserve_parallelism(
    spark, small_dir, explain, name, scans, shuffles
):
    plan = explain(QUERIES[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (scans, shuffles)
    assert not re.search(
        "footnote_txt|SinglePartition|Cartesian|NestedLoop|Python", plan
    )


@pytest.mark.parametrize("name", ["top_yoy_variance", "top_line_items_per_account"])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_dir, explain, name
):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(QUERIES[name](spark, small_dir))
    )


def test_parsing_runs_once_and_stays_under_jit_method_limit(spark, small_dir, explain):
    grouped_df = clean_and_group(read_bronze(spark, small_dir, OUTLAYS), OUTLAYS)
    assert len(re.findall(r"try_cast\(record_date", explain(grouped_df))) == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(grouped_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_page_filters_are_pushed_down_to_scan(spark, small_dir, explain):
    pages_df = page_source_from_log(read_responses(spark, small_dir))(
        ["outlays"], [2023, 2024]
    )
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", explain(parse_attempts(pages_df))
    )[1]
    assert "EqualTo(endpoint,outlays)" in pushed_filters
    assert "In(request_year, [2023,2024])" in pushed_filters


@pytest.mark.parametrize(("threshold", "is_salted"), [("10MB", False), ("100b", True)])
def test_dimension_is_broadcast_only_under_threshold(
    spark, small_dir, explain, configure, threshold, is_salted
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    silver_df = QUERIES["silver_revenues"](spark, small_dir)
    monthly_df = REVENUE_FACT.monthly(silver_df)
    dimension_df = build_period_dimension([silver_df])
    plan = explain(REVENUE_FACT.rows(monthly_df, dimension_df, ["fiscal_year"]))
    assert ("_salt" in plan) == is_salted


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [("job_bronze_ingest", "api_pages", 1), ("silver_quarantine", "bronze_outlays", 2)],
)
def test_jobs_avoid_redundant_input_scans(
    spark, small_dir, monkeypatch, name, table, scans
):
    original_write = DataFrameWriter.parquet
    leaves = []

    def record_and_write(writer, *args, **kwargs):
        leaf_nodes = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        leaves.extend(
            leaf_nodes.apply(index).toString() for index in range(leaf_nodes.size())
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    result_df = QUERIES[name](spark, small_dir)
    assert (
        sum(f"/{table}.parquet" in leaf for leaf in [*leaves, *result_df.inputFiles()])
        == scans
    )


def test_merged_extracts_are_shuffled_once_per_write_and_sorted_by_series(
    spark, small_dir, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    files = QUERIES["outlays_third_extract"](spark, small_dir).inputFiles()
    assert {plan.count("- Exchange") for plan in written_plans} == {1}
    for plan in written_plans:
        assert not re.search("Sort|Aggregate", plan.partition("- Exchange")[2])
    sort_keys = [
        (name, "ascending") for name in ("fiscal_year", "category", "line", "date")
    ]
    assert files
    for table in map(pq.read_table, files):
        assert table == table.sort_by(sort_keys, null_placement="at_start")


def test_unit_lookup_does_not_shuffle_entire_agency_to_one_task(
    spark, small_dir, explain
):
    plan = explain(QUERIES["agencies_without_unit"](spark, small_dir))
    operators = re.findall(
        "Join|Aggregate|Sort|Exchange", plan.partition("bronze_revenues")[0]
    )
    assert (operators[0], operators.count("Join"), operators[-1]) == (
        "Join",
        1,
        "Exchange",
    )


def test_quarantine_shuffles_full_input_only_once(
    spark, small_dir, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    QUERIES["silver_quarantine"](spark, small_dir)
    quarantine_plans = [plan for plan in written_plans if "missing_value" in plan]
    # The second shuffle only counts duplicates within hot keys.
    assert [plan.count("- Exchange") for plan in quarantine_plans] == [2, 2, 2]
    assert not re.search("SortMergeJoin|ShuffledHashJoin", "".join(quarantine_plans))
