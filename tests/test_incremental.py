"""Tests for incremental job output and idempotency, using three consecutive synthetic extracts."""

from datetime import date, timedelta

import pytest

from ledgerspark.incremental.entries import (
    backfill_year,
    update_scd2_history,
    init_scd2_history,
    prepare_entries_for_storage,
    upsert_extract,
)
from ledgerspark.incremental.marts import merge_periods, refresh_monthly_mart
from ledgerspark.operators.cleaning import entries
from ledgerspark.plans.models import distinct_periods
from ledgerspark.sources.tables import FISCAL_YEAR_PARTITION_EXPR
from ledgerspark.statements import OUTLAYS
from tests import made_up
from tests.compare import collect_sorted_rows

UNCHANGED_ROW = ("2023-01-31", "2023", "Steady", None, "1")
REINSERTED_ROW = ("2024-02-29", "2024", "Back", "", "3")
FIRST_EXTRACT = [
    UNCHANGED_ROW,
    ("2024-01-31", "2024", "Fixed", None, "2"),
    REINSERTED_ROW,
]
SECOND_EXTRACT = [
    (*UNCHANGED_ROW[:4], " 1.00"),
    ("2024-01-31", "2024", "Fixed", None, "20"),
    ("2024-01-31", "2024", "Fixed", None, "99"),
    ("2022-01-31", "2022", "Late", "x", "4"),
]
THIRD_EXTRACT = [*SECOND_EXTRACT, REINSERTED_ROW]


@pytest.fixture
def extracts(spark):
    return [
        spark.createDataFrame(made_up.bronze(OUTLAYS, rows))
        for rows in (FIRST_EXTRACT, SECOND_EXTRACT, THIRD_EXTRACT)
    ]


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "entries", FISCAL_YEAR_PARTITION_EXPR)


def assert_unchanged_partition_written_once(table, versions):
    history = table.history()
    assert len(history) == versions
    assert len({version.parts["2023"] for version in history}) == 1


def test_upsert_tracks_changes_and_is_idempotent(table, extracts):
    for index in (0, 1, 1, 2, 2):
        upsert_extract(table, extracts[index], OUTLAYS, load=index + 1)
    assert collect_sorted_rows(table.read(1), "category", "amount", "last_action") == [
        ("Back", 3, "withdrawn"),
        ("Fixed", 20, "updated"),
        ("Late", 4, "inserted"),
        ("Steady", 1, "unchanged"),
    ]
    actions = dict(collect_sorted_rows(table.read(), "category", "last_action"))
    assert actions.pop("Back") == "reinstated"
    assert actions == dict.fromkeys(["Fixed", "Late", "Steady"], "unchanged")
    assert_unchanged_partition_written_once(table, versions=3)


def test_scd2_history_tracks_validity_intervals(table, extracts):
    init_scd2_history(table, extracts[0], OUTLAYS)
    for days, index in enumerate((1, 1, 2), start=1):
        update_scd2_history(
            table, extracts[index], OUTLAYS, made_up.LOADED_AT + timedelta(days)
        )
    validity_exprs = ("day(valid_from)", "day(valid_to)")
    assert collect_sorted_rows(
        table.read(), "category", "version", "amount", *validity_exprs
    ) == [
        ("Back", 1, 3, 7, 8),
        ("Back", 2, 3, 10, None),
        ("Fixed", 1, 2, 7, 8),
        ("Fixed", 2, 20, 8, None),
        ("Late", 1, 4, 8, None),
        ("Steady", 1, 1, 7, None),
    ]
    assert_unchanged_partition_written_once(table, versions=3)


def test_backfill_overwrites_target_year_even_with_empty_input(table, extracts):
    table.replace(prepare_entries_for_storage(extracts[0], OUTLAYS))
    for _ in range(2):
        backfill_year(table, extracts[1], OUTLAYS, 2024)
        assert collect_sorted_rows(table.read(), "category", "amount") == [
            ("Fixed", 20),
            ("Steady", 1),
        ]
    backfill_year(table, extracts[1].limit(0), OUTLAYS, 2024)
    assert collect_sorted_rows(table.read(), "category") == [("Steady",)]
    assert_unchanged_partition_written_once(table, versions=4)


def test_backfill_preserves_other_years_in_same_partition(spark, table):
    rows = [("2024-01-31", year, "Odd", "x", "1") for year in ("7", "8")]
    bronze_df = spark.createDataFrame(made_up.bronze(OUTLAYS, rows))
    table.replace(prepare_entries_for_storage(bronze_df, OUTLAYS))
    backfill_year(table, bronze_df.limit(0), OUTLAYS, 7)
    assert collect_sorted_rows(table.read(), "fiscal_year") == [(8,)]


def test_mart_refresh_rewrites_only_changed_partitions(table, extracts):
    for load_id, index in enumerate((0, 1, 1), start=1):
        refresh_monthly_mart(table, entries(extracts[index], OUTLAYS), load_id)
    actual = collect_sorted_rows(
        table.read(), "account_name", "amount_total", "last_changed_load"
    )
    assert actual == [("Fixed", 20, 2), ("Late", 4, 2), ("Steady", 1, 1)]
    assert_unchanged_partition_written_once(table, versions=2)


def test_period_ids_are_stable_across_loads(warehouse, extracts):
    dimension = warehouse.table("marts", "periods")
    for load_id, index in enumerate((0, 1, 1, 2), start=1):
        merge_periods(
            dimension, distinct_periods([entries(extracts[index], OUTLAYS)]), load_id
        )
    assert collect_sorted_rows(dimension.read()) == [
        (1, date(2023, 1, 1), 2023, 1, True),
        (2, date(2024, 1, 1), 2024, 1, True),
        (3, date(2024, 2, 1), 2024, 1, True),
        (4, date(2022, 1, 1), 2022, 2, True),
    ]
    assert collect_sorted_rows(dimension.read(1).filter("NOT active"), "period_id") == [
        (3,)
    ]
    assert len(dimension.history()) == 3
