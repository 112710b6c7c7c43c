"""Tests for data quality checks, quality gates and quarantine tables, using synthetic rows."""

from dataclasses import replace
from random import Random

import pytest

from ledgerspark.errors import ChecksFailedError
from ledgerspark.operators.joins import ROWS_PER_TASK_CONF
from ledgerspark.quality.checks import (
    Check,
    run_checks,
    find_failing_rows,
    require_passed,
    run_suites,
)
from ledgerspark.quality.loads import publish_loads
from ledgerspark.quality.quarantine import clean_with_quarantine
from ledgerspark.quality.rules import read_suites
from ledgerspark.statements import FULL_KEY, OUTLAYS, TYPED_COLUMNS
from tests import made_up
from tests.compare import collect_sorted_rows

ROWS_SQL = """VALUES (2019, 'a', 1), (2020, 'a', 1), (2030, 'a', 2), (2031, NULL, 2), (NULL, NULL, 3)
          AS t (year, `odd.name`, code)"""


def test_each_check_type_reports_failed_count(spark):
    expected = {
        Check("between", "year", 2020, 2030): 2,
        Check("between", "year", max_value=2031): 0,
        Check("not_null", "odd.name"): 2,
        Check("unique", "odd.name"): 1,
        Check("unique", "code"): 2,
        Check("satisfies", "year", condition="year % 10 = 0"): 2,
        Check("between", "odd.name", 1, 2): None,
        Check("not_null", "YEAR"): None,
        Check("positive", "code"): None,
    }
    results = run_checks(spark.sql(ROWS_SQL), list(expected)).collect()
    assert [row.failed_count for row in results] == list(expected.values())
    assert {(row.outcome, row.row_count) for row in results} == {
        ("passed", 5),
        ("failed", 5),
        ("error", None),
    }


def test_supports_empty_and_large_check_suites(spark):
    assert run_checks(spark.sql(ROWS_SQL), []).isEmpty()
    assert find_failing_rows(spark.sql(ROWS_SQL), []).isEmpty()
    checks = [
        Check("between", "code", max_value=bound, rule_id=bound) for bound in range(500)
    ]
    failures = collect_sorted_rows(
        run_checks(spark.sql(ROWS_SQL), checks), "rule_id", "failed_count"
    )
    assert [count for _, count in failures] == [5, 3, 1] + [0] * 497
    assert max(
        collect_sorted_rows(find_failing_rows(spark.sql(ROWS_SQL), checks), "rule_ids")
    ) == (
        [0, 1, 2],
    )


def test_rule_count_is_not_capped(spark):
    rules_df = spark.sql(
        """SELECT id rule_id, 'table' statement_name, 'code' checked_column,
        'between' check_type, NULL min_value, id % 300 max_value FROM range(10001)"""
    )
    results_df = run_checks(spark.sql(ROWS_SQL), read_suites(rules_df)["table"])
    expected = [
        (rule_id, [5, 3, 1, 0][min(rule_id % 300, 3)]) for rule_id in range(10_001)
    ]
    assert collect_sorted_rows(results_df, "rule_id", "failed_count") == expected


def test_require_passed_logs_passed_and_total_checks_per_table(spark, caplog):
    passing_check = Check("not_null", "code")
    failing_check = Check("not_null", "year")
    suites = {
        "a": [passing_check, passing_check],
        "b": [passing_check, failing_check],
        "c": [],
    }
    results = run_suites(dict.fromkeys(suites, spark.sql(ROWS_SQL)), suites)
    with caplog.at_level("INFO", "ledgerspark"), pytest.raises(
        ChecksFailedError, match="for b$"
    ):
        require_passed(results, "Gate", list(suites))
    assert caplog.messages == [
        "b: not_null on year: failed (1)",
        "Gate: a passed 2 of 2",
        "Gate: b passed 1 of 2",
        "Gate: c has no checks",
    ]


def test_failing_rows_list_all_violated_rules(spark):
    checks = [
        Check("not_null", "odd.name", rule_id=9),
        Check("between", "year", max_value=2030, rule_id=4),
    ]
    violations = collect_sorted_rows(
        find_failing_rows(spark.sql(ROWS_SQL), checks), "year", "rule_ids"
    )
    assert violations == [(2031, [4, 9]), (None, [9])]


def test_rejected_load_retains_all_raw_rows(spark, warehouse):
    rows = [
        ("2024-01-31", "2024", "Good load", "x", "5"),
        ("2024-01-31", "1999", "Good load", "y", "junk"),
        ("2024-01-31", "2024", "Bad load", "x", "junk"),
        ("2024-01-31", "2031", "Bad load", "y", " 7 "),
    ]
    bronze_df = spark.createDataFrame(made_up.bronze(OUTLAYS, rows))
    tables = warehouse.table_set("silver", "gated")
    publish_loads(
        tables, bronze_df.withColumn("_source", bronze_df.account_desc), OUTLAYS
    )
    assert collect_sorted_rows(tables.read("published"), "account", "consol_cost") == [
        ("Good load", 5)
    ]
    assert (
        collect_sorted_rows(tables.read("held"), *OUTLAYS.fields.values()) == rows[2:]
    )


def test_every_row_is_in_silver_or_in_quarantine(spark, warehouse):
    rows = [
        ("2024-01-31", "2024", None, "Rent", "(12)"),
        ("2024-01-31", "2024", "Cost", "Rent", "1"),
        ("2024-02-29", "2024", "Cost", "Rent", "2"),
        ("2024-02-29", "2024", "Cost", "Rent ", "3"),
    ]
    bronze_df = spark.createDataFrame(made_up.bronze(OUTLAYS, rows))
    quarantined_df = clean_with_quarantine(warehouse, bronze_df, OUTLAYS)
    assert collect_sorted_rows(warehouse.silver("outlays").read(), "consol_cost") == [
        (1,)
    ]
    columns = ("raw.consolidated_bil_amt", "reason", "missing_columns", "kept_seq")
    assert collect_sorted_rows(quarantined_df, *columns) == [
        ("(12)", "missing_value", "category,amount", None),
        ("2", "short_key", None, 2),
        ("3", "repeat", None, 2),
    ]


@pytest.mark.parametrize("key", [("line",), FULL_KEY, ("line", "amount")])
def test_quarantine_reasons_are_unaffected_by_key_skew(
    spark, warehouse, configure, key
):
    configure(ROWS_PER_TASK_CONF, 200)
    choices = (
        ["2024-01-31"] * 6 + ["2024-02-29", None],
        ["2024"],
        ["Cost"] * 6 + ["Fees", None],
        ["Rent", None] * 10 + list("abcdef"),
        ["1"] * 6 + ["2", None],
    )
    rng = Random(1)
    rows = [tuple(map(rng.choice, choices)) for _ in range(200)]
    first_seq_by_dedup_key = {}
    first_seq_by_full_key = {}
    expected = []
    for seq, row in enumerate(rows, start=1):
        values = dict(zip(TYPED_COLUMNS, row))
        if missing_columns := [
            name for name in OUTLAYS.required if values[name] is None
        ]:
            expected.append((seq, "missing_value", ",".join(missing_columns), None))
            continue
        reason = (
            "repeat"
            if first_seq_by_full_key.setdefault(row[:4], seq) < seq
            else "short_key"
        )
        if (
            kept_seq := first_seq_by_dedup_key.setdefault(
                tuple(map(values.get, key)), seq
            )
        ) < seq:
            expected.append((seq, reason, None, kept_seq))

    bronze_df = spark.createDataFrame(made_up.bronze(OUTLAYS, rows))
    quarantined_df = clean_with_quarantine(
        warehouse, bronze_df, replace(OUTLAYS, dedup_key=key)
    )
    assert (
        collect_sorted_rows(
            quarantined_df, "arrival_seq", "reason", "missing_columns", "kept_seq"
        )
        == expected
    )
