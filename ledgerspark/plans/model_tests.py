"""Data quality tests declared for the eight models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerspark.plans.gold import read_models
from ledgerspark.quality.checks import Check, Suites, require_passed, run_suites
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse


def _not_null_checks(*columns: str) -> list[Check]:
    return [Check("not_null", column) for column in columns]


# Not-null and uniqueness checks for each model.
DECLARED_TESTS = {
    "stg_revenues": _not_null_checks("cost_date", "us_department_name", "fiscal_year"),
    "stg_outlays": _not_null_checks("operations_date", "account_name", "fiscal_year"),
    "stg_cash_balance": _not_null_checks(
        "cash_balance_date", "account_name", "fiscal_year"
    ),
    "int_revenues_monthly": _not_null_checks("period_start_date", "us_department_name"),
    "int_outlays_by_category": _not_null_checks("period_start_date", "account_name"),
    "dim_fiscal_period": [
        *_not_null_checks(
            "period_id",
            "period_start_date",
            "fiscal_year_label",
            "fiscal_quarter_label",
        ),
        Check("unique", "period_id"),
    ],
    "fct_revenue": _not_null_checks("period_id", "us_department_name"),
    "fct_outlays": _not_null_checks("period_id", "account_name"),
}


def run_model_tests(
    warehouse: Warehouse,
    tests: Suites = DECLARED_TESTS,
    marts: Mapping[str, DataFrame] | None = None,
) -> None:
    """Run all tests against the built models and write the results to ``model_test_results``.

    Args:
        marts: Staged marts to test instead of the published ones.

    Raises:
        ChecksFailedError: At least one test failed. The error lists every failing model.
    """
    models = read_models(warehouse, marts)
    results_df = model_test_results(warehouse).stored(run_suites(models, tests))
    require_passed(results_df, "The model tests", list(tests))


def model_test_results(warehouse: Warehouse) -> Table:
    """Return the test results table, which has one row per test and one version per run."""
    return warehouse.table("quality", "model_test_results")
