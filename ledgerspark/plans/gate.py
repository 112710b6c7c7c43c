"""Stage 3, validate: run quality checks on Silver to keep invalid data out of the star schema."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import aggregate_by, union_tagged
from ledgerspark.quality.checks import Check, Suites, require_passed, run_suites
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import (
    ACCEPTED_YEARS,
    ARRIVAL_SEQ_COLUMN,
    AUDIT_COLUMNS,
    STATEMENT_NAMES,
)

DEFAULT_SUITES = dict.fromkeys(
    STATEMENT_NAMES, (Check("between", "fiscal_year", *ACCEPTED_YEARS),)
)


def validate(warehouse: Warehouse, suites: Suites = DEFAULT_SUITES) -> None:
    """Run each Silver table's check suite on its typed columns and write ``gate_results``.

    Suites for other tables are ignored. The results are labelled with the Silver versions checked.

    Raises:
        ChecksFailedError: A check failed or could not run. The error lists every affected table.
    """
    versions = _silver_versions(warehouse)
    tables = {
        name: warehouse.silver(name)
        .read(version)
        .drop(ARRIVAL_SEQ_COLUMN, *AUDIT_COLUMNS)
        for name, version in versions.items()
    }
    results = run_suites(tables, {name: suites.get(name, ()) for name in tables})
    results_version = gate_results(warehouse).replace(results, {"silver": versions})
    require_passed(
        gate_results(warehouse).read(results_version.number),
        "The quality gate",
        list(tables),
    )


def gate_results(warehouse: Warehouse) -> Table:
    """Return the quality gate results table, with one row per check and one version per run."""
    return warehouse.table("quality", "gate_results")


def summarize_gate_results(warehouse: Warehouse) -> DataFrame:
    """Summarize the latest gate run per table: row count, check counts, failed rules and verdict."""
    latest_run = gate_results(warehouse).version()
    row_counts = {
        name: warehouse.silver(name).read(version).selectExpr("count(*) AS row_count")
        for name, version in latest_run.labels["silver"].items()
    }
    results = gate_results(warehouse).read(latest_run.number)
    return aggregate_by(
        union_tagged("table_name", row_counts).unionByName(
            results, allowMissingColumns=True
        ),
        ["table_name"],
        row_count="max(row_count)",
        checks_total="count(outcome)",
        checks_passed="count_if(outcome = 'passed')",
        failed_rule_ids="sort_array(collect_list(rule_id) FILTER (WHERE outcome != 'passed'))",
        verdict="""CASE WHEN count(outcome) = 0 THEN 'unchecked'
            WHEN bool_and(outcome = 'passed') THEN 'passed' ELSE 'failed' END""",
    )


def gate_fingerprint(warehouse: Warehouse, suites: Suites) -> str:
    """Hash the rules and Silver versions. A passing run stays valid only while the hash matches."""
    rules = {name: sorted(map(repr, suites.get(name, ()))) for name in STATEMENT_NAMES}
    return hashlib.sha256(
        repr((_silver_versions(warehouse), rules)).encode()
    ).hexdigest()


def _silver_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.silver(name).version().number for name in STATEMENT_NAMES}
