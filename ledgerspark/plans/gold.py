"""Stage 4, transform: build the star schema from Silver and register all models in the catalog.

Two grains are supported. By default, each fact row is joined to every period of its fiscal year,
and all quarters are labelled Q1. At the stated grain, a fact has one row per period and category,
labels use the actual fiscal quarter, and totals match Silver; this is audited before publishing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerspark.functions.periods import FISCAL_START_MONTH
from ledgerspark.operators.frames import aggregate_by, union_all, union_tagged
from ledgerspark.plans.models import (
    DIMENSION,
    FACTS,
    Fact,
    build_period_dimension,
    staging_view,
)
from ledgerspark.plans.silver import read_silver
from ledgerspark.quality.checks import OUTCOME_EXPR, require_passed
from ledgerspark.runtime import map_concurrently, run_concurrently
from ledgerspark.sources.tables import StagedVersion, Labels
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import PERIOD_KEY, STATEMENTS, Statement


@dataclass(frozen=True)
class Model:
    """A model's catalog location and optional amount column."""

    layer: str
    name: str
    amount: str | None


MODELS = (
    *(
        Model("staging", staging_view(s).name, s.business_names["amount"])
        for s in STATEMENTS
    ),
    *(Model("intermediate", fact.monthly_name, fact.monthly_amount) for fact in FACTS),
    Model("marts", DIMENSION, None),
    *(Model("marts", fact.name, fact.amount) for fact in FACTS),
)


def transform(
    warehouse: Warehouse,
    stated_grain: bool = False,
    labels: Labels | None = None,
    validate_marts: Callable[[Mapping[str, DataFrame]], None] | None = None,
) -> None:
    """Build all eight models from the latest Silver tables.

    Args:
        validate_marts: Called with the staged marts before publishing. Raise to abort the publish.
    """

    def build_marts() -> None:
        staged = stage_star_schema(warehouse, FACTS, stated_grain)
        if validate_marts:
            validate_marts(staged.members)
        staged.publish(labels)
        warehouse.gold().expose()

    run_concurrently(warehouse.spark, build_marts, lambda: register_views(warehouse))


def build_star_schema(
    warehouse: Warehouse,
    facts: Sequence[Fact] = FACTS,
    stated_grain: bool = False,
    labels: Labels | None = None,
) -> None:
    """Atomically replace the star schema with a new dimension and the given facts.

    Rebuilding the dimension reassigns period IDs, so facts from earlier versions are not carried
    over, and the SQL views of omitted facts are dropped.
    """
    stage_star_schema(warehouse, facts, stated_grain).publish(labels)


def stage_star_schema(
    warehouse: Warehouse, facts: Sequence[Fact], stated_grain: bool
) -> StagedVersion:
    """Write a new dimension and the given facts without publishing them.

    Raises:
        GrainMismatchError: Silver was built at a different grain.
    """
    silver_dfs = {
        fact: read_silver(warehouse, fact.statement.name, stated_grain)
        for fact in FACTS
    }
    start_month, join_keys = (
        (FISCAL_START_MONTH, PERIOD_KEY) if stated_grain else (None, ["fiscal_year"])
    )
    staged = warehouse.gold().draft()
    dim_df = staged.add(
        DIMENSION, build_period_dimension(silver_dfs.values(), start_month)
    )

    def stage_fact(fact: Fact) -> DataFrame:
        # Sort files by period so queries filtering on a year or month can skip most data pages.
        monthly_df = fact.monthly(
            silver_dfs[fact], by_line=not stated_grain
        ).sortWithinPartitions(*PERIOD_KEY)
        return staged.add(fact.name, fact.rows(monthly_df, dim_df, join_keys))

    fact_dfs = dict(zip(facts, warehouse.for_each(stage_fact, facts)))
    if stated_grain and fact_dfs:
        audit_star_schema(dim_df, fact_dfs, silver_dfs)
    return staged


def audit_star_schema(
    dim_df: DataFrame,
    facts: Mapping[Fact, DataFrame],
    silver_dfs: Mapping[Fact, DataFrame],
) -> None:
    """Enforce valid period IDs, one row per period and category, and totals that match Silver."""
    results = {
        f.name: _audit_fact(f, df, dim_df, silver_dfs[f]) for f, df in facts.items()
    }
    require_passed(
        union_tagged("table_name", results), "The star schema audit", list(results)
    )


def register_views(warehouse: Warehouse, facts: Sequence[Fact] = FACTS) -> None:
    """Create the staging views and monthly views for ``facts``. Both reflect new Silver commits."""
    silver_schema = warehouse.schema("silver")
    staging_schema = warehouse.schema("staging")

    def register_statement_views(statement: Statement) -> None:
        warehouse.silver(statement.name).expose()
        stg_view = staging_view(statement)
        staging_schema.create_view(
            stg_view.name, stg_view.query(silver_schema.qualified(statement.name))
        )
        for monthly_view in (
            fact.monthly_view() for fact in facts if fact.statement is statement
        ):
            query = monthly_view.query(staging_schema.qualified(stg_view.name))
            warehouse.schema("intermediate").create_view(monthly_view.name, query)

    map_concurrently(warehouse.spark, register_statement_views, STATEMENTS)


def register_models(warehouse: Warehouse) -> None:
    """Register built models in the catalog. Call first in sessions without a shared metastore."""
    run_concurrently(
        warehouse.spark, lambda: register_views(warehouse), warehouse.gold().expose
    )


def register_star_snapshot(warehouse: Warehouse, version: int | None = None) -> str:
    """Register one star schema version in a dedicated SQL schema and return the schema name.

    This gives multi-query reports a consistent snapshot, even while new versions are published.
    """
    version_number = warehouse.gold().version(version).number
    schema = warehouse.schema(f"marts_v{version_number}")
    warehouse.gold().pin(schema, version_number)
    return schema.name


def read_models(
    warehouse: Warehouse, marts: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Read all eight models from storage, keyed by name. ``marts`` defaults to published Gold."""
    silver_dfs = {
        statement: warehouse.silver(statement.name).read() for statement in STATEMENTS
    }
    return {
        **{
            staging_view(s).name: staging_view(s).of(df) for s, df in silver_dfs.items()
        },
        **{
            fact.monthly_name: fact.monthly(silver_dfs[fact.statement])
            for fact in FACTS
        },
        **(marts or warehouse.gold().read_all()),
    }


def _audit_fact(
    fact: Fact, fact_df: DataFrame, dim_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    grain = ["period_id", fact.category]
    signed_df = fact_df.selectExpr(
        f"{fact.amount} AS amount", f"{fact.count} AS entries"
    ).union(silver_df.selectExpr(f"-{fact.statement.own_name('amount')}", "-1L"))
    diff_df = aggregate_by(signed_df, [], amount="sum(amount)", entries="sum(entries)")
    period_ids_df = fact_df.select("period_id").distinct()
    violations = {
        ("foreign_key", "period_id"): period_ids_df.join(dim_df, "period_id", "anti"),
        ("unique", ", ".join(grain)): aggregate_by(
            fact_df, grain, copies="count(*)"
        ).filter("copies > 1"),
        ("reconciles", fact.amount): diff_df.filter("amount != 0 OR entries != 0"),
    }
    violation_counts = (
        violations_df.selectExpr(
            f"'{check_type}' AS check_type",
            f"'{column}' AS checked_column",
            "count(*) AS failed_count",
        )
        for (check_type, column), violations_df in violations.items()
    )
    return union_all(violation_counts).selectExpr("*", OUTCOME_EXPR)
