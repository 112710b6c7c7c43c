"""An audit trail linking each fact row to its source records and API responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerspark.functions.periods import trunc_to_month
from ledgerspark.operators.frames import empty_frame, union_tagged
from ledgerspark.operators.joins import lookup_join
from ledgerspark.plans.gold import stage_star_schema
from ledgerspark.plans.models import FACTS, Fact
from ledgerspark.plans.silver import build_silver_tables
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN, PERIOD_KEY, Statement

AUDIT_TRAIL_TABLE = "fact_audit_trail"

_LINEAGE_COLUMNS = {
    "_page_id": "bigint",
    "_fetched_at": "timestamp",
    "_position": "int",
}


def build_star_with_audit_trail(warehouse: Warehouse) -> None:
    """Clean Bronze at the stated grain and publish the star schema with ``AUDIT_TRAIL_TABLE``.

    Silver retains each record's lineage columns and raw amount. The audit trail has one row per
    Silver record, joined to the fact row it contributes to. Endpoints that were never ingested are
    treated as empty, and fields missing from all of an endpoint's records are null.
    """
    statements = [_with_lineage_columns(fact.statement) for fact in FACTS]
    build_silver_tables(
        warehouse, {s: _read_bronze_rows(warehouse, s) for s in statements}
    )
    staged = stage_star_schema(warehouse, FACTS, stated_grain=True)

    def build_fact_trail(fact: Fact) -> DataFrame:
        silver_df = warehouse.silver(fact.statement.name).read()
        return _build_audit_trail(fact, staged.members[fact.name], silver_df)

    staged.add(
        AUDIT_TRAIL_TABLE,
        union_tagged(
            "fact_name", {fact.name: build_fact_trail(fact) for fact in FACTS}
        ),
    )
    staged.publish()


def _with_lineage_columns(statement: Statement) -> Statement:
    stated_grain_statement = statement.at_stated_grain()
    columns = (
        *stated_grain_statement.silver_columns,
        *_LINEAGE_COLUMNS,
        statement.fields["amount"],
    )
    return replace(stated_grain_statement, silver_columns=columns)


def _read_bronze_rows(warehouse: Warehouse, statement: Statement) -> DataFrame:
    column_types = {
        ARRIVAL_SEQ_COLUMN: "bigint",
        "_ingested_at": "timestamp",
        "_source": "string",
        **_LINEAGE_COLUMNS,
    }
    column_types |= dict.fromkeys(statement.fields.values(), "string")
    empty_df = empty_frame(
        warehouse.spark, ", ".join(map(" ".join, column_types.items()))
    )
    table = warehouse.bronze(statement.name)
    return (
        empty_df.unionByName(table.read(), allowMissingColumns=True)
        if table.latest()
        else empty_df
    )


def _build_audit_trail(
    fact: Fact, fact_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    statement = fact.statement
    fact_df = fact_df.selectExpr(
        *PERIOD_KEY,
        "period_id",
        f"{fact.category} AS category",
        f"{fact.amount} AS fact_amount",
        fact.count,
    )
    keyed_df = silver_df.selectExpr(
        "*",
        f"{trunc_to_month('date')} AS period_start_date",
        f"{statement.own_name('category')} AS category",
    )
    joined_df = lookup_join(
        keyed_df,
        fact_df,
        [*PERIOD_KEY, "category"],
        [ARRIVAL_SEQ_COLUMN],
        key_size=fact.count,
    )
    return joined_df.selectExpr(
        "period_id",
        "category",
        "fact_amount",
        "_source AS source_name",
        *(f"{column} AS {column.lstrip('_')}" for column in _LINEAGE_COLUMNS),
        f"{statement.fields['amount']} AS amount_text",
        f"{statement.own_name('amount')} AS amount",
    )
