"""Operational summaries of a warehouse's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_size, col, lit

from ledgerspark.functions.money import TOTAL_TYPE
from ledgerspark.functions.names import quoted
from ledgerspark.operators.frames import (
    empty_frame,
    aggregate_by,
    union_all,
    union_tagged,
)
from ledgerspark.plans.bronze import LANDING_COLUMNS
from ledgerspark.plans.gold import MODELS, Model
from ledgerspark.plans.model_tests import model_test_results
from ledgerspark.plans.models import FACTS, Fact
from ledgerspark.runtime import map_concurrently
from ledgerspark.sources.tables import Version
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import STATEMENTS, Statement

_DISPLAY_FIELDS = (
    "record_date",
    "record_fiscal_year",
    "stmt_fiscal_year",
    "agency_nm",
    "account_desc",
    "line_item_desc",
)
_RECORD_SCHEMA = (
    "table_name string, _source string, request_year int, page_number int, position int, "
    f"{' string, '.join(_DISPLAY_FIELDS)} string, amount_text string, field_count int"
)
_TABLE_SCHEMA = f"layer string, table_name string, attempt int, row_count bigint, amount_total {TOTAL_TYPE}"


def model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each registered model's row count and total amount, queried through the catalog."""

    def summarize_model(model: Model) -> DataFrame:
        df = warehouse.spark.table(warehouse.schema(model.layer).qualified(model.name))
        return df.selectExpr(
            f"'{model.name}' AS model_name",
            f"'{model.layer}' AS layer",
            f"'{'table' if model.layer == 'marts' else 'view'}' AS materialized",
            *_count_and_total_exprs(model.amount),
        )

    return union_all(map_concurrently(warehouse.spark, summarize_model, MODELS))


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count, total amount and run attempt for each committed refresh table."""
    summaries = [empty_frame(warehouse.spark, _TABLE_SCHEMA)]

    def add_summary(
        layer: str, name: str, version: Version, df: DataFrame, amount_col: str | None
    ) -> None:
        attempt_expr = f"int({version.labels.get('attempt', 'NULL')}) AS attempt"
        table_exprs = (f"'{layer}' AS layer", f"'{name}' AS table_name")
        summaries.append(
            df.selectExpr(
                *table_exprs, attempt_expr, *_count_and_total_exprs(amount_col)
            )
        )

    for statement in STATEMENTS:
        for layer, amount_col in {
            "bronze": None,
            "silver": statement.own_name("amount"),
        }.items():
            table = warehouse.table(layer, statement.name)
            if version := table.latest():
                add_summary(
                    layer,
                    statement.name,
                    version,
                    table.read(version.number),
                    amount_col,
                )
    if version := warehouse.gold().latest():
        amount_cols = {fact.name: fact.amount for fact in FACTS}
        for name, df in warehouse.gold().read_all(version.number).items():
            add_summary("gold", name, version, df, amount_cols.get(name))
    return union_all(summaries)


def summarize_model_tests(warehouse: Warehouse) -> DataFrame:
    """Summarize the latest test results per model, with published marts' row counts and totals."""
    results_df = aggregate_by(
        model_test_results(warehouse)
        .read()
        .withColumnRenamed("table_name", "model_name"),
        ["model_name"],
        row_count="max(row_count)",
        tests_total="count(*)",
        tests_passed="count_if(outcome = 'passed')",
        failures="sum(failed_count)",
    )
    marts_df = table_inventory(warehouse).filter("layer = 'gold'")
    published_df = marts_df.selectExpr(
        "table_name AS model_name",
        "row_count AS visible_rows",
        "amount_total AS visible_total",
    )
    return results_df.join(published_df, "model_name", "left")


def read_bronze_records(warehouse: Warehouse) -> DataFrame:
    """Return all committed Bronze records with their lineage columns and statement fields."""
    tables = {statement: warehouse.bronze(statement.name) for statement in STATEMENTS}
    record_dfs = [
        _select_record_fields(table.read(), s)
        for s, table in tables.items()
        if table.latest()
    ]
    return union_all(
        [empty_frame(warehouse.spark, _RECORD_SCHEMA), *record_dfs], allow_missing=True
    )


def union_facts(warehouse: Warehouse) -> DataFrame:
    """Union both committed fact tables under common column names, tagged with ``fact_name``."""
    marts = warehouse.gold().read_all()

    def standardize_columns(fact: Fact) -> DataFrame:
        column_mapping = {
            fact.category: "category",
            fact.amount: "amount",
            fact.count: "row_count",
        }
        return marts[fact.name].withColumnsRenamed(column_mapping)

    return union_tagged(
        "fact_name", {fact.name: standardize_columns(fact) for fact in FACTS}
    )


def _select_record_fields(bronze_df: DataFrame, statement: Statement) -> DataFrame:
    fields = [column for column in bronze_df.columns if column not in LANDING_COLUMNS]
    aliases = {name: name for name in _DISPLAY_FIELDS} | {
        statement.fields["amount"]: "amount_text"
    }
    values = array(*map(quoted, fields)).cast("array<string>")
    return bronze_df.select(
        lit(statement.name).alias("table_name"),
        "_source",
        *(
            col(f"_{name}").alias(name)
            for name in ("request_year", "page_number", "position")
        ),
        *(col(field).alias(name) for field, name in aliases.items() if field in fields),
        array_size(array_compact(values)).alias("field_count"),
    )


def _count_and_total_exprs(amount_col: str | None) -> tuple[str, str]:
    total_expr = f"sum({amount_col})" if amount_col else f"CAST(NULL AS {TOTAL_TYPE})"
    return "count(*) AS row_count", f"{total_expr} AS amount_total"
