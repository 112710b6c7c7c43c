"""Parse, validate and deduplicate raw Bronze statement rows.

* **Typed rows**: every Bronze row, parsed. Unparseable values become null.
* **Valid rows**: the typed rows that have all required values, including duplicates.
* **Silver rows**: the first valid row per agency or line item, across all years.
* **Entries**: the first valid row per date, fiscal year, category and line. Every period
  is retained and only duplicates are dropped, so reports are built on these.
* **Readings**: the first entry per cash line and date, regardless of fiscal year.

"First" always means the lowest ``arrival_seq``, never the physical order of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.errors import MissingColumnsError
from ledgerspark.functions.names import quoted
from ledgerspark.operators.frames import (
    evaluate_once,
    first_value_aggs,
    repartition_by_key_range,
    keep_first,
    aggregate_by,
    sort_aggregate_by,
)
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    AUDIT_COLUMNS,
    CASH_BALANCE,
    FULL_KEY,
    TYPED_COLUMNS,
    Statement,
)

SERIES = ("category", "line")

# The full key, ordered so that each series' entries are contiguous within a fiscal year.
SERIES_ORDER = ("fiscal_year", *SERIES, "date")

_TEXT_COLUMNS = (*SERIES, "_source")


def typed_rows(
    bronze: DataFrame,
    statement: Statement,
    columns: Sequence[str] = TYPED_COLUMNS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse the typed ``columns``, passing through arrival order, audit columns and ``carry``."""
    fields = {
        column: statement.fields[column]
        for column in TYPED_COLUMNS
        if column in columns
    }
    required = [ARRIVAL_SEQ_COLUMN, *AUDIT_COLUMNS, *fields.values()]
    available = set(bronze.columns)
    if missing := [field for field in required if field not in available]:
        raise MissingColumnsError(
            f"Bronze table {statement.name} lacks {', '.join(missing)}"
        )
    parsed = evaluate_once(**{column: statement.parse(column) for column in fields})
    return bronze.select(
        parsed, ARRIVAL_SEQ_COLUMN, *AUDIT_COLUMNS, *map(quoted, carry)
    )


def is_valid(statement: Statement) -> str:
    """Return a SQL predicate that checks all of the statement's required columns are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in statement.required) or 'true'})"


def valid_rows(
    bronze: DataFrame, statement: Statement, columns: Sequence[str] = TYPED_COLUMNS
) -> DataFrame:
    """Return the typed ``columns`` of the rows that have all required values."""
    typed_df = typed_rows(bronze, statement, (*statement.required, *columns))
    return typed_df.filter(is_valid(statement)).drop(
        *set(TYPED_COLUMNS).difference(columns)
    )


def get_dated_rows(
    bronze: DataFrame, statement: Statement, columns: Sequence[str] = TYPED_COLUMNS
) -> DataFrame:
    """Return the valid rows that have both a date and a fiscal year."""
    return valid_rows(bronze, statement.at_stated_grain(), columns)


def entries(
    bronze: DataFrame, statement: Statement, *, ranged: bool = False
) -> DataFrame:
    """Deduplicate dated rows by date, fiscal year, category and line, keeping the first.

    Args:
        ranged: Range-partition by ``SERIES_ORDER``, for entries that are written in that order.
    """
    dated_df = get_dated_rows(bronze, statement)
    if ranged:
        return keep_first(
            repartition_by_key_range(dated_df, SERIES_ORDER, ARRIVAL_SEQ_COLUMN),
            SERIES_ORDER,
            ARRIVAL_SEQ_COLUMN,
        )
    return keep_first(dated_df, FULL_KEY, ARRIVAL_SEQ_COLUMN)


def readings(cash_bronze: DataFrame) -> DataFrame:
    """Deduplicate dated rows by cash line and calendar date, keeping the first."""
    dated_df = get_dated_rows(cash_bronze, CASH_BALANCE).select(
        *SERIES, "date", "amount", ARRIVAL_SEQ_COLUMN
    )
    return keep_first(dated_df, (*SERIES, "date"), ARRIVAL_SEQ_COLUMN)


def clean_and_group(bronze: DataFrame, statement: Statement) -> DataFrame:
    """Return the Silver rows, each with its Bronze row count in ``rows``.

    Rows missing a required value are counted in one extra row where ``valid`` is false. They are
    separated before deduplication, so an invalid row never displaces a valid one.
    """
    columns = (*statement.silver_columns, *statement.required, *statement.dedup_key)
    passthrough = [
        column
        for column in columns
        if column not in (*TYPED_COLUMNS, ARRIVAL_SEQ_COLUMN)
    ]
    return group_typed_rows(
        typed_rows(bronze, statement, columns, passthrough), statement
    )


def group_typed_rows(typed_df: DataFrame, statement: Statement) -> DataFrame:
    """Apply the grouping step of ``clean_and_group`` to rows that are already typed."""
    dedup_key = statement.dedup_key
    value_columns = [column for column in typed_df.columns if column not in dedup_key]
    valid_expr = is_valid(statement)
    key_exprs = (
        f"if({valid_expr}, {column}, NULL) AS {column}" for column in dedup_key
    )
    groups = typed_df.selectExpr(
        f"{valid_expr} AS valid", *key_exprs, *value_columns, "1L AS rows"
    )
    if not statement.has_stated_grain:
        # Aggregating strings forces a sort aggregate. A coarse key has many rows but few distinct
        # strings, so a hash pre-aggregation that also groups by them leaves little to sort.
        text_columns = [column for column in value_columns if column in _TEXT_COLUMNS]
        non_text_aggs = first_value_aggs(
            (column for column in value_columns if column not in text_columns),
            ARRIVAL_SEQ_COLUMN,
        )
        groups = aggregate_by(
            groups,
            ["valid", *dedup_key, *text_columns],
            **non_text_aggs,
            rows="sum(rows)",
        )
    value_aggs = first_value_aggs(value_columns, ARRIVAL_SEQ_COLUMN)
    return sort_aggregate_by(
        groups, ["valid", *dedup_key], **value_aggs, rows="sum(rows)"
    )


def silver_table(groups: DataFrame, statement: Statement) -> DataFrame:
    """Select the valid rows and Silver columns from the output of ``clean_and_group``."""
    valid_df = groups.filter("valid").select(*AUDIT_COLUMNS, *statement.silver_columns)
    return rename_statement_columns(valid_df, statement)


def get_raw_fields(bronze: DataFrame) -> list[str]:
    """Return a Bronze table's column names, excluding arrival order and audit columns."""
    return [
        column
        for column in bronze.columns
        if column not in (ARRIVAL_SEQ_COLUMN, *AUDIT_COLUMNS)
    ]


def rename_statement_columns(df: DataFrame, statement: Statement) -> DataFrame:
    """Rename ``category``, ``line`` and ``amount`` to their statement-specific names."""
    return df.withColumnsRenamed(dict(statement.names))


def rename_label_columns(df: DataFrame, statement: Statement) -> DataFrame:
    """Rename only ``category`` and ``line``, for reports whose ``amount`` is a sum."""
    return df.withColumnsRenamed(
        {column: statement.own_name(column) for column in SERIES}
    )
