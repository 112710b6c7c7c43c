"""The three financial statements: their raw fields, and their column names in each layer.

All statements share the same typed schema (``date``, ``fiscal_year``, ``category``, ``line``,
``amount``), so every operator is written once against these columns. A ``Statement`` maps them to
their raw source fields and their published column names.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column

from ledgerspark.functions.parsing import (
    parse_amount,
    parse_date,
    parse_whole_number,
    strip_text,
)

ARRIVAL_SEQ_COLUMN = "arrival_seq"
AUDIT_COLUMNS = ("_ingested_at", "_source")

# The declared grain of every statement.
FULL_KEY = ("date", "fiscal_year", "category", "line")
TYPED_COLUMNS = (*FULL_KEY, "amount")

PARSERS = {
    "date": parse_date,
    "fiscal_year": parse_whole_number,
    "category": strip_text,
    "line": strip_text,
    "amount": parse_amount,
}

# Columns that must be non-null for a row to be included in period aggregates.
ENTRY_REQUIRED_COLUMNS = ("date", "fiscal_year", "category", "amount")

# The fiscal year is reported, not derived from the date, so one month can occur in several years.
PERIOD_KEY = ("period_start_date", "fiscal_year")

# The inclusive range of fiscal years that the quality checks accept.
ACCEPTED_YEARS = (2020, 2030)


@dataclass(frozen=True, eq=False)
class Statement:
    """Parsing, cleaning and column naming rules for one statement.

    Attributes:
        name: The name of its endpoint and of its Bronze and Silver tables.
        fields: Typed column -> the raw API field it is parsed from.
        names: Typed column -> its statement-specific name, where that differs.
        silver_columns: The columns that Silver stores after the audit columns, in order. Any that
            are not typed columns are passed through from Bronze.
        required: The typed columns that must be non-null, or the row is dropped.
        dedup_key: The typed columns to deduplicate on.
        business_names: Typed column -> its name in the staging view, in the view's column order.
        parsers: Typed column -> a parser that overrides the default in ``PARSERS``.
    """

    name: str
    fields: Mapping[str, str]
    names: Mapping[str, str]
    silver_columns: tuple[str, ...]
    required: tuple[str, ...]
    dedup_key: tuple[str, ...]
    business_names: Mapping[str, str]
    parsers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def has_stated_grain(self) -> bool:
        """Whether rows are deduplicated on date, fiscal year, category and line."""
        return set(self.dedup_key) == set(FULL_KEY)

    def parse(self, column: str) -> Column:
        """Parse a typed column from its raw field."""
        return self.parsers.get(column, PARSERS[column])(self.fields[column])

    def own_name(self, column: str) -> str:
        """Return a typed column's statement-specific name, such as ``net_cost`` for ``amount``."""
        return self.names.get(column, column)

    def at_stated_grain(self) -> Statement:
        """Return a copy that deduplicates on the full key, preserving every period."""
        return replace(
            self,
            dedup_key=FULL_KEY,
            required=ENTRY_REQUIRED_COLUMNS,
            silver_columns=(*TYPED_COLUMNS, ARRIVAL_SEQ_COLUMN),
        )


_PERIOD_FIELDS = {"date": "record_date", "fiscal_year": "stmt_fiscal_year"}
_ACCOUNT_FIELDS = {"category": "account_desc", "line": "line_item_desc"}

# Despite its name, this statement holds monthly net cost by agency.
REVENUES = Statement(
    name="revenues",
    fields={
        **_PERIOD_FIELDS,
        "category": "agency_nm",
        "line": "src_line_nbr",
        "amount": "net_cost_bil_amt",
    },
    names={"category": "agency_name", "line": "line_nbr", "amount": "net_cost"},
    silver_columns=("date", "fiscal_year", "category", "amount"),
    required=("date", "fiscal_year", "category", "amount"),
    dedup_key=("category",),
    business_names={
        "date": "cost_date",
        "category": "us_department_name",
        "amount": "net_department_cost",
        "fiscal_year": "fiscal_year",
    },
)

# Monthly operations line items by account.
OUTLAYS = Statement(
    name="outlays",
    fields={**_PERIOD_FIELDS, **_ACCOUNT_FIELDS, "amount": "consolidated_bil_amt"},
    names={"category": "account", "line": "line_item", "amount": "consol_cost"},
    silver_columns=("date", "category", "line", "amount", "fiscal_year"),
    required=("category", "amount"),
    dedup_key=("line",),
    business_names={
        "date": "operations_date",
        "category": "account_name",
        "line": "line_item",
        "amount": "consolidated_ops_cost",
        "fiscal_year": "fiscal_year",
    },
)

# Cash positions per business day. Balances are semi-additive, so do not sum them across days.
CASH_BALANCE = Statement(
    name="cash_balance",
    fields={**_PERIOD_FIELDS, **_ACCOUNT_FIELDS, "amount": "position_bil_amt"},
    names={"category": "account", "line": "line_item", "amount": "position_amt"},
    silver_columns=("date", "category", "line", "amount", "fiscal_year"),
    required=("category", "amount"),
    dedup_key=("line",),
    business_names={
        "date": "cash_balance_date",
        "category": "account_name",
        "line": "line_item",
        "amount": "position_amount",
        "fiscal_year": "fiscal_year",
    },
)

STATEMENTS = (REVENUES, OUTLAYS, CASH_BALANCE)
STATEMENT_NAMES = tuple(statement.name for statement in STATEMENTS)
