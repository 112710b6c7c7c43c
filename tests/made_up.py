"""Builders for input tables. All names, amounts and corrupted text are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerspark.statements import (
    CASH_BALANCE,
    OUTLAYS,
    REVENUES,
    STATEMENTS,
    TYPED_COLUMNS,
    Statement,
)

LOADED_AT = datetime(2024, 10, 7, 9, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RESPONSE_COLUMNS = {
    "page_id": pa.int64(),
    "source_name": pa.string(),
    "endpoint": pa.string(),
    "request_year": pa.int32(),
    "page_number": pa.int32(),
    "fetched_at": _TIMESTAMP_TYPE,
    "http_status": pa.int32(),
    "response_body": pa.string(),
}
_RULE_COLUMNS = {
    "rule_id": pa.int64(),
    "statement_name": pa.string(),
    "checked_column": pa.string(),
    "check_type": pa.string(),
    "min_value": pa.int64(),
    "max_value": pa.int64(),
}
_UNIT_COLUMNS = {
    "unit_id": pa.int64(),
    "parent_unit_id": pa.int64(),
    "agency_nm": pa.string(),
}

_TYPICAL_LABELS = ["Alpha", "Beta", "Gamma"]
# Synthetic dirty data: padding, case variants, quotes, control characters and near-duplicates.
_EDGE_CASE_LABELS = [
    *(None, "", " ", "null", "NULL", "\\N", "#1", "a", "b", "ab", "ba"),
    *(
        " Alpha\t",
        "\u00a0Alpha\x1f",
        "alpha",
        "ALPHA",
        "Alpho",
        "Alphoo",
        "lphoo",
        "\ufeffBeta",
    ),
    *(
        "two  words",
        "two\twords",
        "two\r\nwords",
        "two\rwords",
        "two\nwords",
        "nul\x00inside",
    ),
    *('say "hi", then go', '"', '""', "back\\", "Caf\u00e9", "Cafe\u0301", "CAF\u00c9"),
    *(
        "\uff5e",
        "\U0001f600",
        "x\U0001f600y",
        "xy",
        "long " * 80 + "end",
        "long " * 80 + "and",
    ),
]
_EDGE_CASE_FIELDS = ["Record_Date", "_source", "a.b c", "", "`", "${system:user.name}"]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-9-30",
    " 2024-09-30",
    "2024-09-30\n",
]
_EDGE_CASE_YEARS = [
    *(
        None,
        "",
        "FY24",
        "2024.5",
        "2024.0",
        " 2023 ",
        "2.023e3",
        "+2024",
        "2019",
        "2031",
        "-1",
    ),
    *(
        "9223372036854775807",
        "9223372036854775806",
        "-9223372036854775808",
        "9223372036854775808",
    ),
]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "null",
        "nan",
        "inf",
        "$5",
        "(12)",
        "12-",
        "1d",
        "1e40",
        "\u0661\u0662",
        "1 2",
    ),
    *(
        "0",
        "-0",
        "5",
        "-5",
        "+5",
        ".5",
        "5.",
        "1E-2",
        " 1,200.50 ",
        "0.00005",
        "-0.00005",
    ),
    *("123456789012345678901234.5678", "-999999999999999999999999.9999"),
]
# Deliberately malformed response bodies; none came from a real service.
_INVALID_BODIES = [
    *(
        None,
        "",
        "<html>busy</html>",
        '{"data": [{"a": "1"}], "meta": {"total-pa',
        "[]",
        "null",
    ),
    '{"data": [], "meta": {"total-pages": 1}} trailing',
    '{"data": [], "meta": {"total-pages": 1}}, {"data": []}',
    '{"Data": [], "meta": {"total-pages": 1}}',
    '{"data": {"a": "1"}, "meta": {"total-pages": 1}}',
    '{"data": [{}, null], "meta": {"total-pages": 1}}',
    '{"data": [{}, 7], "meta": {"total-pages": 1}}',
    '{"data": [], "meta": "none"}',
    '{"data": [], "meta": {"total-pages": -1}}',
    '{"data": [], "meta": {"total-pages": 1.5}}',
    '{"data": [], "meta": {"total-pages": "many"}}',
]


def table(columns: Mapping[str, pa.DataType], rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a column-to-type mapping and row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def bronze(statement: Statement, rows: Iterable[tuple], first_seq: int = 1) -> pa.Table:
    """Build a Bronze table of raw (date, fiscal year, category, line, amount) rows in arrival order."""
    bronze_rows = [
        (seq, *row, LOADED_AT, "test") for seq, row in enumerate(rows, first_seq)
    ]
    fields = {statement.fields[column]: pa.string() for column in TYPED_COLUMNS}
    columns = {
        "arrival_seq": pa.int64(),
        **fields,
        "_ingested_at": _TIMESTAMP_TYPE,
        "_source": pa.string(),
    }
    return table(columns, bronze_rows)


def record(statement: Statement, *values: object) -> dict[str, object]:
    """Build an API record from a raw date, fiscal year, category, line and amount."""
    return dict(zip((statement.fields[column] for column in TYPED_COLUMNS), values))


def make_page_body(records: list[dict], total_pages: object = 1) -> str:
    """Build the JSON body of a valid API response."""
    return json.dumps(
        {"data": records, "meta": {"total-pages": total_pages}, "links": {}}
    )


def response(
    page_id: int,
    body: str | None,
    endpoint: str = "revenues",
    page: int = 1,
    year: int = 2024,
    source: str = "test",
    status: int | None = 200,
) -> tuple:
    """Build a single response log row."""
    fetched_at = LOADED_AT + timedelta(microseconds=page_id * 7_919 % 1_000_003)
    return page_id, source, endpoint, year, page, fetched_at, status, body


def responses(rows: Iterable[tuple]) -> pa.Table:
    """Build a response log table."""
    return table(_RESPONSE_COLUMNS, rows)


def write_data_dir(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to a Parquet file in the data directory and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate small versions of all input tables with nulls, ties, duplicates and extreme values."""
    rng = Random(seed)
    outlays = _make_edge_case_rows(rng, 700)
    corrected = [
        (*row[:4], _random_amount(rng)) if rng.random() < 0.2 else row
        for row in outlays
    ]
    return {
        "bronze_revenues": _make_bronze_table(
            rng, REVENUES, _make_edge_case_rows(rng, 1200), "footnote_txt"
        ),
        "bronze_outlays": _make_bronze_table(rng, OUTLAYS, outlays, "footnote_txt"),
        "bronze_outlays_next": _make_bronze_table(
            rng,
            OUTLAYS,
            corrected[150:] + _make_edge_case_rows(rng, 150),
            "fund_type_cd",
        ),
        "bronze_cash_balance": _make_bronze_table(
            rng, CASH_BALANCE, _make_edge_case_rows(rng, 600), "footnote_txt"
        ),
        "api_pages": _make_edge_case_responses(rng),
        "agency_units": _make_edge_case_units(rng),
        "quality_rules": _make_edge_case_rules(rng),
        "bronze_outlays_third": _make_bronze_table(
            rng, OUTLAYS, outlays[50:400] + corrected[500:], "fund_type_cd"
        ),
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_label(rng: Random) -> str | None:
    return _maybe_edge_case(rng, rng.choice(_TYPICAL_LABELS), _EDGE_CASE_LABELS, 0.35)


def _random_amount(rng: Random) -> str | None:
    return _maybe_edge_case(
        rng, f"{rng.randint(-2000, 9000) / 4:,.2f}", _EDGE_CASE_AMOUNTS, 0.3
    )


def _make_edge_case_rows(rng: Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        day = date(rng.randint(2021, 2024), rng.randint(1, 12), rng.choice([1, 7, 28]))
        year = str(day.year + (day.month >= 10) - (rng.random() < 0.1))
        raw_date = _maybe_edge_case(rng, str(day), _EDGE_CASE_DATES, 0.08)
        raw_year = _maybe_edge_case(rng, year, _EDGE_CASE_YEARS, 0.15)
        rows.append(
            (
                raw_date,
                raw_year,
                _random_label(rng),
                _random_label(rng),
                _random_amount(rng),
            )
        )
    rows += rng.choices(rows, k=count // 10)
    rows += [
        (*row[:4], _random_amount(rng)) for row in rng.choices(rows, k=count // 10)
    ]
    boundary_dates = {
        "First days": ["0000-12-31", "0001-01-01", "0001-03-02"],
        "Lost days": ["1582-10-04", "1582-10-10", "1582-12-31"],
        "Leap days": ["2024-01-31", "2024-02-29", "2024-04-30"],
        "Last days": ["9999-09-30", "9999-12-30", "9999-12-31"],
    }
    return rows + [
        (day, "2024", name, name, "7")
        for name, days in boundary_dates.items()
        for day in days
    ]


def _make_bronze_table(
    rng: Random, statement: Statement, rows: list[tuple], extra_column: str
) -> pa.Table:
    def random_ingestion_time() -> datetime:
        hours = rng.choice([-9, 0, 0, 15, 24 * 7 - 9, -24 * 400, 24 * 45, 24 * 90])
        return LOADED_AT + timedelta(hours=hours, microseconds=rng.choice([-1, 0, 1]))

    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**61), 2**61), 20)]
    seqs += rng.sample(range(-1000, 10**6), len(rows) - len(seqs))
    rng.shuffle(seqs)
    sources = ["east", "East", "", *(f"branch {i}" for i in range(12))]
    bronze_rows = [
        (
            seq,
            row[0],
            None,
            *row[1:],
            _random_label(rng),
            random_ingestion_time(),
            rng.choice(sources),
        )
        for seq, row in zip(seqs, rows)
    ]
    bronze_rows.append(
        (10**6, *[None] * 7, LOADED_AT - timedelta(days=21_000), "silent")
    )
    date_field, *other_fields = (statement.fields[column] for column in TYPED_COLUMNS)
    fields = dict.fromkeys(
        [date_field, "record_fiscal_year", *other_fields, extra_column], pa.string()
    )
    columns = {
        "arrival_seq": pa.int64(),
        **fields,
        "_ingested_at": _TIMESTAMP_TYPE,
        "_source": pa.string(),
    }
    return table(columns, bronze_rows)


def _make_edge_case_responses(rng: Random) -> pa.Table:
    def make_body(statement: Statement, total_pages: int) -> str:
        records = []
        for day, _, *rest in _make_edge_case_rows(rng, 5)[: rng.randint(0, 5)]:
            year = rng.choice([2023, "2023", "2024", "2024.0", None, "FY24"])
            fields = record(statement, day, year, *rest)
            fields[rng.choice(_EDGE_CASE_FIELDS)] = _random_label(rng)
            records.append(
                {name: value for name, value in fields.items() if rng.random() < 0.95}
            )
        return make_page_body(records, rng.choice([total_pages, str(total_pages)]))

    ids = iter(rng.sample(range(-500, 10**6), 5000))
    rows = []
    for statement in STATEMENTS:
        for source in ("north", "North", "\uff5e", "\U0001f600"):
            for year in (2020, 2023, 2024):
                total_pages = rng.randint(0, 4)
                for page in range(
                    rng.choice([-1, 1, 1]), max(total_pages, 1) + rng.randint(1, 2)
                ):
                    is_missing = year == 2020 and rng.random() < 0.4
                    attempts = [
                        (make_body(statement, total_pages), 200)
                        for _ in range(rng.randint(1, 2))
                    ]
                    attempts = [] if is_missing else attempts
                    attempts += [(rng.choice(_INVALID_BODIES), 200)] * rng.randint(0, 1)
                    error_status = rng.choice([None, 503])
                    attempts += [(make_body(statement, 9), error_status)] * rng.randint(
                        0, 1
                    )
                    page_key = (statement.name, page, year, source)
                    rows += [
                        response(next(ids), body, *page_key, status)
                        for body, status in attempts
                    ]
    rows.append(response(next(ids), make_page_body([{}], 10**15), "notes"))
    rows.append(
        response(next(ids), make_page_body([{"a": "1"}], 2), "notes", page=2**31 - 1)
    )
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return responses(rows)


def _make_edge_case_units(rng: Random) -> pa.Table:
    ids = rng.sample(range(-50, 10**6), 120)
    parents = {}
    for index, unit in enumerate(ids):
        # Build hierarchies of 20 units, each ending at a root, at a missing parent or in a cycle.
        parent_overrides = {
            0: None,
            20: None,
            40: 10**7,
            60: unit,
            80: ids[92],
            100: ids[101],
        }
        step = 1 if index % 20 < 14 else rng.randint(1, 10)
        parents[unit] = (
            parent_overrides[index] if index in parent_overrides else ids[index - step]
        )
    names = _TYPICAL_LABELS + _EDGE_CASE_LABELS
    rows = [(unit, parent, rng.choice(names)) for unit, parent in parents.items()]
    return table(_UNIT_COLUMNS, rows)


def _make_edge_case_rules(rng: Random) -> pa.Table:
    rules = [("Revenues", "date", "not_null"), ("outlays", "account", "satisfies")]
    for statement in (REVENUES, OUTLAYS):
        columns = [
            *map(statement.own_name, TYPED_COLUMNS),
            "DATE",
            "_source",
            "it's ${x}`",
        ]
        check_types = ("not_null", "between", "between", "unique")
        rules += [
            (statement.name, column, check_type)
            for column in columns
            for check_type in check_types
        ]
    min_values = [None, 0, 2023, -(2**63)]
    max_values = [None, 5, 2024, 2**63 - 1]
    ids = rng.sample(range(-5, 2**40), len(rules))
    rows = [
        (rule_id, *rule, rng.choice(min_values), rng.choice(max_values))
        for rule_id, rule in zip(ids, rules)
    ]
    return table(_RULE_COLUMNS, rows)
