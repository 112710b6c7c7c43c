"""Tests for Spark parsers against pure-Python references. All malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerspark.functions import periods
from ledgerspark.functions.parsing import (
    WHITESPACE,
    parse_amount,
    parse_date,
    parse_whole_number,
    strip_text,
)

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
FUZZ_CHARS = "019+-.,/:eEdT \t\n\x00\x01\x1f\x7f\xa0\u0661\u2003\uff11"


def run_parser(spark, parser, texts):
    df = spark.createDataFrame(pa.table({"raw.text": pa.array(texts, pa.string())}))
    return df.coalesce(1).select(parser("raw.text")).toArrow()[0].to_pylist()


def python_amount(text):
    normalized = text.strip().replace(",", "")
    if (
        not NUMBER_PATTERN.fullmatch(normalized)
        or Decimal(normalized).copy_abs() >= 10**24
    ):
        return None
    rounded = Decimal(normalized).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
    )
    return rounded if rounded.copy_abs() < 10**24 else None


def python_whole_number(text):
    if not NUMBER_PATTERN.fullmatch(text.strip()):
        return None
    number = Decimal(text.strip())
    return int(number) if -(2**63) <= number < 2**63 and number == int(number) else None


def python_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


REFERENCE_PARSERS = {
    strip_text: str.strip,
    parse_amount: python_amount,
    parse_whole_number: python_whole_number,
    parse_date: python_date,
}


def assert_parsers_match_reference(spark, texts):
    for parser, reference_parser in REFERENCE_PARSERS.items():
        results = zip(texts, run_parser(spark, parser, texts))
        assert [
            (text, actual)
            for text, actual in results
            if actual != reference_parser(text)
        ] == []


def single_edit_variants(text):
    splits = [(text[:pos], text[pos:]) for pos in range(len(text) + 1)]
    return {
        prefix + char + suffix[skip:]
        for prefix, suffix in splits
        for char in ["", *FUZZ_CHARS]
        for skip in (0, 1)
    }


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


@pytest.mark.parametrize("parser", REFERENCE_PARSERS)
def test_parsers_propagate_null(spark, parser):
    assert run_parser(spark, parser, [None]) == [None]


def test_parse_amount_rounds_half_away_from_zero(spark):
    amounts = run_parser(
        spark, parse_amount, [" 1,234,567.89 ", "1.23455", "-1.23455", "1e2", "(12)"]
    )
    assert amounts == [
        Decimal("1234567.89"),
        Decimal("1.2346"),
        Decimal("-1.2346"),
        100,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_handle_extreme_values_without_raising(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    edge_cases = [
        *(
            "1e-999999999",
            "1e999999999",
            "0e999999999",
            "9" * 24 + ".99995",
            "9" * 24 + ".99994",
        ),
        *(
            "0" * 500 + "7",
            "0." + "0" * 500 + "7",
            "7" * 500,
            "2024." + "0" * 60 + "1",
            "20240e-1",
        ),
        *(
            str(2**63 - 1),
            str(2**63),
            str(-(2**63)),
            str(-(2**63) - 1),
            "1" + "0" * 60 + "e-58",
        ),
        *(
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "1900-02-29",
            "2000-02-29",
            "9999-12-31",
        ),
    ]
    assert_parsers_match_reference(spark, edge_cases)


@pytest.mark.parametrize("plain", ["2024", "-1,2.5", "2024-02-29"])
def test_parsers_match_reference_within_two_edits_of_valid_input(spark, plain):
    assert_parsers_match_reference(
        spark,
        sorted(
            {b for a in single_edit_variants(plain) for b in single_edit_variants(a)}
        ),
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(FUZZ_CHARS, max_size=10) | st.text(max_size=4),
        min_size=100,
        max_size=200,
    )
)
def test_parsers_match_reference_on_arbitrary_text(spark, texts):
    assert_parsers_match_reference(spark, texts)


@pytest.mark.parametrize(
    ("day", "start_month", "year", "quarter"),
    [
        ("2024-09-30", 10, 2024, 4),
        ("2024-10-01", 10, 2025, 1),
        ("2024-12-31", 1, 2024, 4),
    ],
)
def test_fiscal_calendar(spark, day, start_month, year, quarter):
    fiscal_year_expr = periods.fiscal_year_of(f"DATE '{day}'", start_month)
    label_expr = periods.fiscal_quarter_label(
        fiscal_year_expr, f"DATE '{day}'", start_month
    )
    assert spark.sql(f"SELECT {label_expr}").first()[0] == f"FY{year}-Q{quarter}"
