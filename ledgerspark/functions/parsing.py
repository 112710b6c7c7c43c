"""Parsers for the raw string columns of financial statements.

Each parser takes the name of a string column and returns a native Spark expression. Invalid input
yields null rather than an error, regardless of ANSI mode. Spark's built-in casts are too lenient
(``2024`` as a date, Arabic digits as a number), so values are validated before casting.

Parsing dominates the runtime of most jobs. Common formats therefore take a fast path of a few byte
comparisons, and only the remaining values are trimmed and matched against a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerspark.functions.money import AMOUNT_TYPE
from ledgerspark.functions.names import quoted

# The Unicode White_Space characters, and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_text(column: str) -> Column:
    """Trim surrounding whitespace, preserving case, inner whitespace and Unicode form."""
    raw = quoted(column)
    return expr(
        f"if({_first_and_last_in_range(raw, '!', '~')}, {raw}, {_trim_whitespace(raw)})"
    )


def parse_amount(column: str) -> Column:
    """Parse an amount such as `` 1,200.50`` or ``1e2``.

    Rounds to four decimal places, with ties rounded away from zero.
    """
    raw = quoted(column)
    use_fast_path = f"""{_first_and_last_in_range(raw, "-", "9")} AND octet_length({raw}) = length({raw})
                   AND NOT contains({raw}, 'e') AND NOT contains({raw}, 'E')"""
    cleaned = f"replace({_trim_whitespace(raw)}, ',', '')"
    return expr(
        f"""CASE WHEN {use_fast_path} THEN try_cast(replace({raw}, ',', '') AS {AMOUNT_TYPE})
                 WHEN {cleaned} RLIKE r'{_NUMBER_PATTERN}' THEN {_to_decimal(cleaned, AMOUNT_TYPE)} END"""
    )


def parse_whole_number(column: str) -> Column:
    """Parse a bigint such as a fiscal year. Accepts ``2024.0`` but not ``2024.5`` or ``FY24``."""
    raw = quoted(column)
    direct_cast = f"try_cast({raw} AS bigint)"
    is_four_digits = (
        f"octet_length({raw}) = 4 AND {raw} <= '9999' AND {direct_cast} >= 1000"
    )
    trimmed = _trim_whitespace(raw)
    rounded = f"try_cast({_to_decimal(trimmed, 'decimal(19,0)')} AS bigint)"
    # A number is an integer if and only if rounding preserves its significant digits.
    is_integer = (
        f"{_significant_digits(trimmed)} = {_significant_digits(f'string({rounded})')}"
    )
    return expr(
        f"""CASE WHEN {is_four_digits} THEN {direct_cast}
                 WHEN {trimmed} RLIKE r'{_NUMBER_PATTERN}' THEN CASE WHEN {is_integer} THEN {rounded} END END"""
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date (year 1 or later) in strict ``yyyy-MM-dd`` format."""
    raw = quoted(column)
    is_iso = f"""octet_length({raw}) = 10 AND {raw} >= '0001' AND {_first_and_last_in_range(raw, "0", "9")}
                 AND {_byte_at(raw, 5)} = binary('-') AND {_byte_at(raw, 8)} = binary('-')"""
    return expr(f"if({is_iso}, try_cast({raw} AS date), NULL)")


def _byte_at(text: str, position: int) -> str:
    return f"substring(binary({text}), {position}, 1)"


def _first_and_last_in_range(text: str, low: str, high: str) -> str:
    """Return a SQL predicate checking that the first and last characters are in an ASCII range."""
    first_in_range = f"{text} >= '{low}' AND {text} < chr({ord(high) + 1})"
    return f"{first_in_range} AND {_byte_at(text, -1)} BETWEEN binary('{low}') AND binary('{high}')"


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, '{WHITESPACE}')"


def _to_decimal(number: str, decimal_type: str) -> str:
    """Cast a number with any exponent; a bare cast of ``1e-999999999`` would abort the task."""
    magnitude = f"abs(double({number}))"
    return f"""CASE WHEN {magnitude} < 1e-38 THEN CAST(0 AS {decimal_type})
                    WHEN {magnitude} < 1e38 THEN try_cast({number} AS {decimal_type}) END"""


def _significant_digits(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
