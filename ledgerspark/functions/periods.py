"""Date helpers for months, fiscal periods and report labels.

Each function takes and returns SQL expressions, so it works in both DataFrames and views.
"""

from __future__ import annotations

# The fiscal year starts in October.
FISCAL_START_MONTH = 10

_SECONDS_PER_DAY = 86_400


def trunc_to_month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def month_index(date: str) -> str:
    """Return a month index in which consecutive months differ by 1, even across years."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def fiscal_quarter(date: str, start_month: int = FISCAL_START_MONTH) -> str:
    """Return the date's quarter (1 to 4) in a fiscal year that starts in ``start_month``."""
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must lie in 1 to 12, not {start_month}")
    return f"int(pmod(month({date}) - {start_month}, 12) DIV 3 + 1)"


def fiscal_year_of(date: str, start_month: int = FISCAL_START_MONTH) -> str:
    """Return the date's fiscal year, identified by the calendar year in which it ends."""
    return f"year(add_months({date}, {(13 - start_month) % 12}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def fiscal_year_label(year: str) -> str:
    """Format a label such as ``FY2024``, or null if the year is null."""
    return f"concat('FY', string({year}))"


def fiscal_quarter_label(year: str, date: str, start_month: int | None = None) -> str:
    """Format a label such as ``FY2024-Q3``. The quarter is always 1 if ``start_month`` is None."""
    quarter = "1" if start_month is None else fiscal_quarter(date, start_month)
    return f"concat({fiscal_year_label(year)}, '-Q', string({quarter}))"


def calendar_month_label(date: str) -> str:
    """Such as ``September 2024``; null for a null date."""
    return f"date_format({date}, 'MMMM yyyy')"
