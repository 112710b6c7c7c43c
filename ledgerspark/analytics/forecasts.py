"""Lightweight forecasting models, one per agency or cash line, fitted in parallel in the JVM.

Each series is first reduced to one value per month or day, so the date range bounds its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions.money import safe_ratio, twice_median
from ledgerspark.functions.periods import month_index
from ledgerspark.operators.cleaning import SERIES
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.reports.trends import compute_monthly_totals

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))

# Each month is compared with the next three observations of the same calendar month.
_SLOPE_SPANS = (1, 2, 3)

# Cap the exponent to prevent overflow. Real growth never reaches a factor of e^80.
_MAX_LOG = 80


def forecast_seasonal(
    entries: DataFrame, start: date, min_months: int = 24
) -> DataFrame:
    """Forecast twelve months from ``start`` for each category, training only on earlier months.

    The model multiplies constant growth by a level per calendar month. Both are medians (growth is
    a seasonal Theil-Sen slope), so they are robust to unit errors and flipped signs. Each row also
    includes the month's ``actual`` and ``year_before`` totals for evaluation.
    """
    start_month = f"DATE '{start.replace(day=1)}'"
    monthly_totals = compute_monthly_totals(entries, ["category"]).selectExpr(
        "*",
        f"{month_index('period_start_date')} - {month_index(start_month)} AS t",
        "pmod(t, 12) AS season",
        "double(amount) AS x",
    )
    series = aggregate_by(
        monthly_totals,
        ["category"],
        history="sort_array(collect_list(struct(season, t, x)) FILTER (WHERE t < 0))",
        sums="map_from_entries(collect_list(struct(t, amount)) FILTER (WHERE abs(t) <= 12))",
    ).filter(f"array_size(history) >= {min_months}")
    return (
        _fit_growth_and_levels(series)
        .selectExpr("* EXCEPT (history)", "array_size(history) AS training_months")
        .selectExpr("*", "explode(sequence(0, 11)) AS ahead")
        .selectExpr(
            "category",
            f"add_months({start_month}, ahead) AS period_start_date",
            "training_months",
            "levels[ahead] * exp(growth * ahead) AS forecast",
            "try_element_at(sums, ahead) AS actual",
            "try_element_at(sums, ahead - 12) AS year_before",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative error of the model and a seasonal naive baseline."""

    def median_error_expr(prediction_col: str) -> str:
        return f"percentile_approx(abs({safe_ratio(f'{prediction_col} - actual', 'actual')}), 0.5)"

    return aggregate_by(
        forecasts.filter("actual != 0 AND year_before IS NOT NULL"),
        [],
        months="count(*)",
        forecast_error=median_error_expr("forecast"),
        repeat_error=median_error_expr("year_before"),
    )


def forecast_cash_positions(
    readings: DataFrame,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    min_readings: int = 10,
) -> DataFrame:
    """Forecast each cash line by exponential smoothing, using the weight with the lowest error.

    ``forecast`` is the final smoothed level. Ties are broken by the smallest weight.
    """
    series = aggregate_by(
        readings,
        SERIES,
        reading_count="count(*)",
        last_date="max(date)",
        amounts="sort_array(collect_list(struct(date, double(amount) AS amount))).amount",
    ).filter(f"reading_count >= {min_readings}")
    # The level is initialized to the first amount, so that reading contributes no error.
    fit_expr = """aggregate(
        amounts,
        named_struct('squares', 0D, 'weight', w, 'level', amounts[0]),
        (fit, x) -> named_struct('squares', fit.squares + (x - fit.level) * (x - fit.level),
                                 'weight', w,
                                 'level', fit.level + w * (x - fit.level)))"""
    candidates = ", ".join(f"{weight}D" for weight in weights)
    best_fit = (
        f"inline(array(array_min(transform(array({candidates}), w -> {fit_expr}))))"
    )
    return series.selectExpr("* EXCEPT (amounts)", best_fit).selectExpr(
        "* EXCEPT (squares, level)",
        "level AS forecast",
        "sqrt(squares / (reading_count - 1)) AS rmse",
    )


def _fit_growth_and_levels(series: DataFrame) -> DataFrame:
    """Add the monthly log ``growth`` and seasonal levels at ``t`` = 0, fitted to ``history``."""
    slopes = " || ".join(
        f"""zip_with(history, slice(history, {span + 1}, array_size(history)), (a, b) ->
                     if(a.season = b.season, ln(try_divide(b.x, a.x)) / (b.t - a.t), NULL))"""
        for span in _SLOPE_SPANS
    )
    growth = f"coalesce({_median_expr(f'array_compact({slopes})')}, 0)"

    def level_expr(months: str) -> str:
        return _median_expr(
            f"transform({months}, m -> m.x * exp(least(-growth * m.t, {_MAX_LOG})))"
        )

    seasonal_level = level_expr("filter(history, h -> h.season = season)")
    levels = f"transform(sequence(0, 11), season -> coalesce({seasonal_level}, {level_expr('history')}))"
    return series.selectExpr("*", f"{growth} AS growth").selectExpr(
        "*", f"{levels} AS levels"
    )


def _median_expr(array_expr: str) -> str:
    return f"transform(array(sort_array({array_expr})), sorted -> {twice_median('sorted')} / 2)[0]"
