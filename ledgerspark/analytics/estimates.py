"""Approximate aggregates from mergeable sketches. Tasks shuffle bounded-size sketches, not rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from ledgerspark.functions.money import AMOUNT_TYPE
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import join_null_safe
from ledgerspark.runtime import materialize_with_metrics

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14

# Amounts of up to 15 digits, including four decimal places, round-trip through a double.
_IS_INEXACT = "abs(estimate) >= 1e11"

# Merge per-task sketches into this many groups first, so that no single task receives them all.
_MERGE_GROUPS = 256


def build_line_sketches(valid_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of lines per fiscal year and category."""
    return aggregate_by(
        valid_df.filter("fiscal_year IS NOT NULL AND line IS NOT NULL"),
        ["fiscal_year", "category"],
        row_count="count(*)",
        # Hash the line first because the sketch ignores empty strings.
        sketch=f"hll_sketch_agg(xxhash64(line), {_HLL_BITS})",
    )


def estimate_distinct_lines(sketches: DataFrame) -> DataFrame:
    """Estimate distinct line counts using only the output of ``build_line_sketches``.

    Counts are rolled up by year and category (``level`` 2), by year (1) and overall (0).
    """
    rollup = sketches.rollup("fiscal_year", "category").agg(
        expr("2 - bit_count(grouping_id()) AS level"),
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_line_items"),
    )
    return rollup.filter("row_count > 0").selectExpr("level", "* EXCEPT (level)")


def estimate_amount_quantiles(
    valid_df: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles per group, each an actual amount whose rank is within ``rank_error``.

    The sketch stores doubles. The input is rescanned to recover the original amount only if an
    estimate is too large to round-trip through a double.
    """
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    accuracy = math.ceil(1 / rank_error)
    quantiles = aggregate_by(
        valid_df,
        by,
        row_count="count(*)",
        estimates=f"percentile_approx(double(amount), array({fractions}), {accuracy})",
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percents))}), estimates)"
    )
    estimates, metrics = materialize_with_metrics(
        quantiles.selectExpr(
            *by, "row_count", f"explode({percentile_map}) AS (percent, estimate)"
        ),
        "quantiles",
        inexact=f"count_if({_IS_INEXACT})",
    )
    amount = f"try_cast(estimate AS {AMOUNT_TYPE})"
    if metrics["inexact"]:
        large_amounts = valid_df.selectExpr("*", "double(amount) AS estimate").filter(
            _IS_INEXACT
        )
        originals = aggregate_by(
            large_amounts, [*by, "estimate"], original="min(amount)"
        )
        estimates = join_null_safe(estimates, originals, [*by, "estimate"], "left")
        amount = f"coalesce(original, {amount})"
    return estimates.selectExpr(*by, "percent", "row_count", f"{amount} AS amount")


def find_frequent_categories(
    valid_df: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return all categories with at least ``share`` of the rows, and none below ``share - error``.

    The error in ``approx_rows`` is less than ``error * total_rows / 2``, regardless of row order.
    """
    threshold = share - error / 2
    max_items_tracked = math.ceil(8 / error)
    merge_group = spark_partition_id() % _MERGE_GROUPS
    partial_sketches = aggregate_by(
        valid_df.withColumn("group", merge_group),
        ["group"],
        rows="count(*)",
        sketch=f"approx_top_k_accumulate(category, {max_items_tracked})",
    )
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked})"
    # Group by a constant so that empty input, which has no sketches to merge, produces no rows.
    top_k = aggregate_by(
        partial_sketches,
        [lit(True)],
        total_rows="sum(rows)",
        leaders=f"approx_top_k_estimate({merged_sketch}, {math.ceil(1 / (share - error))})",
    )
    return top_k.selectExpr(
        "inline(leaders) AS (category, approx_rows)", "total_rows"
    ).filter(f"approx_rows >= {threshold}D * total_rows")
