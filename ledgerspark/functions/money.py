"""Money types and arithmetic. Amounts are decimals, so sums do not depend on partitioning."""

from __future__ import annotations

AMOUNT_TYPE = "decimal(28,4)"
TOTAL_TYPE = "decimal(38,4)"


def sum_or_zero(amount: str, where: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``where``, defaulting to 0."""
    return f"coalesce(sum(if({where}, {amount}, NULL)), CAST(0 AS {TOTAL_TYPE}))"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or null if the denominator is 0.

    Uses doubles because decimal division would lose precision.
    """
    return f"try_divide(double({numerator}), double({denominator}))"


def twice_median(amounts: str) -> str:
    """Return SQL for twice the median of a sorted array, or null if the array is empty.

    The result is left doubled because dividing by 2 would lose precision.
    """
    size = f"array_size({amounts})"
    return (
        f"(get({amounts}, int(({size} - 1) DIV 2)) + get({amounts}, int({size} DIV 2)))"
    )
