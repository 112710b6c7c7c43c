"""Running totals and ranks over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, spark_partition_id

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import join_null_safe
from ledgerspark.runtime import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum of each SQL expression in ``totals``, per ``partition_by`` group.

    Each total also gets a ``<name>_end`` column with the group's final value. ``order_by`` must
    have no ties, and summing ``1`` gives a rank. A plain window would sort a whole group in one
    task, so rows are range-partitioned evenly and summed in parallel instead. Range boundaries
    are sampled, so the partitions are materialized before anything depends on them.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")
    return with_blockwise_running_totals(
        materialized_df, "_range", order_by, totals, partition_by
    ).drop("_range")


def with_blockwise_running_totals(
    df: DataFrame,
    block_column: str,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add totals like ``with_running_totals``, ordered by ``block_column``, then ``order_by``.

    Null blocks sort last. Each block is summed independently and then offset by the sum of the
    preceding blocks. A single task computes a group's offsets from one row per block, so the
    number of blocks per group must be bounded.
    """
    keys = [*partition_by, block_column]
    block_window = Window.partitionBy(*partition_by).orderBy(
        asc_nulls_last(block_column)
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = aggregate_by(
        df, keys, **{name: f"sum({sql})" for name, sql in totals.items()}
    ).select(
        *keys,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in totals
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_end") for name in totals),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = df.withColumns(
        {n: expr(f"sum({sql})").over(running_window) for n, sql in totals.items()}
    )
    return (
        join_null_safe(local_totals_df, offsets_df, keys, "inner")
        .withColumns(
            {name: expr(f"{name} + coalesce(_before_{name}, 0)") for name in totals}
        )
        .drop(*(f"_before_{name}" for name in totals))
    )
