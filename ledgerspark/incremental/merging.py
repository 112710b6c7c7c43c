"""Merge row-level changes into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from ledgerspark.operators.frames import repartition_by_key_range
from ledgerspark.runtime import materialize_with_metrics
from ledgerspark.sources.tables import Labels, Table


def merge_changes(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    delete_condition: str = "false",
    labels: Labels | None = None,
) -> None:
    """Atomically insert, update or delete one row per key in ``changes_df``.

    Only affected partitions are rewritten, so a row's partition must be determined by its keys.
    An empty change set commits no version unless the table is new. Key matching is null-safe.

    A single shuffle co-locates each row with its change and lays out the files, sorted by ``keys``.

    Args:
        delete_condition: SQL predicate that marks a change as a delete.
    """
    staged_df, partitions, target_df = stage_changes(table, changes_df)
    if partitions or not table.latest():
        flagged_df = staged_df.select(
            *target_df.columns, expr(f"({delete_condition}) IS FALSE AS _written")
        )
        combined_df = target_df.unionByName(flagged_df, allowMissingColumns=True)
        shuffle_keys = ["_partition", *keys]
        merged_df = (
            repartition_by_key_range(
                combined_df.withColumn("_partition", expr(table.part_name)),
                shuffle_keys,
            )
            .withColumn(
                "_changes", count("_written").over(Window.partitionBy(*shuffle_keys))
            )
            .filter("_written OR _changes = 0")
        )
        table.replace_parts(
            merged_df.select(*target_df.columns), partitions, labels, ranged_by=keys
        )


def stage_changes(
    table: Table, changes_df: DataFrame
) -> tuple[DataFrame, list[str], DataFrame]:
    """Materialize ``changes_df`` so that it is computed only once.

    Returns the staged changes, the affected partitions and the existing rows in those partitions.
    """
    partitions_expr = f"collect_set({table.part_name})"
    staged_df, metrics = materialize_with_metrics(
        changes_df, "changes", parts=partitions_expr
    )
    partitions = list(metrics["parts"])
    return (
        staged_df,
        partitions,
        table.read(parts=partitions) if table.latest() else staged_df.limit(0),
    )
