"""Idempotent table sinks that apply each micro-batch exactly once.

A batch rewrites only the partitions it affects, so the table and its SQL view are up to date after
every commit. Each commit records its batch ID. When Spark replays the last batch after a restart,
tables that have already committed it skip it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from ledgerspark.incremental.merging import merge_changes, stage_changes
from ledgerspark.sources.tables import Table

NUM_BUCKETS = 8


def hash_partition_expr(columns: Sequence[str], num_buckets: int) -> str:
    """Build a SQL expression that hashes a subset of a table's key columns into ``num_buckets``."""
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets:d})"


def upsert_batch(
    table: Table, batch_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Upsert one row per key, using null-safe key matching."""
    if is_batch_committed(table, batch_id):
        # Force evaluation: Spark only saves a batch's aggregation state when its rows are computed.
        batch_df.write.format("noop").mode("append").save()
    else:
        merge_changes(table, batch_df, keys, labels=batch_labels(table, batch_id))


def merge_batch(
    table: Table,
    batch_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> DataFrame:
    """Merge a batch into the partitions it affects and return their updated contents.

    ``combine`` reduces rows to one per key. It is applied to the batch, and then to the union of
    that result and the existing rows.
    """
    changes_df, parts, existing_df = stage_changes(table, combine(batch_df))
    if not is_batch_committed(table, batch_id):
        merged_df = combine(existing_df.unionByName(changes_df))
        table.replace_parts(merged_df, parts, batch_labels(table, batch_id))
    return table.read(parts=parts)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch is the table's latest commit.

    Raises if the table appears to belong to another stream: it is ahead of this batch or is
    partitioned differently.
    """
    if not (latest := table.latest()):
        return False
    last_id = latest.labels["batch"]
    stored_expr = latest.labels["partition_by"]
    if batch_id < last_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_id}; the stream has lost its checkpoint"
        )
    if stored_expr != table.partition_by:
        raise ValueError(
            f"{table.path} is partitioned by {stored_expr}, not {table.partition_by}"
        )
    return batch_id == last_id


def batch_labels(table: Table, batch_id: int) -> dict[str, Any]:
    """Build the commit metadata for a micro-batch."""
    return {"batch": batch_id, "partition_by": table.partition_by}
