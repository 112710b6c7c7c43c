"""Lossless cleaning: every Bronze row is written to either Silver or a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, isnull, struct, when

from ledgerspark.functions.names import quoted
from ledgerspark.operators.cleaning import (
    is_valid,
    get_raw_fields,
    group_typed_rows,
    typed_rows,
)
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import join_null_safe, get_rows_per_task
from ledgerspark.plans.silver import overwrite_silver
from ledgerspark.runtime import (
    materialize,
    materialize_with_metrics,
    estimate_sort_tasks,
    run_concurrently,
)
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import (
    ARRIVAL_SEQ_COLUMN,
    AUDIT_COLUMNS,
    FULL_KEY,
    Statement,
)

# A key is skewed if fewer than this many keys of its size would fill a task.
_KEYS_PER_TASK = 20

# Number of salt buckets used to spread a skewed key across tasks.
_NUM_SLICES = 2**16


def clean_with_quarantine(
    warehouse: Warehouse, bronze: DataFrame, statement: Statement
) -> DataFrame:
    """Overwrite the statement's Silver and quarantine tables, and return the quarantined rows.

    Bronze is scanned twice: once into a narrow table used to build Silver and detect skewed keys,
    and once with its ``raw`` fields to classify the dropped rows in a single shuffle.
    """
    parsed_df = typed_rows(bronze, statement)
    typed_df, metrics = materialize_with_metrics(
        parsed_df, "typed-rows", rows="count(*)"
    )
    grouped_df = materialize(group_typed_rows(typed_df, statement), "kept-rows")
    raw_struct = struct(*map(quoted, get_raw_fields(bronze)))

    def write_quarantine() -> DataFrame:
        df = typed_rows(bronze.withColumn("raw", raw_struct), statement, carry=["raw"])
        annotated_df = _with_first_seq_for_skewed_keys(
            df, typed_df, statement, grouped_df.filter("valid")
        )
        dropped_df = classify_dropped_rows(
            annotated_df,
            statement,
            estimate_sort_tasks(warehouse.spark, metrics["rows"]),
        )
        columns = (
            ARRIVAL_SEQ_COLUMN,
            "reason",
            "missing_columns",
            "kept_seq",
            "raw",
            *AUDIT_COLUMNS,
        )
        return warehouse.table("quarantine", statement.name).stored(
            dropped_df.select(*columns)
        )

    _, quarantine_df = run_concurrently(
        warehouse.spark,
        lambda: overwrite_silver(warehouse, statement, grouped_df),
        write_quarantine,
    )
    return quarantine_df


def classify_dropped_rows(
    df: DataFrame, statement: Statement, num_partitions: int
) -> DataFrame:
    """Return the typed rows that cleaning drops, each with a ``reason``.

    ``reason`` is ``missing_value`` (see ``missing_columns``); ``repeat``, if an earlier valid row
    has the same full key; or ``short_key``, if only the narrower Silver key is duplicated.
    For the last two, ``kept_seq`` identifies the row retained in Silver.

    Args:
        df: Typed rows with ``kept_seq`` and ``first_seq``, the earliest arrival sequence for their
            Silver key and full key. Either may be null; only those rows are co-located by the
            corresponding key to compute it.
    """
    valid_expr = is_valid(statement)
    dedup_key = statement.dedup_key
    missing_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in statement.required
    )
    row_salt = f"pmod(xxhash64({ARRIVAL_SEQ_COLUMN}), {_NUM_SLICES})"
    full_key_salt = f"pmod(xxhash64({', '.join(FULL_KEY)}), {_NUM_SLICES})"
    # Invalid rows get a negative salt so that they never count as the first row for a key.
    salted_df = df.selectExpr(
        "*",
        f"if({valid_expr}, NULL, concat_ws(',', {missing_exprs})) AS missing_columns",
        f"""CASE WHEN NOT {valid_expr} THEN -1 - {row_salt} WHEN kept_seq IS NULL THEN 0
                 WHEN first_seq IS NULL THEN {full_key_salt} ELSE {row_salt} END AS _slice""",
    )
    salted_dedup_key = [*dedup_key, "_slice"]
    if _full_key_determines_silver_key(statement):
        salted_full_key = [
            *salted_dedup_key,
            *(column for column in FULL_KEY if column not in dedup_key),
        ]
    else:
        salted_full_key = [
            *FULL_KEY,
            expr(f"if({valid_expr} AND first_seq IS NULL, -1, {row_salt})"),
        ]

    def resolve_first_seq(
        seq_column: str, partition_by: Sequence[str | Column]
    ) -> Column:
        return coalesce(
            seq_column,
            F.min(ARRIVAL_SEQ_COLUMN).over(Window.partitionBy(*partition_by)),
        )

    return (
        salted_df.repartition(num_partitions, *salted_dedup_key)
        .withColumn("first_seq", resolve_first_seq("first_seq", salted_full_key))
        .withColumn(
            "kept_seq",
            when(
                isnull("missing_columns"),
                resolve_first_seq("kept_seq", salted_dedup_key),
            ),
        )
        .filter(f"kept_seq IS NULL OR kept_seq != {ARRIVAL_SEQ_COLUMN}")
        .selectExpr(
            "* EXCEPT (_slice, first_seq)",
            f"""CASE WHEN kept_seq IS NULL THEN 'missing_value'
                     WHEN first_seq < {ARRIVAL_SEQ_COLUMN} THEN 'repeat' ELSE 'short_key' END AS reason""",
        )
    )


def _with_first_seq_for_skewed_keys(
    df: DataFrame, typed_df: DataFrame, statement: Statement, deduped_df: DataFrame
) -> DataFrame:
    """Add ``kept_seq`` and ``first_seq`` for skewed keys, which are few enough to broadcast."""
    dedup_key = statement.dedup_key
    skewed_expr = f"rows * {_KEYS_PER_TASK} > {get_rows_per_task(df.sparkSession)}"
    kept_seq_df = broadcast(
        deduped_df.filter(skewed_expr).selectExpr(
            *dedup_key, f"{ARRIVAL_SEQ_COLUMN} AS kept_seq"
        )
    )
    candidates_df = typed_df.filter(is_valid(statement))
    if _full_key_determines_silver_key(statement):
        candidates_df = join_null_safe(candidates_df, kept_seq_df, dedup_key, "semi")
    key_stats_df = aggregate_by(
        candidates_df, FULL_KEY, first_seq=f"min({ARRIVAL_SEQ_COLUMN})", rows="count(*)"
    )
    first_seq_df = broadcast(key_stats_df.filter(skewed_expr).drop("rows"))
    return join_null_safe(
        join_null_safe(df, kept_seq_df, dedup_key, "left"),
        first_seq_df,
        FULL_KEY,
        "left",
    )


def _full_key_determines_silver_key(statement: Statement) -> bool:
    """Return whether rows with the same full key always have the same Silver key."""
    return set(statement.dedup_key) <= set(FULL_KEY)
