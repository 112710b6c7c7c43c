"""Null-safe joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from ledgerspark.functions.names import quoted

# A key with more rows than this is split across multiple tasks.
ROWS_PER_TASK_CONF = "spark.ledgerspark.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

# The list of hot keys is broadcast. At 16 bytes per key this keeps it below 2 MB.
_MAX_HOT_KEYS = 100_000

_BYTES_PER_VALUE = 16
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    *,
    lookup_rows: int | None = None,
    key_size: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a flat ``lookup_df`` with few rows per key.

    Broadcasts the lookup if it is small enough, and otherwise falls back to ``salted_join``.
    Sizing scans the lookup, so pass a materialized table or an upper bound in ``lookup_rows``.
    """
    if fits_broadcast(lookup_df, lookup_rows):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, salt_columns, how, key_size=key_size)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    *,
    key_size: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``df`` in proportion to its row count.

    Lookup rows are replicated only for hot keys. The salt is a hash of ``salt_columns``, so a
    retried task sends its rows to the same partitions. Those columns must vary within a key.

    Args:
        key_size: A lookup column holding each key's row count. If the lookup contains every
            potentially hot key, this avoids scanning ``df`` to count them.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    key_hash = xxhash64(*keys)
    sizing_df = lookup_df.filter(f"{key_size} > {rows_per_task}") if key_size else df
    hot_keys = broadcast(
        sizing_df.groupBy(key_hash.alias("_key_hash"))
        .agg(expr(f"ceil(sum({key_size or 1}) / {rows_per_task}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop(
            "_key_hash", "_salts"
        )

    salt_columns_sql = ", ".join(map(quoted, salt_columns))
    left = add_salt(df, f"pmod(xxhash64({salt_columns_sql}), coalesce(_salts, 1))")
    right = add_salt(lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return join_null_safe(left, right, [*keys, "_salt"], how).drop("_salt")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a flat table's uncompressed size is within the session's broadcast threshold.

    Without string or binary columns, the size is estimated from ``row_count`` if it is given.
    Otherwise the table is scanned to measure it.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    fixed_row_bytes = _BYTES_PER_VALUE * len(df.columns)
    if threshold < 0 or (row_count or 0) * fixed_row_bytes > threshold:
        return False
    varlen_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    if row_count is not None and not varlen_columns:
        return True
    row_bytes_expr = " + ".join(
        [
            f"{fixed_row_bytes}L",
            *(f"coalesce(octet_length({c}), 0)" for c in varlen_columns),
        ]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0] <= threshold


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]
