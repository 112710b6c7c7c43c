"""DataFrame helpers for unions, aggregation, partitioning and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from ledgerspark.functions.names import quoted
from ledgerspark.operators.joins import get_rows_per_task
from ledgerspark.runtime import estimate_sort_tasks

# Number of hash buckets used to detect skew. A hot key shows up as an oversized bucket.
_KEY_BUCKETS = 1024

# Sampling interval for sizing a shuffle: only about 1 in N numbered rows needs to be parsed.
_SIZING_STEP = 64


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame], *, allow_missing: bool = False) -> DataFrame:
    """Union by name, keeping duplicates; ``allow_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``tag_column`` that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str | Column], /, **aggs: str
) -> DataFrame:
    """Group by ``keys`` and compute one column for each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def sort_aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggs: str
) -> DataFrame:
    """Aggregate like ``aggregate_by``, optimized for many small groups with string aggregates.

    Spark plans these as a sort aggregate, where only the first sort key is cheap to compare. A
    date has too many ties to benefit, so a hash of all keys is used as the first key.
    """
    return aggregate_by(rows, [F.hash(*keys).alias("_spread"), *keys], **aggs).drop(
        "_spread"
    )


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], seq_column: str = "NULL"
) -> DataFrame:
    """Range-partition by ``keys`` so that grouping by them needs no further shuffle.

    When most keys have only a row or two, map-side aggregation just spills, and range-partitioned
    rows compress far better than hash-partitioned ones. If one key is too large for a task, the
    input is returned unchanged so that map-side aggregation can reduce it first.

    Args:
        seq_column: A row sequence column used to sample rows and estimate their count. The
            estimate only affects partitioning; all rows are returned.
    """
    spark = rows.sparkSession
    bucket_sizes = aggregate_by(
        rows.filter(
            f"{seq_column} IS NULL OR pmod(xxhash64({seq_column}), {_SIZING_STEP}) = 0"
        ),
        [pmod(xxhash64(*keys), _KEY_BUCKETS)],
        size=f"sum(if({seq_column} IS NULL, 1, {_SIZING_STEP}))",
    )
    total_rows, max_bucket_rows = bucket_sizes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    if max_bucket_rows - total_rows / _KEY_BUCKETS > get_rows_per_task(spark):
        return rows
    return rows.repartitionByRange(estimate_sort_tasks(spark, total_rows), *keys)


def evaluate_once(**columns: Column) -> Column:
    """Wrap ``columns`` in a generator so that ``select`` evaluates each only once per row.

    Catalyst inlines an expression into every filter on its result, which doubles the cost of
    parsing and can make the generated method too large to compile. It cannot inline the output
    of a generator. Filters on other columns are still pushed down to the scan.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def first_value_aggs(columns: Iterable[str], order_by: str) -> dict[str, str]:
    """Build ``aggregate_by`` expressions that take each column's value at the lowest ``order_by``."""
    return {
        quoted(column): f"min_by({quoted(column)}, {order_by})" for column in columns
    }


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: str, /, **aggs: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` and appending ``aggs``.

    Null keys compare equal, and rows that tie on ``order_by`` must be exact duplicates. This uses
    an aggregation instead of a window: each task reduces a key to one row before the shuffle, so
    a hot key costs no more than any other.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    deduped_df = aggregate_by(
        rows, keys, **first_value_aggs(value_columns, order_by), **aggs
    )
    return deduped_df.select(*rows.columns, *aggs)


def align_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    ranged: bool = False,
) -> DataFrame:
    """Return one row per key in either input, with each side's first row as ``old_*``/``new_*``.

    ``order_by`` must be a non-null column of both, so it also indicates whether a side has the key.
    Null keys match. A single shuffle replaces two deduplications and a full outer join.

    Args:
        ranged: Use ``repartition_by_key_range``, which scans the inputs more often but writes less.
    """
    prefixed_dfs, aggs = [], {}
    for side, df in {"old": old_df, "new": new_df}.items():
        renames = {
            column: f"{side}_{column}" for column in df.columns if column not in keys
        }
        prefixed_dfs.append(df.withColumnsRenamed(renames))
        aggs |= first_value_aggs(renames.values(), renames[order_by])
    combined_df = union_all(prefixed_dfs, allow_missing=True)
    if ranged:
        combined_df = repartition_by_key_range(combined_df, keys, f"new_{order_by}")
    return sort_aggregate_by(combined_df, keys, **aggs)
