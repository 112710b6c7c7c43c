"""Session helpers for shared scratch storage, lineage truncation and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from ledgerspark.errors import TooManyRowsError

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROWS_PER_SORT = 500_000


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    What is written there outlives any executor. Only a local session may leave the setting out;
    it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/ledgerspark/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Like a reliable checkpoint, this truncates lineage and survives executor loss. It also enables
    column pruning, partition pruning on ``partition_by`` and accurate size estimates for joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with SQL aggregates observed during the write."""
    observation = Observation()
    metric_cols = [expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    materialized = materialize(rows.observe(observation, *metric_cols), prefix)
    # Spark reports no metrics if it can tell that the result is empty without computing it.
    return (
        materialized,
        observation.get or materialized.agg(*metric_cols).first().asDict(),
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRowsError`` if they exceed ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyRowsError(f"There are more than {limit:,} {description}")
    return collected


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so stragglers don't block other jobs.

    Results are returned in the order of ``items``. All jobs finish before the first error is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be sized to the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count needed to use all cores and sort each partition in memory.

    Spark sizes tasks by compressed bytes, so highly compressible data yields too many rows per task.
    """
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, math.ceil(row_count / _ROWS_PER_SORT))
