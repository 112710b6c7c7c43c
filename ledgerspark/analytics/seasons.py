"""Cluster agencies into peer groups with similar net cost seasonality."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from ledgerspark.functions.money import TOTAL_TYPE, safe_ratio, twice_median
from ledgerspark.functions.periods import FISCAL_START_MONTH
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.reports.trends import compute_monthly_totals
from ledgerspark.runtime import map_concurrently, materialize_with_metrics
from ledgerspark.sources.tables import Table

_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 4


def build_seasonal_profiles(entries: DataFrame) -> DataFrame:
    """Build a ``profile`` of twelve monthly shares per category, in fiscal month order.

    Each month is weighted by the median of its absolute totals across years. Categories with a
    missing month or only zeros are excluded.
    """
    season = expr(
        f"pmod(month(period_start_date) - {FISCAL_START_MONTH}, 12) AS season"
    )
    month_weights = aggregate_by(
        compute_monthly_totals(entries, ["category"]).repartition("category"),
        ["category", season],
        sums="sort_array(collect_list(abs(amount)))",
    ).selectExpr(
        "category", "season", f"CAST({twice_median('sums')} AS {TOTAL_TYPE}) AS size"
    )
    category_weights = aggregate_by(
        month_weights,
        ["category"],
        sizes="sort_array(collect_list(struct(season, size))).size",
        total="sum(size)",
    )
    return category_weights.filter("array_size(sizes) = 12 AND total > 0").selectExpr(
        "category",
        f"transform(sizes, size -> {safe_ratio('size', 'total')}) AS profile",
    )


def cluster_profiles(
    profiles: DataFrame, centroid_table: Table, num_clusters: int, num_runs: int = 4
) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and its ``distance`` from the cluster centroid.

    K-means can converge on outliers, so the best of ``num_runs`` seeded runs is used. Overwrites
    ``centroid_table`` with the mean profile of each cluster.
    """
    members = _with_cluster_ids(profiles, num_clusters, num_runs)
    # Sum as decimals so the centroids do not depend on row order.
    mean_exprs = (
        f"double(sum(CAST(profile[{m}] AS decimal(21,20)))) / count(*)"
        for m in range(12)
    )
    centroids = aggregate_by(
        members,
        ["cluster_id"],
        members="count(*)",
        mean_profile=f"array({', '.join(mean_exprs)})",
    )
    squared_diffs = (
        "zip_with(profile, mean_profile, (own, mean) -> (own - mean) * (own - mean))"
    )
    # There is only one centroid per cluster, so the table is safe to broadcast.
    return members.join(
        broadcast(centroid_table.stored(centroids)), "cluster_id"
    ).selectExpr(
        *profiles.columns,
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _with_cluster_ids(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    materialized, metrics = materialize_with_metrics(
        profiles, "profiles", rows="count(*)"
    )
    if not metrics["rows"]:
        return materialized.withColumn("cluster_id", lit(0))
    features = materialized.withColumn("features", array_to_vector(col("profile")))
    # K-means initialization depends on partitioning and row order, so derive both from the data.
    num_partitions = max(math.ceil(metrics["rows"] / _PROFILES_PER_TASK), _MIN_TASKS)
    partitioned = features.repartition(num_partitions, "category").sortWithinPartitions(
        "category"
    )

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct profiles than clusters.
        return KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id"
        ).fit(partitioned)

    models = map_concurrently(materialized.sparkSession, fit, range(num_runs))
    costs = [model.summary.trainingCost for model in models]
    # Runs that converge to the same clusters differ only by floating-point error; use the first.
    is_best = [math.isclose(cost, min(costs), abs_tol=1e-12) for cost in costs]
    return models[is_best.index(True)].transform(features).drop("features")
