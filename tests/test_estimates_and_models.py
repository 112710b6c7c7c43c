"""Tests for approximate queries and models: error bounds, holdout accuracy and reproducibility."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import isfinite
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ledgerspark.analytics import queries
from ledgerspark.analytics.accounts import (
    evaluate_accuracy,
    predict_accounts,
    train_model,
)
from ledgerspark.analytics.estimates import (
    estimate_amount_quantiles,
    estimate_distinct_lines,
    find_frequent_categories,
    build_line_sketches,
)
from ledgerspark.analytics.forecasts import evaluate_forecasts, forecast_seasonal
from ledgerspark.analytics.seasons import cluster_profiles
from ledgerspark.operators.cleaning import valid_rows
from ledgerspark.sources.inputs import read_bronze, read_entries
from ledgerspark.statements import OUTLAYS, REVENUES, STATEMENTS
from tests import made_up
from tests.compare import collect_sorted_rows

START = date(2024, 10, 1)
NEW_FROM = date(2023, 10, 1)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def valid(spark, data_dir, statement, *columns):
    return collect_sorted_rows(
        valid_rows(read_bronze(spark, data_dir, statement), statement), *columns
    )


def monthly_net_cost(spark, data_dir):
    monthly_totals = defaultdict(Counter)
    entries_df = read_entries(spark, data_dir, REVENUES)
    for agency, entry_date, amount in collect_sorted_rows(
        entries_df, "category", "date", "amount"
    ):
        monthly_totals[agency][entry_date.replace(day=1)] += amount
    return monthly_totals


def test_approx_distinct_line_items_are_within_five_percent(spark, data_dir):
    lines_by_group = defaultdict(list)
    for year, account, line in valid(
        spark, data_dir, OUTLAYS, "fiscal_year", "category", "line"
    ):
        if year is not None and line is not None:
            for key in ((2, year, account), (1, year, None), (0, None, None)):
                lines_by_group[key].append(line)
    estimates = collect_sorted_rows(queries.approx_distinct_line_items(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        k: len(v) for k, v in lines_by_group.items()
    }
    for row in estimates:
        assert row[4] == pytest.approx(
            len(set(lines_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for statement in STATEMENTS:
        for year, amount in valid(spark, data_dir, statement, "fiscal_year", "amount"):
            amounts_by_group[statement.name, year].append(amount)
    quantiles = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(amounts_by_group)
    for table, year, percent, count, amount in quantiles:
        amounts = amounts_by_group[table, year]
        assert count == len(amounts)
        assert amount in amounts
        assert bisect_left(amounts, amount) <= (percent / 100 + 0.001) * count + 1
        assert bisect_right(amounts, amount) >= (percent / 100 - 0.001) * count - 1


def test_approx_frequent_agencies_are_within_error_bounds(spark, data_dir):
    counts = Counter(name for (name,) in valid(spark, data_dir, REVENUES, "category"))
    estimates = collect_sorted_rows(queries.approx_frequent_agencies(spark, data_dir))
    assert {row[0] for row in estimates} >= {
        n for n in counts if counts[n] >= counts.total() / 100
    }
    for name, estimate, total in estimates:
        assert total == counts.total()
        assert counts[name] >= 0.009 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(0, 1_000_000, 1, 7).selectExpr(
        "2024L AS fiscal_year",
        "CASE WHEN id % 100 = 0 THEN '' WHEN id < 9000 THEN 'short' ELSE string(id) END category",
        "string(id % 300000) AS line",
        "CAST(id * 7919 % 1000000 AS decimal(28,4)) AS amount",
    )
    assert collect_sorted_rows(find_frequent_categories(df)) == [
        ("", pytest.approx(10_000, abs=500), 1_000_000)
    ]
    line_counts_df = estimate_distinct_lines(
        build_line_sketches(df.withColumn("category", expr("amount % 3")))
    )
    assert line_counts_df.filter(
        "level = 0"
    ).first().approx_line_items == pytest.approx(300_000, rel=0.05)
    quantiles = dict(
        collect_sorted_rows(
            estimate_amount_quantiles(df, ["fiscal_year"], [1, 50]), "percent", "amount"
        )
    )
    assert quantiles == pytest.approx({1: 10_000, 50: 500_000}, abs=1000)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    monthly_totals = monthly_net_cost(spark, medium_dir)
    forecasts = collect_sorted_rows(queries.net_cost_forecast(spark, medium_dir))
    history_lengths = {
        agency: sum(month < START for month in totals)
        for agency, totals in monthly_totals.items()
    }
    assert Counter(row[0] for row in forecasts) == {
        a: 12 for a in history_lengths if history_lengths[a] >= 24
    }
    model_errors, baseline_errors = [], []
    for agency, month, training_months, forecast, actual in forecasts:
        assert (training_months, actual) == (
            history_lengths[agency],
            monthly_totals[agency].get(month),
        )
        prior_year_amount = monthly_totals[agency].get(
            month.replace(year=month.year - 1)
        )
        if actual and prior_year_amount is not None:
            model_errors.append(abs(forecast / float(actual) - 1))
            baseline_errors.append(abs(float(prior_year_amount / actual) - 1))
    assert len(model_errors) >= 1000
    assert median(model_errors) <= 0.8 * median(baseline_errors)

    metrics_df = evaluate_forecasts(
        forecast_seasonal(read_entries(spark, medium_dir, REVENUES), START)
    )
    assert metrics_df.first() == pytest.approx(
        (len(model_errors), median(model_errors), median(baseline_errors)), rel=0.01
    )


def test_forecast_ignores_outliers_and_holdout_months(spark):
    def true_amount(t):
        return -100 * 1.01**t * (3 if t % 12 == 11 else 1)

    def make_entry(category, t, amount):
        return category, date(2024 + (t + 9) // 12, (t + 9) % 12 + 1, 15), float(amount)

    outlier_factors = {-5: 100, -20: -1, -33: 0} | dict.fromkeys(range(12), 1e6)
    rows = [
        make_entry("negative", t, true_amount(t) * outlier_factors.get(t, 1))
        for t in range(-48, 12)
    ]
    rows += [make_entry("zeros", t, 0) for t in range(-24, 0)]
    rows += [
        make_entry("yearly refund", t, 5 if t % 12 else -40) for t in range(-24, 0)
    ]
    rows += [
        make_entry("ancient boom", t, 8.0 ** (t + 20_000))
        for t in range(-20_000, -19_976)
    ]
    entries_df = spark.createDataFrame(
        rows, "category string, date date, amount double"
    )
    forecasts = defaultdict(list)
    for category, _, _, forecast, *_ in collect_sorted_rows(
        forecast_seasonal(entries_df, START)
    ):
        forecasts[category].append(forecast)
    assert forecasts["negative"] == pytest.approx([true_amount(t) for t in range(12)])
    assert forecasts["zeros"] == [0] * 12
    assert forecasts["yearly refund"] == [-40] + [5] * 11
    assert len(forecasts["ancient boom"]) == 12
    assert all(map(isfinite, forecasts["ancient boom"]))


def test_account_predictions_beat_majority_class_baseline(spark, medium_dir, configure):
    account_by_line, first_dates = {}, {}
    entries_df = read_entries(spark, medium_dir, OUTLAYS).filter("line IS NOT NULL")
    for _, line, account, entry_date in collect_sorted_rows(
        entries_df, "arrival_seq", "line", "category", "date"
    ):
        account_by_line.setdefault(line, account)
        first_dates[line] = min(entry_date, first_dates.get(line, entry_date))
    holdout_labels = {
        line: account_by_line.pop(line)
        for line, first_date in first_dates.items()
        if first_date >= NEW_FROM
    }
    ((majority_class, _),) = Counter(account_by_line.values()).most_common(1)

    predictions = collect_sorted_rows(
        queries.line_item_account_prediction(spark, medium_dir)
    )
    assert {row[0]: row[1] for row in predictions} == holdout_labels
    assert all(
        row[2] in account_by_line.values() and 0 < row[3] <= 1 for row in predictions
    )
    baseline_accuracy = mean(
        account == majority_class for account in holdout_labels.values()
    )
    assert mean(row[1] == row[2] for row in predictions) >= baseline_accuracy + 0.25

    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        collect_sorted_rows(queries.line_item_account_prediction(spark, medium_dir))
        == predictions
    )


def test_unseen_text_falls_back_to_majority_class(spark):
    train_df = spark.sql(
        """VALUES ('Office rent', 'Premises'), ('Depot RENT', 'Premises'),
        ('Wages', 'Staff'), ('Bonus', 'Staff'), ('Leave', 'Staff') AS t (line, account)"""
    )
    holdout_df = spark.sql("""VALUES ('', 'Staff'), ('Never seen', 'Other'),
        (repeat('and ', 5000) || 'rent', 'Premises') AS t (line, actual_account)""")
    model = train_model(train_df)
    predictions_df = predict_accounts(holdout_df.select("line"), model).join(
        holdout_df, "line"
    )
    assert [row[1] for row in collect_sorted_rows(predictions_df)] == [
        "Staff",
        "Staff",
        "Premises",
    ]
    assert evaluate_accuracy(predictions_df, model).first() == pytest.approx(
        (3, 2 / 3, 1 / 3)
    )


def test_prediction_is_null_without_training_data(spark, tmp_path):
    outlays = made_up.bronze(OUTLAYS, [("2024-01-31", "2024", "Premises", "Rent", "1")])
    input_dir = made_up.write_data_dir(tmp_path, {"bronze_outlays": outlays})
    predictions_df = queries.line_item_account_prediction(spark, input_dir)
    assert collect_sorted_rows(predictions_df) == [("Rent", "Premises", None, None)]


def test_seasonal_clusters_are_compact_and_deterministic(spark, data_dir, configure):
    profiles = {}
    for agency, totals in monthly_net_cost(spark, data_dir).items():
        amounts_by_month = [
            [abs(x) for m, x in totals.items() if (m.month + 2) % 12 == i]
            for i in range(12)
        ]
        if (
            all(amounts_by_month)
            and (
                medians := np.array(
                    [float(median(amounts)) for amounts in amounts_by_month]
                )
            ).any()
        ):
            profiles[agency] = medians / medians.sum()
    assignments = collect_sorted_rows(queries.agency_season_clusters(spark, data_dir))
    assert [row[0] for row in assignments] == sorted(profiles)
    for agency, september_share, cluster_id, distance in assignments:
        centroid = np.mean(
            [profiles[row[0]] for row in assignments if row[2] == cluster_id], axis=0
        )
        assert 0 <= cluster_id < 5
        assert september_share == pytest.approx(profiles[agency][11])
        assert distance == pytest.approx(np.linalg.norm(profiles[agency] - centroid))
    total_sum_of_squares = len(profiles) * np.var(list(profiles.values()), axis=0).sum()
    assert sum(row[3] ** 2 for row in assignments) <= 0.6 * total_sum_of_squares

    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 5)
    assert (
        collect_sorted_rows(queries.agency_season_clusters(spark, data_dir))
        == assignments
    )


def test_identical_profiles_share_one_persisted_centroid(spark, warehouse):
    profiles_df = spark.range(7).selectExpr(
        "string(id) category", "array_repeat(1 / 12, 12) profile"
    )
    centroids_table = warehouse.table("analytics", "means")
    assert (
        len(
            set(
                collect_sorted_rows(
                    cluster_profiles(profiles_df, centroids_table, 5), "cluster_id"
                )
            )
        )
        == 1
    )
    assert collect_sorted_rows(centroids_table.read(), "members", "mean_profile") == [
        (7, pytest.approx([1 / 12] * 12))
    ]
