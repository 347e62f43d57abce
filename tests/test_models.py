"""Test models against exact solutions and held-out quarters, and check for leakage of post-cutoff data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartermill.plans import models
from quartermill.plans.models import SHARE_COLUMNS, cluster_shares
from tests.support import (
    assert_same,
    at,
    create_df,
    append_landing_tables,
    collect_sorted_rows,
)


def history(records):
    """Build ``estimate_history`` rows from ``(tic, quarters since 2018Q1, source, eps, revenue)`` tuples."""
    return [
        (
            load_id,
            at("2024-04-01"),
            tic,
            f"{2018 + quarter // 4}Q{quarter % 4 + 1}",
            source,
            "",
            eps,
            revenue,
        )
        for load_id, (tic, quarter, source, eps, revenue) in enumerate(records)
    ]


@pytest.fixture(scope="module")
def other_results_from_2023(spark, sample_tables, tmp_path_factory):
    """Write a repartitioned copy of the sample history with dummy actuals from 2023 onwards."""
    history_df = spark.read.parquet(f"{sample_tables}/estimate_history.parquet")
    is_holdout_actual = (F.col("source") == "Actual") & (
        F.col("calendar_qrt") >= "2023Q1"
    )
    overrides = {
        name: F.when(is_holdout_actual, 7.0).otherwise(F.col(name))
        for name in ("eps", "revenue")
    }
    landing_dir = tmp_path_factory.mktemp("other-results")
    history_df.withColumns(overrides).repartition(5).write.parquet(
        f"{landing_dir}/estimate_history.parquet"
    )
    return str(landing_dir)


def assert_good_clusters(rows):
    points = np.array([row[1:5] for row in rows])
    clusters = np.array([row[5] for row in rows])

    def compute_squared_distances(labels):
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_dist = ((points - [centroids[label] for label in labels]) ** 2).sum(
            axis=1
        )
        return assigned_dist, np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
            axis=0,
        )

    assigned_dist, nearest_dist = compute_squared_distances(clusters)
    assert set(clusters) <= {0, 1, 2, 3}
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.99
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(points.argmax(axis=1))[0].sum() + 1e-12
    )


@pytest.mark.parametrize(("spread", "n_clusters"), [(0.1, 4), (0, 1)])
def test_clustering_when_all_tickers_peak_in_same_quarter(spark, spread, n_clusters):
    rng = random.Random(1)
    shares = [
        (f"T{i}", *(0.1 + rng.random() * spread for _ in range(3)), 0.6)
        for i in range(60)
    ]
    schema = "tic string, " + ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    rows = collect_sorted_rows(cluster_shares(create_df(spark, shares, schema)))
    assert_good_clusters(rows)
    assert len({row[5] for row in rows}) == n_clusters


def test_classifier_handles_single_class_training_data(spark, tmp_path):
    eps_by_source = {"Actual": 2.0, "Crowd": 1.0, "Wall_St.": 1.0}
    rows = history(
        ("A", quarter, source, eps, None)
        for quarter in (0, 20)
        for source, eps in eps_by_source.items()
    )
    probabilities_df = models.beat_classifier(
        spark, append_landing_tables(tmp_path, estimate_history=rows)
    )
    assert_same(probabilities_df, [("A", "2023Q1", True, 2 / 3)])


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_tables, other_results_from_2023
):
    forecasts_df = models.revenue_forecast(spark, sample_tables)
    actual, naive, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(forecasts_df.dropna())]
    ).T
    assert np.median(abs(predicted / actual - 1)) < 0.7 * np.median(
        abs(naive / actual - 1)
    )
    perturbed_df = models.revenue_forecast(spark, other_results_from_2023)
    assert_same(
        perturbed_df.drop("actual_revenue"), forecasts_df.drop("actual_revenue")
    )


def test_forecast_ignores_revenue_outlier_in_wrong_unit(spark, tmp_path):
    def expected_revenue(quarter):
        return 100 * 1.02**quarter * (1.5 if quarter % 4 == 3 else 1)

    rows = history(
        (
            "A",
            quarter,
            "Actual",
            None,
            expected_revenue(quarter) * (1000 if quarter == 17 else 1),
        )
        for quarter in range(12, 20)
    )
    forecasts = sorted(
        models.revenue_forecast(
            spark, append_landing_tables(tmp_path, estimate_history=rows)
        ).collect()
    )
    assert [row.forecast_revenue for row in forecasts] == pytest.approx(
        [expected_revenue(quarter) for quarter in range(20, 24)]
    )
