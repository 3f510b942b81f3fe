"""Tests for the ML models against NumPy reference models fitted on the same data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from barsignals.definitions import build_sql_definition
from barsignals.plans.research import rebound_model, signal_clusters
from tests.support import assert_same_rows, query_duckdb, collect_tuples, write_tables

Z_SCORE_COLUMNS = ["z_stoch", "z_macd", "z_nvi"]
OSCILLATORS = ["rsi_2", "rsi_14", "stoch_k", "stoch_d"]


@pytest.fixture(params=["odd_market", "sample_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_kmeans_cost(
    points: np.ndarray, n_clusters: int = 6, n_init: int = 30
) -> float:
    """Return the lowest cost over `n_init` k-means runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < n_clusters:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def reference_logistic_probabilities(examples: pd.DataFrame) -> np.ndarray:
    features = np.column_stack([np.ones(len(examples)), examples[OSCILLATORS] / 100])
    is_training = (examples["fold"] == "train").to_numpy()
    x = features[is_training]
    y = examples["label"][is_training].to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (fitted * (1 - fitted)) @ x, x.T @ (y - fitted)
        )
    return 1 / (1 + np.exp(-features @ weights))


def test_clusters_converge_with_cost_close_to_reference_kmeans(spark, market):
    result = signal_clusters(spark, market)
    z_scores_sql = """
        SELECT ticker, trade_date, (COLUMNS('^[abc]$') - avg(COLUMNS('^[abc]$')) OVER ())
                                   / stddev_pop(COLUMNS('^[abc]$')) OVER ()
        FROM (SELECT *, stoch_k AS a, (macd_black - macd_red) / price AS b, (nvi_black - nvi_red) / nvi_red AS c
              FROM daily_signals)
        WHERE isfinite(price + stoch_k + macd_black + macd_red + nvi_black + nvi_red) AND price > 0 AND nvi_red > 0"""
    assert_same_rows(
        collect_tuples(result.drop("cluster_no")),
        collect_tuples(query_duckdb(market, z_scores_sql)),
    )

    result_pdf = result.toPandas()
    assert set(result_pdf["cluster_no"]) == set(range(6))
    points = result_pdf[Z_SCORE_COLUMNS].to_numpy()
    distances = squared_distances(
        points, result_pdf.groupby("cluster_no")[Z_SCORE_COLUMNS].mean().to_numpy()
    )
    assigned_distances = distances[np.arange(len(result_pdf)), result_pdf["cluster_no"]]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 1.2 * best_kmeans_cost(points)


def test_distinct_points_limit_cluster_count_and_constant_features_have_zero_z_score(
    spark, tmp_path
):
    base_row = {
        "trade_date": date(2025, 3, 31),
        "price": 0.3,
        "macd_black": 0.1,
        "macd_red": 0.0,
    }
    rows = [
        base_row
        | {"ticker": f"T{n}", "stoch_k": n % 2 * 50.0, "nvi_black": 1.1, "nvi_red": 1.0}
        for n in range(20)
    ]
    result = signal_clusters(spark, write_tables(tmp_path, daily_signals=rows))
    distinct_points_df = result.select(*Z_SCORE_COLUMNS, "cluster_no").distinct()
    assert_same_rows(
        collect_tuples(distinct_points_df.drop("cluster_no")),
        [(-1.0, 0.0, 0.0), (1.0, 0.0, 0.0)],
    )
    assert distinct_points_df.select("cluster_no").distinct().count() == 2


def test_rebound_model_log_loss_matches_newton_baseline_on_train_and_holdout(
    spark, market
):
    examples_sql = f"""
        SELECT ticker, bar_ts::DATE AS bar_date,
               if(lead(bar_ts, 5) OVER bars <= max(bar_ts) OVER () - INTERVAL 6 MONTH, 'train', 'score') AS fold,
               (lead(price, 5) OVER bars > price)::INT AS label, {", ".join(OSCILLATORS)}
        FROM ({build_sql_definition("indicator_history")}) WHERE bar_size = '1d'
        WINDOW bars AS (PARTITION BY ticker ORDER BY bar_ts)
        QUALIFY {" + ".join(OSCILLATORS)} IS NOT NULL"""
    expected = query_duckdb(market, examples_sql)
    result = rebound_model(spark, market)
    assert_same_rows(
        collect_tuples(result.drop("probability")),
        collect_tuples(expected.drop_columns(OSCILLATORS)),
    )

    predictions_pdf = expected.to_pandas().merge(
        result.select("ticker", "bar_date", "probability").toPandas()
    )
    assert predictions_pdf["probability"].between(0, 1, inclusive="neither").all()
    folds = (
        predictions_pdf.assign(
            baseline=reference_logistic_probabilities(predictions_pdf)
        )
        .dropna()
        .groupby("fold")
    )
    assert len(folds) == 2
    for _, fold in folds:
        assert (
            log_loss(fold["label"], fold["probability"])
            <= log_loss(fold["label"], fold["baseline"]) + 0.001
        )


@pytest.mark.parametrize("job", [signal_clusters, rebound_model])
def test_empty_input_returns_no_rows(spark, empty_market, job):
    assert job(spark, empty_market).isEmpty()
