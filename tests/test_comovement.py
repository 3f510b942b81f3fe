"""Test clustering of correlated tickers against all-pairs correlation and reference connected components."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from barsignals.operators.components import connected_components
from barsignals.operators.correlation import build_correlation_edges
from barsignals.operators.series import Series
from tests.support import make_df, collect_tuples


def reference_connected_components(edges) -> dict:
    """Map each node to the minimum node in its connected component, omitting self-mappings."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(19)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (950, 950),
        (7, 8),
        (8, 7),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(120)
    ]
    components_df = connected_components(make_df(spark, "one int, other int", edges))
    assert sorted(collect_tuples(components_df)) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize(("list_size", "block_tickers"), [(63, 8), (13, 160)])
def test_tiled_correlation_matches_all_pairs_components_within_lists(
    spark, list_size, block_tickers
):
    rng = np.random.default_rng(23)
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(80)]
    factor_returns = rng.normal(0, 0.02, (6, len(days)))
    prices = {
        f"T{i:02d}": 100
        * np.cumprod(1 + factor_returns[i % 6] + rng.normal(0, 0.011, len(days)))
        for i in range(60)
    } | {
        "FLAT": np.full(len(days), 7.0),
        "DOUBLING": 2.0 ** np.arange(len(days)),
        "TOO": 4.0 ** np.arange(len(days)),
    }
    closes = pd.DataFrame(prices, index=days)
    closes.iloc[:, :60] = closes.iloc[:, :60].mask(rng.random((len(days), 60)) < 0.03)

    returns = closes.apply(lambda series: series.dropna().pct_change())
    correlations = returns.corr(min_periods=73).stack()
    ticker_lists = [
        list(prices)[start : start + list_size]
        for start in range(0, len(prices), list_size - 1)
    ]
    pairs = correlations[correlations >= 0.8].index
    expected = reference_connected_components(
        pair
        for pair in pairs
        if any(set(pair) <= set(tickers) for tickers in ticker_lists)
    )

    bars_df = make_df(
        spark,
        "bar_date date, ticker string, close double",
        closes.stack().reset_index().values.tolist(),
    )
    list_rows = list(
        enumerate(
            [*([*tickers, tickers[0], "ABSENT"] for tickers in ticker_lists), [], None]
        )
    )
    lists_df = spark.createDataFrame(list_rows, "list_id int, tickers array<string>")
    edges = collect_tuples(
        build_correlation_edges(
            Series(bars_df, ("ticker",), ("bar_date",)),
            lists_df,
            min_days=73,
            block_tickers=8,
        )
    )
    assert 5 < len(expected) < 54 and reference_connected_components(edges) == expected
