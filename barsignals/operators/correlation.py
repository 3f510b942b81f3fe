"""Daily return correlations between tickers and world indices, and between tickers in the same list."""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import formulas
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.series import PACKED, Series
from barsignals.operators.skew import salted_join
from barsignals.sources.scratch import materialize

MIN_INDEX_DAYS = 20
MIN_SHARED_DAYS = 260
MIN_CORRELATION = 0.8
BLOCK_TICKERS = 512
# Small lists are batched into packs of about the block size divided by this, since most pairs in a pack are unused.
PACKS_PER_BLOCK = 4
# A one-pass variance or correlation within this tolerance of its threshold is recomputed in two passes.
CORRELATION_TOLERANCE = 1e-7

# Pickle the tile functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_daily_returns(closes: Series) -> Series:
    """Compute `gain`, the return since the previous close. Drop first bars and bars whose previous close is 0."""
    returns = closes.shifted(-1, previous="close").with_columns(
        gain=formulas.rate_of_change("close", "previous")
    )
    return returns.with_rows(
        returns.rows.where("gain IS NOT NULL").select(
            *closes.keys, *closes.order, "gain"
        )
    )


def compute_index_sensitivity(
    daily: BarDeliveries, index_closes: DataFrame, min_days: int = MIN_INDEX_DAYS
) -> DataFrame:
    """Compute each ticker's correlation and beta against each index, over the days on which both have a return.

    Of the bars before the first index return, only the latest per ticker is shuffled.
    """
    index_series = Series(index_closes.dropna(), ("index_ticker",), ("bar_date",))
    index_returns = materialize(
        compute_daily_returns(index_series).rows.withColumnRenamed(
            "gain", "index_gain"
        ),
        "index-returns",
    )
    first_day, last_day = index_returns.agg(
        F.min("bar_date"), F.max("bar_date")
    ).first()
    prior_bars = daily.where(F.col("bar_date") < first_day).recent(1)
    bars_in_range = daily.where(F.col("bar_date").between(first_day, last_day))
    closes = Series(
        prior_bars.current_closes().union(bars_in_range.current_closes()),
        ("ticker",),
        ("bar_date",),
    )
    stats_df = (
        compute_daily_returns(closes)
        .rows.join(index_returns, "bar_date")
        .groupBy("ticker", "index_ticker")
        .agg(
            F.expr("count(*) AS shared_days"),
            F.expr("covar_pop(gain, index_gain) AS covariance"),
            F.expr("if(min(gain) < max(gain), stddev_pop(gain), NULL) AS spread"),
            F.expr(
                "if(min(index_gain) < max(index_gain), stddev_pop(index_gain), NULL) AS index_spread"
            ),
        )
    )
    return stats_df.where(F.col("shared_days") >= min_days).selectExpr(
        "ticker",
        "index_ticker",
        "shared_days",
        "try_divide(covariance, spread * index_spread) AS correlation",
        "try_divide(covariance, index_spread * index_spread) AS beta",
    )


def build_correlation_edges(
    closes: Series,
    ticker_lists: DataFrame,
    min_days: int = MIN_SHARED_DAYS,
    min_correlation: float = MIN_CORRELATION,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Build edges that connect exactly those tickers linked by high correlations within a list.

    Ticker pairs are never materialized as rows. Each list is split into blocks of about `block_tickers`, and each
    pair of blocks forms a tile that one task correlates with a few matrix multiplications. A tile emits one edge per
    linked ticker, so even a fully correlated list produces few edges. `ticker_lists` has a `list_id` and an array of
    `tickers`. Lists with identical members are deduplicated, and small lists share a tile.
    """
    returns_df = (
        compute_daily_returns(closes)
        .packed(["gain"], F.count("*").alias("days"))
        .where(F.col("days") >= min_days)
    )
    block_pairs_df = salted_join(
        _pack_members(ticker_lists, block_tickers),
        returns_df,
        "ticker",
        salt_from="pack",
    ).selectExpr(
        "*",
        "int(pmod(xxhash64(ticker), blocks)) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiled_df = block_pairs_df.selectExpr(
        "pack",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "block <= other AS is_row",
        "block >= other AS is_column",
        "ticker",
        "lists",
        f"{PACKED}.bar_date AS days",
        f"{PACKED}.gain AS gains",
    )
    compute_edges = partial(
        _compute_tile_edges, min_days=min_days, min_correlation=min_correlation
    )
    tiles = tiled_df.groupBy("pack", "low_block", "high_block")
    return tiles.applyInArrow(
        lambda tile: compute_edges(tile), "ticker string, linked_ticker string"
    )


def group_tickers(tickers: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Label each of the distinct tickers with its group's root (first) ticker and size.

    `assignments_df` holds the `group_ticker` of every ticker except roots and singletons.
    """
    sizes_df = assignments_df.groupBy("group_ticker").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots_df = sizes_df.withColumn("ticker", F.col("group_ticker"))
    members_df = salted_join(
        assignments_df, sizes_df, "group_ticker", salt_from="ticker"
    ).unionByName(roots_df)
    return tickers.join(members_df, "ticker", "left").selectExpr(
        "ticker",
        "coalesce(group_ticker, ticker) AS group_ticker",
        "coalesce(group_size, 1) AS group_size",
    )


def _pack_members(ticker_lists: DataFrame, block_tickers: int) -> DataFrame:
    """Return `blocks` and `lists` per `pack` and `ticker`. A pack is one large list or several small ones."""
    by_members = ticker_lists.groupBy(
        F.sort_array(F.array_distinct("tickers")).alias("tickers")
    )
    deduplicated_df = materialize(
        by_members.agg(F.min("list_id").alias("list_id")), "distinct-lists"
    )
    list_size = F.size("tickers")
    pack_size = max(block_tickers // PACKS_PER_BLOCK, 1)
    is_small = list_size <= pack_size
    num_packs = (
        deduplicated_df.where(is_small)
        .agg(F.floor(F.sum(list_size) / pack_size) + 1)
        .first()[0]
        or 1
    )
    pack_id = F.when(
        is_small, F.pmod(F.xxhash64("list_id"), F.lit(num_packs))
    ).otherwise(F.col("list_id"))
    members_df = deduplicated_df.select(
        F.struct(is_small.alias("is_shared"), pack_id.alias("number")).alias("pack"),
        F.ceil(list_size / block_tickers).cast("int").alias("blocks"),
        F.explode("tickers").alias("ticker"),
        "list_id",
    )
    return members_df.groupBy("pack", "blocks", "ticker").agg(
        F.collect_list("list_id").alias("lists")
    )


def _compute_tile_edges(
    tile: pa.Table, min_days: int, min_correlation: float
) -> pa.Table:
    returns = _build_return_matrix(tile)
    membership = _build_membership_matrix(tile)
    rows, columns = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("is_row", "is_column")
    )
    is_correlated = _are_correlated(
        returns[rows], returns[columns], min_days, min_correlation
    )
    row_indices, column_indices = np.nonzero(
        is_correlated & (membership[rows] @ membership[columns].T)
    )
    roots = _find_component_roots(
        len(returns), rows[row_indices], columns[column_indices]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(returns)))
    return pa.table(
        {
            "ticker": tile["ticker"].take(non_roots),
            "linked_ticker": tile["ticker"].take(roots[non_roots]),
        }
    )


def _build_return_matrix(tile: pa.Table) -> np.ndarray:
    """Build a ticker-by-day matrix of returns, with NaN for missing values."""
    days = tile["days"].combine_chunks()
    unique_days, day_indices = np.unique(
        days.flatten().cast(pa.int32()).to_numpy(), return_inverse=True
    )
    matrix = np.full((tile.num_rows, len(unique_days)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), day_indices] = (
        tile["gains"].combine_chunks().flatten().to_numpy()
    )
    return matrix


def _build_membership_matrix(tile: pa.Table) -> np.ndarray:
    """Build a ticker-by-list boolean matrix that is true where the ticker belongs to the list."""
    lists = tile["lists"].combine_chunks()
    list_ids, list_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((tile.num_rows, len(list_ids)), bool)
    matrix[lists.value_parent_indices().to_numpy(), list_indices] = True
    return matrix


def _are_correlated(
    left: np.ndarray, right: np.ndarray, min_days: int, min_correlation: float
) -> np.ndarray:
    """Flag the row pairs of `left` and `right` that reach `min_correlation` over at least `min_days` shared days."""
    mask_x = np.isfinite(left).astype(float)
    mask_y = np.isfinite(right).astype(float).T
    x = np.where(mask_x, left, 0.0)
    y = np.where(mask_y, right.T, 0.0)
    with np.errstate(all="ignore"):
        shared_days = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        sum_sq_x = (x * x) @ mask_y
        sum_sq_y = mask_x @ (y * y)
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        is_candidate = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
        nearly_constant = (sq_dev_x < CORRELATION_TOLERANCE * sum_sq_x) | (
            sq_dev_y < CORRELATION_TOLERANCE * sum_sq_y
        )
        is_correlated = is_candidate & (correlation >= min_correlation)
        for i, j in zip(
            *np.nonzero(
                is_candidate
                & (
                    nearly_constant
                    | (abs(correlation - min_correlation) < CORRELATION_TOLERANCE)
                )
            )
        ):
            pair = np.stack([left[i], right[j]])
            pair = pair[:, np.isfinite(pair).all(axis=0)]
            is_correlated[i, j] = (
                np.ptp(pair, axis=1).all()
                and np.corrcoef(pair)[0, 1] >= min_correlation
            )
    return is_correlated


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component within the tile."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
