"""Research jobs for the screener: condition changes, signal performance and parameter tuning.

If `output_dir` is given, jobs that use stored signals read the signals table in that directory.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators import (
    backtest,
    board,
    correlation,
    learning,
    rank_correlation,
    track_record,
    turning_points,
)
from barsignals.operators.calendar import DateRange
from barsignals.operators.components import connected_components
from barsignals.operators.indicators import MacdLengths
from barsignals.operators.universe import get_latest_lists
from barsignals.plans.loading import (
    load_daily_and_intraday_bars,
    daily_bars,
    intraday_bars,
)
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.inputs import read_table
from barsignals.sources.scratch import materialize
from barsignals.sources.signals import latest_signals, read_signals

MACD_CANDIDATES = tuple(
    MacdLengths(*lengths) for lengths in product((8, 12, 16), (21, 26, 34), (5, 9))
)
HOLDOUT_MONTHS = 6


def intraday_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the verdict for each 15-minute bar from its MACD and the daily values available before it."""
    signals = read_signals(spark, data_dir, output_dir)
    return turning_points.compute_bar_verdicts(
        intraday_bars(spark, data_dir), signals, settings
    )


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15-minute MACD signal line crossovers, where the momentum condition changes."""
    return turning_points.find_macd_crossovers(intraday_bars(spark, data_dir).closes())


def nvi_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's history into stable and weak regimes using the NVI health rule."""
    return turning_points.find_health_regimes(daily_bars(spark, data_dir))


def macd_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alternative MACD lengths with the 12/26/9 baseline on each ticker's 15-minute history."""
    return turning_points.compare_macd_lengths(
        intraday_bars(spark, data_dir).closes(), MACD_CANDIDATES
    )


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the 1-, 5- and 20-session forward returns for each stored buy or sell signal."""
    return track_record.compute_signal_returns(
        read_signals(spark, data_dir, output_dir), daily_bars(spark, data_dir), settings
    )


def signal_hit_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute hit rates by side, holding period and market health on the signal date."""
    return track_record.compute_hit_rates(
        read_signals(spark, data_dir, output_dir), daily_bars(spark, data_dir), settings
    )


def top_pick_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the returns of the daily buy and sell lists with those of all screened tickers."""
    return track_record.compute_pick_returns(
        read_signals(spark, data_dir, output_dir), daily_bars(spark, data_dir), settings
    )


def signal_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the stored verdicts: enter on a rebound, exit on a collapse, and return each position's outcome."""
    positions = backtest.find_positions(
        read_signals(spark, data_dir, output_dir), settings
    )
    return backtest.simulate_trades(positions, daily_bars(spark, data_dir))


def indicator_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sectional rank correlation with forward returns for all indicators, including unused ones."""
    daily, intraday = map(
        rank_correlation.measures_and_returns,
        load_daily_and_intraday_bars(spark, data_dir),
    )
    # Sorting by the grouping keys is fastest with the higher-cardinality column first.
    correlations = rank_correlation.spearman(
        daily.union(intraday), ("bar_ts", "bar_size")
    )
    return correlations.select(
        "bar_size", "bar_ts", "measure", "tickers", "rank_correlation"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare alternative stochastic thresholds with the screener's own over the full stored history."""
    return track_record.compare_thresholds(
        read_signals(spark, data_dir, output_dir), daily_bars(spark, data_dir)
    )


def walk_forward_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit each day's stochastic thresholds using only the outcomes known as of that day."""
    signals = read_signals(spark, data_dir, output_dir)
    return track_record.learn_thresholds(signals, daily_bars(spark, data_dir), settings)


def index_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's sensitivity to each world index displayed alongside the screener."""
    closes = board.get_index_closes(read_table(spark, data_dir, "index_quotes"))
    world_index_closes = closes.join(
        read_table(spark, data_dir, "world_indices"), "index_ticker", "left_semi"
    )
    return correlation.compute_index_sensitivity(
        daily_bars(spark, data_dir), world_index_closes
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group correlated tickers so that pick lists can avoid concentrated exposure."""
    tickers = daily_bars(spark, data_dir).complete().select("ticker").distinct()
    return correlation.group_tickers(
        tickers, _find_comoving_tickers(spark, data_dir, settings)
    )


def diversified_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest day's buy and sell lists with at most one ticker per correlated group."""
    candidates = board.passing(latest_signals(spark, data_dir, output_dir), settings)
    best_per_group = board.select_best_per_group(
        candidates, _find_comoving_tickers(spark, data_dir, settings)
    )
    return board.rank_picks(best_per_group, "trade_date", settings=settings)


def signal_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster signals on the screener's three indicators to find typical setups beyond its two fixed rules."""
    return learning.cluster_setups(
        learning.standardize_setups(read_signals(spark, data_dir, output_dir))
    )


def rebound_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher close five sessions after each daily bar, using its oscillators.

    The last six months are held out from training to show out-of-sample performance.
    """
    daily = daily_bars(spark, data_dir)
    cutoff = DateRange.looking_back(daily.latest_day(), HOLDOUT_MONTHS).start
    examples = materialize(
        learning.build_rebound_examples(daily.closes().series(), cutoff),
        "rebound-examples",
    )
    probability = learning.fit_rebound_probability(
        examples.where(F.col("fold") == learning.TRAIN)
    )
    return examples.select(
        "ticker", "bar_date", "fold", "label", probability.alias("probability")
    )


def _find_comoving_tickers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Map each ticker in a correlated group to the group's first ticker, which itself gets no row."""
    latest_lists = get_latest_lists(
        read_table(spark, data_dir, "symbol_lists"), settings
    )
    edges = correlation.build_correlation_edges(
        daily_bars(spark, data_dir).closes().series(), latest_lists
    )
    return connected_components(edges).toDF("ticker", "group_ticker")
