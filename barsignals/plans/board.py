"""Read-only dashboard views of the stored signals and the world indices.

With `output_dir`, these read the signals table that the jobs write there; without it, the input table. If the
table is empty or unreadable, views of the latest day log that there is no data and return no rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions import rules
from barsignals.operators import board, signal_history, universe
from barsignals.operators.skew import skew_join
from barsignals.plans.loading import load_listed_tickers
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.inputs import read_table
from barsignals.sources.signals import latest_signals, read_signals

# Default search patterns for `symbol_search`.
SAVED_SEARCHES = ("", "zor", "Fund", "bank|mira", "^k.*n[.]ns$", "&", r"^\d", "qqq")


def signal_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest day's top buy and sell candidates, with verdicts, price labels and market health."""
    return board.build_board(latest_signals(spark, data_dir, output_dir), settings)


def index_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest level and daily percent change of each world index, with display labels."""
    closes = board.get_index_closes(read_table(spark, data_dir, "index_quotes"))
    return board.compute_index_changes(
        closes, read_table(spark, data_dir, "world_indices")
    ).orderBy("display_order")


def latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest day's signals with display names and the last-updated label."""
    return board.format_for_display(latest_signals(spark, data_dir, output_dir))


def symbol_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches: Sequence[str] = SAVED_SEARCHES,
) -> DataFrame:
    """Search the latest day's signals by ticker text or pattern."""
    return board.search(latest_signals(spark, data_dir, output_dir), searches)


def top_buy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest day's top buy picks, most oversold first."""
    return board.get_top_picks(
        latest_signals(spark, data_dir, output_dir), rules.BUY, settings
    )


def top_sell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest day's top sell picks, most overbought first."""
    return board.get_top_picks(
        latest_signals(spark, data_dir, output_dir), rules.SELL, settings
    )


def top_picks_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top buy and sell picks for every stored day."""
    candidates = board.passing(read_signals(spark, data_dir, output_dir), settings)
    return board.rank_picks(candidates, "trade_date", settings=settings)


def top_picks_by_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest day's top buy and sell picks within each symbol list."""
    candidates = board.passing(latest_signals(spark, data_dir, output_dir), settings)
    lists = universe.get_latest_lists(
        read_table(spark, data_dir, "symbol_lists"), settings
    )
    members = universe.explode_list_members(lists, settings)
    # The extra fund tickers are on every list, which skews the join key.
    return board.rank_picks(
        skew_join(members, candidates, "ticker", "list_id"),
        "list_id",
        settings=settings,
    )


def near_misses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a watch list of the latest day's tickers that fail exactly one condition of a side, with the margin."""
    return board.find_near_misses(latest_signals(spark, data_dir, output_dir), settings)


def market_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the market health flag for every stored day from the proxy ticker's negative volume index."""
    return board.compute_daily_health(
        read_signals(spark, data_dir, output_dir), settings
    )


def list_breadth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each list's market breadth: the health of all its members on each day, rather than of a proxy ticker."""
    memberships = universe.build_membership_history(
        read_table(spark, data_dir, "symbol_lists"), settings
    )
    return signal_history.compute_market_breadth(
        read_signals(spark, data_dir, output_dir), memberships, settings
    )


def stale_tickers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the tickers missing from the board because the latest run stored no row for them."""
    signals = read_signals(spark, data_dir, output_dir)
    return signal_history.find_dropped_tickers(
        signals, load_listed_tickers(spark, data_dir, settings)
    )


def signal_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the buy and sell rules on every stored row."""
    return signal_history.verdicts(read_signals(spark, data_dir, output_dir), settings)


def signal_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the tickers that pass each condition and all three per day and side, and flag no-trade days."""
    return signal_history.count_passes(
        read_signals(spark, data_dir, output_dir), settings
    )


def signal_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find new, ended and reversed signals between consecutive runs."""
    return signal_history.find_verdict_changes(
        read_signals(spark, data_dir, output_dir), settings
    )


def signal_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find each ticker's streaks of consecutive buy or sell signals, with their lengths."""
    return signal_history.find_verdict_streaks(
        read_signals(spark, data_dir, output_dir), settings
    )


def stoch_k_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily quantiles of stochastic %K across the market, to show how selective the thresholds are."""
    return signal_history.compute_stoch_quantiles(
        read_signals(spark, data_dir, output_dir)
    )
