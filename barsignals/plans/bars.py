"""Bar jobs: vendor file ingestion, cleaning, aggregation from trades, and data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators import coverage, quality, spikes, trades
from barsignals.operators.bars import (
    adjust_bars,
    implied_actions,
    compute_latest_change,
)
from barsignals.operators.screen import Screen
from barsignals.operators.upsert import upsert
from barsignals.plans.loading import (
    load_daily_and_intraday_bars,
    daily_bars,
    intraday_bars,
    load_listed_tickers,
)
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import bar_files, layouts
from barsignals.sources.inputs import read_table
from barsignals.sources.schemas import OHLCV_COLUMNS
from barsignals.sources.scratch import cached, resolve_output_dir, temporary_results


def bar_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the vendor's bar downloads into one typed table, and quarantine bad lines and unusable files."""
    output = resolve_output_dir(spark, output_dir)
    with cached(
        bar_files.parse_lines(read_table(spark, data_dir, "bar_files"))
    ) as lines:
        layouts.REJECTED_BAR_LINES.within(spark, output).replace(
            bar_files.get_rejected_lines(lines)
        )
        return (
            layouts.FILE_BARS.within(spark, output)
            .replace(bar_files.deduplicate_bars(lines))
            .read()
        )


def bar_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vendor download was usable and how many lines were rejected, to decide what to refetch."""
    return bar_files.build_file_report(
        bar_files.parse_lines(read_table(spark, data_dir, "bar_files"))
    )


def bar_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the vendor's downloads into the clean bar store, and return every stored bar with its merge outcome.

    The first run seeds the store from the delivered bars. A bar from a file always overwrites the stored one.
    """
    daily, intraday = load_daily_and_intraday_bars(spark, data_dir)
    clean_daily = adjust_bars(daily).select(*daily.sized_key(), *OHLCV_COLUMNS)
    clean_intraday = intraday.current_in_order(*OHLCV_COLUMNS).select(
        *intraday.sized_key(), *OHLCV_COLUMNS
    )
    store = layouts.BAR_STORE.within(spark, resolve_output_dir(spark, output_dir)).seed(
        clean_daily.union(clean_intraday)
    )
    merged = upsert(
        store,
        bar_files.deduplicate_bars(
            bar_files.parse_lines(read_table(spark, data_dir, "bar_files"))
        ),
    )
    return store.read().select(*store.layout.key, *OHLCV_COLUMNS, merged.outcome())


def daily_bars_adjusted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one clean bar per ticker and day, adjusted for dividends and splits."""
    table = layouts.ADJUSTED_DAILY_BARS.within(
        spark, resolve_output_dir(spark, output_dir)
    )
    return table.replace(adjust_bars(daily_bars(spark, data_dir))).read()


def intraday_bars_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest complete version of every 15-minute bar."""
    table = layouts.CLEAN_INTRADAY_BARS.within(
        spark, resolve_output_dir(spark, output_dir)
    )
    return table.replace(
        intraday_bars(spark, data_dir).current_in_order(*OHLCV_COLUMNS, "row_id")
    ).read()


def bars_lookback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return closes and volumes in the screen's lookback: three years of daily and one month of 15-minute bars."""
    screen = Screen.over(*load_daily_and_intraday_bars(spark, data_dir), settings)
    columns = (F.col("close").alias("close_px"), "volume")
    bar_dfs = [
        bars.current_closes().select(*bars.sized_key(), *columns)
        for bars in (screen.daily, screen.intraday)
    ]
    return reduce(DataFrame.union, bar_dfs)


def history_guard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which tickers, listed or not, have enough recent history to be screened, and how fresh it is."""
    return coverage.compute_history_coverage(
        *load_daily_and_intraday_bars(spark, data_dir), settings
    )


def download_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the downloads needed before the next run, to avoid a full reload from the rate-limited vendor."""
    tickers = load_listed_tickers(spark, data_dir, settings)
    return coverage.find_required_downloads(
        tickers, *load_daily_and_intraday_bars(spark, data_dir), settings
    )


@temporary_results()
def tick_bars_15m(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 15-minute bars built from the trade feed, late trades included."""
    bars = trades.build_bars(
        read_table(spark, data_dir, "trade_ticks"), trades.bar_start()
    )
    return (
        layouts.INTRADAY_TRADE_BARS.within(spark, resolve_output_dir(spark, output_dir))
        .replace(bars)
        .read()
    )


@temporary_results()
def tick_bars_1d(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily bars built from the trade feed, late trades included."""
    bars = trades.build_bars(
        read_table(spark, data_dir, "trade_ticks"), trades.bar_day()
    )
    return (
        layouts.DAILY_TRADE_BARS.within(spark, resolve_output_dir(spark, output_dir))
        .replace(bars)
        .read()
    )


def intraday_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 15-minute bars by day and reconcile them with the daily bars that the screen joins them to."""
    return quality.compare_with_daily(
        intraday_bars(spark, data_dir), daily_bars(spark, data_dir)
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all delivered bar rows, reporting how many cleaning drops and how many anomalous bars remain."""
    return reduce(
        DataFrame.union,
        map(quality.account_for_rows, load_daily_and_intraday_bars(spark, data_dir)),
    )


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's 15-minute history, which the indicators silently ignore."""
    return quality.find_gaps(intraday_bars(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor revisions to previously delivered daily bars, which make earlier signals stale."""
    return quality.find_revisions(daily_bars(spark, data_dir))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dividends and splits from the adjusted closes, to check them against the exchange's notices."""
    return daily_bars(spark, data_dir).per_ticker(implied_actions)


def latest_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and its percent change from the previous close."""
    return compute_latest_change(
        daily_bars(spark, data_dir).recent(2).current_closes(), "ticker"
    )


def feed_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trade arrival delay quantiles per ticker, to tune the allowed lateness for live bars."""
    return trades.compute_delay_quantiles(
        read_table(spark, data_dir, "trade_ticks"), settings
    )


def trade_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to neighbouring trades, and recompute their bars' highs and lows without them."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    return spikes.with_bar_extremes(spikes.find_spikes(ticks), ticks)


def active_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active ticker counts per 15-minute interval and cumulatively per day, to detect gaps in the feed."""
    return trades.estimate_active_tickers(read_table(spark, data_dir, "trade_ticks"))
