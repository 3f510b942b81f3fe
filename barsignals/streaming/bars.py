"""Streaming jobs that update bars from the trade feed and from vendor downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions.times import as_event_time
from barsignals.operators import trades
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import bar_files, layouts
from barsignals.sources.schemas import OHLCV_COLUMNS
from barsignals.sources.scratch import cached, resolve_output_dir
from barsignals.sources.tables import WriterStep
from barsignals.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream


def deduplicate_on_time_trades(
    ticks_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate a stream of trades, dropping invalid and late ones. The stream must run in update mode.

    Lateness depends only on a trade's own trade and arrival times, not on micro-batch boundaries. The watermark
    only bounds state retention. It uses arrival time, which the feed is ordered by: with trade time, a single
    far-future timestamp would cause all other trades to be dropped.

    `dropDuplicates` would send every duplicate of a trade to one task. An aggregation combines them before the
    shuffle, and a trade is new if all its occurrences are in the same micro-batch.
    """
    on_time_df = trades.filter_valid_trades(ticks_df).where(~trades.is_late(settings))
    arrivals_df = on_time_df.withColumns(
        {"arrival": as_event_time("received_at"), "batch_time": F.current_timestamp()}
    )
    watermarked_df = arrivals_df.withWatermark(
        "arrival", f"{settings.max_trade_delay_minutes} minutes"
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        watermarked_df.groupBy(*ticks_df.columns, "arrival")
        .agg(is_new)
        .where("is_new")
        .select(ticks_df.columns)
    )


def stream_bars_15m(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Build 15-minute bars incrementally from the trade feed, dropping late trades.

    Each micro-batch's trades are merged into the stored bars, so a bar can be read while it is still open.
    """
    output = resolve_output_dir(spark, output_dir)
    bars_table = layouts.LIVE_BARS.within(spark, output)

    def apply_batch(batch_df: DataFrame, step: WriterStep) -> None:
        bars_table.merge(
            trades.build_partial_bars(batch_df, trades.bar_start()),
            trades.combine_partial_bars,
            step,
        )

    trade_stream = deduplicate_on_time_trades(
        pace.read(spark, data_dir, "trade_ticks"), settings
    )
    run_stream(trade_stream, apply_batch, output, "bars", pace, output_mode="update")
    return trades.finalize_bars(bars_table.read())


def stream_bar_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert vendor downloads into the bar table as they land, in any order, and quarantine invalid lines."""
    output = resolve_output_dir(spark, output_dir)
    bars_table = layouts.FILE_BARS.within(spark, output)
    quarantine = layouts.REJECTED_BAR_LINES.within(spark, output)

    def apply_batch(files_df: DataFrame, step: WriterStep) -> None:
        with cached(bar_files.parse_lines(files_df)) as lines_df:
            quarantine.append(bar_files.get_rejected_lines(lines_df), step)
            bars_table.merge(
                bar_files.deduplicate_bars(lines_df), _merge_by_latest_file, step
            )

    run_stream(
        pace.read(spark, data_dir, "bar_files"), apply_batch, output, "bar_files", pace
    )
    return bars_table.read()


def _merge_by_latest_file(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(name, "file_id").alias(name) for name in (*OHLCV_COLUMNS, "file_id")
    ]
    return stored.unionByName(loaded).groupBy(*bar_files.BAR_KEY).agg(*latest_values)
