"""Refresh the day's signals incrementally as bars arrive, instead of repeating full runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators.bars import BarDeliveries
from barsignals.operators.board import select_signal_values
from barsignals.operators.calendar import DateRange
from barsignals.operators.history import History
from barsignals.operators.screen import Screen
from barsignals.operators.upsert import upsert
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import layouts
from barsignals.sources.schemas import DAILY, INTRADAY
from barsignals.sources.scratch import materialize, resolve_output_dir
from barsignals.sources.tables import WriterStep, Table
from barsignals.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream


def stream_screen_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update a signals table for all tickers as bars arrive, and return its rows for the final run date.

    Two narrow tables store the latest complete version of every bar, so late and revised bars are always included.
    Only partitions within the lookback windows are read. Within a day, only tickers that received a bar are
    screened again. A new run date shifts every lookback window, so it triggers a refresh of all tickers.
    """
    output = resolve_output_dir(spark, output_dir)
    daily_table = layouts.DAILY_DELIVERIES.within(spark, output)
    intraday_table = layouts.INTRADAY_DELIVERIES.within(spark, output)
    signals_table = layouts.LIVE_SIGNALS.within(spark, output)

    def build_current_screen() -> Screen:
        run_date = (
            daily_table.read(daily_table.periods[-1:]).agg(F.max("bar_date")).first()[0]
        )
        years = DateRange.looking_back(run_date, settings.daily_months).periods("%Y")
        months = DateRange.looking_back(run_date, settings.intraday_months).periods(
            "%Y%m"
        )
        daily = BarDeliveries(daily_table.read(years), DAILY, "bar_date", "close")
        intraday = BarDeliveries(
            intraday_table.read(months), INTRADAY, "bar_ts", "close"
        )
        return Screen.over(daily, intraday, settings, run_date)

    def read_run_date_signals(screen: Screen) -> DataFrame:
        return signals_table.read(signals_table.periods[-1:]).where(
            F.col("trade_date") == screen.run_date
        )

    def apply_batch(batch_df: DataFrame, step: WriterStep) -> None:
        is_daily = F.col("bar_size") == DAILY
        _upsert_versions(
            daily_table,
            batch_df.where(is_daily).withColumn(
                "bar_date", F.col("bar_ts").cast("date")
            ),
            step,
        )
        _upsert_versions(intraday_table, batch_df.where(~is_daily), step)
        screen = build_current_screen()
        if not read_run_date_signals(screen).isEmpty():
            screen = screen.narrowed_to(
                materialize(batch_df.select("ticker").distinct(), "fresh-tickers")
            )
        upsert(signals_table, screen.signal_rows(), step)

    daily_stream = _select_delivery_columns(
        BarDeliveries.daily(pace.read(spark, data_dir, "daily_bars"))
    )
    intraday_stream = _select_delivery_columns(
        BarDeliveries.intraday(pace.read(spark, data_dir, "intraday_bars"))
    )
    run_stream(
        daily_stream.union(intraday_stream), apply_batch, output, "screen_refresh", pace
    )
    return select_signal_values(read_run_date_signals(build_current_screen()))


def _upsert_versions(table: Table, incoming_df: DataFrame, step: WriterStep) -> None:
    """Upsert each bar's latest version. Backlogs can be any size, so deduplication tasks scale with the row count."""
    key = list(table.layout.key)
    value_columns = ("close", "volume", "row_id")

    def select_latest_version(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        value_exprs = [
            f"if(stored.row_id > new.row_id, stored.{name}, new.{name}) AS {name}"
            for name in value_columns
        ]
        return (
            new_df.alias("new")
            .join(stored_df.alias("stored"), key, "left")
            .selectExpr(*key, *value_exprs)
        )

    ticker_column, time_column = key
    versions = History(
        incoming_df.select(*key, *value_columns),
        (ticker_column,),
        (time_column,),
        version="row_id",
    )
    table.merge(versions.apply(lambda series: series.rows), select_latest_version, step)


def _select_delivery_columns(deliveries: BarDeliveries) -> DataFrame:
    close = F.col(deliveries.close).alias("close")
    return deliveries.complete().select(
        *deliveries.sized_key(), close, "volume", "row_id"
    )
