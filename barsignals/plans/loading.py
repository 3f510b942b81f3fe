"""Input loaders shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators.bars import BarDeliveries
from barsignals.operators.universe import get_universe_tickers
from barsignals.settings import Settings
from barsignals.sources.inputs import read_table
from barsignals.sources.symbol_lists import read_downloads


def daily_bars(spark: SparkSession, data_dir: str) -> BarDeliveries:
    return BarDeliveries.daily(read_table(spark, data_dir, "daily_bars"))


def intraday_bars(spark: SparkSession, data_dir: str) -> BarDeliveries:
    return BarDeliveries.intraday(read_table(spark, data_dir, "intraday_bars"))


def load_daily_and_intraday_bars(
    spark: SparkSession, data_dir: str
) -> tuple[BarDeliveries, BarDeliveries]:
    return daily_bars(spark, data_dir), intraday_bars(spark, data_dir)


def load_listed_tickers(
    spark: SparkSession, data_dir: str, settings: Settings, list_file: str | None = None
) -> DataFrame:
    return get_universe_tickers(read_downloads(spark, data_dir, list_file), settings)
