"""Jobs that validate symbol list downloads and build the ticker universe."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators import universe
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import layouts, symbol_lists
from barsignals.sources.inputs import read_table
from barsignals.sources.scratch import cached, resolve_output_dir

log = logging.getLogger(__name__)


def symbol_list_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list download's validation outcome and, if it is valid, its entry count."""
    parsed = symbol_lists.parse_downloads(read_table(spark, data_dir, "symbol_lists"))
    return parsed.select(
        "download_id",
        "list_id",
        "outcome",
        F.array_size("tickers").cast("bigint").alias("entries"),
    )


def symbol_list_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load valid list downloads into a ticker table and quarantine the rest with their rejection reason."""
    output_path = resolve_output_dir(spark, output_dir)
    with cached(
        symbol_lists.parse_downloads(
            read_table(spark, data_dir, "symbol_lists"), settings
        )
    ) as parsed:
        layouts.REJECTED_LISTS.within(spark, output_path).replace(
            parsed.where(~symbol_lists.is_usable())
        )
        return (
            layouts.LIST_ENTRIES.within(spark, output_path)
            .replace(symbol_lists.explode_list_entries(parsed))
            .read()
        )


def symbol_universe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    list_file: str | None = None,
) -> DataFrame:
    """Return the tickers to screen per list: its latest download or the fallback tickers, plus the extra funds.

    If `list_file` is given, that CSV file is the only list. Lists that use the fallback are written to a table.
    """
    latest_lists = universe.get_latest_lists(
        symbol_lists.read_downloads(spark, data_dir, list_file), settings
    )
    fallback_table = layouts.FALLBACK_LISTS.within(
        spark, resolve_output_dir(spark, output_dir)
    )
    fallback_count = (
        fallback_table.replace(latest_lists.where(~symbol_lists.is_usable()))
        .read()
        .count()
    )
    if fallback_count:
        log.warning(
            "%d lists fell back to the default tickers; see %s",
            fallback_count,
            fallback_table.path,
        )
    return universe.explain_members(latest_lists, settings)


def universe_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return when each ticker joined and left each list, for point-in-time membership lookups."""
    return universe.build_membership_history(
        read_table(spark, data_dir, "symbol_lists"), settings
    )
