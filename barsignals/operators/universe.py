"""The ticker universe to screen: current members, point-in-time members and each list's membership history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.operators.history import History
from barsignals.operators.series import ROW_NO, Series
from barsignals.operators.skew import profile_key_distribution
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.symbol_lists import is_usable, parse_downloads


def get_latest_lists(downloads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the latest download of each list. Older downloads are never used as a fallback, so are not parsed."""
    return parse_downloads(_get_latest_per_group(downloads, "list_id"), settings)


def member_tickers(settings: Settings = DEFAULTS) -> Column:
    """Return the distinct tickers to screen for a parsed download: its own or the fallback, plus the extras."""
    return F.array_union(
        _tickers_or_fallback(settings), _string_array(settings.extra_tickers)
    )


def explode_list_members(lists: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per `list_id` and `ticker` to screen."""
    return lists.select("list_id", F.explode(member_tickers(settings)).alias("ticker"))


def get_universe_tickers(
    downloads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct tickers to screen across all lists."""
    return (
        explode_list_members(get_latest_lists(downloads, settings), settings)
        .select("ticker")
        .distinct()
    )


def explain_members(lists: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return `explode_list_members` rows with their `origin` ('list', 'fallback' or 'extra') and `entries` count."""
    listed = lists.select(
        "list_id", "outcome", _tickers_or_fallback(settings).alias("listed")
    )
    missing_extras = F.array_except(_string_array(settings.extra_tickers), "listed")
    entries = listed.select(
        "list_id",
        "outcome",
        F.size("listed").alias("lines"),
        F.posexplode(F.concat("listed", missing_extras)).alias("place", "ticker"),
    )
    origin = (
        F.when(F.col("place") >= F.col("lines"), "extra")
        .when(is_usable(), "list")
        .otherwise("fallback")
    )
    return entries.groupBy("list_id", "ticker", origin.alias("origin")).agg(
        F.count("*").alias("entries")
    )


def build_universe_intervals(
    downloads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the half-open intervals [`listed_from`, `listed_until`) during which each ticker was in the universe.

    A null `listed_until` means the interval is open-ended. A ticker's intervals overlap if it is on several lists.
    """
    dated = downloads.withColumn("listed_from", F.col("fetched_at").cast("date"))
    daily = Series(
        _get_latest_per_group(dated, "list_id", "listed_from"),
        ("list_id",),
        ("listed_from",),
    )
    parsed = parse_downloads(
        daily.shifted(1, listed_until="listed_from").rows, settings
    )
    return parsed.select(
        F.explode(member_tickers(settings)).alias("ticker"),
        "listed_from",
        "listed_until",
    ).distinct()


def build_membership_history(
    downloads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a list's consecutive usable downloads containing a ticker.

    Consecutive downloads are compared as arrays, so only added and removed tickers are exploded into rows.
    """
    parsed = parse_downloads(downloads, settings).where(is_usable())
    key_stats = profile_key_distribution(downloads, "list_id")
    usable = History(
        parsed, ("list_id",), ("fetched_at", "download_id"), census=key_stats
    )
    changes = History(
        usable.apply(_find_membership_changes),
        ("list_id", "ticker"),
        ("download_no",),
        census=key_stats,
    )
    intervals = changes.select(
        lambda series: series.shifted(1, valid_to="fetched_at", end_no="download_no"),
        "list_id",
        "ticker",
        F.col("download_id").alias("first_download_id"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.expr("bigint(end_no - download_no) AS downloads"),
        "joins",
    )
    return intervals.where("joins").drop("joins")


def _find_membership_changes(usable: Series) -> DataFrame:
    """Return one row per ticker addition or removal.

    Members of a list's last download get a synthetic removal at the next download number, with a null timestamp.
    """
    windowed = usable.numbered().nearby(
        lambda series: series.with_columns(
            before=f"coalesce(lag(tickers) {series.over()}, array())",
            is_last=f"lead(download_id) {series.over()} IS NULL",
        ),
        behind=1,
        ahead=1,
    )

    def build_changes_sql(
        tickers: str, is_addition: bool, download_no: str, fetched_at: str
    ) -> str:
        fields = f"'ticker', t, 'joins', {is_addition}, 'download_no', {download_no}, 'fetched_at', {fetched_at}"
        return f"transform({tickers}, t -> named_struct({fields}))"

    added = build_changes_sql(
        "array_except(tickers, before)", True, ROW_NO, "fetched_at"
    )
    removed = build_changes_sql(
        "array_except(before, tickers)", False, ROW_NO, "fetched_at"
    )
    still_listed = build_changes_sql(
        "if(is_last, array_distinct(tickers), array())", False, f"{ROW_NO} + 1", "NULL"
    )
    return windowed.rows.selectExpr(
        "list_id", "download_id", f"inline(concat({added}, {removed}, {still_listed}))"
    )


def _get_latest_per_group(downloads: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest download per group. Each task keeps only its latest, so the rest are never shuffled."""
    newest_first = Window.partitionBy(*group_cols).orderBy(
        F.desc("fetched_at"), F.desc("download_id")
    )
    return (
        downloads.withColumn("age", F.row_number().over(newest_first))
        .where("age = 1")
        .drop("age")
    )


def _tickers_or_fallback(settings: Settings) -> Column:
    return F.coalesce("tickers", _string_array(settings.fallback_tickers))


def _string_array(values: tuple[str, ...]) -> Column:
    return F.lit(list(values)).cast("array<string>")
