"""Read-side queries: ranked picks, market health and search over stored signals, plus daily index changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import labels, rules
from barsignals.functions.numbers import finite_or_null, nan_as_null
from barsignals.operators.bars import compute_latest_change
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.schemas import SIGNAL_KEY, SIGNAL_VALUE_COLUMNS

PICK_COLUMNS = ("price", "stoch_k", "nvi_black", "macd_black")
# Maps stored column names to display names suffixed with their source bar size.
DISPLAY_NAMES = {
    "price": "price_1d",
    "stoch_k": "stoch_k_1d",
    "macd_black": "macd_black_15m",
    "macd_red": "macd_red_15m",
    "nvi_black": "nvi_black_1d",
    "nvi_red": "nvi_red_1d",
}


def select_signal_values(signals: DataFrame) -> DataFrame:
    """Select the signal key and the six value columns, replacing NaN with null."""
    return signals.select(*SIGNAL_KEY, *SIGNAL_VALUE_COLUMNS).withColumns(
        nan_as_null(*SIGNAL_VALUE_COLUMNS)
    )


def latest_day(signals: DataFrame) -> DataFrame:
    """Return the rows for the latest trade date. The scalar subquery filter is pushed down to the scan."""
    return signals.where(
        F.col("trade_date") == signals.select(F.max("trade_date")).scalar()
    )


def format_for_display(signals: DataFrame) -> DataFrame:
    """Rename signal columns to their display names and add an `update_label` showing the trade date."""
    renamed = select_signal_values(signals).withColumnsRenamed(DISPLAY_NAMES)
    update_label = labels.update_label(F.col("trade_date")).alias("update_label")
    return renamed.select("ticker", *DISPLAY_NAMES.values(), "trade_date", update_label)


def search(signals: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the rows whose ticker matches a pattern, once per matching `search_text`, in a single scan.

    Each pattern is uppercased and then used as an unanchored regular expression, so an empty pattern matches
    everything, and a character class such as \\d becomes its negation.
    """
    match_exprs = [
        F.when(F.col("ticker").rlike(pattern.upper()), pattern)
        for pattern in dict.fromkeys(patterns)
    ]
    matched_pattern = F.explode(F.array(*match_exprs).cast("array<string>")).alias(
        "search_text"
    )
    return (
        select_signal_values(signals)
        .select(matched_pattern, "*")
        .where(F.col("search_text").isNotNull())
    )


def passing(signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows that satisfy the buy or sell rule, with the matching `side`."""
    return signals.withColumn("side", rules.get_signal_side(settings)).where(
        F.col("side").isNotNull()
    )


def get_top_picks(
    signals: DataFrame, side: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one side's top picks, most oversold buys or most overbought sells first, breaking ties by ticker."""
    sort_order = F.asc("stoch_k") if side == rules.BUY else F.desc("stoch_k")
    top_picks = (
        signals.where(rules.build_signal_rule(side, settings).passes)
        .orderBy(sort_order, "ticker")
        .limit(settings.picks_per_side)
    )
    return top_picks.select("ticker", *PICK_COLUMNS).withColumns(
        nan_as_null(*PICK_COLUMNS)
    )


def rank_picks(
    candidates: DataFrame, *group_cols: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top picks per group and side from `passing` rows, with a 1-based `pick_rank`.

    Spark applies the per-group limit in each task before the shuffle, so groups can be any size.
    """
    ranked = candidates.withColumn("pick_rank", _rank_within(*group_cols))
    picks = ranked.where(F.col("pick_rank") <= settings.picks_per_side)
    return picks.select(
        *group_cols, "side", "pick_rank", "ticker", *PICK_COLUMNS
    ).withColumns(nan_as_null(*PICK_COLUMNS))


def select_best_per_group(candidates: DataFrame, ticker_groups: DataFrame) -> DataFrame:
    """Filter one day's `passing` rows to the top-ranked ticker per side and `group_ticker`.

    `ticker_groups` maps tickers to their group, omitting each group's first or only ticker.
    """
    grouped = candidates.join(ticker_groups, "ticker", "left")
    ranked = grouped.withColumn(
        "group_rank", _rank_within(F.coalesce("group_ticker", "ticker"))
    )
    return ranked.where("group_rank = 1").select(candidates.columns)


def find_near_misses(signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return rows that fail exactly one condition of a `side`, with its name (`missing`) and `shortfall`, if known."""

    def build_unmet_conditions(side: str) -> Column:
        conditions = [
            F.when(condition.holds, None).otherwise(
                F.struct(
                    F.lit(name).alias("missing"), condition.shortfall.alias("shortfall")
                )
            )
            for name, condition in rules.build_signal_rule(side, settings)
            ._asdict()
            .items()
        ]
        return F.struct(
            F.lit(side).alias("side"),
            F.array_compact(F.array(*conditions)).alias("unmet"),
        )

    sides = select_signal_values(signals).select(
        *SIGNAL_KEY,
        "price",
        F.inline(F.array(*map(build_unmet_conditions, rules.TRADE_SIDES))),
    )
    near_misses = sides.where("size(unmet) = 1").select(
        *SIGNAL_KEY, "price", "side", F.inline("unmet")
    )
    return near_misses.withColumns(finite_or_null("shortfall"))


def compute_daily_health(
    signals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the proxy ticker's volume index and `health` per trade date. Dates without its row default to bullish."""
    is_proxy = F.col("ticker") == settings.health_proxy
    nvi_cols = ("nvi_black", "nvi_red")
    daily_nvi = signals.groupBy("trade_date").agg(
        *(F.max(F.when(is_proxy, F.col(name))).alias(name) for name in nvi_cols),
        F.bool_or(is_proxy).alias("has_proxy"),
    )
    with_health = daily_nvi.withColumns(
        {
            **nan_as_null(*nvi_cols),
            "health": F.when(F.col("has_proxy"), rules.get_health_label()),
        }
    )
    return with_health.withColumn(
        "market_bullish", ~F.col("health").eqNullSafe(rules.WEAK)
    ).drop("has_proxy")


def build_board(day_signals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a day's picks with verdict, price label and market health. A side without picks gets one NO_TRADE row."""
    sides = compute_daily_health(day_signals, settings).select(
        "trade_date", "health", rules.explode_sides()
    )
    picks = rank_picks(passing(day_signals, settings), "trade_date", settings=settings)
    signal_label = rules.choose_by_side(
        rules.SIGNAL_LABELS[rules.BUY], rules.SIGNAL_LABELS[rules.SELL]
    )
    board = sides.join(picks, ["trade_date", "side"], "left").orderBy(
        "side", "pick_rank"
    )
    return board.select(
        "side",
        F.coalesce("pick_rank", F.lit(0)).alias("pick_rank"),
        "ticker",
        *PICK_COLUMNS,
        F.when(F.col("ticker").isNull(), rules.NO_TRADE)
        .otherwise(signal_label)
        .alias("verdict"),
        labels.price_label(F.col("price")).alias("price_label"),
        "health",
        "trade_date",
    )


def get_index_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest polled `close` per index and day, or null if it isn't finite. Also supports streaming input."""
    latest = quotes.groupBy("index_ticker", "bar_date").agg(
        F.max_by("close_px", F.struct("polled_at", "quote_id")).alias("close")
    )
    return latest.withColumns(finite_or_null("close"))


def compute_index_changes(closes: DataFrame, indices: DataFrame) -> DataFrame:
    """Return the latest level, daily change and display labels for each listed index with at least two daily closes."""
    changes = indices.join(
        compute_latest_change(closes, "index_ticker"), "index_ticker"
    )
    return changes.select(
        *indices.columns,
        "bar_date",
        "price",
        "change_pct",
        labels.level_label(F.col("price")).alias("price_label"),
        labels.change_label(F.col("change_pct")).alias("change_label"),
    )


def _rank_within(*group_cols: Column | str) -> Column:
    """Return the rank of a `passing` row within its group and side."""
    sort_key = rules.choose_by_side(F.col("stoch_k"), -F.col("stoch_k"))
    return F.row_number().over(
        Window.partitionBy(*group_cols, "side").orderBy(sort_key, "ticker")
    )
