"""Forward returns of the stored signals, and backtests of alternative thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.functions.numbers import percent_change
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.board import compute_daily_health, passing, rank_picks
from barsignals.operators.history import History
from barsignals.operators.series import PRODUCT, ROW_NO, Series
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.schemas import SIGNAL_KEY
from barsignals.sources.scratch import materialize

HORIZONS = (1, 5, 20)
THRESHOLDS = range(5, 100, 5)
THRESHOLD_HORIZON = 5
MIN_SAMPLE_SIZE = 20


def with_forward_returns(
    signals: DataFrame, daily: BarDeliveries, horizons: Sequence[int]
) -> DataFrame:
    """Add `entry_close` and, per horizon h, `return_h` in percent and `exit_date_h`; null where unknown.

    Horizons are measured in each ticker's own bars. Bars before the first signal are filtered out ahead of the shuffle.
    """
    recent = daily.where(
        F.col("bar_date") >= signals.select(F.min("trade_date")).scalar()
    )
    bars = Series(recent.current_closes(), ("ticker",), ("bar_date",))
    out_cols = []
    for horizon in horizons:
        exit_close = f"exit_close_{horizon}"
        exit_date = f"exit_date_{horizon}"
        bars = bars.shifted(horizon, **{exit_close: "close", exit_date: "bar_date"})
        out_cols += [
            percent_change(F.col(exit_close), F.col("close")).alias(
                f"return_{horizon}"
            ),
            F.col(exit_date),
        ]
    returns = bars.rows.select(
        "ticker",
        F.expr("bar_date AS trade_date"),
        F.expr("close AS entry_close"),
        *out_cols,
    )
    return signals.join(returns, list(SIGNAL_KEY), "left")


def compute_signal_returns(
    signals: DataFrame, daily: BarDeliveries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every buy or sell signal with its forward returns over all horizons."""
    returns = with_forward_returns(passing(signals, settings), daily, HORIZONS)
    return returns.select(
        *SIGNAL_KEY,
        "side",
        "entry_close",
        *(f"return_{horizon}" for horizon in HORIZONS),
    )


def compute_hit_rates(
    signals: DataFrame, daily: BarDeliveries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the hit rate and the mean and median return per side, market health and horizon."""
    health = compute_daily_health(signals, settings).selectExpr(
        "trade_date", "coalesce(health, 'UNKNOWN') AS health"
    )
    stack_args = ", ".join(f"{horizon}, return_{horizon}" for horizon in HORIZONS)
    # Health has one row per calendar day, so it is small enough to broadcast.
    returns = compute_signal_returns(signals, daily, settings).join(
        F.broadcast(health), "trade_date"
    )
    unpivoted = returns.selectExpr(
        *SIGNAL_KEY,
        "side",
        "health",
        f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, gain)",
    )
    outcomes = materialize(unpivoted.where("gain IS NOT NULL"), "signal-returns")

    keys = ("side", "health", "horizon")
    ranked = History(outcomes, keys, ("gain", *SIGNAL_KEY)).select(
        Series.numbered, *keys, "gain", ROW_NO
    )
    # Spark's built-in median holds a whole group in one task's memory, so compute the median by rank instead.
    # There are at most 18 groups, so their counts are safe to broadcast.
    with_counts = ranked.join(
        F.broadcast(outcomes.groupBy(*keys).agg(F.count("*").alias("signals"))),
        list(keys),
    )
    is_median_row = F.expr(f"{ROW_NO} IN ((signals + 1) DIV 2, signals DIV 2 + 1)")
    return with_counts.groupBy(*keys, "signals").agg(
        (F.count_if(_is_hit("gain")) / F.count("*")).alias("hit_rate"),
        F.avg("gain").alias("mean_return"),
        F.avg(F.when(is_median_row, F.col("gain"))).alias("median_return"),
    )


def compute_pick_returns(
    signals: DataFrame, daily: BarDeliveries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the picks' mean next-bar return and cumulative growth per date and side.

    `market_return` is the mean next-bar return of all screened tickers.
    """
    returns = with_forward_returns(signals.select(*SIGNAL_KEY), daily, [1]).where(
        "return_1 IS NOT NULL"
    )
    picks = rank_picks(
        passing(signals, settings), "trade_date", settings=settings
    ).select(*SIGNAL_KEY, "side")
    # Broadcast the picks, which are only two short lists per calendar day.
    labeled = returns.join(F.broadcast(picks), list(SIGNAL_KEY), "left")
    sums = labeled.groupBy("trade_date", "side").agg(
        F.count("*").alias("picks"), F.sum("return_1").alias("total")
    )
    day_window = Window.partitionBy("trade_date")
    means = sums.select(
        "trade_date",
        "side",
        "picks",
        (F.col("total") / F.col("picks")).alias("pick_return"),
        (F.sum("total").over(day_window) / F.sum("picks").over(day_window)).alias(
            "market_return"
        ),
    )
    by_side = Series(means.where("side IS NOT NULL"), ("side",), ("trade_date",))
    return by_side.running(PRODUCT, growth="1 + pick_return / 100").rows


def compare_thresholds(signals: DataFrame, daily: BarDeliveries) -> DataFrame:
    """Compute signal counts and performance per side and candidate threshold, including those with no signals."""
    stats = (
        _explode_signals_by_threshold(signals, daily)
        .groupBy("side", "threshold")
        .agg(
            F.count("*").alias("signals"),
            F.count("gain").alias("judged"),
            F.try_divide(F.count_if(_is_hit("gain")), F.count("gain")).alias(
                "hit_rate"
            ),
            F.avg("gain").alias("mean_return"),
        )
    )
    candidates = _explode_candidates(signals.sparkSession.range(1).select())
    return candidates.join(stats, ["side", "threshold"], "left").fillna(
        0, ["signals", "judged"]
    )


def learn_thresholds(
    signals: DataFrame, daily: BarDeliveries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the threshold with the best hit rate per run date and side, using outcomes known before that date.

    Outcomes are aggregated by exit date and then summed cumulatively, which avoids rescanning the signals for
    every run date. Ties go to the stricter threshold.
    """
    daily_counts = (
        _explode_signals_by_threshold(signals, daily)
        .where("gain IS NOT NULL")
        .groupBy(F.col("exit_date").alias("trade_date"), "side", "threshold")
        .agg(F.count("*").alias("judged"), F.count_if(_is_hit("gain")).alias("hits"))
    )
    runs = _explode_candidates(signals.select("trade_date").distinct()).withColumn(
        "is_run", F.lit(True)
    )
    window = Window.partitionBy("side", "threshold").orderBy(F.unix_date("trade_date"))
    prior_sums = {
        name: F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, -1))
        for name in ("judged", "hits")
    }
    run_stats = (
        runs.unionByName(daily_counts, allowMissingColumns=True)
        .withColumns(prior_sums)
        .where("is_run")
    )

    rank_key = F.struct(
        (F.col("hits") / F.col("judged")).alias("hit_rate"),
        rules.choose_by_side(-F.col("threshold"), F.col("threshold")).alias(
            "strictness"
        ),
        "threshold",
        "judged",
    )
    best = run_stats.groupBy("trade_date", "side").agg(
        F.max(F.when(F.col("judged") >= MIN_SAMPLE_SIZE, rank_key)).alias("best")
    )
    threshold = F.coalesce(
        "best.threshold", rules.choose_by_side(settings.buy_below, settings.sell_above)
    )
    return best.select(
        "trade_date",
        "side",
        threshold.alias("threshold"),
        "best.judged",
        "best.hit_rate",
    )


def _explode_signals_by_threshold(
    signals: DataFrame, daily: BarDeliveries
) -> DataFrame:
    """Return one row per signal and candidate threshold it passes. Rows are exploded only after the join."""
    trending = signals.withColumn("side", rules.get_trend_side()).dropna(
        subset=["side", "stoch_k"]
    )
    outcomes = with_forward_returns(trending, daily, [THRESHOLD_HORIZON]).selectExpr(
        "side",
        "stoch_k",
        f"return_{THRESHOLD_HORIZON} AS gain",
        f"exit_date_{THRESHOLD_HORIZON} AS exit_date",
    )
    passes_threshold = rules.choose_by_side(
        F.expr("stoch_k < threshold"), F.expr("stoch_k > threshold")
    )
    return outcomes.select("*", _explode_thresholds()).where(passes_threshold)


def _explode_candidates(df: DataFrame) -> DataFrame:
    return df.select("*", rules.explode_sides()).select("*", _explode_thresholds())


def _explode_thresholds() -> Column:
    return F.explode(F.lit(list(THRESHOLDS))).alias("threshold")


def _is_hit(return_col: str) -> Column:
    """Check whether the return is positive for a buy or negative for a sell. A zero return is a miss."""
    return rules.choose_by_side(F.col(return_col) > 0, F.col(return_col) < 0)
