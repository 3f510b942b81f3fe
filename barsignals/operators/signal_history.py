"""Analysis of stored signals across runs. Each ticker has one row per date, so its history fits in a `Series`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.functions.numbers import is_finite
from barsignals.operators.board import select_signal_values
from barsignals.operators.calendar import build_run_calendar
from barsignals.operators.series import ROW_NO, Series
from barsignals.operators.skew import skew_join
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.schemas import SIGNAL_KEY

ABSENT = "ABSENT"
STOCH_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# The quantile sketch has a relative rank error of at most 1/accuracy.
STOCH_ACCURACY = 1_000


def verdicts(signals_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return signals_df.select(
        *SIGNAL_KEY, rules.get_signal_label(settings).alias("verdict")
    )


def count_passes(signals_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows passing each condition and all three per date and side, and flag whether any signal fired."""
    side_stats = []
    for side in rules.TRADE_SIDES:
        rule = rules.build_signal_rule(side, settings)
        counts = [
            F.count_if(condition.holds).alias(f"{name}_passes")
            for name, condition in rule._asdict().items()
        ]
        counts.append(F.count_if(rule.passes).alias("signals"))
        side_stats.append(
            F.struct(F.lit(side).alias("side"), F.count("*").alias("tickers"), *counts)
        )
    daily_df = signals_df.groupBy("trade_date").agg(F.array(*side_stats).alias("sides"))
    state = F.when(F.col("signals") == 0, rules.NO_TRADE).otherwise("TRADE")
    return daily_df.select("trade_date", F.inline("sides")).withColumn("state", state)


def compute_stoch_quantiles(signals_df: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of finite `stoch_k` values per date."""
    quantiles = F.percentile_approx(
        "stoch_k", list(STOCH_QUANTILES.values()), STOCH_ACCURACY
    )
    by_date = signals_df.where(is_finite("stoch_k")).groupBy("trade_date")
    quantiles_df = by_date.agg(
        F.count("*").alias("tickers"), quantiles.alias("quantiles")
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(STOCH_QUANTILES)
    }
    return quantiles_df.withColumns(quantile_cols).drop("quantiles")


def find_dropped_tickers(signals_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Return tickers missing from the latest run, with last date and price, missed runs and universe membership."""
    latest_df = (
        select_signal_values(signals_df)
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("trade_date"),
            F.max_by("price", "trade_date").alias("last_price"),
        )
    )
    dropped_df = latest_df.join(build_run_calendar(signals_df), "trade_date").where(
        "later_runs > 0"
    )
    flagged_df = dropped_df.join(
        universe_df.withColumn("listed", F.lit(True)), "ticker", "left"
    )
    missed_runs_expr = "later_runs AS missed_runs"
    in_universe_expr = "listed IS NOT NULL AS in_universe"
    return flagged_df.selectExpr(
        "ticker",
        "trade_date AS last_date",
        "last_price",
        missed_runs_expr,
        in_universe_expr,
    )


def find_verdict_changes(
    signals_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find transitions where a buy or sell signal started, ended or reversed between consecutive run dates.

    A ticker with no row on a run date is treated as ABSENT. To avoid a cross join of tickers and dates, each stored
    row emits a transition for its own date, and another for the next run date if the ticker is missing from it.
    """
    series = Series(
        verdicts(signals_df, settings).join(
            build_run_calendar(signals_df), "trade_date"
        ),
        ("ticker",),
        ("trade_date",),
    )
    shifted = series.shifted(-1, before_no="run_no", before="verdict").shifted(
        1, after_no="run_no"
    )
    transitions_df = shifted.rows.selectExpr(
        "ticker",
        f"""stack(2,
            if(run_no > 0, trade_date, NULL), if(before_no = run_no - 1, before, '{ABSENT}'), verdict,
            if(after_no = run_no + 1, NULL, next_date), verdict, '{ABSENT}'
        ) AS (trade_date, previous_verdict, verdict)""",
    )
    signal_labels = list(rules.SIGNAL_LABELS.values())
    involves_signal = F.col("previous_verdict").isin(signal_labels) | F.col(
        "verdict"
    ).isin(signal_labels)
    return transitions_df.where(
        "trade_date IS NOT NULL AND previous_verdict != verdict"
    ).where(involves_signal)


def find_verdict_streaks(
    signals_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of consecutive run dates on which a ticker had the same buy or sell signal."""
    df = select_signal_values(signals_df).withColumn(
        "verdict", rules.get_signal_label(settings)
    )
    active_df = df.where(F.col("verdict") != rules.NO_SIGNAL_LABEL).join(
        build_run_calendar(signals_df), "trade_date"
    )
    numbered_df = (
        Series(active_df, ("ticker", "verdict"), ("trade_date",)).numbered().rows
    )
    # Gaps and islands: run_no - row_no stays constant until a run date is skipped.
    streaks_df = numbered_df.groupBy(
        "ticker", "verdict", F.col("run_no") - F.col(ROW_NO)
    ).agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("runs"),
        F.min_by("price", "trade_date").alias("start_price"),
        F.max_by("price", "trade_date").alias("end_price"),
        (F.min("later_runs") == 0).alias("ongoing"),
    )
    return streaks_df.select(
        "ticker",
        "start_date",
        "end_date",
        "verdict",
        "runs",
        "start_price",
        "end_price",
        "ongoing",
    )


def compute_market_breadth(
    signals_df: DataFrame, memberships_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate health, signal counts and mean `stoch_k` per list and date, using point-in-time membership.

    A ticker can belong to enough lists to skew the join, in which case its memberships are salted across tasks.
    """
    metrics_df = signals_df.select(
        *SIGNAL_KEY,
        (rules.get_health_label() == rules.STABLE).alias("stable"),
        rules.get_signal_side(settings).alias("side"),
        F.when(is_finite("stoch_k"), F.col("stoch_k")).alias("stoch_k"),
    )
    member_days_df = skew_join(
        memberships_df, metrics_df, "ticker", salt_from="list_id"
    ).where(
        "date(valid_from) <= trade_date AND (valid_to IS NULL OR date(valid_to) > trade_date)"
    )
    return member_days_df.groupBy("list_id", "trade_date").agg(
        F.count("*").alias("members"),
        (F.count_if("stable") / F.count("*")).alias("stable_share"),
        F.count_if(F.col("side") == rules.BUY).alias("buys"),
        F.count_if(F.col("side") == rules.SELL).alias("sells"),
        F.avg("stoch_k").alias("mean_stoch_k"),
    )
