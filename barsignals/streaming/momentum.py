"""Incremental 15-minute MACD, computed from saved state without reprocessing any ticker's history."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.functions.numbers import round_to_cents
from barsignals.functions.recurrences import MACD
from barsignals.operators import board, trades
from barsignals.operators.bars import BarDeliveries
from barsignals.operators.history import History
from barsignals.operators.last_bar import (
    advance_long_macd,
    advance_states,
    compute_latest_macd_states,
    with_indicator_values,
)
from barsignals.operators.series import MAXIMUM, PACKED, LongSeries, Series
from barsignals.operators.upsert import replace_rows
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import layouts
from barsignals.sources.inputs import read_table
from barsignals.sources.scratch import (
    cached,
    materialize,
    resolve_output_dir,
    temporary_results,
)
from barsignals.sources.signals import latest_signals, signals_version
from barsignals.sources.tables import WriterStep
from barsignals.streaming.bars import deduplicate_on_time_trades
from barsignals.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    report_out_of_order,
    run_stream,
)


def stream_macd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update each ticker's MACD incrementally as its 15-minute bars arrive.

    A newer bar is appended, a revision of the latest bar replaces it, and an older bar is counted as late and
    skipped. The saved state lags by one bar, so that the latest bar can still be revised.
    """
    output = resolve_output_dir(spark, output_dir)
    table = layouts.LIVE_MACD.within(spark, output)

    def apply_batch(batch_df: DataFrame, step: WriterStep) -> None:
        table.replace(
            _apply_deliveries(table.read(), BarDeliveries.intraday(batch_df)), step
        )

    run_stream(
        pace.read(spark, data_dir, "intraday_bars"), apply_batch, output, "macd", pace
    )
    return table.read().drop("row_id", *MACD.start)


@temporary_results()
def stream_live_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run the live screen: extend the stored 15-minute bars with the trade feed and update each ticker's verdict.

    The stored bars are reduced to one MACD state per ticker at startup, and again when a nightly run has written a
    new day of signals. Each micro-batch updates the tickers that traded, using that state and the live bars after
    it. A day's live bars are folded into the state once no more of its trades can arrive, which bounds the work.
    """
    output = resolve_output_dir(spark, output_dir)
    screen = _LiveScreen(spark, data_dir, output, settings)
    trade_stream = deduplicate_on_time_trades(
        pace.read(spark, data_dir, "trade_ticks"), settings
    )
    run_stream(
        trade_stream,
        screen.take_trades,
        output,
        "live_verdicts",
        pace,
        output_mode="update",
    )
    return screen.verdicts.read()


class _LiveScreen:
    """Maintains the live screen's tables. `states` covers the stored bars and the live bars of `closed_days`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str, settings: Settings
    ):
        self.settings = settings
        self.read_signals = partial(latest_signals, spark, data_dir, output)
        self.read_signals_version = partial(signals_version, spark, data_dir, output)
        self.read_stored_bars = partial(read_table, spark, data_dir, "intraday_bars")
        self.states = layouts.OPENING_MACD.within(spark, output)
        self.bars = layouts.SESSION_BARS.within(spark, output)
        self.verdicts = layouts.LIVE_VERDICTS.within(spark, output)
        self.signals_version = self.read_signals_version()
        with temporary_results() as materialize_in_scope:
            # The day's signals must outlive the micro-batch that reads them.
            self.keep = materialize_in_scope
            self._start_from(self.read_signals())

    def take_trades(self, batch_df: DataFrame, step: WriterStep) -> None:
        with cached(batch_df) as trades_df, cached(
            trades.build_partial_bars(trades_df, trades.bar_start())
        ) as bars_df:
            self.bars.merge(bars_df, trades.combine_partial_bars, step)
            if not self.bars.has_taken(step):
                return
            reopened_days = self.closed_days and self.closed_days.intersection(
                self.bars.periods_of(bars_df)
            )
            last_arrival = F.max("received_at").alias("received_at")
            tickers = materialize(
                trades_df.groupBy("ticker").agg(last_arrival), "traded-tickers"
            )
        if self._start_again(forced=bool(reopened_days)):
            if completed_days := self._days_over(tickers):
                self._close_days(
                    completed_days,
                    _with_live_bars(self.states.read(), self.bars.read(completed_days)),
                )
            return
        inputs = (self.states.read(), self.bars.read(self._open_days()))
        if completed_days := self._days_over(tickers):
            # Closing a day needs every ticker's bars, so read and collect them into arrays once for both steps.
            with cached(_with_live_bars(*inputs)) as states_with_bars_df:
                self._judge(tickers, states_with_bars_df, step)
                self._close_days(completed_days, states_with_bars_df)
        else:
            self._judge(
                tickers,
                _with_live_bars(
                    *(df.join(tickers, "ticker", "left_semi") for df in inputs)
                ),
                step,
            )

    def _start_from(self, signals_df: DataFrame) -> None:
        self.signals = self.keep(
            board.select_signal_values(signals_df), "latest-signals"
        )
        self.signal_date, self.closed_days = _get_trade_date(self.signals), set()
        self.states.replace(
            compute_latest_macd_states(
                BarDeliveries.intraday(self.read_stored_bars()).closes()
            )
        )
        states_with_bars_df = _with_live_bars(self.states.read(), self.bars.read())
        self.verdicts.replace(
            _compute_live_verdicts(self.signals, states_with_bars_df, self.settings)
        )

    def _start_again(self, forced: bool) -> bool:
        """Rebuild the state if `forced` or if the latest signal date has changed. Return whether it was rebuilt.

        The latest date is only looked up when the signals version changes, or while no date is known.
        """
        previous_version, self.signals_version = (
            self.signals_version,
            self.read_signals_version(),
        )
        if (
            forced
            or previous_version != self.signals_version
            or self.signal_date is None
        ):
            signals_df = self.read_signals()
            if forced or _get_trade_date(signals_df) != self.signal_date:
                self._start_from(signals_df)
                return True
        return False

    def _judge(
        self, tickers: DataFrame, states_df: DataFrame, step: WriterStep
    ) -> None:
        updates_df = _compute_live_verdicts(
            self.signals.join(tickers, "ticker", "left_semi"), states_df, self.settings
        )
        self.verdicts.merge(
            updates_df.select(self.verdicts.schema.names),
            partial(replace_rows, key=["ticker"]),
            step,
        )

    def _days_over(self, arrivals_df: DataFrame) -> list[str]:
        """Return the open days before the cutoff (last arrival minus max delay). Relies on the feed's arrival order."""
        cutoff = F.expr(
            f"max(received_at) - INTERVAL {self.settings.max_trade_delay_minutes} MINUTES AS bar_ts"
        )
        cutoff_days = self.bars.periods_of(arrivals_df.agg(cutoff).dropna())
        return [
            day
            for cutoff_day in cutoff_days
            for day in self._open_days()
            if int(day) < int(cutoff_day)
        ]

    def _close_days(self, days: list[str], states_df: DataFrame) -> None:
        """Advance the states over the live bars of `days`, which must be the earliest open days."""
        closed_bars_expr = (
            f"filter({PACKED}, b -> {layouts.day_partition('b.bar_ts')} <= {days[-1]})"
        )
        self.states.replace(
            advance_states(states_df, [MACD], "bar_ts", closed_bars_expr).where(
                "bars > 0"
            )
        )
        self.closed_days.update(days)

    def _open_days(self) -> list[str]:
        return [day for day in self.bars.periods if day not in self.closed_days]


def _apply_deliveries(stored_df: DataFrame, deliveries: BarDeliveries) -> DataFrame:
    """Apply one micro-batch to the stored MACD rows. Each ticker's latest stored bar is replayed as its first input."""
    incoming_df = deliveries.complete().selectExpr(
        "ticker", "row_id", "bar_ts", "close_px AS close"
    )
    # Rows arrive in row_id order, so a row whose id equals the high-water mark is a duplicate.
    if (max_row_id := stored_df.agg(F.max("row_id")).first()[0]) is not None:
        report_out_of_order(incoming_df.where(F.col("row_id") < max_row_id).count())
        incoming_df = incoming_df.where(F.col("row_id") > max_row_id)
    bars_df = incoming_df.union(stored_df.select("ticker", "row_id", "bar_ts", "price"))
    prior_df = stored_df.selectExpr(
        "ticker", "bars - 1 AS bars", "late_rows AS late_before", *MACD.start
    )
    states_df = History(bars_df, ("ticker",), ("row_id",), version="row_id").apply(
        partial(_advance_ticker_states, prior_df)
    )
    current_df = advance_states(
        states_df.withColumn("settled", F.struct(*MACD.start)),
        [MACD],
        "bar_ts",
        "array(newest)",
    )
    late_rows_expr = "late_rows + coalesce(late_before, 0) AS late_rows"
    return with_indicator_values(current_df, [MACD]).selectExpr(
        "ticker",
        "bar_ts",
        "bars",
        late_rows_expr,
        "price",
        *MACD.readings,
        "row_id",
        "settled.*",
    )


def _advance_ticker_states(earlier: DataFrame, timeline: Series) -> DataFrame:
    """Return each ticker's latest bar as `newest`, with its state advanced over all other accepted bars.

    Each row is grouped under the latest bar as of its arrival.
    """
    arrivals_df = timeline.running(MAXIMUM, newest_ts="bar_ts").rows.withColumn(
        "is_late", F.expr("bar_ts < newest_ts")
    )
    bars_df = arrivals_df.groupBy("ticker", F.col("newest_ts").alias("bar_ts")).agg(
        F.expr("max(row_id) AS row_id"),
        F.expr("max_by(close, if(is_late, NULL, row_id)) AS close"),
        F.expr("count_if(is_late) AS late_rows"),
    )
    latest_bar_expr = (
        "struct(max(bar_ts) AS bar_ts, max_by(close, bar_ts) AS close) AS newest"
    )
    agg_exprs = [
        F.expr(expr)
        for expr in (
            latest_bar_expr,
            "sum(late_rows) AS late_rows",
            "max(row_id) AS row_id",
        )
    ]
    if not isinstance(timeline, LongSeries):
        packed_df = (
            timeline.with_rows(bars_df)
            .packed(["bar_ts", "close"], *agg_exprs)
            .join(earlier, "ticker", "left")
        )
        return advance_states(
            packed_df, [MACD], "bar_ts", f"slice({PACKED}, 1, size({PACKED}) - 1)"
        ).drop(PACKED)
    bars_df = materialize(bars_df, "accepted-bars")
    states_df = materialize(
        bars_df.groupBy("ticker").agg(*agg_exprs).join(earlier, "ticker", "left"),
        "earlier-states",
    )
    closed_bars_df = bars_df.join(states_df, ["ticker", "row_id"], "left_anti")
    return advance_long_macd(
        LongSeries(closed_bars_df, ("ticker",), ("bar_ts",)), states_df
    )


def _compute_live_verdicts(
    signals_df: DataFrame, states_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute verdicts for the tickers in `signals_df` that have enough stored and live bars combined."""
    daily_values_df = signals_df.select("ticker", "stoch_k", "nvi_black", "nvi_red")
    joined_df = daily_values_df.join(states_df, "ticker")
    eligible_df = joined_df.where(
        f"coalesce(bars, 0) + size({PACKED}) >= {settings.min_bars}"
    )
    macd_df = with_indicator_values(
        advance_states(eligible_df, [MACD], "bar_ts"), [MACD]
    )
    return macd_df.withColumns(round_to_cents(*MACD.readings)).withColumn(
        "verdict", rules.get_signal_label(settings)
    )


def _with_live_bars(states_df: DataFrame, partial_bars_df: DataFrame) -> DataFrame:
    """Full outer join each ticker's state with an array of its live bars newer than that state."""
    closes_df = trades.finalize_bars(partial_bars_df).selectExpr(
        "ticker", "bar_ts", "close_px AS close"
    )
    # Live bars are aligned to 15-minute boundaries, so a ticker has at most 96 per day regardless of trade volume.
    joined_df = states_df.join(
        Series(closes_df, ("ticker",), ("bar_ts",)).packed(["close"]), "ticker", "full"
    )
    newer_bars_expr = (
        f"filter(coalesce({PACKED}, array()), b -> bar_ts IS NULL OR b.bar_ts > bar_ts)"
    )
    return joined_df.withColumn(PACKED, F.expr(newer_bars_expr))


def _get_trade_date(signals_df: DataFrame) -> Row | None:
    return signals_df.select("trade_date").first()
