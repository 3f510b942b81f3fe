"""Streaming jobs that update the signals table, top picks and verdict alerts as signal rows arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import rules
from barsignals.operators import board
from barsignals.operators.history import History
from barsignals.operators.signal_history import verdicts
from barsignals.operators.upsert import has_key, last_sent, replace_rows, upsert
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources import layouts
from barsignals.sources.inputs import read_table
from barsignals.sources.schemas import SIGNAL_KEY
from barsignals.sources.scratch import cached, resolve_output_dir
from barsignals.sources.signals import open_signals_table
from barsignals.sources.tables import WriterStep
from barsignals.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream


def stream_signal_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert incoming rows into the signals table, regardless of their date. Quarantine rows with a missing key."""
    output = resolve_output_dir(spark, output_dir)
    table = open_signals_table(spark, data_dir, output)
    quarantine = layouts.REJECTED_SIGNALS.within(spark, output)

    def apply_batch(batch_df: DataFrame, step: WriterStep) -> None:
        with cached(batch_df) as updates_df:
            quarantine.append(updates_df.where(~has_key()), step)
            upsert(table, last_sent(updates_df), step)

    run_stream(
        pace.read(spark, data_dir, "signal_batches"),
        apply_batch,
        output,
        "signal_upsert",
        pace,
    )
    return board.select_signal_values(table.read())


def stream_top_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update the buy and sell lists as signal rows arrive.

    All rows for the latest day are retained, so the next-ranked ticker can replace a pick that no longer qualifies.
    """
    output = resolve_output_dir(spark, output_dir)
    initial_df = board.latest_day(read_table(spark, data_dir, "daily_signals"))
    signals_table = layouts.CURRENT_SIGNALS.within(spark, output, origin=initial_df)
    picks_table = layouts.LIVE_PICKS.within(spark, output)

    def rank_current_picks() -> DataFrame:
        return board.rank_picks(
            board.passing(signals_table.read(), settings),
            "trade_date",
            settings=settings,
        )

    def apply_batch(batch_df: DataFrame, step: WriterStep) -> None:
        with cached(last_sent(batch_df)) as updates_df:
            signals_table.replace(
                board.latest_day(
                    replace_rows(signals_table.read(), updates_df, SIGNAL_KEY)
                ),
                step,
            )
        picks_table.replace(rank_current_picks(), step)

    picks_table.seed(rank_current_picks())
    run_stream(
        pace.read(spark, data_dir, "signal_batches"),
        apply_batch,
        output,
        "top_picks",
        pace,
    )
    return picks_table.read()


def stream_signal_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append an alert, exactly once, whenever an incoming row changes a ticker's verdict for its trade date."""
    output = resolve_output_dir(spark, output_dir)
    initial_df = verdicts(read_table(spark, data_dir, "daily_signals"), settings)
    state = layouts.SENT_VERDICTS.within(spark, output, origin=initial_df)
    alerts = layouts.ALERTS.within(spark, output)

    def apply_batch(batch_df: DataFrame, step: WriterStep) -> None:
        # Write alerts first, so a failure between the two writes leaves the previous verdicts they depend on intact.
        with cached(batch_df.where(has_key())) as updates_df:
            alerts.append(
                _find_changed_verdicts(
                    updates_df, state.read(state.periods_of(updates_df)), settings
                ),
                step,
            )
            state.merge(
                verdicts(last_sent(updates_df), settings),
                partial(replace_rows, key=SIGNAL_KEY),
                step,
            )

    run_stream(
        pace.read(spark, data_dir, "signal_batches"),
        apply_batch,
        output,
        "signal_alerts",
        pace,
    )
    return alerts.read()


def _find_changed_verdicts(
    updates_df: DataFrame, stored_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the updates that change a key's verdict. The stored verdict has a null `row_id`, so it sorts first."""
    new_verdicts_df = updates_df.select(
        "row_id", *SIGNAL_KEY, rules.get_signal_label(settings).alias("verdict")
    )
    prior_df = stored_df.join(
        updates_df.select(*SIGNAL_KEY).distinct(), list(SIGNAL_KEY), "left_semi"
    )
    history = History(
        new_verdicts_df.unionByName(prior_df, allowMissingColumns=True),
        SIGNAL_KEY,
        ("row_id",),
    )
    previous_verdict = F.coalesce("before", F.lit(rules.NO_SIGNAL_LABEL)).alias(
        "previous_verdict"
    )
    columns = ("row_id", *SIGNAL_KEY, previous_verdict, "verdict")
    transitions_df = history.select(
        lambda series: series.shifted(-1, before="verdict"), *columns
    )
    return transitions_df.where("row_id IS NOT NULL AND previous_verdict != verdict")
