"""Test that the screener reads the same bars from the store regardless of patch size."""

from datetime import datetime

from barsignals.operators.bars import BarDeliveries
from tests.support import INF, make_df, collect_tuples


def test_last_write_wins_and_incomplete_bar_acts_as_tombstone(spark):
    versions_by_ticker = {
        "KEPT": [(None, 1.0)],
        "REPLACED": [(None, 1.0), (10, 3.0), (2, 2.0)],
        "ERASED": [(None, 1.0), (2, 2.0), (3, INF)],
        "EMPTIED": [(None, 1.0), (2, None)],
        "RESTORED": [(None, 1.0), (2, INF), (3, 4.0)],
    }
    rows = [
        (ticker, bar_size, datetime(2025, 1, 1), close, 1, version)
        for ticker, versions in versions_by_ticker.items()
        for version, close in versions
        for bar_size in (["1d"] if version else ["1d", "15m"])
    ]
    schema = "ticker string, bar_size string, bar_ts timestamp_ntz, close_px double, volume bigint, changed_in bigint"
    daily, intraday = (
        sorted(
            collect_tuples(
                bars.closes().select(lambda series: series, "ticker", "close")
            )
        )
        for bars in BarDeliveries.from_store(make_df(spark, schema, rows))
    )
    assert daily == [("KEPT", 1.0), ("REPLACED", 3.0), ("RESTORED", 4.0)]
    assert intraday == [(ticker, 1.0) for ticker in sorted(versions_by_ticker)]
