"""Compute indicator values at the last bar of each series, the only bar the screen reads."""

from collections import ChainMap
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import sql
from barsignals.functions.numbers import finite_or_null
from barsignals.functions.recurrences import (
    ALL_INDICATORS,
    MACD,
    MACD_WARMUP_BARS,
    Recurrence,
    advance_macd_over_segments,
    summarize_macd_segment,
)
from barsignals.operators.history import History
from barsignals.operators.indicators import with_all_indicators
from barsignals.operators.series import PACKED, ROW_NO, LongSeries, Series


def advance_states(
    df: DataFrame, indicators: Sequence[Recurrence], time: str, bars: str = PACKED
) -> DataFrame:
    """Advance each row's state over an array of new bars. Missing or null state is initialized first.

    Besides the indicators' own columns, a state holds the `bars` count and the last bar's `time` and `price`.
    """
    defaults = ChainMap(
        {"bars": "0L", "price": "double(NULL)", time: "NULL"},
        *(indicator.start for indicator in indicators),
    )
    initial_state = {
        name: f"coalesce({name}, {value})" if name in df.columns else value
        for name, value in defaults.items()
    }
    states = df.withColumns(sql.columns(**initial_state, new_bars=bars)).withColumn(
        "closes", F.col("new_bars.close")
    )
    for steps in zip_longest(
        *(indicator.steps for indicator in indicators), fillvalue={}
    ):
        states = states.withColumns(sql.columns(**ChainMap(*steps)))
    return states.selectExpr(
        *(
            name
            for name in dict.fromkeys([*df.columns, *defaults])
            if name not in ("bars", "price", time)
        ),
        "bars + size(closes) AS bars",
        "coalesce(try_element_at(closes, -1), price) AS price",
        f"coalesce(try_element_at(new_bars, -1).{time}, {time}) AS {time}",
    )


def advance_long_macd(bars: LongSeries, states: DataFrame | None = None) -> DataFrame:
    """Compute the final MACD state of each long series, resuming from its row in `states` if provided.

    The warm-up bars are processed sequentially to seed all lines. Each remaining segment is reduced to a few
    partial sums in its own task, and only those sums are merged per series.
    """
    (time,), keys, segments = bars.order, list(bars.keys), bars.pieces()
    is_warmup = F.col(ROW_NO) <= MACD_WARMUP_BARS
    warmup_df = Series(segments.rows.where(is_warmup), bars.keys, bars.order).packed(
        ["close"]
    )
    warmup_df = warmup_df if states is None else states.join(warmup_df, keys, "left")
    seeded_df = advance_states(
        warmup_df, [MACD], time, f"coalesce({PACKED}, array())"
    ).drop(PACKED)

    summary_exprs = summarize_macd_segment("closes") | {
        "last_bar": f"element_at({PACKED}, -1)"
    }
    remaining_df = segments.with_rows(segments.rows.where(~is_warmup)).packed(
        [time, "close"]
    )
    summaries_df = remaining_df.withColumn(
        "closes", F.col(f"{PACKED}.close")
    ).withColumns(sql.columns(**summary_exprs))
    updated_df = seeded_df.join(
        Series(summaries_df, bars.keys, segments.keys[-1:]).packed(list(summary_exprs)),
        keys,
        "left",
    )
    last_bar = f"try_element_at({PACKED}, -1).last_bar"
    last_bar_exprs = {
        "price": f"coalesce({last_bar}.close, price)",
        time: f"coalesce({last_bar}.{time}, {time})",
    }
    for step in (
        *advance_macd_over_segments(f"coalesce({PACKED}, array())"),
        last_bar_exprs,
    ):
        updated_df = updated_df.withColumns(sql.columns(**step))
    return updated_df.select(seeded_df.columns)


def with_indicator_values(
    states: DataFrame, indicators: Sequence[Recurrence]
) -> DataFrame:
    """Add indicator values derived from the state columns."""
    value_exprs = {
        name: expr
        for indicator in indicators
        for name, expr in indicator.readings.items()
    }
    return states.selectExpr("*", sql.evaluate_once(**value_exprs)).withColumns(
        finite_or_null(*value_exprs)
    )


def get_indicator_columns(indicators: Sequence[Recurrence]) -> list[str]:
    return [name for indicator in indicators for name in indicator.readings]


def compute_latest_states(
    bars: History, indicators: Sequence[Recurrence] = ALL_INDICATORS
) -> DataFrame:
    """Compute the indicator state after the last bar of each daily series."""
    return advance_states(bars.packed(), indicators, *bars.order).drop(PACKED)


def compute_latest_macd_states(bars: History) -> DataFrame:
    """Compute the MACD state after the last bar of each series, regardless of its length."""
    return bars.summarize(
        lambda packed_df: advance_states(packed_df, [MACD], *bars.order).drop(PACKED),
        advance_long_macd,
    )


def compute_latest_values(
    bars: History, indicators: Sequence[Recurrence] = ALL_INDICATORS
) -> DataFrame:
    """Return the last bar's time and `price`, the `bars` count and the unrounded indicator values per series."""
    (time,) = bars.order
    columns = (*bars.keys, time, "bars", "price", *get_indicator_columns(indicators))
    return bars.summarize(
        short=lambda packed_df: with_indicator_values(
            advance_states(packed_df, indicators, time), indicators
        ).select(*columns),
        long=lambda series: compute_long_series_values(series, indicators).select(
            *columns
        ),
    )


def compute_long_series_values(
    bars: LongSeries, indicators: Sequence[Recurrence]
) -> DataFrame:
    """Compute the latest values of long series, from segment sums if only MACD is requested, otherwise per bar."""
    if list(indicators) == [MACD]:
        return with_indicator_values(advance_long_macd(bars), indicators)
    (time,) = bars.order
    last_values = [
        F.max_by(name, time).alias(name)
        for name in ("price", *get_indicator_columns(indicators))
    ]
    per_bar_df = with_all_indicators(bars).rows.withColumnRenamed("close", "price")
    return per_bar_df.groupBy(*bars.keys).agg(
        F.max(time).alias(time), F.count("*").alias("bars"), *last_values
    )
