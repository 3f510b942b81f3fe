"""Tests that hot keys are detected and distributed across partitions without changing results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from barsignals.operators.history import History
from barsignals.operators.series import MAXIMUM, Series
from barsignals.operators.skew import (
    MAX_LISTED_KEYS,
    MAX_TASK_ROWS,
    MIN_TASK_ROWS,
    salted_join,
    spread_by,
    skew_join,
    profile_key_distribution,
)
from tests.support import SMALL_CHUNK_CONF, new_session, collect_tuples


@pytest.fixture(scope="module")
def session(spark):
    return new_session(spark, SMALL_CHUNK_CONF)


@pytest.fixture(scope="module")
def lopsided(session):
    """Return a skewed DataFrame of 3,000 rows: 1,000 for one hot key and 100 for each other key."""
    return session.range(3000).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 30)) AS ticker", "id"
    )


def test_key_profile_identifies_hot_keys_and_counts_remaining_rows(lopsided):
    profile = profile_key_distribution(lopsided, "ticker")
    assert collect_tuples(profile.split(lopsided)[1].select("ticker").distinct()) == [
        ("HOT",)
    ]
    assert (profile.most_rows, profile.other_rows) == (100, 2000)


def test_non_hot_keys_use_short_series_when_hot_keys_exceed_list_limit(session):
    df = session.range(151 * (MAX_LISTED_KEYS + 1) + 7).selectExpr(
        "id", "id DIV 151 AS ticker"
    )
    profile = profile_key_distribution(df, "ticker")
    assert (profile.most_rows, profile.other_rows) == (7, 7)
    series_types_df = History(df, ("ticker",), ("id",), census=profile).apply(
        lambda series: series.rows.withColumn("kind", F.lit(type(series).__name__))
    )
    assert dict(collect_tuples(series_types_df.groupBy("kind").count())) == {
        "Series": 7,
        "LongSeries": 151 * (MAX_LISTED_KEYS + 1),
    }


def test_hot_key_window_is_limited_to_chunk_size_plus_overlap(lopsided):
    def with_window_size(chunked_series: Series) -> Series:
        return chunked_series.with_columns(
            seen=f"count(*) OVER (PARTITION BY {', '.join(chunked_series.keys)})"
        )

    sizes_df = History(lopsided, ("ticker",), ("id",)).select(
        lambda series: series.nearby(with_window_size, 5, 2), "seen"
    )
    assert collect_tuples(sizes_df.agg(F.count("*"), F.max("seen"))) == [
        (3000, 150 + 5 + 2)
    ]


def test_row_number_lag_lead_and_running_max_continue_across_chunks(lopsided):
    def with_window_columns(series: Series) -> Series:
        shifted_series = (
            series.numbered().shifted(-1, before="id").shifted(2, after="id")
        )
        return shifted_series.running(MAXIMUM, highest="if(id < 100, id, 0)")

    columns = ("ticker", "row_no", "before", "after", "highest")
    hot_key_df = (
        History(lopsided, ("ticker",), ("id",))
        .select(with_window_columns, *columns)
        .where("ticker = 'HOT'")
    )
    ids = list(range(0, 3000, 3))
    expected = zip(
        range(1, 1001),
        [None, *ids],
        [*ids[2:], None, None],
        (min(value, 99) for value in ids),
    )
    assert sorted(collect_tuples(hot_key_df.drop("ticker"))) == list(expected)


def test_skewed_history_is_deduplicated_to_latest_version(session):
    versions_df = session.range(9000).selectExpr(
        "if(id < 6, 'CALM', 'HOT') AS ticker",
        "DATE'2025-01-01' + int(id % 2) AS day",
        "id DIV 4 AS row_id",
    )
    history = History(versions_df, ("ticker",), ("day",), version="row_id")
    expected = [
        (ticker, date(2025, 1, day), row_id)
        for ticker, row_id in (("CALM", 1), ("HOT", 2249))
        for day in (1, 2)
    ]
    assert sorted(collect_tuples(history.series().rows)) == expected
    assert (
        sorted(collect_tuples(history.packed().select("ticker", F.inline("packed"))))
        == expected
    )


def test_series_raises_when_length_is_unbounded(lopsided):
    with pytest.raises(TypeError, match="may be long"):
        History(lopsided, ("ticker",), ("id",)).series()


def test_partition_count_scales_with_row_count(lopsided):
    parallelism = lopsided.sparkSession.sparkContext.defaultParallelism
    assert (
        spread_by(
            lopsided, ["ticker"], count=parallelism * MIN_TASK_ROWS
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert (
        spread_by(
            lopsided, ["ticker"], count=300 * MAX_TASK_ROWS
        ).rdd.getNumPartitions()
        > 300
    )


def test_salted_join_matches_unsalted_join(lopsided):
    lookup_df = lopsided.where("ticker != '1'").groupBy("ticker").count()
    joined_df = salted_join(lopsided, lookup_df, "ticker", salt_from="id")
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(lopsided.join(lookup_df, "ticker"))
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    session = new_session(
        spark, SMALL_CHUNK_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    members_df = session.range(900).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id)) AS ticker", "id AS list_id"
    )
    joined_df = skew_join(
        members_df, members_df.groupBy("ticker").count(), "ticker", salt_from="list_id"
    )
    assignments = collect_tuples(
        joined_df.select("ticker", "list_id", F.spark_partition_id())
    )
    assert sorted(list_id for _, list_id, _ in assignments) == list(range(900))
    assert (
        max(
            Counter(
                partition_id
                for ticker, _, partition_id in assignments
                if ticker == "HOT"
            ).values()
        )
        < 100
    )
