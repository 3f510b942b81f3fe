"""Tests for the output, reporting and idempotency of the screening jobs."""

import logging

import pytest
from barsignals.plans.board import signal_board
from barsignals.plans.indicators import indicator_roll_forward
from barsignals.sources.tables import Table
from tests.odd_market import DELIVERY_DAYS, make_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    add_input_file,
    collect_tuples,
)


def test_indicator_roll_forward_catches_up_missed_days_and_is_idempotent(
    spark, odd_market, tmp_path
):
    deliveries = make_edge_case_tables()["daily_bars"]
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    initial_rows = [
        row for row in deliveries if row["fetched_at"].date() <= DELIVERY_DAYS[2]
    ]
    add_input_file(data_dir, "daily_bars", initial_rows)
    indicator_roll_forward(spark, str(data_dir), output_dir)
    add_input_file(data_dir, "daily_bars", deliveries[len(initial_rows) :])
    catch_up_df, rerun_df = (
        indicator_roll_forward(spark, str(data_dir), output_dir) for _ in range(2)
    )
    assert_matches_definition(catch_up_df, "indicator_roll_forward", odd_market)
    assert_same_rows(
        collect_tuples(rerun_df), collect_tuples(catch_up_df), tolerance=1e-9
    )
