"""Tests for symbol list and vendor bar file ingestion. All symbols and payloads, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime, timedelta

import pytest

from barsignals.plans.bars import bar_file_ingest, bar_file_report, bar_store_merge
from barsignals.plans.symbols import (
    symbol_list_checks,
    symbol_list_ingest,
    symbol_universe,
)
from barsignals.settings import DEFAULTS
from barsignals.sources import layouts
from tests.support import assert_same_rows, collect_tuples, write_tables

FETCHED_AT = datetime(2025, 3, 31, 8)


def make_downloads(*responses: tuple[int | None, str | None]) -> list[dict]:
    return [
        {
            "download_id": n,
            "list_id": n,
            "fetched_at": FETCHED_AT,
            "http_status": status,
            "csv_text": text,
        }
        for n, (status, text) in enumerate(responses)
    ]


def bar_files(*csv_texts: str | None) -> list[dict]:
    return [
        {
            "file_id": n,
            "ticker": "A.NS",
            "bar_size": "15m",
            "fetched_at": FETCHED_AT,
            "csv_text": text,
        }
        for n, text in enumerate(csv_texts)
    ]


def test_symbol_lists_round_trip_from_csv_writer(spark, tmp_path):
    rng = random.Random(11)
    responses = []
    expected = []
    for download_id in range(200):
        header = rng.sample(["Company", "Symbol", "Series", "symbol"], 4)
        lines = [
            ["".join(rng.choices("Aé ,\"\\'\t&𝐀", k=rng.randint(1, 6))) for _ in header]
            for _ in range(5)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            [header, *lines]
        )
        responses.append(
            (200, rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue())
        )
        expected += [
            (download_id, n, line[header.index("Symbol")] + ".NS")
            for n, line in enumerate(lines, 1)
        ]

    entries_df = symbol_list_ingest(
        spark, write_tables(tmp_path, symbol_lists=make_downloads(*responses))
    )
    assert (
        sorted(collect_tuples(entries_df.select("download_id", "entry_no", "ticker")))
        == expected
    )


def test_invalid_lists_are_quarantined_with_first_failure_reason(spark, tmp_path):
    expected_outcomes = {
        (None, None): "http_error",
        (400, "Symbol\nA"): "http_error",
        (200, None): "empty",
        (200, ' Symbol\n"A'): "no_symbol_column",
        (200, 'Symbol\n"A'): "malformed",
        (200, "Symbol\n,"): "malformed",
        (200, "Code,Symbol\n1"): "missing_symbol",
    }
    data_dir = write_tables(
        tmp_path / "in", symbol_lists=make_downloads(*expected_outcomes)
    )
    output_dir = str(tmp_path / "out")
    assert symbol_list_ingest(spark, data_dir, output_dir).isEmpty()
    rejected_df = layouts.REJECTED_LISTS.within(spark, output_dir).read()
    assert sorted(collect_tuples(rejected_df.select("download_id", "outcome"))) == list(
        enumerate(expected_outcomes.values())
    )


def test_long_lists_and_lines_are_not_truncated(spark, tmp_path):
    text = (
        "Company,Symbol\n"
        + '"'
        + 'a,""' * 50_000
        + '",FIRST\n'
        + "Other,NEXT\n" * 50_000
    )
    checks_df = symbol_list_checks(
        spark,
        write_tables(
            tmp_path, symbol_lists=make_downloads((200, text), (200, text + '"'))
        ),
    )
    assert sorted(collect_tuples(checks_df)) == [
        (0, 0, "ok", 50_001),
        (1, 1, "malformed", None),
    ]


@pytest.mark.parametrize(
    "name", ["list.csv", "_list.csv", "list[1].csv", "list.csv.gz"]
)
def test_symbol_universe_reads_list_from_csv_file(spark, tmp_path, name):
    list_file = tmp_path / name
    content = b"Symbol\nA\nA\nARGEVOFUND\n"
    list_file.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    assert sorted(
        collect_tuples(
            symbol_universe(spark, str(tmp_path), list_file=str(list_file)).drop(
                "list_id"
            )
        )
    ) == [
        ("A.NS", "list", 2),
        ("ARGEVOFUND.NS", "list", 1),
        ("AURIXOFUND.NS", "extra", 1),
    ]


@pytest.mark.parametrize("name", ["missing.csv", "damaged.csv.gz", "damaged.csv", "."])
def test_unreadable_list_file_triggers_logged_fallback(spark, tmp_path, caplog, name):
    if name.startswith("damaged"):
        (tmp_path / name).write_bytes(b"Symbol\n\xff\xfe")
    universe_df = symbol_universe(spark, str(tmp_path), list_file=str(tmp_path / name))
    expected_origins = dict.fromkeys(
        DEFAULTS.fallback_tickers, "fallback"
    ) | dict.fromkeys(DEFAULTS.extra_tickers, "extra")
    assert (
        dict(collect_tuples(universe_df.select("ticker", "origin"))) == expected_origins
    )
    assert "fell back" in caplog.text


def test_bars_round_trip_with_any_column_order_and_header_case(spark, tmp_path):
    rng = random.Random(13)
    columns = ["Open", "High", "Low", "Close", "Volume"]
    csv_texts = []
    expected = []
    for file_id in range(100):
        bar_ts, column_order = FETCHED_AT + timedelta(minutes=15 * file_id), rng.sample(
            range(5), 5
        )
        values = [
            *(round(rng.uniform(-5, 5000), 3) for _ in range(4)),
            rng.randrange(2**63),
        ]
        lines = [
            [
                "When",
                *(
                    rng.choice([str, str.upper, str.lower])(columns[i])
                    for i in column_order
                ),
            ]
        ]
        lines += [["Ticker", *["A.NS"] * 5]] * rng.randint(0, 1) + [
            [bar_ts, *(values[i] for i in column_order)]
        ]
        csv_texts.append(
            rng.choice(["\n", "\r\n"]).join(",".join(map(str, line)) for line in lines)
        )
        expected.append(("A.NS", "15m", bar_ts, *values, file_id))
    assert (
        sorted(
            collect_tuples(
                bar_file_ingest(
                    spark, write_tables(tmp_path, bar_files=bar_files(*csv_texts))
                )
            )
        )
        == expected
    )


def test_bad_lines_and_files_are_quarantined_without_failing_ingestion(spark, tmp_path):
    header = "Datetime,Open,High,Low,Close,Volume\n"
    valid_line = "2025-03-31 09:15:00,1,2,3,4,5"
    invalid_line = "2025-03-31 09:15:00,N/A,2,3,4,5"
    files = bar_files(
        f"{header}{valid_line}\n{invalid_line}", None, "Too many requests", header
    )
    data_dir = write_tables(tmp_path / "in", bar_files=files)
    output_dir = str(tmp_path / "out")
    assert bar_file_ingest(spark, data_dir, output_dir).count() == 1
    assert sorted(
        collect_tuples(
            layouts.REJECTED_BAR_LINES.within(spark, output_dir)
            .read()
            .drop("ticker", "bar_size")
        )
    ) == [
        (0, 3, invalid_line, "bad_line"),
        (1, None, None, "empty"),
        (2, None, None, "bad_header"),
        (3, None, None, "no_bars"),
    ]
    assert collect_tuples(bar_file_report(spark, data_dir).where("file_id = 0")) == [
        (0, "A.NS", "15m", "ok", 1, 1, 1)
    ]


def test_bar_store_merge_is_idempotent(spark, odd_market, tmp_path):
    first_df, second_df = (
        bar_store_merge(spark, odd_market, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        collect_tuples(second_df.drop("outcome")),
        collect_tuples(first_df.drop("outcome")),
        tolerance=0,
    )
    assert second_df.where("outcome = 'inserted'").isEmpty()
