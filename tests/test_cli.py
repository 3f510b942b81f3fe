"""Test the CLI and settings file parsing."""

import pytest

from barsignals import Settings, cli
from barsignals.catalog import get_all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_loads_settings_file_and_exports_result(spark, odd_market, tmp_path):
    settings_path = tmp_path / "screen.toml"
    export_path = str(tmp_path / "picks")
    settings_path.write_text('picks_per_side = 2\nextra_tickers = ["A.NS"]\n')
    assert Settings.from_file(settings_path) == Settings(
        picks_per_side=2, extra_tickers=("A.NS",)
    )
    options = [
        "--data",
        odd_market,
        "--settings",
        str(settings_path),
        "--export",
        export_path,
        "--format",
        "csv",
    ]
    assert cli.main(["run", "top_buy", *options]) == 0
    assert spark.read.csv(export_path, header=True).select("ticker").count() == 2


def test_run_prints_result(odd_market, capsys):
    assert (
        cli.main(["run", "symbol_search", "--data", odd_market, "--search", "thin"])
        == 0
    )
    assert "THIN.NS" in capsys.readouterr().out


def test_unused_lists_superseded_directories_without_deleting_them(
    odd_market, tmp_path, capsys
):
    for _ in range(2):
        assert (
            cli.main(
                [
                    "run",
                    "tick_bars_1d",
                    "--data",
                    odd_market,
                    "--output",
                    str(tmp_path),
                    "--show",
                    "0",
                ]
            )
            == 0
        )
    assert cli.main(["unused", "--output", str(tmp_path)]) == 0
    superseded_dir, _current_dir = sorted(tmp_path.glob("daily_trade_bars/data/*"))
    assert capsys.readouterr().out.split() == [str(superseded_dir)]


def test_reported_failure_returns_nonzero_exit_code(empty_market, capsys):
    assert cli.main(["run", "signal_board", "--data", empty_market]) == 1
    assert "No data" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["index_pulse", "--run-date", "2025-03-31"], "takes no run_date"),
    ],
)
def test_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", *arguments, "--data", "nowhere"])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "text",
    ["min_bar = 200", "min_bars = 0", 'buy_below = "forty"', 'extra_tickers = "A.NS"'],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "screen.toml").write_text(text)
    with pytest.raises(ValueError, match=text.split()[0]):
        Settings.from_file(tmp_path / "screen.toml")
