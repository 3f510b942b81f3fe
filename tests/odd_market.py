"""Generate a small synthetic market dataset with a high proportion of edge cases.

All names, prices and malformed files are synthetic. The last day is the 31st of a month to exercise month-end
clamping in lookbacks, and the trade feed spans the hour skipped by daylight saving time in New York.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.support import INF, NAN

LAST_DAY = date(2025, 3, 31)
TRADING_DAYS = [
    day
    for offset in range(1130, -1, -1)
    if (day := LAST_DAY - timedelta(days=offset)).weekday() < 5
]
DELIVERY_DAYS = TRADING_DAYS[-6:]
TICKERS = [
    "ZORVANE.NS",
    "TWIN.NS",
    "M&M-7.NS",
    "padded .NS",
    "FLAT.NS",
    "HALTED.NS",
    "ZERO.NS",
    "ÄRGE.NS",
]
BAD_NUMBERS = [None, NAN, INF, -INF]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "symbol_lists": _make_symbol_lists(),
        "daily_bars": _make_daily_bars(rng),
        "intraday_bars": _make_intraday_bars(rng),
        "bar_files": _make_bar_files(),
        "trade_ticks": _make_trade_ticks(rng),
        "daily_signals": _make_daily_signals(rng),
        "signal_batches": _make_signal_batches(rng),
        "index_quotes": _make_index_quotes(rng),
        "world_indices": [
            {
                "index_ticker": ticker,
                "index_name": f"Índex {ticker}",
                "display_order": order,
            }
            for order, ticker in enumerate(
                ["^MAIN", "^STILL", "^SINGLE", "^BROKEN", "^FROMZERO", "^SILENT"]
            )
        ],
    }


def _fetch_timestamp(day: date) -> datetime:
    return datetime.combine(max(day, DELIVERY_DAYS[0]), time(17))


def _make_closes(ticker: str, count: int) -> list[float]:
    base_rng = random.Random("ZORVANE.NS" if ticker == "TWIN.NS" else ticker)
    noise_rng = random.Random(f"own {ticker}")
    price = 100.0
    closes = []
    for i in range(count):
        if ticker != "FLAT.NS" and not (ticker == "HALTED.NS" and i > count - 40):
            price *= 1 + base_rng.gauss(0, 0.02) + noise_rng.gauss(0, 0.003)
        closes.append(0.0 if ticker == "ZERO.NS" and i % 97 == 60 else round(price, 3))
    return closes


def _simulate_deliveries(bars: list[dict], rng: random.Random) -> list[dict]:
    """Inject revisions, incomplete redeliveries, late arrivals and duplicates, with row IDs in delivery order."""
    versions = []
    for bar in bars:
        delayed_ts = min(
            bar["fetched_at"] + timedelta(days=rng.randint(0, 4), hours=1),
            _fetch_timestamp(LAST_DAY),
        )
        draw = rng.random()
        versions.append(bar | {"fetched_at": delayed_ts} if draw < 0.01 else bar)
        if 0.01 < draw < 0.02 and bar["ticker"] != "FLAT.NS":
            revised_closes = {
                column: bar[column] + 0.25
                for column in ("close_px", "adj_close")
                if column in bar
            }
            versions.append(
                bar
                | revised_closes
                | {"fetched_at": delayed_ts, "volume": bar["volume"] + 100}
            )
        elif 0.02 < draw < 0.04:
            bad_price = {rng.choice(["open_px", "close_px"]): rng.choice(BAD_NUMBERS)}
            versions.append(
                bar
                | rng.choice([{"volume": None}, bad_price])
                | {"fetched_at": delayed_ts}
            )
        elif 0.04 < draw < 0.05:
            versions.append(bar | {"fetched_at": delayed_ts})
    numbered_rows = [
        row | {"row_id": i}
        for i, row in enumerate(sorted(versions, key=lambda row: row["fetched_at"]))
    ]
    return sorted(
        numbered_rows + rng.sample(numbered_rows, 60), key=lambda row: row["row_id"]
    )


def _make_bar(ticker: str, close: float, day: date, rng: random.Random) -> dict:
    spread = rng.choice([1.0] * 20 + [-1.0])
    prices = {
        "open_px": close + 0.5,
        "high_px": close + spread,
        "low_px": close - spread,
        "close_px": close,
    }
    return {
        "ticker": ticker,
        **prices,
        "volume": rng.randint(0, 5) * 100,
        "fetched_at": _fetch_timestamp(day),
    }


def _make_daily_bars(rng: random.Random) -> list[dict]:
    days_by_ticker = {
        ticker: TRADING_DAYS[-300:] for ticker in [*TICKERS, "DAILYONLY.NS", "THIN.NS"]
    }
    days_by_ticker |= {
        "ZORVANE.NS": TRADING_DAYS,
        "JUST.NS": TRADING_DAYS[-260:],
        "SHORT.NS": TRADING_DAYS[-259:],
    }
    days_by_ticker |= {"NEW.NS": TRADING_DAYS[-1:], "GONE.NS": TRADING_DAYS[:20]}
    bars = [
        _make_bar(ticker, close * (2 if day.year < 2025 else 1), day, rng)
        | {"bar_date": day, "adj_close": close}
        for ticker in days_by_ticker
        for day, close in zip(
            days_by_ticker[ticker], _make_closes(ticker, len(days_by_ticker[ticker]))
        )
    ]
    incomplete_bar = bars[-1] | {
        "ticker": "HOLES.NS",
        "adj_close": NAN,
        "bar_date": LAST_DAY + timedelta(days=1),
    }
    return _simulate_deliveries([*bars, incomplete_bar], rng)


def _make_intraday_bars(rng: random.Random) -> list[dict]:
    market_opens = [datetime.combine(day, time(9, 15)) for day in TRADING_DAYS[-25:]]
    bar_times = [
        market_open + timedelta(minutes=15 * i)
        for market_open in market_opens
        for i in range(15)
    ]
    times_by_ticker = {
        ticker: [ts for ts in bar_times if rng.random() > 0.03]
        for ticker in [*TICKERS, "SHORT.NS"]
    }
    times_by_ticker |= {
        "JUST.NS": bar_times[-260:],
        "THIN.NS": bar_times[-259:],
        "INTRADAYONLY.NS": bar_times[::12],
    }
    times_by_ticker["ZORVANE.NS"] += [
        datetime(2025, 3, 31, 23, 59, 59, 999999),
        datetime(2025, 4, 1),
    ]
    bars = [
        _make_bar(ticker, close, ts.date(), rng) | {"bar_ts": ts}
        for ticker in times_by_ticker
        for ts, close in zip(
            times_by_ticker[ticker], _make_closes(ticker, len(times_by_ticker[ticker]))
        )
    ]
    return _simulate_deliveries(bars, rng)


def _make_symbol_lists() -> list[dict]:
    symbols = [ticker.removesuffix(".NS") for ticker in TICKERS] + [
        "JUST",
        "SHORT",
        "THIN",
        "DAILYONLY",
        "NA",
    ]
    full_csv = "\ufeffCompany,Symbol\r\n" + "".join(
        f'"{symbol}, ""New"" Ltd.",{symbol}\r\n\r\n' for symbol in symbols
    )
    downloads = [
        (1, -9, 200, "Symbol\nZORVANE\nTWIN\n"),
        (1, -4, 200, "Symbol\nZORVANE\nFLAT\nFLAT"),
        (1, -3, 503, full_csv),
        (1, -2, 200, "Symbol\n"),
        (1, -2, 200, full_csv),
        (2, -5, 200, '"Symbol",Symbol\n"M&M-7",other\n"A""B",\nZERO'),
        (2, -1, None, None),
        (3, -3, 304, "Series,Symbol\n"),
        (4, -3, 200, "<html>\n<body>Closed, try later</body>\n</html>"),
        (5, -3, 200, 'Company,Symbol\nWhole,TWIN\n"Cut off'),
        (6, -3, 200, "Company,Symbol\nOne,TWIN,surplus"),
        (7, -3, 200, 'Company,Symbol\nQuoted empty,""'),
        (8, -3, 200, "Company,Symbol\nNo field"),
        (9, -3, 200, "\ufeff\r\n\n"),
    ]
    return [
        {
            "download_id": i,
            "list_id": list_id,
            "fetched_at": datetime.combine(TRADING_DAYS[day_index], time(8)),
        }
        | {"http_status": status, "csv_text": text}
        for i, (list_id, day_index, status, text) in enumerate(downloads)
    ]


def _make_bar_files() -> list[dict]:
    header = "Date,Open,High,Low,Close,Volume\n"
    two_level_header = "Close,VOLUME,close,low,high,open,Close\r\nTicker,,,,,,\r\n"
    bad_lines = [
        *(
            "2025-02-30,1,2,3,4,5",
            "2025-4-1,1,2,3,4,5",
            " 2025-04-01,1,2,3,4,5",
            "2025-04-01 00:00:00,1,2,3,4,5",
        ),
        *(
            "2025-04-01,1,2,3,4",
            "2025-04-01,1,204.5,2,3,4,5",
            "2025-04-01,NaN,2,3,4,5",
            "2025-04-01,1e3,2,3,4,5",
        ),
        *(
            "2025-04-01,1.,2,3,4,5",
            "2025-04-01,1,2,3,4,5.0",
            "2025-04-01,1,2,3,4,9223372036854775808",
            "Ticker,,,,,",
        ),
    ]
    edge_case_timestamps = ["2025-03-09 02:30:00", "2025-04-01 24:00:00", "2025-04-01"]
    files = [
        (
            "ZORVANE.NS",
            "1d",
            header
            + "2025-03-31,1,2,3,4,5\n2025-04-01,1,2,3,4,5\n\n2025-04-01,-1.5,2,3,4,6\n",
        ),
        (
            "ZORVANE.NS",
            "1d",
            two_level_header + "2025-03-31,9223372036854775807,4.25,3,2,1,ignored\r\n",
        ),
        ("ZORVANE.NS", "1d", header + "\n".join(bad_lines)),
        (
            "ZORVANE.NS",
            "15m",
            header + "\n".join(f"{ts},1,2,3,4,5" for ts in edge_case_timestamps),
        ),
        (
            "ZORVANE.NS",
            "15m",
            header + "2025-04-01 00:00:00,1,2,3,4,-5\n2025-04-01 09:15:00,1,2,3,4,5\r",
        ),
        ("NEWER.NS", "1d", header + "2019-12-31,007,2,3,4,5"),
        *(
            ("TWIN.NS", "1d", text)
            for text in (
                None,
                "",
                "\r\n\n",
                header,
                two_level_header,
                "Too many requests",
            )
        ),
        ("TWIN.NS", "1d", "Open,High,Low,Close,Volume\n2025-04-01,2,3,4,5"),
    ]
    return [
        {
            "file_id": i,
            "ticker": ticker,
            "bar_size": bar_size,
            "fetched_at": _fetch_timestamp(LAST_DAY),
            "csv_text": text,
        }
        for i, (ticker, bar_size, text) in enumerate(files)
    ]


def _make_trade_ticks(rng: random.Random) -> list[dict]:
    ticks = []
    for trade_id in range(1500):
        session_start = rng.choice(
            [datetime(2025, 3, 9, 0, 30), datetime(2025, 3, 31, 21)]
        )
        traded_at = session_start + timedelta(seconds=rng.randrange(0, 18_000, 30))
        delay_seconds = rng.choice(
            [0.001, 0.25, 2, 2, 40, 1800, 1800.000001, 90_000, -3]
        )
        tick = {
            "trade_id": trade_id,
            "ticker": rng.choice(["ZORVANE.NS"] * 5 + ["THIN.NS", "FEEDONLY.NS"]),
            "traded_at": traded_at,
            "price": round(100 + rng.gauss(0, 1), 2),
            "quantity": rng.randint(1, 9),
            "received_at": traded_at + timedelta(seconds=delay_seconds),
        }
        faults = [
            {"ticker": None},
            {"traded_at": None},
            {"quantity": None},
            {"quantity": 0},
            {"quantity": -1},
        ]
        faults += [{"price": price} for price in [0.0, *BAD_NUMBERS]] + [
            {"traded_at": traded_at + timedelta(days=40)}
        ]
        ticks.append(tick | rng.choice(faults) if rng.random() < 0.05 else tick)
    return sorted(ticks + rng.sample(ticks, 200), key=lambda tick: tick["received_at"])


def _make_signal_values(rng: random.Random) -> dict:
    direction = rng.choice([1.0, 1.0, -1.0, -1.0, 0.0])
    values = {
        "price": rng.choice([52.5, 80.0, 0.05, 12_345_678.9]),
        "stoch_k": rng.choice(
            [0.0, 0.0, 12.5, 39.99, 40.0]
            if direction > 0
            else [100.0, 100.0, 88.0, 75.01, 75.0]
        ),
        "macd_black": 0.1 * direction,
        "macd_red": 0.0,
        "nvi_black": 100 + direction * rng.randint(1, 9),
        "nvi_red": 100.0,
    }
    return values | (
        {rng.choice(list(values)): rng.choice(BAD_NUMBERS)}
        if rng.random() < 0.15
        else {}
    )


def _make_signal_tickers() -> list[str]:
    similar_tickers = [
        "zorvane.ns",
        "ZORVANE.NS ",
        "THIN.NS",
        "7KAN.NS",
        "KAN.NS",
        "Ａ.NS",
        "\U0001d400.NS",
    ]
    return TICKERS + similar_tickers + [f"FUND{i}.NS" for i in range(30)]


def _make_daily_signals(rng: random.Random) -> list[dict]:
    return [
        {"ticker": ticker, "trade_date": day, **_make_signal_values(rng)}
        for day in TRADING_DAYS[-45:-20] + TRADING_DAYS[-19:]
        for ticker in _make_signal_tickers()
        if rng.random() > 0.1 or ticker == "THIN.NS"
    ]


def _make_signal_batches(rng: random.Random) -> list[dict]:
    rows = []
    for batch_id in range(16):
        day = rng.choice([TRADING_DAYS[-40], LAST_DAY, LAST_DAY + timedelta(days=1)])
        keys = [(ticker, day) for ticker in rng.sample(_make_signal_tickers(), 25)]
        keys += {
            3: [(None, day)],
            6: [("TWIN.NS", None), keys[0]],
            9: [keys[0]] * 200,
        }.get(batch_id, [])
        for ticker, trade_date in keys:
            rows.append(
                {
                    "batch_id": batch_id,
                    "ticker": ticker,
                    "trade_date": trade_date,
                    **_make_signal_values(rng),
                }
            )
    return [
        row | {"row_id": i, "sent_at": _fetch_timestamp(LAST_DAY)}
        for i, row in enumerate(rows)
    ]


def _make_index_quotes(rng: random.Random) -> list[dict]:
    closes_by_ticker = {
        "^MAIN": [close * 275 for close in _make_closes("ZORVANE.NS", 30)],
        "^STILL": [1000.125] * 30,
        "^SINGLE": [5.0],
        "^BROKEN": [*_make_closes("^BROKEN", 27), None, 7.0, NAN],
        "^FROMZERO": [0.0, 3.0],
        "^UNLISTED": _make_closes("^UNLISTED", 30),
    }
    quotes = [
        {
            "index_ticker": ticker,
            "bar_date": day,
            "close_px": close,
            "polled_at": datetime.combine(day, time(hour)),
        }
        for ticker, closes in closes_by_ticker.items()
        for day, final_close in zip(TRADING_DAYS[-len(closes) :], closes)
        for hour, close in [(16, 1.0), (16, final_close), (11, rng.choice([2.0, NAN]))]
    ]
    return [quote | {"quote_id": i} for i, quote in enumerate(quotes)]
