-- uses: intraday_closes as series, rounded_indicators, stored_signals
SELECT b.ticker, place AS bar_ts, trade_date AS signal_date, b.macd_black, b.macd_red, s.stoch_k, s.nvi_black, s.nvi_red
FROM rounded_indicators b ASOF LEFT JOIN stored_signals s ON s.ticker = b.ticker AND place::DATE > trade_date
