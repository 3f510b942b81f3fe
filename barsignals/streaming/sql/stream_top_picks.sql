-- uses: signal_upsert as signals, daily_picks
SELECT side, pick_rank, trade_date, ticker, price, stoch_k, nvi_black, macd_black
FROM daily_picks
WHERE trade_date = (SELECT max(trade_date) FROM signals)
