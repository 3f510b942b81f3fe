-- uses: stored_signals as signals, ruled
SELECT ticker, trade_date, verdict FROM ruled
