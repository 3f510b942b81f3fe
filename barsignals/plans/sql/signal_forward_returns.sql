-- uses: stored_signals as signals, ruled, forward_returns
SELECT ticker, trade_date, side, entry_close, return_1, return_5, return_20
FROM ruled LEFT JOIN forward_returns USING (ticker, trade_date)
WHERE side IS NOT NULL
