-- uses: stored_signals
SELECT * FROM stored_signals WHERE trade_date = (SELECT max(trade_date) FROM stored_signals)
