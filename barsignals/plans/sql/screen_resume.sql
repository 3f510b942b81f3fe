-- uses: signal_rows, stored_signals
SELECT *, 'kept' AS outcome FROM stored_signals WHERE trade_date = (SELECT max(bar_date) FROM current_daily)
UNION ALL
SELECT *, 'inserted' FROM signal_rows ANTI JOIN stored_signals USING (ticker, trade_date)
