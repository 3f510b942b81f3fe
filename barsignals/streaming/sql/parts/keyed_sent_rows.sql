SELECT row_id, ticker, trade_date,
       try_cast(replace(COLUMNS('^(price|stoch_k|macd_.*|nvi_.*)$')::VARCHAR, 'nan', '') AS DOUBLE)
FROM (SELECT * FROM signal_batches UNION ALL BY NAME SELECT * FROM daily_signals)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
