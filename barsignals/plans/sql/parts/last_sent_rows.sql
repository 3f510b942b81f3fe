SELECT ticker, trade_date,
       try_cast(replace(COLUMNS('^(price|stoch_k|macd_.*|nvi_.*)$')::VARCHAR, 'nan', '') AS DOUBLE)
FROM signal_batches
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date)
