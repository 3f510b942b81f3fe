-- The stored rows with NaN as null. Going through text keeps DuckDB from trusting Parquet statistics, which omit NaN.
SELECT ticker, trade_date,
       try_cast(replace(COLUMNS('^(price|stoch_k|macd_.*|nvi_.*)$')::VARCHAR, 'nan', '') AS DOUBLE)
FROM daily_signals
