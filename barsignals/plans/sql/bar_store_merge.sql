-- uses: daily_bars_adjusted, intraday_bars_clean, bar_file_ingest
WITH stored AS (
    SELECT ticker, '1d' AS bar_size, bar_date::TIMESTAMP AS bar_ts, open_px, high_px, low_px, close_px, volume
    FROM daily_bars_adjusted
    UNION ALL
    SELECT ticker, '15m', bar_ts, open_px, high_px, low_px, close_px, volume FROM intraday_bars_clean
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN bar_file_ingest USING (ticker, bar_size, bar_ts)
UNION ALL
SELECT * EXCLUDE (file_id), 'updated' FROM bar_file_ingest SEMI JOIN stored USING (ticker, bar_size, bar_ts)
UNION ALL
SELECT * EXCLUDE (file_id), 'inserted' FROM bar_file_ingest ANTI JOIN stored USING (ticker, bar_size, bar_ts)
