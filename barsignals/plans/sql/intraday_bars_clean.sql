-- uses: complete_intraday
SELECT ticker, bar_ts, open_px, high_px, low_px, close_px, volume, row_id
FROM complete_intraday
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, bar_ts)
