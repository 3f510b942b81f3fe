-- uses: current_daily, intraday_bars_clean
WITH stages AS (
    SELECT ticker, '1d' AS bar_size, 'row' AS stage, false AS odd FROM daily_bars
    UNION ALL SELECT ticker, '1d', 'distinct', false FROM (SELECT DISTINCT * FROM daily_bars)
    UNION ALL SELECT ticker, '1d', 'complete', false FROM complete_daily
    UNION ALL SELECT ticker, '1d', 'bar', high_px < low_px OR close_px <= 0 OR volume < 0 FROM current_daily
    UNION ALL SELECT ticker, '15m', 'row', false FROM intraday_bars
    UNION ALL SELECT ticker, '15m', 'distinct', false FROM (SELECT DISTINCT * FROM intraday_bars)
    UNION ALL SELECT ticker, '15m', 'complete', false FROM complete_intraday
    UNION ALL SELECT ticker, '15m', 'bar', high_px < low_px OR close_px <= 0 OR volume < 0 FROM intraday_bars_clean
)
SELECT ticker, bar_size, count(*) FILTER (stage = 'row') AS total_rows,
       total_rows - count(*) FILTER (stage = 'distinct') AS repeated_rows,
       count(*) FILTER (stage = 'distinct') - count(*) FILTER (stage = 'complete') AS incomplete_rows,
       count(*) FILTER (stage = 'complete') - count(*) FILTER (stage = 'bar') AS superseded_rows,
       count(*) FILTER (stage = 'bar') AS bars, count(*) FILTER (odd) AS odd_bars
FROM stages
GROUP BY ticker, bar_size
