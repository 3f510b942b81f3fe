-- uses: recent_closes as series, last_bar_metrics
SELECT ticker, place AS bar_ts, * EXCLUDE (ticker, part, place, bars)
FROM last_bar_metrics
WHERE part = '15m'
