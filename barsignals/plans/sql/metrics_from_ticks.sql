-- uses: minute_closes as series, last_bar_metrics
SELECT ticker, place AS bar_ts, * EXCLUDE (ticker, part, place)
FROM last_bar_metrics
