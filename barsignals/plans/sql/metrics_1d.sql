-- uses: recent_closes as series, last_bar_metrics
SELECT ticker, place::DATE AS bar_date, * EXCLUDE (ticker, part, place, bars)
FROM last_bar_metrics
WHERE part = '1d'
